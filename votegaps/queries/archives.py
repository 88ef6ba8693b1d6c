"""Queries on the ZIP bundles and the archives inside them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2

from votegaps.operators import deliveries
from votegaps.plans.downloads import audit_downloads
from votegaps.plans.load import load_bundles, quarantine_archives
from votegaps.plans.study import run_study
from votegaps.scratch import new_scratch_path
from votegaps.sources.bundles import is_log, unpack_bundles, list_zip_members
from votegaps.sources.inputs import read_input, read_state_codes
from votegaps.sources.warehouse import Warehouse


def ingest_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both election rounds of every state from its bundles, and return the log table."""
    warehouse = Warehouse(spark, new_scratch_path(spark))
    bundles = read_input(spark, data_dir, "bundles")
    load_bundles(bundles, warehouse, read_state_codes(spark, data_dir))
    return warehouse.logs.read()


def bundles_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all bundles, write both reports, and summarise each state and election round."""
    warehouse = Warehouse(spark, new_scratch_path(spark))
    bundles = read_input(spark, data_dir, "bundles")
    return run_study(bundles, warehouse, read_state_codes(spark, data_dir))


def pending_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bundles for valid states that are not yet in the log table."""
    pending = deliveries.find_pending_bundles(
        read_input(spark, data_dir, "bundles"),
        read_input(spark, data_dir, "log_records"),
        read_state_codes(spark, data_dir),
    )
    size_bytes = length("content").cast("bigint").alias("size_bytes")
    return pending.select("bundle_id", "uf", "received_at", size_bytes)


PENDING_BUNDLES_SQL = """
SELECT bundle_id, uf, received_at, octet_length(content) AS size_bytes
FROM bundles SEMI JOIN states USING (uf) ANTI JOIN log_records USING (uf)
"""


def download_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each state in each download folder as sound, damaged, unreadable or missing."""
    files = read_input(spark, data_dir, "zip_files")
    return audit_downloads(files, read_state_codes(spark, data_dir))


def scan_zip_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top-level files of every readable bundle, flagging those a load skips by suffix."""
    return list_zip_members(read_input(spark, data_dir, "bundles"))


def filter_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ZIP members that a load will try to read as machine archives."""
    bundles = read_input(spark, data_dir, "bundles")
    members = list_zip_members(
        bundles.filter(col("uf").isin(read_state_codes(spark, data_dir)))
    )
    return members.filter(~col("denied")).drop("denied")


def explode_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage, size and checksum of each log at any depth in the machine archives."""
    bundles = read_input(spark, data_dir, "bundles")
    unpacked = unpack_bundles(
        bundles, read_state_codes(spark, data_dir), in_load_order=False
    )
    return unpacked.filter(is_log()).select(
        *(
            "bundle_id",
            "member_name",
            "entry_no",
            "uf",
            "arquivo",
            "entry_name",
            "depth",
        ),
        length("content").cast("bigint").alias("size_bytes"),
        sha2("content", 256).alias("sha256"),
    )


def skip_bad_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unreadable bundles and archives so they can be downloaded again."""
    warehouse = Warehouse(spark, new_scratch_path(spark))
    bundles = read_input(spark, data_dir, "bundles")
    quarantine_archives(bundles, warehouse, read_state_codes(spark, data_dir))
    return warehouse.archive_faults.read().drop("state")
