"""Audit download folders before a load to identify files that must be downloaded again."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, explode, length, lit, when

from votegaps.election import STATES
from votegaps.sources.bundles import (
    BAD_BUNDLE,
    is_bundle,
    is_log,
    extract_state_code,
    unpack_bundles,
)


def audit_downloads(zip_files: DataFrame, states: Iterable[str] = STATES) -> DataFrame:
    """Return one row per download folder and state, with counts of logs and bad archives.

    ``status`` is ``missing`` if there is no bundle, ``unreadable`` if a bundle is not a valid ZIP,
    ``damaged`` if a nested archive cannot be fully read, and ``sound`` otherwise. Unrelated files
    are never opened.
    """
    states = list(states)
    files = zip_files.withColumn("uf", extract_state_code(col("file_name")))
    # Results are aggregated per folder, so the folder ID can serve as the bundle ID.
    bundles = files.filter(col("uf").isin(states)).withColumnRenamed(
        "folder_id", "bundle_id"
    )
    is_bad_archive = ~is_bundle() & col("fault").isNotNull()
    status = (
        when(bool_or(col("fault") == BAD_BUNDLE), "unreadable")
        .when(bool_or(is_bad_archive), "damaged")
        .otherwise("sound")
    )
    bundle_stats = (
        unpack_bundles(bundles, states, in_load_order=False)
        .groupBy(col("bundle_id").alias("folder_id"), "uf")
        .agg(
            status.alias("status"),
            count_if(is_log()).alias("logs"),
            F.sum(length("content")).alias("log_bytes"),
            count_if(is_bad_archive).alias("bad_archives"),
        )
    )
    expected_keys = (
        files.select("folder_id").distinct().withColumn("uf", explode(lit(states)))
    )
    return (
        expected_keys.join(bundle_stats, ["folder_id", "uf"], "left")
        .fillna(0)
        .fillna("missing")
    )
