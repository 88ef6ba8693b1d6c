"""Read and write CSV reports: one named, sorted file per state and election round."""

from __future__ import annotations

import logging
import shutil
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, format_string, lit, regexp_extract, when
from pyspark.sql.types import StructType

from votegaps.files import Storage, locate
from votegaps.operators.ordering import number_materialized_rows, materialize_chunks
from votegaps.schemas import GAP
from votegaps.scratch import staging_folder
from votegaps.session import create_local_dataframe

_LOG = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "sep": ";",
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Up to this many rows, each report is written by a single task.
ONE_TASK_ROWS = 50_000

# File creation dominates the write time for small files, so parallelize even small outputs.
_SMALL_FILE_TASKS = 8


@dataclass(frozen=True)
class ReportFormat:
    """Output folder, file name pattern, schema and sort order for a report type.

    ``is_bounded`` means each file's row count has an upper bound regardless of the vote count.
    """

    folder: str
    name_pattern: str
    named_by: tuple[str, ...]
    schema: str
    order: tuple[str, ...]
    is_bounded: bool

    @property
    def columns(self) -> list[str]:
        """Column names in the CSV header."""
        return StructType.fromDDL(self.schema).names

    def file_name(self) -> Column:
        """Build the report file name from the ``named_by`` columns."""
        return format_string(self.name_pattern, *self.named_by)

    def relative_path(self, file_name: Column) -> Column:
        """Return the file path relative to the reports root."""
        return concat(lit(f"{self.folder}/"), file_name)


HISTOGRAM_REPORT = ReportFormat(
    folder="frequencias",
    name_pattern="%s-%st.csv",
    named_by=("uf", "turno"),
    schema="uf string, segundos_depois bigint, frequencia bigint",
    order=(GAP,),
    is_bounded=True,
)
RUNS_REPORT = ReportFormat(
    folder="sequencias",
    name_pattern="%s-%st-%ss-%sq.csv",
    named_by=("uf", "turno", "segundos", "quantidade"),
    schema="uf string, id bigint, arquivo string, data_hora timestamp_ntz, segundos_depois bigint",
    order=("arquivo", "data_hora", "id"),
    is_bounded=False,
)
FOLDED_RUNS_REPORT = replace(RUNS_REPORT, order=("folded_arquivo", "data_hora", "id"))


def write_reports(
    kind: ReportFormat, rows: DataFrame, wanted: DataFrame, root: str
) -> None:
    """Write one file per row of ``wanted``, overwriting any existing file with the same name.

    Both DataFrames must have the ``named_by`` columns. A report with no matching ``rows`` contains
    only the header. ``rows`` is evaluated more than once. Large reports are sorted and formatted
    in parallel, and each file is published under its final name only once it is complete.
    """
    spark = rows.sparkSession
    records = _build_sorted_records(kind, rows, wanted)
    output_dir = f"{root}/{kind.folder}"
    storage = Storage(spark, output_dir)
    with staging_folder(spark, output_dir) as staging_dir:
        records.write.mode("append").partitionBy("report").options(**_CSV_OPTIONS).csv(
            staging_dir
        )
        partition_dirs = (
            f"{staging_dir}/{name}" for name in storage.names(staging_dir)
        )
        part_files = {path: storage.names(path) for path in partition_dirs}
        for path, file_name in _consolidate_report_files(spark, part_files).items():
            storage.publish(
                f"{path}/{file_name}", f"{output_dir}/{path.rpartition('report=')[2]}"
            )
    _LOG.info("wrote %d reports to %s", len(part_files), output_dir)


def read_reports(spark: SparkSession, kind: ReportFormat, root: str) -> DataFrame:
    """Read all ``kind`` reports as typed rows, extracting ``turno`` from each file name."""
    reader = spark.read.schema(kind.schema).options(**_CSV_OPTIONS)
    rows = reader.csv(
        f"{root}/{kind.folder}", header=True, multiLine=True, mode="FAILFAST"
    )
    turno = regexp_extract("_metadata.file_name", r"-(\d)t[-.]", 1).cast("int")
    return rows.select(turno.alias("turno"), *kind.columns)


def read_report_lines(spark: SparkSession, kind: ReportFormat, root: str) -> DataFrame:
    """Read all ``kind`` reports as plain text: ``report``, 1-based ``line_no`` and ``line``."""
    lines = spark.read.text(f"{root}/{kind.folder}", lineSep="\n").toDF("line")
    return _with_line_numbers(_with_file_metadata(lines, kind))


def read_report_records(
    spark: SparkSession,
    kind: ReportFormat,
    root: str,
    multiline: Collection[str] | None = None,
) -> DataFrame:
    """Read all ``kind`` reports as ``report``, ``line_no`` and unquoted strings, including headers.

    ``multiline`` lists the files whose values may contain line breaks (all files by default). Each
    of those is read by a single task, while the rest are split across tasks by size.
    """
    string_schema = ", ".join(f"{col_name} string" for col_name in kind.columns)
    file_name = col("_metadata.file_name")
    is_multiline = lit(True) if multiline is None else file_name.isin(*multiline)

    def read(whole: bool) -> DataFrame:
        reader = spark.read.schema(string_schema).options(**_CSV_OPTIONS)
        records = reader.csv(f"{root}/{kind.folder}", multiLine=whole)
        return _with_file_metadata(records.filter(is_multiline == whole), kind)

    return _with_line_numbers(read(whole=True).union(read(whole=False))).fillna("")


def _build_sorted_records(
    kind: ReportFormat, rows: DataFrame, wanted: DataFrame
) -> DataFrame:
    """Return header and data rows as strings with a ``report`` column, sorted in output order."""
    report = kind.file_name().alias("report")
    # Header rows have null sort keys, so they sort first.
    headers = wanted.select(report, lit(True).alias("is_header"))
    required_cols = dict.fromkeys([*kind.columns, *kind.order])
    records = rows.select(report, *required_cols).unionByName(
        headers, allowMissingColumns=True
    )
    if kind.is_bounded or rows.count() <= ONE_TASK_ROWS:
        records = records.repartition(_SMALL_FILE_TASKS, "report")
    else:
        records = records.repartitionByRange("report", *kind.order)
    fields = (
        when(col("is_header"), name).otherwise(col(name).cast("string")).alias(name)
        for name in kind.columns
    )
    return records.sortWithinPartitions("report", *kind.order).select("report", *fields)


def _with_file_metadata(records: DataFrame, kind: ReportFormat) -> DataFrame:
    report_path = kind.relative_path(col("_metadata.file_name"))
    return records.select(
        report_path.alias("report"), "_metadata.file_block_start", "*"
    )


def _with_line_numbers(records: DataFrame) -> DataFrame:
    chunks = materialize_chunks(records, col("file_block_start"))
    numbered = number_materialized_rows(chunks, ["report"], "line_no")
    return numbered.select("report", "line_no", *records.columns[2:])


def _consolidate_report_files(
    spark: SparkSession, parts: Mapping[str, list[str]]
) -> dict[str, str]:
    """Merge multi-part reports and map each staging folder to its complete report's file name."""
    files = {folder: names[0] for folder, names in parts.items() if len(names) == 1}
    multipart = [(folder, names) for folder, names in parts.items() if len(names) > 1]
    if multipart:
        reports = create_local_dataframe(
            spark, multipart, "folder string, parts array<string>"
        )
        # Collects only one row per report.
        files.update(
            reports.mapInArrow(
                _concatenate_parts, "folder string, name string"
            ).collect()
        )
    return files


def _concatenate_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each report's sorted part files into one file, copying bytes without parsing."""
    for report in (row for batch in batches for row in batch.to_pylist()):
        fs, folder = locate(report["folder"])
        # Task attempts can run concurrently, so each writes to a unique file.
        merged_name = f"whole-{uuid4().hex}.csv"
        with fs.open_output_stream(f"{folder}/{merged_name}") as merged_file:
            for part_name in sorted(
                report["parts"], key=lambda name: (len(name), name)
            ):
                with fs.open_input_stream(f"{folder}/{part_name}") as part_file:
                    shutil.copyfileobj(part_file, merged_file, 2**23)
        yield pa.RecordBatch.from_pylist(
            [{"folder": report["folder"], "name": merged_name}]
        )
