"""Parquet tables with an explicit schema and partition-level overwrites."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import StructType

from votegaps.files import Storage
from votegaps.session import default_settings, create_local_dataframe, run_concurrently

# Target number of rows for each task to sort before writing.
SORTED_ROWS = 2**20


@contextmanager
def scans_for_sorting(stored: DataFrame) -> Iterator[int]:
    """Temporarily target ``SORTED_ROWS`` rows of ``stored`` per scan task; yield the task count.

    Spark splits files by size on disk, but logs take twenty times as much space during a sort.
    """
    spark = stored.sparkSession
    num_tasks = stored.count() // SORTED_ROWS + 1
    needs_more_tasks = num_tasks > spark.sparkContext.defaultParallelism
    scan_conf = (
        {"spark.sql.files.minPartitionNum": str(num_tasks)} if needs_more_tasks else {}
    )
    with default_settings(spark, scan_conf):
        yield num_tasks


@dataclass(frozen=True)
class Table:
    """A Parquet table partitioned by the ``partition_by`` columns.

    Within a partition, each file holds a range of ``range_by`` and is sorted by ``sort_by``.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()
    range_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return StructType.fromDDL(self.schema).names

    def exists(self) -> bool:
        """Return whether anything has been written to the table."""
        return bool(Storage(self.spark, self.path).names(self.path))

    def read(self) -> DataFrame:
        """Read the table, which is empty until the first write. Supports partition pruning."""
        if not self.exists():
            return self._empty()
        return (
            self.spark.read.schema(self.schema).parquet(self.path).select(*self.columns)
        )

    def append(self, rows: DataFrame, clustered: bool = False) -> None:
        """Append rows. Set ``clustered`` to skip the shuffle if each task spans few partitions."""
        self._writer(rows, clustered).mode("append").parquet(self.path)

    def copy_from(self, stored: DataFrame) -> None:
        """Append rows scanned directly from other files, limiting the rows per task.

        The rows are shuffled only if the source row groups are too large for a single task.
        """
        with scans_for_sorting(stored) as num_tasks:
            task_sizes = stored.groupBy(spark_partition_id()).count()
            if (
                num_tasks > 2
                and not task_sizes.filter(col("count") > 2 * SORTED_ROWS).isEmpty()
            ):
                stored = stored.repartitionByRange(
                    num_tasks, *self.partition_by, *self.range_by
                )
            self.append(stored, clustered=True)

    def replace(
        self, rows: DataFrame, partitions: Iterable[Sequence], clustered: bool = False
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, leaving all other partitions unchanged.

        Existing rows are deleted only after all new rows are written. ``rows`` must belong to the
        given partitions and must not be read from this table.
        """
        storage = Storage(self.spark, self.path)
        old_files = {
            tuple(key): storage.any_file(self._folder(key)) for key in partitions
        }
        writer = self._writer(rows, clustered).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.path)
        # Dynamic overwrite skips partitions that receive no rows, so clear those explicitly.
        stale_keys = [
            key for key, file in old_files.items() if file and storage.exists(file)
        ]
        run_concurrently(
            self.spark, [partial(self._write_empty, key) for key in stale_keys]
        )

    def _writer(self, rows: DataFrame, clustered: bool) -> DataFrameWriter:
        rows = rows.select(*self.columns).to(StructType.fromDDL(self.schema))
        if not clustered and self.range_by:
            rows = rows.repartitionByRange(*self.partition_by, *self.range_by)
        elif not clustered:
            # Unlike hash repartitioning, rebalancing avoids skew by splitting up large states.
            rows = rows.hint("rebalance", *self.partition_by)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        return rows.write.partitionBy(*self.partition_by)

    def _write_empty(self, key: Sequence) -> None:
        self._empty().drop(*self.partition_by).write.mode("overwrite").parquet(
            self._folder(key)
        )

    def _folder(self, key: Sequence) -> str:
        segments = (
            f"{name}={value}"
            for name, value in zip(self.partition_by, key, strict=True)
        )
        return "/".join([self.path, *segments])

    def _empty(self) -> DataFrame:
        return create_local_dataframe(self.spark, [], self.schema)
