"""Parquet sinks with exactly-once micro-batch writes.

Each batch is written to a hidden staging directory and then renamed to ``batch={id}``. Commits are
therefore atomic, and a batch replayed after a restart is skipped if its directory already exists.

A running job expires only the superseded directories that it wrote itself. Those left by earlier
runs are no longer read either, but only their owner may delete them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from votegaps.files import Storage
from votegaps.operators.joins import join_lookup
from votegaps.scratch import staging_folder
from votegaps.session import create_local_dataframe


@dataclass(frozen=True)
class AppendTable:
    """A table that appends one directory per batch, readable by any Parquet reader."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()
    _own_folders: dict[int, str] = field(default_factory=dict, init=False, repr=False)

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch's rows, unless that batch is already committed."""
        storage = Storage(self.spark, self.path)
        target_dir = self._folder(batch_id)
        with staging_folder(self.spark, self.path) as staging_dir:
            # A replayed batch must still be computed so that Spark commits its state store updates.
            typed_df = df.to(StructType.fromDDL(self.schema))
            typed_df.write.partitionBy(*self.partition_by).parquet(
                f"{staging_dir}/rows"
            )
            if not storage.exists(target_dir):
                storage.publish(f"{staging_dir}/rows", target_dir)
                self._own_folders[batch_id] = target_dir

    def expire(self, is_superseded: Callable[[int], bool]) -> None:
        """Delete the superseded batches that were written by this instance."""
        storage = Storage(self.spark, self.path)
        for batch_id in [*filter(is_superseded, self._own_folders)]:
            storage.system.delete(storage.path(self._own_folders.pop(batch_id)), True)

    def next_batch(self) -> int:
        """Return the last committed batch id plus one, or 0 if there are no batches."""
        dir_names = Storage(self.spark, self.path).names(self.path)
        return max(
            (int(name.removeprefix("batch=")) + 1 for name in dir_names), default=0
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its contents prior to batch ``before``."""
        df = self._read(
            [self.path] if Storage(self.spark, self.path).exists(self.path) else []
        )
        return (df if before is None else df.filter(col("batch") < before)).drop(
            "batch"
        )

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        return self._read([*map(self._folder, batch_ids)])

    def _read(self, paths: list[str]) -> DataFrame:
        schema = f"{self.schema}, batch bigint"
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).to(StructType.fromDDL(schema))

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


class _ChangeLogTable:
    """A table backed by a changelog, to which every batch writes a delta.

    Every ``snapshot_every``-th batch writes a full snapshot instead, so a read scans at most that
    many directories. Directories are retained until the snapshot after next, for concurrent
    readers and replayed batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, snapshot_every: int
    ):
        self._changes = AppendTable(spark, path, schema)
        self.snapshot_every = snapshot_every

    def _record(
        self,
        batch_id: int,
        changes: DataFrame,
        compact: Callable[[DataFrame], DataFrame],
    ) -> None:
        if batch_id == 0 or batch_id % self.snapshot_every:
            self._changes.append(batch_id, changes)
            return
        previous_df = self._changes.read_batches(self._since_snapshot(batch_id))
        changelog = previous_df.unionByName(changes.withColumn("batch", lit(batch_id)))
        self._changes.append(batch_id, compact(changelog))
        self._changes.expire(
            lambda stored_id: stored_id < batch_id - self.snapshot_every
        )

    def _since_snapshot(self, before: int | None) -> range:
        end = self._changes.next_batch() if before is None else before
        return range(max(end - 1, 0) // self.snapshot_every * self.snapshot_every, end)


class UpsertTable(_ChangeLogTable):
    """A table in which each batch replaces all existing rows with matching keys."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: tuple[str, ...],
        snapshot_every: int = 32,
    ):
        super().__init__(spark, path, f"{schema}, deleted boolean", snapshot_every)
        self.schema, self.key = schema, key

    def upsert(
        self, batch_id: int, df: DataFrame, delete_if: Column | bool = False
    ) -> None:
        """Upsert ``df`` by key; rows matching ``delete_if`` are written as tombstones."""
        columns = StructType.fromDDL(self.schema).names
        changes = df.select(*columns, lit(delete_if).alias("deleted"))
        self._record(batch_id, changes, self._latest)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its contents prior to batch ``before``."""
        batch_ids = self._since_snapshot(before)
        changelog = self._changes.read_batches(batch_ids)
        latest_df = self._latest(changelog) if len(batch_ids) > 1 else changelog
        return latest_df.filter(~col("deleted")).drop("batch", "deleted")

    def _latest(self, changelog: DataFrame) -> DataFrame:
        versions = changelog.withColumn(
            "latest", F.max("batch").over(Window.partitionBy(*self.key))
        )
        latest_df = versions.filter((col("batch") == col("latest")) & ~col("deleted"))
        return latest_df.drop("batch", "latest")


class MergeTable(_ChangeLogTable):
    """A table of per-batch partial aggregates, which ``merge`` combines by key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        snapshot_every: int = 32,
    ):
        super().__init__(spark, path, schema, snapshot_every)
        self._merge = merge

    def add(
        self, batch_id: int, partial_aggregates: DataFrame, group: tuple[str, ...]
    ) -> tuple[DataFrame, DataFrame]:
        """Write a batch and return the merged rows of the affected groups before and after it."""
        self._record(batch_id, partial_aggregates, self._merge)
        written_df = self._changes.read_batches([batch_id])
        if batch_id == 0:
            return written_df.limit(0), written_df
        affected_keys = written_df.select(*group).distinct()
        num_keys = affected_keys.count()
        before_df, after_df = (
            join_lookup(
                self._changes.read_batches(ids),
                affected_keys,
                group,
                "left_semi",
                num_keys,
            )
            for ids in map(self._since_snapshot, (batch_id, batch_id + 1))
        )
        return self._merge(before_df), self._merge(after_df)
