"""Materialize intermediate tables on shared storage so they survive executor loss.

Cleanup only deletes the uniquely named directories this module creates, never the parent
directory it was given.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from votegaps.files import Storage

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_application_dirs: dict[tuple[str, str], str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return f"file:{Path(tempfile.gettempdir()).as_posix()}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, deleted when the enclosing ``scratch_scope`` or application ends."""
    return f"{_scope_dir.get() or get_application_dir(spark)}/{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and read them back to truncate the lineage."""
    return _materialize_to_path(rows, new_scratch_path(rows.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df()``, then delete its intermediate scratch data."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return _materialize_to_path(build_df(), path)


def materialize_bucketed(
    dfs: Sequence[DataFrame], num_buckets: int, key: str
) -> DataFrame:
    """Append ``dfs`` sequentially to a table bucketed by ``key`` to avoid a shuffle in joins.

    Spark only supports bucketing for named tables, so the table is registered in the catalog
    while it is written.
    """
    spark = dfs[0].sparkSession
    name = f"votegaps_{uuid4().hex}"
    path = new_scratch_path(spark)
    try:
        for df in dfs:
            df.write.bucketBy(num_buckets, key).saveAsTable(
                name, "parquet", "append", path=path
            )
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _materialize_to_path(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized] = path
    return materialized


def release(*dfs: DataFrame) -> None:
    """Delete the files backing results of ``materialize``. They must no longer be in use."""
    for df in dfs:
        path = _materialized_paths.pop(df)
        storage = Storage(df.sparkSession, path)
        storage.system.delete(storage.path(path), True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. Its DataFrames must not be used afterwards."""
    with staging_folder(spark, get_checkpoint_dir(spark)) as scratch_dir:
        token = _scope_dir.set(scratch_dir)
        try:
            yield
        finally:
            _scope_dir.reset(token)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new directory under ``parent``, hidden from Spark readers and deleted on exit."""
    storage = Storage(spark, parent)
    staging_dir = storage.qualified(f"{parent}/_staging-{uuid4().hex}")
    storage.system.mkdirs(storage.path(staging_dir))
    try:
        yield staging_dir
    finally:
        storage.system.delete(storage.path(staging_dir), True)


def get_application_dir(spark: SparkSession) -> str:
    """Get or create this application's checkpoint subdirectory, which is deleted on shutdown."""
    parent = get_checkpoint_dir(spark)
    cache_key = spark.sparkContext.applicationId, parent
    if cache_key not in _application_dirs:
        storage = Storage(spark, parent)
        app_dir = storage.qualified(f"{parent}/votegaps-{uuid4().hex}")
        storage.system.mkdirs(storage.path(app_dir))
        storage.system.deleteOnExit(storage.path(app_dir))
        _application_dirs.setdefault(cache_key, app_dir)
    return _application_dirs[cache_key]
