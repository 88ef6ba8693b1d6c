"""Unpack per-state ZIP bundles of nested machine archives.

A bundles DataFrame has ``bundle_id``, ``uf`` and either the ZIP's bytes in ``content`` or its
``path``. Bundle sizes are skewed (one state can hold a quarter of the national data), so work is
parallelized by ZIP member: members are distributed across the cluster before being decompressed.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    inline_outer,
    lit,
    regexp_extract,
    when,
)

from votegaps.election import STATES
from votegaps.files import list_files, open_seekable
from votegaps.functions.records import DENIED_SUFFIXES, has_denied_suffix, is_one_of
from votegaps.operators.ordering import with_row_number, range_partition
from votegaps.scratch import materialize
from votegaps.session import ddl_to_arrow_schema
from votegaps.sources.sevenzip import walk_archive
from votegaps.sources.zips import (
    MEMBER_METADATA_FIELDS,
    read_member,
    list_top_level_files,
)

# Bundle-level error codes. Nested archives use bad_archive and bad_entry.
BAD_UF = "bad_uf"
BAD_BUNDLE = "bad_bundle"

# Compressed bytes per unpacking task; the decompressed data is about 10x larger.
TASK_BYTES = 32 * 2**20
_BATCH_BYTES = 16 * 2**20
_BATCH_ROWS = 10_000

_MEMBER_ORDER = ("uf", "member_name", "bundle_id")
_MEMBER = "bundle_id bigint, uf string, member_name string, fault string"
_PLACE = ", ".join(f"{field}: bigint" for field in MEMBER_METADATA_FIELDS)
_LISTED = f"{_MEMBER}, path string, place struct<{_PLACE}>"
_FETCHED = f"{_MEMBER}, content binary"

Rows = Iterator[dict]


def read_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """List the bundles in ``folder``, named ``{uf}.zip`` or ``{uf}-*.zip`` for additional parts."""
    files = list_files(spark, folder, "*.zip").select(
        "path", lit(folder).alias("folder")
    )
    numbered = with_row_number(files, ["folder"], ["path"], "bundle_id")
    return numbered.select(
        "bundle_id", extract_state_code(col("path")).alias("uf"), "path"
    )


def extract_state_code(path: Column) -> Column:
    """Extract the unvalidated state code from a bundle path, or an empty string for other files."""
    return regexp_extract(path, r"(?:\A|/)([^/-]*)(-[^/]*)?\.zip\z", 1)


def list_zip_members(bundles: DataFrame) -> DataFrame:
    """List the top-level files of each readable bundle; ``denied`` flags those skipped on load."""
    return (
        _map_partitions(_select_bundle_sources(bundles), _list_members, _LISTED)
        .filter(~is_bundle())
        .withColumn("size_bytes", col("place.file_size"))
        .withColumn("denied", has_denied_suffix(col("member_name")))
        .select("bundle_id", "member_name", "uf", "size_bytes", "denied")
    )


def unpack_bundles(
    bundles: DataFrame, states: Iterable[str] = STATES, in_load_order: bool = True
) -> DataFrame:
    """Unpack the bundles in a single pass, returning three types of rows.

    * One row per bundle, with a null ``member_name``. ``fault`` is set if it was skipped.
    * One row per log, with its ``content``. ``entry_no`` numbers a member's logs depth first,
      ``arquivo`` names the innermost archive and ``depth`` is the archive nesting depth.
    * One row per skipped or partially read archive, with ``arquivo`` and ``fault``.

    If ``in_load_order`` is true, partitions follow load order, so lines can be numbered without
    another shuffle. For bundles read from a table, this materializes the still-compressed members.
    """
    sources = _select_bundle_sources(bundles).withColumn(
        "fault", when(~is_one_of(col("uf"), states), BAD_UF)
    )
    if "path" in bundles.columns:
        members = _read_members_from_files(sources)
    elif in_load_order:
        unzipped = materialize(_map_partitions(sources, _unzip_members, _FETCHED))
        members = range_partition(unzipped, _MEMBER_ORDER)
    else:
        members = _map_partitions(sources, _unzip_members, _FETCHED).repartition(
            *_MEMBER_ORDER
        )
    return _unpack_members(members)


def is_bundle() -> Column:
    """Return a predicate matching the bundle-level rows of ``unpack_bundles``."""
    return col("member_name").isNull()


def is_log() -> Column:
    """Return a predicate matching the log rows of ``unpack_bundles``."""
    return col("entry_no").isNotNull()


def archive_faults(unpacked: DataFrame) -> DataFrame:
    """Return the bundles and archives that could not be read, with the error code in ``erro``."""
    faults = unpacked.filter(col("fault").isNotNull())
    return faults.select(
        "bundle_id", "uf", "member_name", "arquivo", col("fault").alias("erro")
    )


def _select_bundle_sources(bundles: DataFrame) -> DataFrame:
    return bundles.select(
        "bundle_id", "uf", "path" if "path" in bundles.columns else "content"
    )


def _read_members_from_files(sources: DataFrame) -> DataFrame:
    """Shuffle only member metadata, then have each task read its ZIP members by offset."""
    parallelism = sources.sparkSession.sparkContext.defaultParallelism
    members = _map_partitions(
        sources.repartition(parallelism, "path"), _list_members, _LISTED
    )
    allowed = materialize(
        members.filter(~has_denied_suffix(coalesce("member_name", lit(""))))
    )
    total_bytes = allowed.agg(F.sum("place.file_size")).first()[0] or 0
    num_partitions = max(parallelism, math.ceil(total_bytes / TASK_BYTES))
    partitioned = allowed.repartitionByRange(num_partitions, *_MEMBER_ORDER)
    sorted_members = partitioned.sortWithinPartitions("path", "place.header_offset")
    return _map_partitions(sorted_members, _fetch_members, _FETCHED)


def _map_partitions(
    rows: DataFrame, func: Callable[[Rows], Rows], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition, emitting its output in Arrow batches of bounded size."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        )
        buffer, buffer_bytes = [], 0
        for row in func(input_rows):
            buffer.append(row)
            buffer_bytes += len(row.get("content") or b"")
            if buffer_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return rows.mapInArrow(map_batches, schema)


def _list_bundle_rows(bundle: dict, source: BinaryIO) -> Rows:
    """Yield one row for the bundle, then one row per top-level file."""
    bundle_row = {name: bundle.get(name) for name in ("bundle_id", "uf", "path")}
    if bundle.get("fault"):
        yield {**bundle_row, "fault": bundle["fault"]}
    elif (files := list_top_level_files(source)) is None:
        yield {**bundle_row, "fault": BAD_BUNDLE}
    else:
        yield bundle_row
        for name, metadata in files.items():
            yield {**bundle_row, "member_name": name, "place": metadata}


def _list_members(bundles: Rows) -> Rows:
    for bundle in bundles:
        is_file = "path" in bundle
        with (
            open_seekable(bundle["path"]) if is_file else io.BytesIO(bundle["content"])
        ) as source:
            yield from _list_bundle_rows(bundle, source)


def _unzip_members(bundles: Rows) -> Rows:
    for bundle in bundles:
        source = io.BytesIO(bundle["content"])
        yield from _read_member_contents(_list_bundle_rows(bundle, source), source)


def _fetch_members(members: Rows) -> Rows:
    for path, bundle_members in groupby(members, itemgetter("path")):
        with open_seekable(path) as source:
            yield from _read_member_contents(bundle_members, source)


def _read_member_contents(members: Rows, source: BinaryIO) -> Rows:
    for member in members:
        name = member.get("member_name")
        if name is None:
            yield member
        elif not name.endswith(DENIED_SUFFIXES):
            yield {**member, "content": read_member(source, member["place"])}


def _unpack_members(members: DataFrame) -> DataFrame:
    entries = walk_archive(members.sparkSession, col("member_name"), col("content"))
    key_cols = ("bundle_id", "uf", "member_name")
    return members.select(
        *key_cols, "fault", inline_outer(when(~is_bundle(), entries))
    ).select(
        *key_cols,
        coalesce("fault", "archive_fault").alias("fault"),
        "entry_no",
        concat(lit("tmp/"), "uf", lit("/"), "archive_name").alias("arquivo"),
        *("entry_name", "depth", "content"),
    )
