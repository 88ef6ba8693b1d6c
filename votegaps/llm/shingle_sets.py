"""Build sets of hashed word shingles and count the shingles unique to each document."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from pyspark.sql.types import StructType

from votegaps.llm.batches import (
    ROW_BYTES,
    in_slices,
    is_duplicated,
    sizes_to_offsets,
    offsets_to_segment_ids,
    pack_segments,
    run_offsets,
    segment_sums,
    unpack_segments,
)
from votegaps.llm.documents import keyed_texts
from votegaps.llm.words import Words, mix64, compute_ngram_hashes

# Target amount of input text per shingle bucket.
BUCKET_TEXT_BYTES = 24 * 2**20

# Row indices within a slice are 16-bit. The maximum is a sentinel for a shingle in multiple rows.
_MULTIPLE_OWNERS = 2**16 - 1
_SLICE_BYTES = 2**15 * ROW_BYTES

_SHUFFLE_BLOCK_SCHEMA = (
    "bucket long, source long, slice long, owners binary, shingles binary"
)


class ShingleSets(NamedTuple):
    """Each text's sorted, distinct shingle hashes, and a ``node`` hash shared by identical sets."""

    shingles: np.ndarray
    offsets: np.ndarray
    nodes: np.ndarray


def build_shingle_sets(texts: pa.Array, ngram_size: int) -> ShingleSets:
    """Build each text's set of ``ngram_size``-word shingles, ignoring ASCII case.

    A shorter text yields one shingle of all its words, and a text without words yields none.
    """
    words = Words(pc.ascii_lower(texts))
    pad_positions = np.repeat(words.offsets[1:], ngram_size - 1)
    ngram_hashes = compute_ngram_hashes(
        np.insert(words.hashes(), pad_positions, 0), ngram_size
    )
    text_starts = words.offsets[:-1] + np.arange(len(texts)) * (ngram_size - 1)
    counts = np.maximum(words.counts - ngram_size + 1, np.minimum(words.counts, 1))

    offsets = sizes_to_offsets(counts)
    shingles = np.empty(offsets[-1], np.uint64)
    for text_start, (start, end) in zip(
        text_starts.tolist(), pairwise(offsets.tolist())
    ):
        shingles[start:end] = np.sort(
            ngram_hashes[text_start : text_start + end - start]
        )
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    shingles = shingles[is_new[:-1]]
    offsets = sizes_to_offsets(segment_sums(is_new, offsets))
    return ShingleSets(
        shingles, offsets, mix64(segment_sums(shingles, offsets)).view(np.int64)
    )


def get_distinct_shingle_sets(docs: DataFrame, ngram_size: int) -> DataFrame:
    """Return the distinct shingle sets of ``text`` as ``node``, ``size`` and ``shingles``."""

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, _SLICE_BYTES):
            shingles, offsets, nodes = build_shingle_sets(batch["text"], ngram_size)
            shingle_lists = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), shingles.view(np.int64)
            )
            yield pa.record_batch(
                {"node": nodes, "size": np.diff(offsets), "shingles": shingle_lists}
            )

    sets_df = docs.select("text").mapInArrow(
        shingle_partition, "node long, size long, shingles array<long>"
    )
    return sets_df.dropDuplicates(["node"])


def profile_documents(docs: DataFrame, ngram_size: int) -> DataFrame:
    """Return each row's ``doc_id``, ``ROW_KEY``, ``node``, ``size`` and ``n_unique``.

    ``n_unique`` is a lower bound on the number of shingles found in no other row, since only even
    hashes are counted. This halves the shuffle and is still enough to rule out near-duplicates
    for a typical text.

    Each shingle is shuffled as six bytes: four from its hash and two for its row index within a
    slice. Shingles are deduplicated per slice before the shuffle. Bucket results are then regrouped
    by slice and combined with that slice's row metadata, which is shuffled as a separate block.
    """
    spark = docs.sparkSession
    texts_df = keyed_texts(docs)
    text_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = (
        max(min(4 * n_partitions, text_bytes // 2**16), text_bytes // BUCKET_TEXT_BYTES)
        + 1
    )

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, _SLICE_BYTES):
            yield from _build_shuffle_blocks(batch, ngram_size, n_buckets)

    counts_schema = StructType.fromDDL("node long, size long, n_unique long")
    return (
        texts_df.mapInArrow(bucket_shingles, _SHUFFLE_BLOCK_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_filter_unique_shingle_owners, _SHUFFLE_BLOCK_SCHEMA)
        # If a task is retried, this ensures all its rows still come from a single attempt.
        .repartition("source")
        .groupBy("source", "slice")
        .applyInArrow(
            _count_unique_shingles,
            StructType([*texts_df.drop("text").schema, *counts_schema]),
        )
    )


def _build_shuffle_blocks(
    batch: pa.RecordBatch, ngram_size: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a slice's row metadata under a negative bucket id, then its shingles by bucket."""
    shingles, offsets, nodes = build_shingle_sets(batch["text"], ngram_size)
    rows = batch.drop_columns("text").append_column("node", pa.array(nodes))
    rows = rows.append_column("size", pa.array(np.diff(offsets)))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write(rows)
    serialized_rows = sink.getvalue().to_pybytes()
    slice_id = xxhash.xxh3_64_intdigest(serialized_rows) >> 1

    def build_blocks(
        bucket_ids: np.ndarray, owners: pa.Array, payload: pa.Array
    ) -> pa.RecordBatch:
        origin = {"source": TaskContext.get().partitionId(), "slice": slice_id}
        origin = {
            column: np.full(len(bucket_ids), value) for column, value in origin.items()
        }
        return pa.record_batch(
            {"bucket": bucket_ids, **origin, "owners": owners, "shingles": payload}
        )

    yield build_blocks(
        np.array([~slice_id]), pa.array([b""]), pa.array([serialized_rows])
    )
    is_even = shingles & 1 == 0
    shingles, owners = shingles[is_even], offsets_to_segment_ids(offsets)[is_even]
    keys = ((shingles >> 32) * n_buckets >> 32 << 32) | (shingles & 0xFFFFFFFF)
    order = np.argsort(keys)
    runs = run_offsets(keys[order])
    first_indices = order[runs[:-1]]
    owners = np.where(
        np.diff(runs) > 1, _MULTIPLE_OWNERS, owners[first_indices]
    ).astype("<u2")
    bucket_ids = (keys[first_indices] >> 32).astype(np.int64)
    bucket_offsets = run_offsets(bucket_ids)
    yield build_blocks(
        bucket_ids[bucket_offsets[:-1]],
        pack_segments(owners, bucket_offsets),
        pack_segments(keys[first_indices].astype("<u4"), bucket_offsets),
    )


def _filter_unique_shingle_owners(parcels: pa.Table) -> pa.Table:
    """Filter each block to the row indices of shingles that occur exactly once in the bucket."""
    if parcels["bucket"][0].as_py() < 0:
        return parcels
    shingles, offsets = unpack_segments(parcels["shingles"], "<u4")
    owners, _ = unpack_segments(parcels["owners"], "<u2")
    is_unique = ~is_duplicated(shingles) & (owners != _MULTIPLE_OWNERS)
    return (
        parcels.select(["bucket", "source", "slice"])
        .append_column(
            "owners",
            pack_segments(
                owners[is_unique], sizes_to_offsets(segment_sums(is_unique, offsets))
            ),
        )
        .append_column("shingles", pa.nulls(len(parcels), pa.binary()))
    )


def _count_unique_shingles(parcels: pa.Table) -> pa.Table:
    """Deserialize a slice's rows and append their unique shingle counts as ``n_unique``.

    Two slices share an id only if they are identical, in which case neither has unique shingles.
    """
    serialized_rows = parcels["shingles"].drop_null().to_pylist()
    if not serialized_rows:
        return pa.table({})
    rows = pa.concat_tables(
        pa.ipc.open_stream(payload).read_all() for payload in serialized_rows
    )
    owners, _ = unpack_segments(parcels["owners"], "<u2")
    return rows.append_column(
        "n_unique", pa.array(np.bincount(owners, minlength=len(rows)))
    )
