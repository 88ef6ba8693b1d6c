"""Build and query a table of corpus digit counts, sharded by context hash.

The shard count grows with the corpus, so no machine holds all counts. Each block of texts sends one
deduplicated lookup request per shard, so frequent contexts do not cause skew. The number of
(block, shard) pairs is quadratic in the corpus size, so they are always processed in batches.

A text's contexts are several times larger than the text, so they are shuffled in a bounded number
of passes. Each pass frees its shuffle files before the next starts, and shards are not reshuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    octet_length,
    posexplode,
    shiftright,
    zeroifnull,
)
from pyspark.sql.types import StructType

from votegaps.llm.batches import (
    in_slices,
    sizes_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    unpack_segments,
)
from votegaps.llm.context_mixing import (
    SLOT,
    TAG_BITS,
    CodingScheme,
    EncodedTexts,
    Predictions,
    Predictors,
    read_summaries,
    summarise_counts,
)
from votegaps.llm.varints import (
    decode_varints,
    decode_delta_varints,
    encode_varints,
    encode_delta_varints,
)
from votegaps.llm.words import Words
from votegaps.scratch import materialize_bucketed
from votegaps.session import default_settings

# Maximum number of frequent slots to broadcast. Does not affect scores.
COMMON_SLOTS = 2**20
# Bytes of training text per shard, and bytes of text per counting or scoring block.
SHARD_BYTES = BLOCK_BYTES = 2**20
# Maximum number of passes. More passes use less disk but take longer. Does not affect scores.
COUNTING_PASSES, SCORING_PASSES = 3, 8

# Inputs of up to this many blocks are not worth a second pass.
_PASS_BLOCKS = 16
# Size of each counting pass as a fraction of the previous one.
_NEXT_PASS_SHARE = 0.8
# Beyond this many tasks, assign more blocks or shards to each to limit task startup overhead.
_ENOUGH_TASKS = 16
# Spark's default limit on the number of buckets.
_MOST_BUCKETS = 100_000
_SLICE_BYTES = 2**18
_SUMMARY_SLOTS, _FILLED_ENTRIES = 2**12, 2**17
# Most slots hold one digit with a small count. Responses below this value pack that count and digit.
_SHORT_REPLIES = 128


@dataclass(frozen=True)
class ContextTables:
    """One row per ``shard``, with its sorted ``entries`` and their ``early`` and ``final`` counts.

    Early counts exclude tuning texts. ``sizes`` is a histogram of the bit lengths of slot totals.
    """

    coding: CodingScheme
    shards: DataFrame
    n_shards: int


class EncodedSlice(NamedTuple):
    """A slice of a block's texts, with their words, encoded digits and digit predictions."""

    batch: pa.RecordBatch
    words: Words
    lines: EncodedTexts
    predictions: Predictions


def limit_disk_usage(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable zstd Parquet compression and shuffle file cleanup after each write."""
    settings = {
        "spark.sql.parquet.compression.codec": "zstd",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    return default_settings(spark, settings)


def tokenize_batch(batch: pa.RecordBatch) -> Words:
    """Lowercase the ASCII letters in a batch's ``text`` column and split it into words."""
    return Words(pc.ascii_lower(batch["text"]))


def iter_slices(block: pa.Table) -> Iterator[pa.RecordBatch]:
    """Split a block into slices small enough to encode at once."""
    return in_slices(block.combine_chunks().to_batches(), _SLICE_BYTES)


def iter_block_slices(
    batches: Iterable[pa.RecordBatch], scale: int = 1
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (block index, slice) for a task's batches, using blocks of ``scale * BLOCK_BYTES``."""
    bytes_read = 0
    for batch in in_slices(batches, min(_SLICE_BYTES, BLOCK_BYTES)):
        yield bytes_read // (scale * BLOCK_BYTES), batch
        bytes_read += batch.nbytes


def split_into_passes(blocks: DataFrame, tables: ContextTables) -> list[DataFrame]:
    """Split materialized texts into scoring passes. The upper 32 bits of ``block`` hold its task id.

    Each pass scans all of ``tables``, so inputs that are small by comparison use fewer passes.
    """
    block_sizes = blocks.groupBy("block").agg(
        F.sum(octet_length("text")).alias("bytes")
    )
    n_blocks, n_bytes = block_sizes.agg(count("*"), zeroifnull(F.sum("bytes"))).first()
    pass_bytes = max(
        _PASS_BLOCKS * BLOCK_BYTES, tables.n_shards * SHARD_BYTES // SCORING_PASSES
    )
    n_passes = min(n_bytes // pass_bytes + 1, SCORING_PASSES)
    pass_id = (shiftright("block", 32) + col("block")) % n_passes
    n_partitions = n_blocks // n_passes + min(n_blocks, _ENOUGH_TASKS) + 1
    return [
        blocks.filter(pass_id == i).repartition(n_partitions, "block")
        for i in range(n_passes)
    ]


def count_contexts(
    rows: DataFrame, coding: CodingScheme, n_bytes: int
) -> ContextTables:
    """Count digits by context in ``rows``, which have ``n_bytes`` of ``text`` and a ``tuning`` flag.

    Each pass scans all rows and builds one range of shards. The ranges shrink as completed shards
    fill the disk, which keeps peak disk usage roughly equal across passes.
    """
    n_shards = n_bytes // SHARD_BYTES + 1
    n_passes = min(
        n_bytes // (_PASS_BLOCKS * BLOCK_BYTES) + 1, COUNTING_PASSES, n_shards
    )

    def build_shard_range(bounds: tuple[int, int]) -> DataFrame:
        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Each pass keeps only a fraction of the entries, so larger blocks fit in memory.
            for _, slices in groupby(
                iter_block_slices(batches, n_passes + n_passes // 3), itemgetter(0)
            ):
                block = pa.Table.from_batches([batch for _, batch in slices])
                for is_tuning in pc.unique(block["tuning"]).to_pylist():
                    subset = block.filter(pc.equal(block["tuning"], is_tuning))
                    entries, counts = _unique_with_counts(
                        _entries_in_range(subset, coding, *bounds)
                    )
                    shard_ids, offsets = _partition_by_shard(entries, coding, n_shards)
                    yield pa.record_batch(
                        {
                            "shard": shard_ids,
                            "tuning": pa.repeat(is_tuning, len(shard_ids)),
                            "entries": encode_delta_varints(entries, offsets),
                            "counts": encode_varints(counts, offsets),
                        }
                    )

        partial_counts = rows.mapInArrow(
            count_partition, "shard long, tuning boolean, entries binary, counts binary"
        )
        return (
            partial_counts.repartition(_num_buckets(n_shards), "shard")
            .groupBy("shard")
            .applyInArrow(
                _merge_shard_counts,
                "shard long, entries binary, early binary, final binary, sizes array<long>",
            )
        )

    cumulative_shares = [
        (1 - _NEXT_PASS_SHARE**n) / (1 - _NEXT_PASS_SHARE**n_passes)
        for n in range(n_passes + 1)
    ]
    shard_bounds = sorted({round(n_shards * share) for share in cumulative_shares})
    entry_bounds = [
        _shard_lower_bound(shard, coding, n_shards) for shard in shard_bounds
    ]
    pass_dfs = [build_shard_range(bounds) for bounds in pairwise(entry_bounds)]
    shards = materialize_bucketed(pass_dfs, _num_buckets(n_shards), "shard")
    return ContextTables(coding, shards, n_shards)


def get_frequent_slots(tables: ContextTables, column: str = "final") -> np.ndarray:
    """Return up to ``COMMON_SLOTS`` slots, sorted by key: all that meet a power-of-two count cutoff."""
    histogram = (
        tables.shards.select(posexplode("sizes")).groupBy("pos").sum("col").collect()
    )
    min_count, cumulative_slots = 2**62, 0
    for bit_length, slots in sorted(histogram, reverse=True):
        cumulative_slots += slots
        min_count = (
            2**bit_length // 2 if cumulative_slots <= COMMON_SLOTS else min_count
        )

    def select_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                entries, _ = decode_delta_varints(batch["entries"].slice(row, 1))
                counts, _ = decode_varints(batch[column].slice(row, 1))
                runs = run_offsets(entries >> 4)
                frequent_runs = np.flatnonzero(_sum_runs(counts, runs) >= min_count)
                indices = _expand_ranges(runs[frequent_runs], runs[frequent_runs + 1])
                slots = _summarise_slots(entries[indices], counts[indices])
                yield pa.record_batch({"slots": [slots.tobytes()]})

    selected = (
        tables.shards.select("entries", column)
        .mapInArrow(select_frequent, "slots binary")
        .toArrow()
    )
    slots = (
        unpack_segments(selected["slots"], "u1")[0].view(SLOT)
        if len(selected)
        else np.empty(0, SLOT)
    )
    return slots[np.argsort(slots["key"])]


def apply_with_counts(
    blocks: DataFrame,
    tables: ContextTables,
    counts: str,
    slot_cache: Broadcast,
    work: Callable[[Iterable[EncodedSlice]], pa.Table],
    schema: StructType | str,
    order: str | None = None,
) -> DataFrame:
    """Apply ``work`` to the encoded slices of each ``block``, sorted by column ``order`` if given.

    Misses in the broadcast ``slot_cache`` are fetched from the shard column named by ``counts``.
    """
    coding, n_shards = tables.coding, tables.n_shards

    def build_requests(block: pa.Table) -> pa.Table:
        slices = (coding.lines(tokenize_batch(batch)) for batch in iter_slices(block))
        misses = [
            entries
            for encoded in slices
            for entries in slot_cache.value.missing(encoded)
        ]
        unique_misses, _ = _unique_with_counts(np.concatenate(misses))
        shard_ids, offsets = _partition_by_shard(unique_misses, coding, n_shards)
        block_ids = pa.repeat(block["block"][0], len(shard_ids))
        return pa.table(
            {
                "block": block_ids,
                "shard": shard_ids,
                "wanted": encode_delta_varints(unique_misses, offsets),
            }
        )

    def encode_block(block: pa.Table, responses: pa.Table) -> Iterator[EncodedSlice]:
        slices, requested = [], []
        for batch in iter_slices(block.sort_by(order) if order else block):
            words = tokenize_batch(batch)
            encoded = coding.lines(words)
            predictions, miss_positions, misses = slot_cache.value.begin(encoded)
            slices.append(
                (EncodedSlice(batch, words, encoded, predictions), miss_positions)
            )
            requested.append(misses)
        offsets, requested = sizes_to_offsets(
            [len(part) for part in requested]
        ), np.concatenate(requested)
        for (part, miss_positions), results in zip(
            slices, np.split(_resolve_entries(requested, responses), offsets[1:-1])
        ):
            part.predictions.fill(miss_positions, results)
            yield part

    def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        return work(encode_block(block, responses))

    requests = blocks.groupBy("block").applyInArrow(
        build_requests, "block long, shard long, wanted binary"
    )
    shards = tables.shards.select("shard", "entries", col(counts).alias("counts"))
    requests = requests.repartition(_num_buckets(n_shards), "shard")
    responses = requests.groupBy("shard").cogroup(shards.groupBy("shard"))
    responses = responses.applyInArrow(
        _process_lookup_requests, "block long, shard long, answers binary"
    )
    aliased_blocks = blocks.toDF(*blocks.columns)
    return (
        aliased_blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _num_buckets(n_shards: int) -> int:
    return min(n_shards // 4 + 1, max(n_shards // 12, _ENOUGH_TASKS), _MOST_BUCKETS)


def _entries_in_range(
    block: pa.Table, coding: CodingScheme, start: int, end: int
) -> np.ndarray:
    """Return the entries for a block's digits whose slots fall in ``[start, end)``."""
    # For each context's table, find the smallest hash whose slot is at or above each bound.
    widths = (2 ** (64 - bits) for bits in coding.bits)
    hash_bounds = [
        [-(-(bound << coding.spare_bits) // w) * w for bound in (start, end)]
        for w in widths
    ]
    entries = []
    for batch in iter_slices(block):
        for part in coding.lines(tokenize_batch(batch)).in_parts():
            digits = part.cells.ravel() & 15
            is_valid = part.live.ravel()
            for context, hashes in enumerate(coding.hashes(part.cells)):
                low, high = hash_bounds[context]
                indices = np.flatnonzero(is_valid & (hashes >= low) & (hashes < high))
                entries.append(
                    coding.slots(context, hashes[indices])
                    | (digits[indices] | context << 4)
                )
    return np.concatenate(entries)


def _unique_with_counts(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``entries`` in place and return the distinct values and their counts."""
    entries.sort()
    runs = run_offsets(entries)
    return entries[runs[:-1]], np.diff(runs)


def _sort_with_indices(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ``entries`` and their original indices.

    Packing the index into the low bits of each sort key is much faster than ``argsort``.
    """
    keys = entries - entries.min(initial=2**64 - 1)
    index_bits = len(keys).bit_length()
    keys >>= max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    keys <<= index_bits
    keys |= np.arange(len(keys), dtype=np.min_scalar_type(len(keys)))
    keys.sort()
    keys &= 2**index_bits - 1
    order = keys.view(np.int64)
    entries = entries[order]
    # Truncating keys to make room for the index can leave nearby values out of order.
    if (entries[1:] < entries[:-1]).any():
        corrected_order = entries.argsort(kind="stable")
        return entries[corrected_order], order[corrected_order]
    return entries, order


def _sum_runs(counts: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Sum each run of ``counts`` using prefix sums, which is efficient for many short runs."""
    return np.diff(sizes_to_offsets(counts.view(np.int64))[runs]).view(np.uint64)


def _expand_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ``[start, end)`` ranges."""
    offsets = sizes_to_offsets(ends - starts)
    return np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])


def _partition_by_shard(
    entries: np.ndarray, coding: CodingScheme, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Partition sorted entries by hash range and return the shard ids and their offsets."""
    shard_ids = entries >> TAG_BITS
    shard_ids <<= TAG_BITS + coding.spare_bits
    shard_ids >>= 32
    shard_ids *= n_shards
    shard_ids >>= 32
    offsets = run_offsets(shard_ids)
    return shard_ids[offsets[:-1]].astype(np.int64), offsets


def _shard_lower_bound(shard: int, coding: CodingScheme, n_shards: int) -> int:
    """Return the smallest entry that ``_partition_by_shard`` assigns to ``shard`` or a later one."""
    min_hash = -(-(shard << 32) // n_shards) << 32
    return -(-min_hash >> TAG_BITS + coding.spare_bits) << TAG_BITS


def _merge_shard_counts(pieces: pa.Table) -> pa.Table:
    entries, offsets = decode_delta_varints(pieces["entries"])
    entries, order = _sort_with_indices(entries)
    counts = decode_varints(pieces["counts"])[0][order]
    is_tuning = np.repeat(pieces["tuning"].to_numpy(), np.diff(offsets))[order]
    runs = run_offsets(entries)
    entries = entries[runs[:-1]]
    final_counts = _sum_runs(counts, runs)
    slot_totals = _sum_runs(final_counts, run_offsets(entries >> 4))
    shard_offsets = np.array([0, len(entries)])
    return pa.table(
        {
            "shard": pieces["shard"][:1],
            "entries": encode_delta_varints(entries, shard_offsets),
            "early": encode_varints(
                _sum_runs(counts * ~is_tuning, runs), shard_offsets
            ),
            "final": encode_varints(final_counts, shard_offsets),
            "sizes": [np.bincount(np.frexp(slot_totals)[1]).tolist()],
        }
    )


def _process_lookup_requests(requests: pa.Table, shard: pa.Table) -> pa.Table:
    encoded_responses = pa.array([], pa.binary())
    if len(requests):
        requested, offsets = decode_delta_varints(requests["wanted"])
        responses = (
            _look_up_in_shard(requested, shard)
            if len(shard)
            else np.zeros_like(requested)
        )
        encoded_responses = encode_varints(responses, offsets)
    return requests.select(["block", "shard"]).append_column(
        "answers", encoded_responses
    )


def _look_up_in_shard(wanted: np.ndarray, shard: pa.Table) -> np.ndarray:
    """Return a short response (0 for an empty slot) or the full ``look_up`` result per entry."""
    (entries, _), (counts, _) = decode_delta_varints(shard["entries"]), decode_varints(
        shard["counts"]
    )
    wanted, order = _sort_with_indices(wanted)
    slot_keys = wanted >> 4
    positions = entries.searchsorted(slot_keys << 4)
    first_entries = entries.take(positions, mode="clip")
    next_entries = entries.take(positions + 1, mode="clip")
    responses = (counts.take(positions, mode="clip") << 4 | first_entries & 15) * (
        first_entries >> 4 == slot_keys
    )

    full_indices = np.flatnonzero(
        (responses >= _SHORT_REPLIES) | (next_entries >> 4 == slot_keys)
    )
    request_runs = run_offsets(positions[full_indices])
    slot_starts = positions[full_indices[request_runs[:-1]]]
    entry_indices = _expand_ranges(
        slot_starts, entries.searchsorted(entries[slot_starts] | 15, "right")
    )
    summaries = _summarise_slots(entries[entry_indices], counts[entry_indices])[
        "summary"
    ].ravel()
    responses[full_indices] = read_summaries(
        summaries, offsets_to_segment_ids(request_runs), wanted[full_indices]
    )
    in_request_order = np.empty_like(responses)
    in_request_order[order] = responses
    return in_request_order


def _resolve_entries(wanted: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Overwrite ``wanted`` with lookup results, given shard responses for its distinct entries."""
    if len(wanted):
        entries, order = _sort_with_indices(wanted)
        runs = run_offsets(entries)
        decoded, _ = decode_varints(responses.sort_by("shard")["answers"])
        for start in range(0, len(decoded), _FILLED_ENTRIES):
            offsets = runs[start : start + _FILLED_ENTRIES + 1]
            results = _expand_responses(
                decoded[start : start + _FILLED_ENTRIES], entries[offsets[:-1]]
            )
            wanted[order[offsets[0] : offsets[-1]]] = np.repeat(
                results, np.diff(offsets)
            )
    return wanted


def _expand_responses(responses: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Expand short responses into the equivalent full ``look_up`` results."""
    short_codes = np.arange(_SHORT_REPLIES, dtype=np.uint64)
    slots = _summarise_slots(short_codes << 4 | short_codes & 15, short_codes >> 4)
    lookup_table = Predictors(None, slots).look_up(
        np.arange(16 * _SHORT_REPLIES, dtype=np.uint64)
    )
    indices = (responses << 4 | wanted & 15).view(np.int64)
    return np.where(
        responses < _SHORT_REPLIES, lookup_table.take(indices, mode="clip"), responses
    )


def _summarise_slots(entries: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Aggregate sorted entries and their counts into one ``SLOT`` record per slot key."""
    runs = run_offsets(entries >> 4)
    slots = np.empty(len(runs) - 1, SLOT)
    slots["key"] = entries[runs[:-1]] >> 4
    for start in range(0, len(slots), _SUMMARY_SLOTS):
        offsets = runs[start : start + _SUMMARY_SLOTS + 1]
        dense = np.zeros((16, len(offsets) - 1), np.float32)
        indices = (entries[offsets[0] : offsets[-1]] & 15).view(np.int64) * dense.shape[
            1
        ] + offsets_to_segment_ids(offsets)
        dense.ravel()[indices] = counts[offsets[0] : offsets[-1]].astype(np.float32)
        slots["summary"][start : start + _SUMMARY_SLOTS] = summarise_counts(dense).T
    return slots
