"""Pack documents into training sequences using the minimum bin slack heuristic.

This follows Gupta and Ho (1999), with Fleszar and Hindi's rule of seeding each bin with the longest
remaining chunk. Chunks of equal length are interchangeable, so one plan is built for the whole
corpus from a length histogram, in time independent of the number of chunks. Spark then numbers the
chunks of each length and joins them with their planned placements.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from votegaps.llm.bpe import ID_BYTES, encode
from votegaps.llm.documents import let_bind
from votegaps.scratch import materialize
from votegaps.session import create_local_dataframe

# Chunks are numbered in roughly this many groups plus one per length, regardless of skew.
NUMBERING_GROUPS = 10_000
LEAST_GROUP_ROWS = 32


class PackingPattern(NamedTuple):
    """A sequence layout: how many ``sequences`` use it, and its chunk count per length."""

    sequences: int
    pieces: Counter[int]


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into chunks of up to ``capacity`` tokens.

    Each chunk has ``doc_id``, a zero-based index ``piece``, its token offset ``start`` in the
    document, ``length`` and ``ids``. Null or empty text yields only ``end_id``. Duplicate rows are
    kept.
    """
    chunk_bytes = capacity * ID_BYTES

    def split_into_chunks(ids: Column) -> Column:
        starts = sequence(lit(1), F.length(ids), lit(chunk_bytes))
        return transform(starts, lambda start: substring(ids, start, chunk_bytes))

    terminated_ids = concat("ids", lit(end_id.to_bytes(ID_BYTES, "little")))
    chunks_df = encode(docs, tokenizer_path).select(
        "doc_id", posexplode(let_bind(terminated_ids, split_into_chunks))
    )
    return chunks_df.select(
        "doc_id",
        col("pos").alias("piece"),
        (col("pos").cast("long") * capacity).alias("start"),
        (F.length("col") / ID_BYTES).cast("long").alias("length"),
        col("col").alias("ids"),
    )


def pack_chunks(chunks_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and ``offset`` within that sequence.

    Every ``length`` must be between 1 and ``capacity``. All columns are shuffled once, so drop
    unneeded ones first. Existing ``sequence_id`` and ``offset`` columns are replaced. The result is
    independent of row order, and duplicate rows get distinct placements.
    """
    rows = materialize(
        chunks_df.drop("sequence_id", "offset").select(struct("*").alias("row"))
    )
    rows = rows.withColumn("length", col("row.length").cast("long"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(rows.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")

    placements_df = create_local_dataframe(
        rows.sparkSession,
        _iter_placements(minimum_slack_plan(counts, capacity)),
        "length long, first long, last long, each long, sequence_id long, offset long",
    )
    joined_df = _number_chunks_by_length(rows, counts).join(
        broadcast(placements_df), "length"
    )
    index = col("number") - col("first")
    return joined_df.filter(col("number").between(col("first"), col("last"))).select(
        "row.*",
        (col("sequence_id") + call_function("div", index, col("each"))).alias(
            "sequence_id"
        ),
        (col("offset") + index % col("each") * col("length")).alias("offset"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return the concatenated ``ids``, chunk ``doc_ids`` and ``offsets`` per ``sequence_id``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def minimum_slack_plan(
    counts: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield packing patterns, greedily minimizing each bin's slack with the remaining chunks.

    A pattern stays optimal until its chunks run out, so all its repetitions are taken in one step.
    Each step at least halves the count of some length, which bounds the number of patterns.
    """
    remaining = {
        length: counts[length]
        for length in sorted(counts, reverse=True)
        if counts[length]
    }
    while remaining:
        bin_counts = _find_fullest_bin(remaining, capacity)
        n_sequences = min(
            remaining[length] // per_bin for length, per_bin in bin_counts.items()
        )
        for length, per_bin in bin_counts.items():
            remaining[length] -= per_bin * n_sequences
            if not remaining[length]:
                del remaining[length]
        yield PackingPattern(n_sequences, bin_counts)


def _find_fullest_bin(remaining: Mapping[int, int], capacity: int) -> Counter[int]:
    """Solve subset sum with a bitset, where bit ``n`` is set if some chunk lengths sum to ``n``.

    Lengths are added in descending order until the bin can be filled exactly. This saves short
    chunks, which are the easiest to fit, for later bins.
    """
    longest = next(iter(remaining))
    free_space = capacity - longest
    capacity_mask = (2 << free_space) - 1
    reachable_sums = 1
    steps: list[tuple[int, int, int]] = []
    for length, count in remaining.items():
        if length > free_space:
            continue
        # Binary decomposition: groups of 1, 2, 4, ... can form any count of the usable chunks.
        n_usable = min(count - (length == longest), free_space // length)
        group_size = 1
        while n_usable:
            steps.append((reachable_sums, length, group_size))
            reachable_sums |= (reachable_sums << length * group_size) & capacity_mask
            n_usable -= group_size
            group_size = min(2 * group_size, n_usable)
        if reachable_sums >> free_space:
            break

    bin_counts = Counter([longest])
    target_sum = reachable_sums.bit_length() - 1
    for previous_sums, length, group_size in reversed(steps):
        if not previous_sums >> target_sum & 1:
            bin_counts[length] += group_size
            target_sum -= length * group_size
    return bin_counts


def _iter_placements(plan: Iterator[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the range of chunk numbers and its starting position for each pattern and length."""
    assigned_counts: Counter[int] = Counter()
    sequence_id = 0
    for n_sequences, bin_counts in plan:
        offset = 0
        for length, per_bin in sorted(bin_counts.items(), reverse=True):
            first = assigned_counts[length]
            assigned_counts[length] += per_bin * n_sequences
            yield length, first, assigned_counts[
                length
            ] - 1, per_bin, sequence_id, offset
            offset += length * per_bin
        sequence_id += n_sequences


def _number_chunks_by_length(rows: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Assign a zero-based ``number`` within each length, salting frequent lengths to avoid skew."""
    rows_per_group = max(sum(counts.values()) / NUMBERING_GROUPS, LEAST_GROUP_ROWS)
    salt_counts_df = create_local_dataframe(
        rows.sparkSession,
        (
            (length, math.ceil(count / rows_per_group))
            for length, count in counts.items()
        ),
        "length long, groups long",
    )
    salted_df = rows.join(broadcast(salt_counts_df), "length").select(
        "row", "length", pmod(xxhash64("row"), "groups").alias("group")
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("group"))
    sizes_df = salted_df.groupBy("length", "group").count()
    offsets_df = sizes_df.select(
        "length", "group", (running_total - col("count")).alias("before")
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "group").orderBy(xxhash64("row"))
    )
    return salted_df.join(broadcast(offsets_df), ["length", "group"]).select(
        "row", "length", (col("before") + row_number - 1).alias("number")
    )
