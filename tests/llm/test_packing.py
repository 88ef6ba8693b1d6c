import math
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when
from tokenizers import Tokenizer

from tests.llm.corpus import create_docs_df, generate_text
from votegaps.llm import bpe, queries
from votegaps.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    minimum_slack_plan,
    pack_chunks,
)


def validated_sequence_lengths(rows, capacity):
    """Return each sequence's token count, asserting that it fits the capacity with no gaps or overlaps."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_packs_all_tokens_into_near_minimum_sequence_count(spark, corpus_dir, corpus):
    tokenizer = Tokenizer.from_file(bpe.default_tokenizer())
    expected = []
    for doc_id, text in corpus.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), 2048)):
            chunk = ids[start : start + 2048]
            expected.append((doc_id, chunk_index, start, len(chunk), crc32(chunk)))

    rows = queries.best_fit_packing(spark, corpus_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    sequence_lengths = validated_sequence_lengths(rows, 2048)
    assert len(sequence_lengths) <= math.ceil(1.005 * sum(sequence_lengths) / 2048)


@given(st.lists(st.integers(1, 30), max_size=40))
def test_each_bin_includes_longest_remaining_chunk_and_minimizes_slack(lengths):
    remaining = Counter(lengths)
    for n_sequences, chunks in minimum_slack_plan(Counter(lengths), 30):
        for _ in range(n_sequences):
            *others, longest = sorted(remaining.elements())
            sums = {longest}
            for length in others:
                sums |= {total + length for total in sums if total + length <= 30}
            assert (
                chunks <= remaining
                and longest in chunks
                and sum(chunks.elements()) == max(sums)
            )
            remaining -= chunks
    assert not remaining


def test_finds_packing_missed_by_best_fit_decreasing():
    assert sum(count for count, _ in minimum_slack_plan({4: 2, 3: 4}, 10)) == 2


def test_plan_stays_small_for_billions_of_chunks():
    counts = {length: 10**10 // (length + 50) for length in range(1, 2049)}
    plan = list(minimum_slack_plan(counts, 2048))
    n_tokens = sum(length * count for length, count in counts.items())
    assert len(plan) < 10_000
    assert sum(count for count, _ in plan) <= 1.0001 * n_tokens / 2048


def test_duplicate_chunks_get_distinct_positions(spark, as_if_huge):
    chunks = spark.range(900).select(
        when(col("id") < 300, 7).otherwise(col("id") % 19 + 1).alias("length"),
        (col("id") % 5).alias("number"),
        lit("old").alias("offset"),
    )
    rows = pack_chunks(chunks, 32).collect()
    assert len(rows) == 900
    assert len(validated_sequence_lengths(rows, 32)) <= math.ceil(
        1.02 * sum(row.length for row in rows) / 32
    )


@pytest.mark.parametrize("length", [0, 33, None])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_chunks(spark.range(1).select(lit(length).cast("long").alias("length")), 32)


def test_assembled_sequences_contain_chunks_at_assigned_offsets(spark):
    docs = create_docs_df(spark, [(n, generate_text(n, 3 * n)) for n in range(20)])
    packed = pack_chunks(
        tokenize_and_chunk(docs, bpe.default_tokenizer(), 64, end_id=49407), 64
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for chunk in packed.collect():
        sequence = sequences[chunk.sequence_id]
        assert (
            sequence.ids[4 * chunk.offset : 4 * (chunk.offset + chunk.length)]
            == chunk.ids
        )
        assert (chunk.doc_id, chunk.offset) in zip(sequence.doc_ids, sequence.offsets)
