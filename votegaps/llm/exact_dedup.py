"""Exact deduplication by two-pass Bloom filtering, in built-in functions only.

The first pass hashes each text and builds a Bloom filter of the hashes that may be repeated. In
the second, rows that miss the filter are unique and pass straight through. Only the others are
shuffled and grouped by their SHA-256, after each task has reduced its share of a group to one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from votegaps.llm.bloom import BloomFilter
from votegaps.llm.documents import (
    ROW_KEY,
    WHITE_SPACE,
    drop_duplicate_members,
    id_sort_keys,
    keyed_texts,
)
from votegaps.operators.joins import join_skewed
from votegaps.scratch import materialize


def exact_copies(docs: DataFrame) -> DataFrame:
    """Each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and binary ``digest``.

    Texts are equal if they are identical without their ASCII white space, so null, empty and blank
    texts form one group. The longest text of a group is kept, then the smallest id, with null
    last. Rows that repeat both id and text each count in ``group_size`` and share their verdict.
    """
    unique, suspects = _split_by_bloom_filter(docs)
    alone = unique.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long"), "kept": lit(True)}
    )
    verdicts = alone.unionByName(_mark_canonical_rows(suspects))
    return verdicts.select("doc_id", "keep_id", "group_size", "kept", "digest")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The one row of each group that ``exact_copies`` keeps; a repeated row stays once."""
    _, suspects = _split_by_bloom_filter(docs)
    return drop_duplicate_members(
        docs, _mark_canonical_rows(suspects).filter(col("group_size") > 1)
    )


def _split_by_bloom_filter(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    squeezed = col("text")
    for space in reversed(WHITE_SPACE):
        squeezed = replace(squeezed, lit(space))
    digest = unhex(sha2(squeezed, 256)).alias("digest")
    hashed = materialize(
        keyed_texts(docs).select(
            "doc_id", *ROW_KEY, length("text").alias("length"), digest
        )
    )
    key = xxhash64("digest")
    return BloomFilter.of_repeated(hashed, key).split(hashed, key)


def _mark_canonical_rows(suspects: DataFrame) -> DataFrame:
    rank = struct((-col("length")).alias("shortness"), *id_sort_keys())
    groups = suspects.groupBy("digest").agg(
        F.min(rank).alias("keeper"), count("*").alias("group_size")
    )
    verdict = {"keep_id": col("keeper.doc_id"), "kept": rank == col("keeper")}
    return join_skewed(suspects, groups, ["digest"]).withColumns(verdict).drop("keeper")
