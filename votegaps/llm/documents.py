"""Helpers for computing results on narrow tables and applying them without shuffling most texts.

A document is identified by ``ROW_KEY``, the hashes of its id and text. Ids may therefore be null or
shared by different texts, and rows with the same id and text count as one document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    min_by,
    struct,
    transform,
    when,
    xxhash64,
)

from votegaps.llm.bloom import BloomFilter
from votegaps.scratch import materialize

ROW_KEY = ["id_key", "text_key"]

# ASCII whitespace characters that delimit words.
WHITE_SPACE = "\t\n\v\f\r "


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select("doc_id", _text_or_empty())


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the same columns as ``texts``, plus the ``ROW_KEY`` columns."""
    return docs.select("doc_id", *_row_key("doc_id", "text"), _text_or_empty())


def id_sort_keys() -> list[Column]:
    """Return sort keys for ascending id with nulls last, breaking ties by text hash."""
    return [col("doc_id").isNull().alias("no_id"), col("doc_id"), col("text_key")]


def join_annotations(
    docs: DataFrame, annotations_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Wrap each document in a ``row`` struct and join its annotation (at most one per ``ROW_KEY``).

    Only documents that may have an annotation are shuffled. ``how`` is ``left`` or ``inner``.
    """
    annotations_df = materialize(annotations_df)
    unmatched, candidates = _split_candidates(docs, annotations_df)
    joined = candidates.join(annotations_df, ROW_KEY, how).drop(*ROW_KEY)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def with_updated_text(
    annotated: DataFrame, condition: Column, new_text: Column
) -> DataFrame:
    """Unwrap ``join_annotations`` rows, updating ``text`` and ``n_chars`` if ``condition`` holds."""
    edited = annotated.select("row", when(condition, new_text).alias("edit"))
    updates = {"text": col("edit"), "n_chars": length("edit")}
    row = col("row")
    for field in annotated.schema["row"].dataType:
        if field.name in updates:
            value = coalesce(
                updates[field.name].cast(field.dataType), col("row")[field.name]
            )
            row = row.withField(field.name, value)
    return edited.select(row.alias("row")).select("row.*")


def drop_duplicate_members(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, given the ``ROW_KEY`` and ``kept`` flag of each duplicate group member.

    Repeated rows of a kept member collapse to one. Only candidate members are shuffled.
    """
    members = materialize(members.select(*ROW_KEY, "kept"))
    unmatched, candidates = _split_candidates(docs, members)
    tie_breaker = col("row").dropFields("text").cast("string")
    deduplicated = candidates.groupBy(*ROW_KEY).agg(
        min_by("row", tie_breaker).alias("row")
    )
    retained = deduplicated.join(
        members.filter(~col("kept")).distinct(), ROW_KEY, "left_anti"
    )
    return unmatched.union(retained.select("row")).select("row.*")


def _split_candidates(
    docs: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    rows = docs.select(struct("*").alias("row"))
    id_filter = BloomFilter.of(keys_df, col("id_key"))
    unmatched, candidates = id_filter.split(rows, xxhash64("row.doc_id"))
    return unmatched, candidates.select("row", *_row_key("row.doc_id", "row.text"))


def _row_key(id_col: str, text_col: str) -> list[Column]:
    return [xxhash64(id_col).alias("id_key"), xxhash64(text_col).alias("text_key")]


def _text_or_empty() -> Column:
    return coalesce("text", lit("")).alias("text")
