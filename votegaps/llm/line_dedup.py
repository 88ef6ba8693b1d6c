"""Removal of repeated passages by overlapping chunks of lines, in built-in functions only.

A chunk starts at every line that is not blank, and ends as soon as it has enough such lines. That
depends on its own lines alone, so a passage has the same chunks wherever it stands, and they cover
it from its first line to its last: each further equal chunk extends a match by one line.

A Bloom filter of the chunk hashes picks the chunks that may be repeated. Only their bytes are
shuffled, and it is the bytes that decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    flatten,
    greatest,
    inline,
    lit,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from votegaps.llm.bloom import BloomFilter
from votegaps.llm.documents import (
    ROW_KEY,
    WHITE_SPACE,
    join_annotations,
    let_bind,
    id_sort_keys,
    keyed_texts,
    with_updated_text,
)
from votegaps.operators.joins import join_skewed


def line_chunks(docs: DataFrame, *, min_lines: int = 2) -> DataFrame:
    """Every run of ``min_lines`` lines that are not blank, with the blank ones between them.

    A chunk has its ``first_line`` from 0, ``n_lines`` and its ``content``. Lines end at ``\\n``.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be positive")
    chunks = let_bind(
        _split_lines(col("text")), lambda lines: _build_chunks(lines, min_lines)
    )
    return keyed_texts(docs).select("doc_id", *ROW_KEY, inline(chunks))


def deduplicate_lines(docs: DataFrame, *, min_lines: int = 2) -> DataFrame:
    """Each row's ``doc_id``, remaining ``text``, ``n_removed_chunks`` and ``n_removed_lines``.

    A passage with at least ``min_lines`` lines that are not blank goes wherever it has occurred in
    full before: in a smaller id, null last, or in earlier lines. Blank lines around it stay. Chunks
    overlap, but a line counts once. Rows that repeat both id and text are one document and get the
    same result. A null text becomes empty.
    """
    cleaned = join_annotations(docs, _find_lines_to_remove(docs, min_lines))
    text = when(col("removed").isNotNull(), _remaining_text())
    return cleaned.select(
        "row.doc_id",
        coalesce(text, "row.text", lit("")).alias("text"),
        coalesce("n_chunks", lit(0)).alias("n_removed_chunks"),
        coalesce(array_size("removed"), lit(0)).cast("long").alias("n_removed_lines"),
    )


def drop_repeated_chunks(docs: DataFrame, *, min_lines: int = 2) -> DataFrame:
    """``docs`` with the texts of ``deduplicate_lines``; rows that lose nothing are unchanged."""
    cleaned = join_annotations(docs, _find_lines_to_remove(docs, min_lines))
    return with_updated_text(cleaned, col("removed").isNotNull(), _remaining_text())


def _find_lines_to_remove(docs: DataFrame, min_lines: int) -> DataFrame:
    """The numbers of the lines that each document loses."""
    chunks = line_chunks(docs, min_lines=min_lines)
    key = xxhash64("content")
    _, suspects = BloomFilter.of_repeated(chunks, key).split(chunks, key)

    def place(line: Column) -> Column:
        return struct(*id_sort_keys(), line.alias("line"))

    # In a run of equal lines, a chunk that overlaps its own first occurrence is no copy of it.
    start = place(col("first_line"))
    end = place(col("first_line") + col("n_lines"))
    originals = suspects.groupBy("content").agg(F.min(end).alias("original_end"))
    copies = join_skewed(suspects, originals, ["content"]).filter(
        start >= col("original_end")
    )
    numbers = sequence("first_line", col("first_line") + col("n_lines") - 1)
    return (
        copies.groupBy(*ROW_KEY)
        .agg(collect_set(numbers).alias("chunks"))
        .select(
            *ROW_KEY,
            array_size("chunks").cast("long").alias("n_chunks"),
            array_distinct(flatten("chunks")).alias("removed"),
        )
    )


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _build_chunks(lines: Column, min_lines: int) -> Column:
    def number_if_filled(line: Column, number: Column) -> Column:
        return when(line.rlike(f"[^{WHITE_SPACE}]"), number)

    def slide(filled: Column) -> Column:
        def chunk(first: Column, at: Column) -> Column:
            n_lines = filled[at + min_lines - 1] - first + 1
            return struct(
                first.alias("first_line"),
                n_lines.alias("n_lines"),
                array_join(F.slice(lines, first + 1, n_lines), "\n").alias("content"),
            )

        count = greatest(array_size(filled) - min_lines + 1, lit(0))
        return transform(F.slice(filled, 1, count), chunk)

    return let_bind(array_compact(transform(lines, number_if_filled)), slide)


def _remaining_text() -> Column:
    def rest(lines: Column) -> Column:
        numbers = array_except(sequence(lit(0), array_size(lines) - 1), "removed")
        return array_join(transform(numbers, lambda number: lines[number]), "\n")

    return let_bind(_split_lines(col("row.text")), rest)
