"""Detect archives that share log lines and whose votes may therefore be double-counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from votegaps.functions.text import is_blank
from votegaps.operators.components import connected_components
from votegaps.operators.joins import join_lookup, join_skewed
from votegaps.scratch import materialize

_LINE_MATCH_KEY = ("data_hora", "hash")


def find_copied_log_groups(logs: DataFrame) -> DataFrame:
    """Group the archives that share lines, directly or transitively.

    Two archives share a line if each has a row with the same timestamp and the same non-blank hash.
    Each archive containing a line is linked only to the minimum ``arquivo`` for that line, which
    yields the same connected components as linking all pairs.
    """
    shared_lines = materialize(_find_shared_lines(logs))
    min_archives = shared_lines.groupBy(*_LINE_MATCH_KEY).agg(
        F.min("arquivo").alias("low")
    )
    links = materialize(
        join_skewed(shared_lines, min_archives, _LINE_MATCH_KEY)
        .groupBy("arquivo", "low")
        .count()
    )
    edges = links.select(col("arquivo").alias("high"), "low").filter("high != low")
    members = connected_components(edges).toDF("arquivo", "group_arquivo")
    group_sizes = members.groupBy("group_arquivo").agg(count("*").alias("group_size"))
    return (
        join_skewed(members, group_sizes, ["group_arquivo"])
        .join(
            links.groupBy("arquivo").agg(F.sum("count").alias("shared_lines")),
            "arquivo",
        )
        .select("arquivo", "group_arquivo", "group_size", "shared_lines")
    )


def _find_shared_lines(logs: DataFrame) -> DataFrame:
    """Return each archive's distinct lines that also appear in another archive.

    Nearly all lines appear in only one archive, so the aggregation shuffles hashes instead of names.
    """
    lines = logs.filter(~is_blank(col("hash"))).select(*_LINE_MATCH_KEY, "arquivo")
    archive_hash = xxhash64("arquivo")
    line_flags = lines.groupBy(*_LINE_MATCH_KEY).agg(
        (F.min(archive_hash) != F.max(archive_hash)).alias("several")
    )
    return join_lookup(
        lines, materialize(line_flags.filter("several")), _LINE_MATCH_KEY, "left_semi"
    ).distinct()
