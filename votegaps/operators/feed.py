"""Detect late and missing lines in the live feed of raw log lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    floor,
    get,
    inline,
    lead,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from votegaps.functions.clock import milliseconds_between
from votegaps.operators import ordering

# Deduplication key: feed rows that match on these columns are deliveries of the same line.
LINE_KEY = ("upload_id", "linha")


def late_lines(feed: DataFrame) -> DataFrame:
    """Return lines that arrived after a later line of the same upload, with the delay in ms.

    A redelivery has the same arrival time as the original, so it cannot make another line late.
    Deduplication therefore runs on the few late lines instead of the whole feed.
    """
    output_cols = (*LINE_KEY, "uf", "arquivo", "received_at")
    received_at = col("received_at")
    overtaken_at = col("overtaken_at")
    lines = ordering.with_preceding_min(
        feed.select(*output_cols),
        ["upload_id"],
        -col("linha"),
        "received_at",
        "overtaken_at",
    )
    late_lines = lines.filter(overtaken_at < received_at)
    return late_lines.select(
        *output_cols, milliseconds_between(overtaken_at, received_at).alias("late_ms")
    ).distinct()


def missing_lines(feed: DataFrame) -> DataFrame:
    """Return ranges of lines that are missing or have null text, up to each upload's highest line.

    Ranges are derived from consecutive pairs of present lines, so the cost does not depend on range
    length. Each task first pre-aggregates an upload's line numbers into blocks of bounded size.
    """
    line_number = col("linha")
    block = floor(line_number / ordering.BLOCK_ROWS).alias("block")
    present_line = when(col("registro").isNotNull(), line_number)
    blocks = (
        feed.filter(line_number >= 1)
        .withColumn("present", present_line)
        .groupBy("upload_id", block)
    )
    return (
        _pair_lines_within_blocks(blocks)
        .unionByName(_pair_lines_across_blocks(blocks))
        .select(
            "upload_id",
            (col("before") + 1).alias("from_linha"),
            (col("after") - 1).alias("to_linha"),
            (col("after") - col("before") - 1).alias("linhas"),
        )
        .filter(col("linhas") > 0)
    )


def _pair_lines_within_blocks(blocks: GroupedData) -> DataFrame:
    """Pair each present line (``after``) with its predecessor in the block (``before``), if any."""
    return (
        blocks.agg(sort_array(collect_set("present")).alias("lines"))
        .select("upload_id", "lines", posexplode("lines").alias("index", "after"))
        .select("upload_id", get("lines", col("index") - 1).alias("before"), "after")
    )


def _pair_lines_across_blocks(blocks: GroupedData) -> DataFrame:
    """Pair present lines across blocks, with sentinels at 0 and past the upload's highest line."""
    upload_window = Window.partitionBy("upload_id").orderBy("block")

    def make_line_pair(frame_end: int, after: Column) -> Column:
        before = F.max("last").over(
            upload_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return struct(coalesce(before, lit(0)).alias("before"), after.alias("after"))

    end_sentinel = when(lead("block").over(upload_window).isNull(), col("highest") + 1)
    return (
        blocks.agg(
            F.min("present").alias("first"),
            F.max("present").alias("last"),
            F.max("linha").alias("highest"),
        )
        .withColumn(
            "steps",
            array(make_line_pair(-1, col("first")), make_line_pair(0, end_sentinel)),
        )
        .select("upload_id", inline("steps"))
    )
