"""Measure data loss and distortion in a load, using the validated lines of the raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    posexplode,
    size,
    split,
    struct,
)

from votegaps.election import (
    MAX_GAP,
    MIN_COUNT,
    VOTE_EVENT,
    VOTE_MESSAGE,
    check_positive,
)
from votegaps.functions.clock import election_round, last_log_time
from votegaps.functions.text import field_pattern
from votegaps.operators.deliveries import get_latest_delivery_votes
from votegaps.operators.machines import vote_profiles
from votegaps.operators.parse import is_rejected
from votegaps.schemas import SERIES_KEY, STATE_ROUND


def count_lines_by_day(validated_df: DataFrame) -> DataFrame:
    """Count lines, machines and votes per state and calendar day, including days not loaded."""
    return (
        validated_df.filter(col("data_hora").isNotNull())
        .groupBy("uf", col("data_hora").cast("date").alias("dia"))
        .agg(
            count("*").alias("linhas"),
            count_distinct("arquivo").alias("arquivos"),
            count_if("voto_computado").alias("votos"),
        )
        .withColumn("turno", election_round(col("dia")))
        .select("uf", "dia", "turno", "linhas", "arquivos", "votos")
    )


def find_rejected_votes(validated_df: DataFrame) -> DataFrame:
    """Return one row for each pair of fields in a rejected line that matches the vote pattern.

    These votes are missing from the log table, which inflates the surrounding gap. Concatenated
    lines can contain several; ``place`` is the 1-based index. ``data_hora`` is the last timestamp
    since the previous vote in the line, or null if it is missing or invalid. Votes dated outside
    the election days are excluded, since a load would drop them anyway.
    """
    vote_pattern = (
        rf"\t{field_pattern(VOTE_EVENT)}\t{field_pattern(VOTE_MESSAGE)}(?:\t|\z)"
    )
    segments = split("registro", vote_pattern)
    preceding_text = posexplode(F.slice(segments, 1, size(segments) - 1)).alias(
        "index", "before"
    )
    return (
        validated_df.filter(is_rejected())
        .select("log_id", "linha", "uf", "arquivo", "erro", preceding_text)
        .withColumn("place", col("index") + 1)
        .withColumn("data_hora", last_log_time(col("before")))
        .withColumn("turno", election_round(col("data_hora")))
        .filter(col("turno").isNotNull() | col("data_hora").isNull())
        .select(
            "log_id", "linha", "place", "uf", "arquivo", "erro", "data_hora", "turno"
        )
    )


def measure_name_collision_impact(
    log_files: DataFrame, max_gap: int = MAX_GAP, min_count: int = MIN_COUNT
) -> DataFrame:
    """Compare merged and per-log short gap and run counts for series with votes from several logs.

    The reports interleave all logs with the same archive name (``_merged``). Gaps and runs that
    disappear when each log is processed separately (``_apart``) are caused by the name collision,
    not by rapid voting. Redelivered logs are deduplicated to the latest readable delivery.
    """
    check_positive(max_gap=max_gap, min_count=min_count)
    metrics = ("short_gaps", "runs")
    votes = get_latest_delivery_votes(log_files).withColumnRenamed("linha", "id")
    merged_stats = vote_profiles(votes, max_gap, min_count).select(
        *SERIES_KEY, "votos", *(col(name).alias(f"{name}_merged") for name in metrics)
    )
    votes_by_log = votes.withColumn(
        "arquivo", struct(col("arquivo").alias("name"), "log_id")
    )
    separate_stats = (
        vote_profiles(votes_by_log, max_gap, min_count)
        .groupBy(*STATE_ROUND, col("arquivo.name").alias("arquivo"))
        .agg(
            count("*").alias("logs"),
            *(F.sum(name).alias(f"{name}_apart") for name in metrics),
        )
        .filter(col("logs") > 1)
    )
    metric_cols = (
        f"{name}_{suffix}" for name in metrics for suffix in ("merged", "apart")
    )
    return merged_stats.join(separate_stats, list(SERIES_KEY)).select(
        *SERIES_KEY, "logs", "votos", *metric_cols
    )
