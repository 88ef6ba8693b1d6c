"""Data quality checks on the log table for issues that cause spurious short gaps or missed votes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from votegaps.election import MAX_GAP, MIN_COUNT
from votegaps.functions.clock import seconds_between
from votegaps.functions.records import resembles_vote
from votegaps.functions.text import is_blank
from votegaps.operators.machines import vote_profiles
from votegaps.operators.ordering import with_lag
from votegaps.schemas import (
    LOG_COLUMNS,
    RECORD_COLUMNS,
    SERIES_SECOND_KEY,
    SERIES_KEY,
    STATE_ROUND,
)


def load_coverage(logs: DataFrame, state_rounds: DataFrame) -> DataFrame:
    """Compute completeness metrics for each row of ``state_rounds``, which must list both rounds.

    ``only_other_round`` counts the state's machines that have rows only in the other round.
    """
    load_stats = (
        logs.groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("linhas"),
            count_if("voto_computado").alias("votos"),
            count_if(is_blank(col("hash"))).alias("blank_hashes"),
            F.min("data_hora").alias("first_time"),
            F.max("data_hora").alias("last_time"),
        )
        .withColumn("turnos", count("*").over(Window.partitionBy("uf", "arquivo")))
        .groupBy(*STATE_ROUND)
        .agg(
            *(F.sum(name).alias(name) for name in ("linhas", "votos", "blank_hashes")),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            count("*").alias("arquivos"),
            count_if(col("votos") == 0).alias("without_votes"),
            count_if(col("turnos") == 1).alias("only_here"),
        )
    )
    only_other_round = F.sum("only_here").over(Window.partitionBy("uf")) - col(
        "only_here"
    )
    count_cols = (
        "linhas",
        "votos",
        "arquivos",
        "without_votes",
        "only_other_round",
        "blank_hashes",
    )
    return (
        state_rounds.join(load_stats, list(STATE_ROUND), "left")
        .fillna(0)
        .withColumn("only_other_round", only_other_round)
        .select(*STATE_ROUND, *count_cols, "first_time", "last_time")
    )


def find_vote_near_misses(logs: DataFrame) -> DataFrame:
    """Find message variants and event codes that resemble a vote but fail the exact match."""
    return (
        logs.filter(~col("voto_computado") & resembles_vote(col("mensagem")))
        .groupBy(*STATE_ROUND, "evento", "mensagem")
        .agg(
            count("*").alias("linhas"),
            count_distinct("arquivo").alias("arquivos"),
            F.min("id").alias("first_id"),
        )
    )


def find_same_second_votes(logs: DataFrame) -> DataFrame:
    """Find seconds with multiple votes in a series. A low ``hashes`` count suggests duplicates."""
    is_blank_hash = is_blank(col("hash"))
    return (
        logs.filter("voto_computado")
        .groupBy(*SERIES_SECOND_KEY)
        .agg(
            count("*").alias("votos"),
            F.min("id").alias("first_id"),
            count_distinct(when(~is_blank_hash, col("hash"))).alias("hashes"),
            count_if(is_blank_hash).alias("blank_hashes"),
        )
        .filter(col("votos") > 1)
    )


def find_clock_regressions(logs: DataFrame) -> DataFrame:
    """Find rows, including non-votes, timestamped earlier than the previous row in load order."""
    output_cols = (*STATE_ROUND, "id", "arquivo", "data_hora")
    lag_cols = {"id_anterior": "id", "time_before": "data_hora"}
    return (
        with_lag(logs.select(*output_cols), SERIES_KEY, col("id"), lag_cols)
        .filter(col("data_hora") < col("time_before"))
        .withColumn(
            "seconds_back", seconds_between(col("data_hora"), col("time_before"))
        )
        .select(*output_cols, "id_anterior", "seconds_back")
    )


def find_back_to_back_votes(logs: DataFrame) -> DataFrame:
    """Find votes that directly follow another vote of the same series in load order.

    A machine logs other steps for every voter, so adjacent votes mean that a line is missing or a
    vote was duplicated or inserted. ``is_copy`` is true if both have the same timestamp and hash.
    """
    output_cols = (*STATE_ROUND, "id", "arquivo", "data_hora")
    # Only votes are compared, so blank the other rows' hashes to reduce shuffle size.
    vote_hash = coalesce(when(col("voto_computado"), col("hash")), lit(""))
    lines = logs.select(*output_cols, "voto_computado", vote_hash.alias("hash"))
    lag_cols = {
        "id_anterior": "id",
        "follows_vote": "voto_computado",
        "time_before": "data_hora",
        "hash_before": "hash",
    }
    same_time = col("data_hora") == col("time_before")
    return (
        with_lag(lines, SERIES_KEY, col("id"), lag_cols)
        .filter(col("voto_computado") & col("follows_vote"))
        .withColumn("is_copy", same_time & (col("hash") == col("hash_before")))
        .select(*output_cols, "id_anterior", "is_copy")
    )


def deduplicate(logs: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only by id, keeping the lowest id. A null hash matches ''."""
    return (
        logs.withColumn("has_hash", col("hash").isNotNull())
        .fillna("", "hash")
        .groupBy(*STATE_ROUND, *RECORD_COLUMNS)
        .agg(F.min("id").alias("id"), min_by("has_hash", "id").alias("has_hash"))
        .withColumn("hash", when(col("has_hash"), col("hash")))
        .select(*LOG_COLUMNS)
    )


def measure_deduplication_impact(
    before: DataFrame,
    after: DataFrame,
    max_gap: int = MAX_GAP,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Compare line, vote and run counts before and after deduplication for each affected series."""

    def summarize_series(logs: DataFrame, alias: str) -> DataFrame:
        metrics = ("votos", "zero_gaps", "runs")
        profiles = vote_profiles(logs, max_gap, min_count).select(*SERIES_KEY, *metrics)
        series = (
            logs.groupBy(*SERIES_KEY).count().join(profiles, list(SERIES_KEY), "left")
        )
        return series.fillna(0, metrics).select(
            *SERIES_KEY, struct("count", *metrics).alias(alias)
        )

    return (
        summarize_series(before, "before")
        .join(summarize_series(after, "after"), list(SERIES_KEY))
        .select(
            *SERIES_KEY,
            col("after.count").alias("kept"),
            (col("before.count") - col("after.count")).alias("removed"),
            (col("before.votos") - col("after.votos")).alias("removed_votes"),
            col("after.zero_gaps").alias("zero_gaps_after"),
            col("before.runs").alias("runs_before"),
            col("after.runs").alias("runs_after"),
        )
        .filter(col("removed") > 0)
    )
