"""Per-machine election day profiles and the reports built on them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    sha2,
    struct,
    try_divide,
    when,
)

from votegaps.election import (
    MAX_GAP,
    MIN_COUNT,
    MIN_GAPS,
    PAUSE_GAP,
    ROUNDS,
    check_positive,
)
from votegaps.functions.numbers import sum_if
from votegaps.functions.records import electoral_zone, municipality
from votegaps.operators.gaps import (
    filter_counted_votes,
    aggregate_votes_by_second,
    compute_weighted_gaps,
)
from votegaps.operators.ordering import with_row_number
from votegaps.operators.quantiles import percentile, with_cumulative_counts
from votegaps.operators.runs import mark_bursts
from votegaps.schemas import (
    ALL,
    FREQUENCY,
    GAP,
    SERIES_SECOND_KEY,
    SERIES_KEY,
    STATE_ROUND,
)
from votegaps.scratch import materialize


def compute_gap_profiles(logs: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Return one row of gap statistics for each series with at least one vote.

    ``min_gap``, ``median_gap`` and ``max_gap`` are null for a series with a single vote. Spark's
    column pruning skips the computation of any columns that the caller does not use.
    """
    check_positive(max_gap=max_gap)
    return _aggregate_series_stats(compute_weighted_gaps(logs), max_gap)


def vote_profiles(
    logs: DataFrame, max_gap: int = MAX_GAP, min_count: int = MIN_COUNT
) -> DataFrame:
    """Extend ``compute_gap_profiles`` with first and last vote times, longest chain and runs."""
    check_positive(max_gap=max_gap, min_count=min_count)

    def make_gap_struct(gap: Column, frequency: Column, chain_rows: Column) -> Column:
        return struct(
            gap.alias(GAP), frequency.alias(FREQUENCY), chain_rows.alias("chain_rows")
        )

    # Record each chain's length only once, on the first vote of its last second.
    chain_length = when(col("closes"), col("burst_votes") - 1).otherwise(0)
    first_vote_gap = make_gap_struct(col("gap"), lit(1), chain_length)
    zero_gaps = make_gap_struct(lit(0), col("votos") - 1, lit(0))
    gaps = (
        mark_bursts(aggregate_votes_by_second(logs), max_gap)
        .select(*SERIES_SECOND_KEY, inline(array(first_vote_gap, zero_gaps)))
        .filter(col(FREQUENCY) > 0)
    )
    is_run = col("chain_rows") > min_count
    return _aggregate_series_stats(
        gaps,
        max_gap,
        F.min("data_hora").alias("first_vote"),
        F.max("data_hora").alias("last_vote"),
        F.max("chain_rows").alias("longest_chain"),
        count_if(is_run).alias("runs"),
        sum_if(is_run, "chain_rows").alias("run_rows"),
    )


def summarize_machines(logs: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Summarize lines, votes, gaps and longest chain per series, including series with no votes."""
    vote_cols = ("votos", "first_vote", "last_vote")
    gap_cols = ("min_gap", "median_gap", "max_gap", "short_gaps", "longest_chain")
    return (
        logs.groupBy(*SERIES_KEY)
        .agg(count("*").alias("linhas"))
        .join(
            vote_profiles(logs, max_gap).select(*SERIES_KEY, *vote_cols, *gap_cols),
            list(SERIES_KEY),
            "left",
        )
        .fillna(0, ["votos", "short_gaps", "longest_chain"])
    )


def runs_versus_chance(
    logs: DataFrame, max_gap: int = MAX_GAP, min_count: int = MIN_COUNT
) -> DataFrame:
    """Compare observed runs with the number expected if each series' gaps were randomly ordered.

    A run starts at a series' first gap or after any long gap if the next ``min_count + 1`` gaps
    are all short. That probability is computed as a product of ratios to avoid overflow.
    """
    profiles = vote_profiles(logs, max_gap, min_count)
    num_gaps = col("gaps")
    num_short = col("short_gaps")
    prob_all_short = math.prod(
        (num_short - i) / (num_gaps - i) for i in range(min_count + 1)
    )
    expected_runs = when(
        num_short > min_count, (num_gaps - num_short + 1) * prob_all_short
    ).otherwise(0.0)
    return profiles.groupBy(*STATE_ROUND).agg(
        *_sums("gaps", "short_gaps", "runs"),
        F.sum(expected_runs).alias("expected_runs"),
    )


def rank_rapid_machines(
    logs: DataFrame, top_n: int = 10, max_gap: int = MAX_GAP, min_gaps: int = MIN_GAPS
) -> DataFrame:
    """Return the ``top_n`` series by proportion of short gaps in each state and election round.

    Spark applies the limit in each task before the shuffle, so no task sorts an entire state.
    """
    rank_window = Window.partitionBy(*STATE_ROUND).orderBy(
        desc("short_share"), desc("short_gaps"), "arquivo"
    )
    return (
        compute_gap_profiles(logs, max_gap)
        .filter((col("gaps") >= min_gaps) & (col("short_gaps") > 0))
        .withColumn("short_share", col("short_gaps") / col("gaps"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(*STATE_ROUND, "place", "arquivo", "gaps", "short_gaps", "short_share")
    )


def compare_rounds(
    logs: DataFrame, max_gap: int = MAX_GAP, min_count: int = MIN_COUNT
) -> DataFrame:
    """Pivot each machine's votes, runs and median gap by election round for comparison."""

    def pivot_by_round(name: str, default: int | None) -> list[Column]:
        values = {
            round_number: F.max(when(col("turno") == round_number, col(name)))
            for round_number in ROUNDS
        }
        return [
            coalesce(value, lit(default)).alias(f"{name}_{round_number}")
            for round_number, value in values.items()
        ]

    return (
        vote_profiles(logs, max_gap, min_count)
        .groupBy("uf", "arquivo")
        .agg(
            *pivot_by_round("votos", 0),
            *pivot_by_round("runs", 0),
            *pivot_by_round("median_gap", None),
        )
        .withColumn("median_change", col("median_gap_2") - col("median_gap_1"))
    )


def score_pace_outliers(
    logs: DataFrame, threshold: float = 5.0, min_gaps: int = MIN_GAPS
) -> DataFrame:
    """Score each series' median gap in median absolute deviations (MAD) from its state's median.

    The state's median and MAD are computed from a histogram of median gaps, so no task holds all
    of its series. A series is flagged as an ``outlier`` if its absolute score exceeds ``threshold``.
    """
    machines = materialize(
        compute_gap_profiles(logs)
        .filter(col("gaps") >= min_gaps)
        .select(*SERIES_KEY, "median_gap")
    )
    histogram = machines.groupBy(*STATE_ROUND, "median_gap").count()
    state_window = Window.partitionBy(*STATE_ROUND)
    deviations = (
        with_cumulative_counts(histogram, STATE_ROUND, "median_gap", "count")
        .withColumn("state_median", percentile("median_gap", 50).over(state_window))
        .withColumn("deviation", F.abs(col("median_gap") - col("state_median")))
    )
    state_stats = (
        with_cumulative_counts(deviations, STATE_ROUND, "deviation", "count")
        .groupBy(*STATE_ROUND, "state_median")
        .agg(percentile("deviation", 50).alias("state_spread"))
    )
    score = try_divide(col("median_gap") - col("state_median"), col("state_spread"))
    # Safe to broadcast: one row per state and election round.
    return (
        machines.join(broadcast(state_stats), list(STATE_ROUND))
        .withColumn("score", score)
        .withColumn("outlier", coalesce(F.abs("score") > threshold, lit(False)))
    )


def roll_up_zones(
    logs: DataFrame, max_gap: int = MAX_GAP, min_count: int = MIN_COUNT
) -> DataFrame:
    """Roll up series, votes, short gaps and runs by zone, municipality, state and country."""
    levels = ["turno", "uf", "municipio", "zona"]
    return (
        vote_profiles(logs, max_gap, min_count)
        .withColumn("municipio", municipality(col("arquivo")))
        .withColumn("zona", electoral_zone(col("arquivo")))
        .groupingSets([levels[:depth] for depth in range(1, len(levels) + 1)], *levels)
        .agg(count("*").alias("series"), *_sums("votos", "short_gaps", "runs"))
        .fillna(ALL)
    )


def draw_audit_sample(logs: DataFrame, seed: int = 2022, one_in: int = 20) -> DataFrame:
    """Draw a sample of the series with votes, stratified by state and election round.

    Each stratum contributes ``1 / one_in`` of its series, rounded up. Those with the lowest SHA-256
    of ``{seed}|{turno}|{arquivo}`` are selected, so the sample is reproducible without Spark.
    ``weight`` is the number of series that each sampled series represents.
    """
    check_positive(one_in=one_in)
    sample_hash = sha2(concat_ws("|", lit(seed), "turno", "arquivo"), 256)
    votes_by_series = filter_counted_votes(logs).groupBy(*SERIES_KEY)
    series = materialize(
        votes_by_series.agg(sample_hash.alias("ticket"), count("*").alias("votos"))
    )
    sample_sizes = series.groupBy(*STATE_ROUND).agg(
        count("*").alias("population"), ceil(count("*") / one_in).alias("drawn")
    )
    # Safe to broadcast: one row per state and election round.
    return (
        with_row_number(series, STATE_ROUND, ["ticket"], "place")
        .join(broadcast(sample_sizes), list(STATE_ROUND))
        .filter(col("place") <= col("drawn"))
        .select(*series.columns, (col("population") / col("drawn")).alias("weight"))
    )


def _aggregate_series_stats(
    gaps: DataFrame, max_gap: int, *extra_aggs: Column
) -> DataFrame:
    """Aggregate rows in the ``compute_weighted_gaps`` format into per-series statistics."""
    gap = col(GAP)
    non_null_gap_weight = when(gap.isNotNull(), col(FREQUENCY))
    return (
        with_cumulative_counts(gaps, SERIES_KEY, GAP, non_null_gap_weight)
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum(FREQUENCY).alias("votos"),
            (F.sum(FREQUENCY) - 1).alias("gaps"),
            F.min(gap).alias("min_gap"),
            percentile(GAP, 50).alias("median_gap"),
            F.max(gap).alias("max_gap"),
            sum_if(gap == 0, FREQUENCY).alias("zero_gaps"),
            sum_if(gap <= max_gap, FREQUENCY).alias("short_gaps"),
            sum_if(gap > PAUSE_GAP, FREQUENCY).alias("pauses"),
            *extra_aggs,
        )
    )


def _sums(*col_names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in col_names]
