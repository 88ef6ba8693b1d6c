"""Summaries and comparisons of gap distributions, all computed from gap histograms."""

from __future__ import annotations

from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, min_by, struct, when

from votegaps.election import MAX_GAP
from votegaps.functions.numbers import sum_if
from votegaps.operators.gaps import count_gaps
from votegaps.operators.quantiles import percentile, with_cumulative_counts
from votegaps.schemas import ALL, FREQUENCY, GAP, NO_GAP, STATE_ROUND


def compute_gap_percentiles(logs: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Compute the gap mean, mode and exact percentiles per election round, by state and nationally."""
    gap, count = col(GAP), col(FREQUENCY)
    counts = _with_national_rows(count_gaps(logs, *STATE_ROUND))
    return (
        with_cumulative_counts(counts, STATE_ROUND, GAP, FREQUENCY)
        .groupBy(*STATE_ROUND)
        .agg(
            F.sum(count).alias("gaps"),
            sum_if(gap <= max_gap, FREQUENCY).alias("short_gaps"),
            (F.sum(gap * count) / F.sum(count)).alias("mean_gap"),
            min_by(gap, struct(-count, gap)).alias("mode_gap"),
            *_percentile_columns(1, 50, 90, 99),
            F.max(gap).alias("max_gap"),
        )
    )


def compute_hourly_gap_quantiles(logs: DataFrame) -> DataFrame:
    """Compute p50, p90 and p99 of the gaps that end in each hour, per state and nationally."""
    group_keys = (*STATE_ROUND, "hora")
    counts = _with_national_rows(count_gaps(logs, *group_keys))
    return (
        with_cumulative_counts(counts, group_keys, GAP, FREQUENCY)
        .groupBy(*group_keys)
        .agg(F.sum(FREQUENCY).alias("gaps"), *_percentile_columns(50, 90, 99))
    )


def build_national_histogram(histogram: DataFrame) -> DataFrame:
    """Sum the state histograms per election round. First votes are excluded from the shares."""
    is_gap = col(GAP) != NO_GAP
    counts = histogram.groupBy("turno", GAP).agg(
        F.sum(FREQUENCY).alias(FREQUENCY), F.count("*").alias("ufs")
    )
    return with_cumulative_counts(
        counts, ["turno"], GAP, when(is_gap, col(FREQUENCY))
    ).select(
        *counts.columns,
        when(is_gap, col(FREQUENCY) / col("total")).alias("share"),
        when(is_gap, col("up_to") / col("total")).alias("cumulative_share"),
    )


def state_gap_distance(logs: DataFrame) -> DataFrame:
    """Compute pairwise Kolmogorov-Smirnov distances between states' gaps in each election round.

    A task compares 28 histograms, whose size does not depend on the number of votes.
    """
    schema = "turno int, uf_a string, uf_b string, gaps_a bigint, gaps_b bigint, distance double"
    return (
        count_gaps(logs, *STATE_ROUND)
        .groupBy("turno")
        .applyInPandas(_compute_ks_distances, schema)
    )


def _compute_ks_distances(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
    by_state = (
        counts.pivot(index=GAP, columns="uf", values=FREQUENCY)
        .fillna(0)
        .astype("int64")
    )
    totals = by_state.sum()
    cdfs = by_state.cumsum() / totals
    return pd.DataFrame(
        (*key, a, b, totals[a], totals[b], (cdfs[a] - cdfs[b]).abs().max())
        for a, b in combinations(sorted(by_state.columns), 2)
    )


def _percentile_columns(*percents: int) -> list[Column]:
    return [percentile(GAP, percent).alias(f"p{percent:02}") for percent in percents]


def _with_national_rows(counts: DataFrame) -> DataFrame:
    """Add national totals to the per-state counts, with ``uf`` set to ``ALL``."""
    group_keys = [name for name in counts.columns if name != FREQUENCY]
    exploded = counts.withColumn("uf", explode(array("uf", lit(ALL))))
    return exploded.groupBy(*group_keys).agg(F.sum(FREQUENCY).alias(FREQUENCY))
