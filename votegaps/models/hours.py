"""Estimate hour-of-day effects on voting pace, controlling for differences between machines."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, log, struct

from votegaps.election import IDLE_GAP
from votegaps.operators.gaps import compute_weighted_gaps
from votegaps.schemas import FREQUENCY, GAP, SERIES_KEY

_FACTORS_SCHEMA = "turno int, hora int, gaps bigint, factor double"


def fit_hour_effects(logs: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit each hour's multiplicative effect on non-idle gaps. A factor above 1 means slower.

    The log gap is modelled as a per-series intercept plus an hour effect, fitted by least squares
    with a ridge ``penalty`` on the effects. The intercepts, one per machine, are eliminated in closed
    form: each series contributes to the normal equations for the 24 hours, which are solved exactly.
    """

    def solve(key: tuple, entries: pd.DataFrame) -> pd.DataFrame:
        diagonal = entries[entries["hora"] == entries["other"]].sort_values("hora")
        absorbed = entries.pivot(
            index="hora", columns="other", values="absorbed"
        ).fillna(0)
        matrix = np.diag(diagonal["gaps"] + penalty) - absorbed.to_numpy()
        effects = np.linalg.solve(matrix, diagonal["excess"].to_numpy())
        # The effects should sum to zero; centring removes the rounding error a weak penalty allows.
        factors = np.exp(effects - effects.mean())
        return diagonal[["turno", "hora", "gaps"]].assign(factor=factors)

    equations = _build_normal_equations(_aggregate_series_hours(logs))
    return equations.groupBy("turno").applyInPandas(solve, _FACTORS_SCHEMA)


def _aggregate_series_hours(logs: DataFrame) -> DataFrame:
    """Compute each series' mean log gap (``level``) and up to 24 hourly totals (``hours``)."""
    gap, count = col(GAP), col(FREQUENCY)
    return (
        compute_weighted_gaps(logs)
        .where(gap.between(1, IDLE_GAP))
        .groupBy(*SERIES_KEY, "hora")
        .agg(F.sum(count).alias("gaps"), F.sum(count * log(gap)).alias("log_sum"))
        .groupBy(*SERIES_KEY)
        .agg(
            collect_list(struct("hora", "gaps", "log_sum")).alias("hours"),
            F.sum("gaps").alias("all_gaps"),
            (F.sum("log_sum") / F.sum("gaps")).alias("level"),
        )
    )


def _build_normal_equations(series_stats: DataFrame) -> DataFrame:
    """Build the entries of each election round's 24 by 24 system of normal equations.

    On the diagonal, ``gaps`` counts the hour's gaps and ``excess`` sums their residuals from the
    series' mean log gap. ``absorbed`` is how much of the ``other`` hour's effect the per-series
    intercepts absorb.
    """
    hour, other_hour = col("hour"), col("other")
    return (
        series_stats.withColumn("hour", explode("hours"))
        .withColumn("other", explode("hours"))
        .groupBy("turno", hour["hora"].alias("hora"), other_hour["hora"].alias("other"))
        .agg(
            F.sum(hour["gaps"]).alias("gaps"),
            F.sum(hour["log_sum"] - hour["gaps"] * col("level")).alias("excess"),
            F.sum(hour["gaps"] * (other_hour["gaps"] / col("all_gaps"))).alias(
                "absorbed"
            ),
        )
    )
