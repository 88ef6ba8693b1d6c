"""Predict a machine's pace in the runoff from its pace in the first election round."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    try_element_at,
    when,
)

from votegaps.election import MIN_GAPS, check_positive
from votegaps.functions.numbers import log_scale_bucket
from votegaps.operators.machines import compute_gap_profiles
from votegaps.scratch import materialize

# The loss is quadratic for residuals up to this many seconds and linear beyond that.
_HUBER_DELTA_SECONDS = 5.0
_IRLS_ITERATIONS = 30

# A state's correction is shrunk by half when it is estimated from this many machines.
_STATE_SHRINKAGE = 100

_MODEL_SCHEMA = (
    "held_out int, intercept double, slope double, by_state map<string, double>"
)


def predict_runoff_pace(
    logs: DataFrame, n_folds: int = 10, min_gaps: int = MIN_GAPS
) -> DataFrame:
    """Return each machine's median gap in turno 2 and its out-of-fold prediction.

    The model is a linear regression on the turno 1 median plus a per-state correction. It uses Huber
    loss so that the outliers it should expose do not bias the fit. Machines are hashed into folds by
    name, and each fold is predicted by a model trained on the others. Training uses counts binned by
    the two medians rather than individual machines. With no training data, the prediction falls back
    to the turno 1 median.
    """
    check_positive(folds=n_folds)
    first_gap = col("first_gap")
    actual_gap = col("actual_gap")
    machines = materialize(
        compute_gap_profiles(logs)
        .where(col("gaps") >= min_gaps)
        .groupBy("uf", "arquivo")
        .agg(
            _median_gap_for_round(1).alias("first_gap"),
            _median_gap_for_round(2).alias("actual_gap"),
        )
        .dropna()
        .withColumn("fold", pmod(F.hash("uf", "arquivo"), lit(n_folds)))
    )
    models = (
        machines.groupBy(
            "fold",
            "uf",
            log_scale_bucket(first_gap).alias("x"),
            log_scale_bucket(actual_gap).alias("y"),
        )
        .agg(
            count("*").alias("n"),
            avg(first_gap).alias("first"),
            avg(actual_gap).alias("actual"),
        )
        .withColumn(
            "held_out", explode(array_remove(lit([*range(n_folds)]), col("fold")))
        )
        .groupBy("held_out")
        .applyInPandas(_fit_fold, _MODEL_SCHEMA)
    )
    correction = coalesce(try_element_at("by_state", "uf"), lit(0))
    prediction = coalesce(
        col("intercept") + col("slope") * first_gap + correction, first_gap
    )
    # The broadcast table has one row per fold.
    return machines.join(
        broadcast(models), col("fold") == col("held_out"), "left"
    ).select(
        "uf", "arquivo", actual_gap, greatest(prediction, lit(0)).alias("predicted_gap")
    )


def _median_gap_for_round(turno: int) -> Column:
    return F.max(when(col("turno") == turno, col("median_gap")))


def _fit_fold(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    """Fit one fold's model by iteratively reweighted least squares on the other folds' grid cells."""
    # Fix the summation order so that even rounding is independent of the held-out machines.
    cells = cells.sort_values(["fold", "uf", "x", "y"])
    first_gap, actual_gap, counts = (
        cells[name].to_numpy(float) for name in ("first", "actual", "n")
    )
    weights = counts
    for _ in range(_IRLS_ITERATIONS):
        centred = first_gap - np.average(first_gap, weights=weights)
        slope = (
            (weights * centred) @ actual_gap / (weights @ centred**2)
            if np.ptp(first_gap)
            else 1.0
        )
        intercept = np.average(actual_gap - slope * first_gap, weights=weights)
        residuals = actual_gap - intercept - slope * first_gap
        weights = counts / np.maximum(np.abs(residuals) / _HUBER_DELTA_SECONDS, 1)
    state_totals = (
        cells.assign(pull=weights * residuals, weight=weights).groupby("uf").sum()
    )
    state_corrections = state_totals["pull"] / (
        state_totals["weight"] + _STATE_SHRINKAGE
    )
    return pd.DataFrame([(*key, intercept, slope, state_corrections.to_dict())])
