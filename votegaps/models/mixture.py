"""Model gaps as a two-component mixture: a steady queue of voters, and all other gaps."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from votegaps.operators.gaps import count_gaps
from votegaps.schemas import FREQUENCY, GAP

# Initial parameters per component: weight, median gap and standard deviation of the log gap.
INITIAL_COMPONENTS = ((0.8, 60, 0.5), (0.2, 600, 1.0))

# Without a floor, a component could collapse onto a single integer gap value.
_MIN_STDDEV = 0.05

_COMPONENTS_SCHEMA = (
    "turno int, component int, weight double, median_gap double, log_stddev double"
)


def fit_gap_mixture(
    logs: DataFrame, n_iterations: int = 50, min_gaps: int = 100
) -> DataFrame:
    """Fit log-normal components to each election round's gaps by expectation-maximisation.

    Equal gaps get equal responsibilities, so fitting the gap histogram (at most 86,400 rows) is
    equivalent to fitting all gaps. Zero gaps are excluded because their logarithm is undefined.
    """

    def fit(key: tuple, histogram: pd.DataFrame) -> pd.DataFrame:
        counts = histogram[FREQUENCY].to_numpy(float)
        if counts.sum() < min_gaps:
            return pd.DataFrame()
        log_gaps = np.log(histogram[GAP].to_numpy(float))
        components = enumerate(
            zip(*_run_em(log_gaps, counts, n_iterations), strict=True), 1
        )
        return pd.DataFrame(
            (*key, component_id, *params) for component_id, params in components
        )

    histogram = count_gaps(logs, "turno").where(col(GAP) >= 1)
    return histogram.groupBy("turno").applyInPandas(fit, _COMPONENTS_SCHEMA)


def _run_em(
    log_gaps: np.ndarray, counts: np.ndarray, n_iterations: int
) -> tuple[np.ndarray, ...]:
    weight, median, stddev = np.array(INITIAL_COMPONENTS).T
    mean, samples = np.log(median), log_gaps[:, None]
    # Work in log space, because a narrow component's density underflows far from its mean.
    log_weight = np.log(weight)
    log_counts = np.log(counts)[:, None]
    for _ in range(n_iterations):
        log_density = log_weight - np.log(stddev) - ((samples - mean) / stddev) ** 2 / 2
        log_soft_counts = (
            log_counts
            + log_density
            - np.logaddexp.reduce(log_density, 1, keepdims=True)
        )
        log_mass = np.logaddexp.reduce(log_soft_counts, 0)
        sample_weights = np.exp(log_soft_counts - log_mass)
        log_weight = log_mass - np.log(counts.sum())
        mean = log_gaps @ sample_weights
        stddev = np.maximum(
            np.sqrt((sample_weights * (samples - mean) ** 2).sum(0)), _MIN_STDDEV
        )
    return np.exp(log_weight), np.exp(mean), stddev
