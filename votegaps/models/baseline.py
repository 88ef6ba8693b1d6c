"""Estimate each state's baseline voting pace by sigma clipping."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame

from votegaps.election import check_positive
from votegaps.operators.gaps import count_gaps
from votegaps.schemas import FREQUENCY, GAP, STATE_ROUND

_BASELINE_SCHEMA = (
    "uf string, turno int, gaps bigint, kept bigint, passes int, mean_gap double, "
    "stddev_gap double, max_gap bigint"
)


def compute_clipped_gap_baseline(logs: DataFrame, deviations: int = 3) -> DataFrame:
    """Sigma-clip outlier gaps until convergence and summarise the remaining gaps.

    The votes are read once, regardless of the number of passes: each pass runs on the state's gap
    histogram, which has at most 86,400 rows.
    """
    check_positive(deviations=deviations)

    def sigma_clip(key: tuple, histogram: pd.DataFrame) -> pd.DataFrame:
        # Use Python integers so that rounding cannot drop a gap exactly on the threshold.
        gaps = histogram[GAP].to_numpy(object)
        counts = histogram[FREQUENCY].to_numpy(object)
        initial_count, passes = counts.sum(), 0
        while True:
            gap_count = counts.sum()
            gap_sum = counts.dot(gaps)
            scaled_variance = gap_count * counts.dot(gaps**2) - gap_sum**2
            is_inlier = (
                gap_count * gaps - gap_sum
            ) ** 2 <= deviations**2 * scaled_variance
            if is_inlier.all():
                stats = (
                    gap_sum / gap_count,
                    math.sqrt(scaled_variance) / gap_count,
                    gaps.max(),
                )
                return pd.DataFrame([(*key, initial_count, gap_count, passes, *stats)])
            gaps = gaps[is_inlier]
            counts = counts[is_inlier]
            passes = passes + 1

    return (
        count_gaps(logs, *STATE_ROUND)
        .groupBy(*STATE_ROUND)
        .applyInPandas(sigma_clip, _BASELINE_SCHEMA)
    )
