"""Compute exact quantiles from a frequency table.

Gaps are whole seconds within a day, so a group has at most 86,400 distinct values regardless of
its row count. Pre-aggregating them makes exact quantiles cheaper than a sketch over the raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def with_cumulative_counts(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: Column | str,
) -> DataFrame:
    """Add each group's cumulative count in value order (``up_to``) and its ``total`` count."""
    group_window = Window.partitionBy(*group_cols)
    return counts.withColumns(
        {
            "up_to": F.sum(count_col).over(group_window.orderBy(value_col)),
            "total": F.sum(count_col).over(group_window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return a nearest-rank percentile aggregate over the output of ``with_cumulative_counts``.

    There is no interpolation, so the median is the lower of two middle values.
    """
    return F.min(when(col("up_to") * 100 >= col("total") * percent, col(value_col)))
