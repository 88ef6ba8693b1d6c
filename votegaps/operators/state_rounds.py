"""Convert states and election rounds between DataFrames and Python lists.

Collecting to the driver is safe: a table of any size has at most 28 states and 56 state-round pairs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from votegaps.schemas import STATE_ROUND
from votegaps.session import create_local_dataframe


def collect_states(df: DataFrame) -> list[str]:
    """Return the distinct ``uf`` values in ``df``, sorted."""
    return sorted(row.uf for row in df.select("uf").distinct().collect())


def collect_state_rounds(df: DataFrame) -> list[tuple[str, int]]:
    """Return the distinct ``(uf, turno)`` pairs in ``df``, sorted."""
    return sorted(
        (row.uf, row.turno) for row in df.select(*STATE_ROUND).distinct().collect()
    )


def create_state_rounds_df(
    spark: SparkSession, pairs: Iterable[tuple[str, int]]
) -> DataFrame:
    """Create a DataFrame from ``(uf, turno)`` pairs."""
    return create_local_dataframe(spark, pairs, "uf string, turno int")
