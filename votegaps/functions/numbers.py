"""Aggregation and bucketing helpers for frequency tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, log1p, when


def sum_if(condition: Column, column_name: str) -> Column:
    """Sum a column over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(when(condition, col(column_name)).otherwise(0))


def log_scale_bucket(value: Column) -> Column:
    """Return the log-scale bucket of a non-negative value, using steps of about 3%.

    Only 0 maps to bucket 0. A day's seconds span 365 buckets, and all 64-bit integers 1,400.
    """
    return ceil(log1p(value) * 32)
