"""Join strategies for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from votegaps.functions.clock import time_bucket_index
from votegaps.schemas import SERIES_KEY

# Broadcast threshold. Lookup rows hold a few numbers and at most a few 255-character names.
BROADCAST_ROWS = 250_000

# Target number of rows per key and salt bucket in a many-to-many join.
PAIRING_ROWS = 1_000


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table that is usually small but may grow with it.

    A small ``lookup_df`` is broadcast to avoid shuffling ``rows``; otherwise this falls back to
    ``join_skewed``. Unless its row count is passed as ``size``, ``lookup_df`` is counted, so it
    should be cheap to read.
    """
    if (lookup_df.count() if size is None else size) <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), list(join_keys), how)
    return join_skewed(rows, lookup_df, join_keys, how)


def join_skewed(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle join so that adaptive query execution (AQE) can split hot keys in ``rows``.

    By default, AQE handles skew only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. Joining on a temporary hash of the keys meets both
    conditions, and the hash sorts faster than names with a long common prefix.
    """
    left, right = (
        df.withColumn("_hash", xxhash64(*join_keys)) for df in (rows, lookup_df)
    )
    return left.join(right, ["_hash", *join_keys], how).drop("_hash")


def join_many_to_many(
    split: DataFrame, repeated: DataFrame, key: str, size: str
) -> DataFrame:
    """Run a salted many-to-many join that spreads each key's output across tasks.

    Both sides must have the key's row count in the column named by ``size``, which sets the number
    of salt buckets. ``split`` is hashed into the buckets and ``repeated`` is replicated to each.
    """
    num_salts = ceil(col(size) / PAIRING_ROWS)
    return split.withColumn("_share", pmod(xxhash64(*split.columns), num_salts)).join(
        repeated.withColumn("_share", explode(sequence(lit(0), num_salts - 1))),
        [key, size, "_share"],
    )


def join_periods(logs: DataFrame, periods: DataFrame, slot_seconds: int) -> DataFrame:
    """Range join log rows to the periods of the same series that contain them.

    A period runs from ``period_start`` to ``period_end``, inclusive. It is replicated to each time
    bucket it overlaps, which turns the range join into an equi-join and spreads a skewed series
    across buckets. Set ``slot_seconds`` to about the length of the shortest period.
    """
    first_bucket, last_bucket = (
        time_bucket_index(col(name), slot_seconds)
        for name in ("period_start", "period_end")
    )
    return (
        join_lookup(
            logs.withColumn("_slot", time_bucket_index(col("data_hora"), slot_seconds)),
            periods.withColumn("_slot", explode(sequence(first_bucket, last_bucket))),
            [*SERIES_KEY, "_slot"],
        )
        .filter(col("data_hora").between(col("period_start"), col("period_end")))
        .drop("_slot", "period_start", "period_end")
    )
