"""Assign log table ids: consecutive from 1, in load order per state and election round.

Ids are deterministic for the same logs. Whole logs are range-partitioned by load order, but their
lines are never shuffled: each task parses its partition and stages the lines in the shared folder.
A line's id is then its position in the partition plus the row count of earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, when

from votegaps.election import ELECTION, Election
from votegaps.operators.ordering import (
    number_materialized_rows,
    range_partition,
    materialize_sorted,
)
from votegaps.operators.parse import is_accepted, is_rejected, validate_logs
from votegaps.schemas import LINE_FIELDS, STATE_ROUND

# Load order within a state, for standalone logs and bundled logs respectively.
LOG_ORDER = ("member_name", "entry_no", "log_id")
BUNDLE_ORDER = ("member_name", "bundle_id", "entry_no")


def stage_logs(log_files: DataFrame, election: Election = ELECTION) -> DataFrame:
    """Validate all log lines once and materialize them for the log table, quarantine and audit.

    An empty log produces one row with a null ``linha``.
    """
    return _stage_lines(
        _repartition_by_load_order(log_files).drop("received_at"), LOG_ORDER, election
    )


def stage_bundles(unpacked_df: DataFrame, election: Election = ELECTION) -> DataFrame:
    """Like ``stage_logs``, but for ``unpack_bundles`` output, which is already in load order."""
    return _stage_lines(unpacked_df.drop("entry_name", "depth"), BUNDLE_ORDER, election)


def get_accepted_with_ids(staged_df: DataFrame) -> DataFrame:
    """Filter staged lines to the accepted ones and assign each an ``id``."""
    return number_materialized_rows(staged_df.filter(is_accepted()), STATE_ROUND, "id")


def assign_ids(log_files: DataFrame) -> DataFrame:
    """Compute the ``id`` that a load assigns to each accepted line, without staging line text."""
    sort_cols = [*STATE_ROUND, *LOG_ORDER, "linha"]
    accepted_df = (
        validate_logs(_repartition_by_load_order(log_files))
        .filter(is_accepted())
        .select(*sort_cols)
    )
    numbered_df = get_accepted_with_ids(materialize_sorted(accepted_df, sort_cols))
    return numbered_df.select("log_id", "linha", *STATE_ROUND, "id")


def get_max_ids(logs: DataFrame) -> DataFrame:
    """Return ``highest_id`` per state and election round, a result small enough to broadcast."""
    return logs.groupBy(*STATE_ROUND).agg(F.max("id").alias("highest_id"))


def offset_ids(df: DataFrame, max_ids: DataFrame) -> DataFrame:
    """Offset 1-based ids so that they continue after those from ``get_max_ids``."""
    new_id = col("id") + coalesce("highest_id", lit(0))
    joined_df = df.join(broadcast(max_ids), list(STATE_ROUND), "left")
    return joined_df.withColumn("id", new_id).select(*df.columns)


def filter_appended_rows(logs: DataFrame, max_ids: DataFrame) -> DataFrame:
    """Return the rows appended after the high-water marks from ``get_max_ids``."""
    is_new = col("highest_id").isNull() | (col("id") > col("highest_id"))
    joined_df = logs.join(broadcast(max_ids), list(STATE_ROUND), "left")
    return joined_df.filter(is_new).select(*logs.columns)


def _repartition_by_load_order(log_files: DataFrame) -> DataFrame:
    return range_partition(log_files, ["uf", *LOG_ORDER])


def _stage_lines(
    logs: DataFrame, sort_cols: Sequence[str], election: Election
) -> DataFrame:
    """Validate and stage lines, keeping raw text only if rejected and fields only if accepted.

    Accepted lines sort last in each file, so scans for rejects and errors can skip their pages.
    """
    validated_df = validate_logs(logs, keep_empty=True, election=election).withColumns(
        {
            "registro": when(is_rejected(), col("registro")),
            **{name: when(is_accepted(), col(name)) for name in LINE_FIELDS},
        }
    )
    return materialize_sorted(validated_df, ["turno", "uf", *sort_cols, "linha"])
