"""Incrementally refresh the stored gap histogram and its reports."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from votegaps.election import ROUNDS, STATES, Scope
from votegaps.functions.records import in_state_rounds
from votegaps.operators.gaps import gap_histogram
from votegaps.operators.ids import get_max_ids, filter_appended_rows
from votegaps.operators.joins import join_lookup
from votegaps.operators.state_rounds import create_state_rounds_df, collect_state_rounds
from votegaps.schemas import FREQUENCY, GAP, SERIES_KEY, STATE_ROUND
from votegaps.scratch import materialize, scratch_scope
from votegaps.session import create_local_dataframe
from votegaps.sources.reports import HISTOGRAM_REPORT, write_reports
from votegaps.sources.warehouse import Warehouse

_LOG = logging.getLogger(__name__)

_BUCKET = (*STATE_ROUND, GAP)


def rebuild_histogram(
    logs: DataFrame,
    warehouse: Warehouse,
    ufs: Iterable[str] = STATES,
    turnos: Iterable[int] = ROUNDS,
) -> None:
    """Fully recompute the histogram table and write its reports."""
    pairs = Scope.of(ufs, turnos).pairs
    votes = logs.filter(in_state_rounds(pairs) & col("voto_computado"))
    with scratch_scope(warehouse.spark):
        histogram = materialize(_with_max_id(gap_histogram(votes), get_max_ids(votes)))
        _replace_histogram(histogram, warehouse, pairs)


def mark_stale(warehouse: Warehouse, pairs: Sequence[tuple[str, int]]) -> None:
    """Invalidate the histogram counts of ``(uf, turno)`` partitions that are being overwritten."""
    histogram = warehouse.histogram
    if histogram.exists():
        stale_markers = [(uf, turno, None, None, None) for uf, turno in pairs]
        histogram.append(
            create_local_dataframe(warehouse.spark, stale_markers, histogram.schema)
        )


def refresh_histogram(logs: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update the stored histogram with newly appended rows, and return the changed buckets.

    A new vote can split a gap or become the first vote of its series. Histograms for the affected
    series are therefore computed with and without the new votes, and the delta is merged into the
    stored buckets: changed buckets are updated, new ones inserted and empty ones deleted.
    Partitions overwritten by a load are fully recomputed. Only the states and election rounds that
    changed are rewritten, and repeating the refresh is a no-op.
    """
    is_stale_marker = col("highest_id").isNull()
    histogram = warehouse.histogram.read()
    stored_buckets = histogram.filter(~is_stale_marker)
    stale_pairs = collect_state_rounds(histogram.filter(is_stale_marker))
    valid_buckets = stored_buckets.filter(~in_state_rounds(stale_pairs))
    high_watermarks = materialize(
        valid_buckets.select(*STATE_ROUND, "highest_id").distinct()
    )

    votes = logs.filter("voto_computado")
    changed_series = materialize(
        filter_appended_rows(votes, high_watermarks)
        .groupBy(*SERIES_KEY)
        .agg(F.max("id").alias("id"))
    )
    pairs = sorted({*collect_state_rounds(changed_series), *stale_pairs})
    current_votes = join_lookup(
        votes.filter(in_state_rounds(pairs)), changed_series, SERIES_KEY, "left_semi"
    )
    previous_votes = _with_max_id(current_votes, high_watermarks).filter(
        col("id") <= col("highest_id")
    )

    buckets = (
        _to_signed_counts(stored_buckets, old=1)
        .union(_to_signed_counts(valid_buckets, new=1))
        .filter(in_state_rounds(pairs))
        .union(_to_signed_counts(gap_histogram(previous_votes), new=-1))
        .union(_to_signed_counts(gap_histogram(current_votes), new=1))
        .groupBy(*_BUCKET)
        .agg(F.sum("old").alias("old_frequencia"), F.sum("new").alias("new_frequencia"))
    )
    buckets = materialize(_with_max_id(buckets, get_max_ids(changed_series)))
    non_empty_buckets = buckets.withColumnRenamed("new_frequencia", FREQUENCY).filter(
        col(FREQUENCY) > 0
    )
    _replace_histogram(non_empty_buckets, warehouse, pairs)
    _LOG.info("refreshed the histograms of %d pairs of state and turno", len(pairs))
    return buckets.filter(col("old_frequencia") != col("new_frequencia")).drop(
        "highest_id"
    )


def _to_signed_counts(histogram: DataFrame, old: int = 0, new: int = 0) -> DataFrame:
    """Return each bucket's contribution to the old and new totals, using the given signs."""
    count = col(FREQUENCY)
    return histogram.select(
        *_BUCKET, (count * old).alias("old"), (count * new).alias("new")
    )


def _with_max_id(rows: DataFrame, max_ids: DataFrame) -> DataFrame:
    # Safe to broadcast: there is only one row per state and election round.
    return rows.join(broadcast(max_ids), list(STATE_ROUND), "left")


def _replace_histogram(
    histogram: DataFrame, warehouse: Warehouse, pairs: Sequence[tuple[str, int]]
) -> None:
    """Write the reports, then the table, so the next refresh retries both if interrupted."""
    write_reports(
        HISTOGRAM_REPORT,
        histogram,
        create_state_rounds_df(warehouse.spark, pairs),
        warehouse.root,
    )
    warehouse.histogram.replace(histogram, pairs)
