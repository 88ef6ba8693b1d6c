"""End-to-end study pipeline, from ZIP bundles to the histogram and run reports."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from votegaps.election import MAX_GAP, MIN_COUNT, ROUNDS, STATES, Scope, check_positive
from votegaps.functions.records import in_state_rounds
from votegaps.plans.load import (
    LOADED,
    load_bundles,
    create_outcomes_df,
    filter_states_by_outcome,
)
from votegaps.plans.publish import publish_histograms, publish_runs
from votegaps.schemas import FREQUENCY, GAP, NO_GAP, STATE_ROUND
from votegaps.session import run_concurrently
from votegaps.sources.warehouse import Warehouse


def run_study(
    bundles: DataFrame,
    warehouse: Warehouse,
    ufs: Iterable[str] = STATES,
    turnos: Iterable[int] = ROUNDS,
    max_gap: int = MAX_GAP,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Load the bundles, write both reports, and summarise each state and election round.

    Missing or failed states have no reports and zero counts, and do not block the other states.
    """
    scope = Scope.of(ufs, turnos)
    check_positive(max_gap=max_gap, min_count=min_count)
    outcomes = load_bundles(bundles, warehouse, scope.ufs, scope.turnos)
    loaded_scope = Scope.of(filter_states_by_outcome(outcomes, LOADED), scope.turnos)
    logs = warehouse.logs.read().filter(in_state_rounds(loaded_scope.pairs))
    publish_args = (logs, warehouse.root, loaded_scope.ufs, loaded_scope.turnos)
    publish_tasks = [
        partial(publish_histograms, *publish_args),
        partial(publish_runs, *publish_args, max_gap, min_count),
    ]
    histogram, runs = run_concurrently(warehouse.spark, publish_tasks)
    line_counts = logs.groupBy(*STATE_ROUND).agg(count("*").alias("linhas"))
    # The histogram counts each vote once, and each series with votes once in the NO_GAP bucket.
    vote_counts = histogram.groupBy(*STATE_ROUND).agg(
        F.sum(FREQUENCY).alias("votos"),
        F.sum(when(col(GAP) == NO_GAP, col(FREQUENCY))).alias("series"),
        count("*").alias("histogram_rows"),
    )
    summary = create_outcomes_df(warehouse.spark, outcomes, scope.turnos)
    for counts in (line_counts, vote_counts, runs.counts):
        summary = summary.join(counts, list(STATE_ROUND), "left")
    return summary.fillna(0)
