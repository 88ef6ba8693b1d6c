"""Nationwide loads that can resume after an interruption.

A state is marked complete only after its rows and quarantine records are written, and loading it
overwrites any partial output from an interrupted attempt. A restart therefore needs only the
warehouse, never rewrites a completed state, and produces the same result as an uninterrupted load.

States are loaded in batches of ``states_per_step``. Smaller batches lose less work when interrupted
but scan the input more often.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    when,
)

from votegaps.election import ROUNDS, STATES, Scope, check_positive
from votegaps.operators.state_rounds import collect_state_rounds
from votegaps.plans.load import LOADED, load_bundles, load_logs
from votegaps.schemas import STATE_ROUND
from votegaps.session import create_local_dataframe
from votegaps.sources.warehouse import Warehouse

_LOG = logging.getLogger(__name__)


def resume_bundle_load(
    bundles: DataFrame,
    warehouse: Warehouse,
    ufs: Iterable[str] = STATES,
    turnos: Iterable[int] = ROUNDS,
    states_per_step: int = len(STATES),
) -> dict[str, str]:
    """Run ``load_bundles`` for states whose latest load failed, was interrupted or never started.

    Returns each state's outcome from this load or an earlier one.
    """
    scope = Scope.of(ufs, turnos)
    check_positive(states_per_step=states_per_step)
    loaded_pairs = _get_loaded_state_rounds(warehouse)
    pending = sorted(
        {uf for uf, turno in scope.pairs if (uf, turno) not in loaded_pairs}
    )
    _LOG.info("%d of %d states are still to load", len(pending), len(scope.ufs))
    outcomes = dict.fromkeys(scope.ufs, LOADED)
    for batch in _batch_states(pending, states_per_step):
        outcomes |= load_bundles(bundles, warehouse, batch, scope.turnos)
    return outcomes


def resume_load(
    log_files: DataFrame,
    warehouse: Warehouse,
    ufs: Iterable[str] = STATES,
    states_per_step: int = len(STATES),
) -> list[str]:
    """Load both election rounds from log files for states not completed by an earlier attempt.

    Returns the states loaded by this attempt.
    """
    scope = Scope.of(ufs)
    check_positive(states_per_step=states_per_step)
    progress = warehouse.load_progress
    last_attempt, completed = (
        progress.read().agg(F.max("attempt"), collect_set("uf")).first()
    )
    attempt = (last_attempt or 0) + 1

    def record_progress(states: Sequence[str | None]) -> None:
        entries = [(attempt, uf) for uf in states]
        progress.append(
            create_local_dataframe(warehouse.spark, entries, progress.schema)
        )

    # A null state marks the start of the attempt, so it is counted even if no state completes.
    record_progress([None])
    pending = [uf for uf in scope.ufs if uf not in completed]
    _LOG.info(
        "attempt %d has %d of %d states to load", attempt, len(pending), len(scope.ufs)
    )
    for batch in _batch_states(pending, states_per_step):
        load_logs(log_files, warehouse, Scope.of(batch).pairs)
        record_progress(batch)
    return pending


def get_completed_states(warehouse: Warehouse) -> DataFrame:
    """Return log statistics for both election rounds of each state completed by ``resume_load``."""
    logs = warehouse.logs.read()
    log_stats = logs.groupBy(*STATE_ROUND).agg(
        count("*").alias("linhas"),
        count_if("voto_computado").alias("votos"),
        F.max("id").alias("max_id"),
    )
    return (
        warehouse.load_progress.read()
        .dropna(subset="uf")
        .select("uf", explode(lit(list(ROUNDS))).alias("turno"), "attempt")
        .join(log_stats, list(STATE_ROUND), "left")
        .fillna(0, ["linhas", "votos"])
    )


def _get_loaded_state_rounds(warehouse: Warehouse) -> list[tuple[str, int]]:
    """Return the ``(uf, turno)`` pairs whose latest event is a successful load."""
    start_events = warehouse.load_starts.read()
    events = warehouse.load_history.read().unionByName(
        start_events, allowMissingColumns=True
    )
    last_success_at = F.max(when(col("status") == LOADED, col("ended_at")))
    is_current = last_success_at == F.max(coalesce("ended_at", "started_at"))
    return collect_state_rounds(
        events.groupBy(*STATE_ROUND).agg(is_current.alias("done")).filter("done")
    )


def _batch_states(states: list[str], batch_size: int) -> list[list[str]]:
    return [
        states[start : start + batch_size]
        for start in range(0, len(states), batch_size)
    ]
