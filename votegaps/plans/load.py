"""Load bundles or individual logs into the log table and quarantine invalid input."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, current_timestamp, when

from votegaps.election import ELECTION, ROUNDS, STATES, Election, Scope
from votegaps.functions.records import in_state_rounds
from votegaps.operators.ids import get_accepted_with_ids, stage_bundles, stage_logs
from votegaps.operators.parse import is_rejected, validate_logs, line_count_aggregates
from votegaps.operators.state_rounds import create_state_rounds_df
from votegaps.plans.refresh import mark_stale
from votegaps.scratch import scratch_scope
from votegaps.session import create_local_dataframe, run_concurrently
from votegaps.sources.bundles import (
    BAD_UF,
    archive_faults,
    is_bundle,
    is_log,
    unpack_bundles,
)
from votegaps.sources.tables import scans_for_sorting
from votegaps.sources.warehouse import LOG_LINEAGE_COLUMNS, Warehouse

_LOG = logging.getLogger(__name__)

# Possible load outcomes for a state.
LOADED = "loaded"
FAILED = "failed"
MISSING = "missing"

# The quarantine partition for bundles without a valid state code.
_NO_STATE = "unknown"


def load_bundles(
    bundles: DataFrame,
    warehouse: Warehouse,
    ufs: Iterable[str] = STATES,
    turnos: Iterable[int] = ROUNDS,
    election: Election = ELECTION,
) -> dict[str, str]:
    """Overwrite the given states and election rounds of the log table from ZIP bundles.

    ``bundles`` is a table of ZIP files or the result of ``read_bundles``. A state is ``MISSING``
    if it has no bundle and ``FAILED`` if any of its bundles is not a readable ZIP; in both cases
    its existing rows are preserved. Bad archives and lines are quarantined without failing the
    load. Every archive is unpacked and parsed once. Returns the outcome for each state.
    """
    scope = Scope.of(ufs, turnos)
    spark = warehouse.spark
    start_events = create_state_rounds_df(spark, scope.pairs).withColumn(
        "started_at", current_timestamp()
    )
    record_start = partial(warehouse.load_starts.append, start_events)
    with scratch_scope(spark):
        unpack = partial(unpack_bundles, bundles.filter(col("uf").isin(*scope.ufs)))
        unpacked, _ = run_concurrently(spark, [unpack, record_start])
        staged = stage_bundles(unpacked, election)
        outcomes = dict.fromkeys(scope.ufs, MISSING) | _collect_outcomes(staged)
        loaded_scope = Scope.of(
            filter_states_by_outcome(outcomes, LOADED), scope.turnos
        )
        delivered_states = filter_states_by_outcome(outcomes, LOADED, FAILED)
        lines = staged.filter(is_log()).withColumnRenamed("bundle_id", "delivery_id")
        write_faults = partial(
            _write_archive_faults, archive_faults(staged), warehouse, delivered_states
        )
        run_concurrently(
            spark,
            [*_build_write_tasks(lines, warehouse, loaded_scope.pairs), write_faults],
        )
    # Write the history last, so a state is only marked as loaded once all its data is written.
    history = create_outcomes_df(spark, outcomes, scope.turnos)
    warehouse.load_history.append(history.withColumn("ended_at", current_timestamp()))
    _LOG.info(
        "loaded %d of %d states into %s",
        len(loaded_scope.ufs),
        len(scope.ufs),
        warehouse.root,
    )
    for uf in filter_states_by_outcome(outcomes, FAILED):
        _LOG.warning(
            "%s has a bundle that is not a readable ZIP, and keeps its stored rows", uf
        )
    return outcomes


def load_logs(
    log_files: DataFrame,
    warehouse: Warehouse,
    pairs: Iterable[tuple[str, int]],
    election: Election = ELECTION,
) -> None:
    """Overwrite the given ``(uf, turno)`` partitions of the log table from unpacked logs.

    A requested partition with no accepted lines is emptied. All other partitions are unchanged.
    """
    pairs = [pair for uf, turno in pairs for pair in Scope.of([uf], [turno]).pairs]
    with scratch_scope(warehouse.spark):
        staged = stage_logs(
            log_files.filter(col("uf").isin([uf for uf, _ in pairs])), election
        )
        lines = staged.withColumnRenamed("log_id", "delivery_id")
        run_concurrently(warehouse.spark, _build_write_tasks(lines, warehouse, pairs))
    _LOG.info("replaced %d pairs of state and turno in %s", len(pairs), warehouse.root)


def quarantine_archives(
    bundles: DataFrame, warehouse: Warehouse, states: Iterable[str] = STATES
) -> None:
    """Unpack all bundles without loading them, and overwrite the recorded archive faults."""
    states = list(states)
    faults = archive_faults(unpack_bundles(bundles, states, in_load_order=False))
    _write_archive_faults(faults, warehouse, [*states, _NO_STATE])


def quarantine_lines(
    log_files: DataFrame, warehouse: Warehouse, ufs: Iterable[str] = STATES
) -> None:
    """Validate the states' logs without loading them, and overwrite their quarantined lines."""
    lines = validate_logs(log_files.withColumnRenamed("log_id", "delivery_id"))
    _store_rejects(lines, warehouse, Scope.of(ufs).ufs)


def audit_line_counts(
    log_files: DataFrame, warehouse: Warehouse, ufs: Iterable[str] = STATES
) -> None:
    """Validate the states' logs without loading them, and overwrite their per-log line counts."""
    lines = validate_logs(
        log_files.withColumnRenamed("log_id", "delivery_id"), keep_empty=True
    )
    _write_line_counts(lines, warehouse, Scope.of(ufs).ufs)


def filter_states_by_outcome(outcomes: dict[str, str], *statuses: str) -> list[str]:
    """Return the states whose ``load_bundles`` outcome is one of ``statuses``."""
    return [uf for uf, status in outcomes.items() if status in statuses]


def create_outcomes_df(
    spark: SparkSession, outcomes: dict[str, str], turnos: Iterable[int]
) -> DataFrame:
    """Convert the result of ``load_bundles`` to one row per state and election round."""
    rows = [(uf, turno, outcomes[uf]) for uf, turno in Scope.of(outcomes, turnos).pairs]
    return create_local_dataframe(spark, rows, "uf string, turno int, status string")


def _collect_outcomes(staged: DataFrame) -> dict[str, str]:
    """Return the outcome of each state that has a bundle, collecting only one row per state."""
    fault_counts = (
        staged.filter(is_bundle()).groupBy("uf").agg(count("fault")).collect()
    )
    return {uf: FAILED if fault_count else LOADED for uf, fault_count in fault_counts}


def _build_write_tasks(
    staged: DataFrame, warehouse: Warehouse, pairs: Sequence[tuple[str, int]]
) -> list[Callable[[], None]]:
    """Build the write tasks for the log, quarantine and audit tables, which can run concurrently.

    Rejected lines and line counts cover entire logs, so they are overwritten per state regardless
    of which election round is loaded.
    """
    ufs = sorted({uf for uf, _ in pairs})
    return [
        partial(_write_records, staged, warehouse, pairs),
        partial(_store_rejects, staged, warehouse, ufs),
        partial(_write_line_counts, staged, warehouse, ufs),
    ]


def _write_records(
    staged: DataFrame, warehouse: Warehouse, pairs: Sequence[tuple[str, int]]
) -> None:
    mark_stale(warehouse, pairs)
    records = get_accepted_with_ids(staged.filter(in_state_rounds(pairs)))
    with scans_for_sorting(staged):
        warehouse.logs.replace(records, pairs, clustered=True)


def _store_rejects(lines: DataFrame, warehouse: Warehouse, ufs: Sequence[str]) -> None:
    rejects = lines.filter(col("uf").isin(*ufs) & is_rejected())
    warehouse.rejected_lines.replace(rejects, [(uf,) for uf in ufs])


def _write_line_counts(
    lines: DataFrame, warehouse: Warehouse, ufs: Sequence[str]
) -> None:
    counts = (
        lines.filter(col("uf").isin(*ufs))
        .groupBy(*LOG_LINEAGE_COLUMNS)
        .agg(*line_count_aggregates())
    )
    warehouse.line_counts.replace(counts, [(uf,) for uf in ufs])


def _write_archive_faults(
    faults: DataFrame, warehouse: Warehouse, states: Iterable[str]
) -> None:
    state = when(col("erro") == BAD_UF, _NO_STATE).otherwise(col("uf"))
    warehouse.archive_faults.replace(
        faults.withColumn("state", state), [(uf,) for uf in states]
    )
