"""Maintenance jobs for the log table: reload, merge and deduplicate."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from votegaps.election import ROUNDS, STATES, Scope
from votegaps.functions.records import in_state_rounds
from votegaps.operators.ids import (
    offset_ids,
    get_max_ids,
    filter_appended_rows,
    stage_logs,
)
from votegaps.operators.parse import is_rejected
from votegaps.operators.quality import deduplicate, measure_deduplication_impact
from votegaps.operators.requests import (
    LOAD_COMMAND,
    get_requested_state_rounds,
    validate_requests,
)
from votegaps.operators.resends import find_new_records
from votegaps.operators.state_rounds import collect_states
from votegaps.plans.load import load_logs
from votegaps.scratch import materialize, scratch_scope
from votegaps.session import run_concurrently
from votegaps.sources.warehouse import LOG_LINEAGE_COLUMNS, Warehouse

_LOG = logging.getLogger(__name__)


def serve_load_requests(
    requests: DataFrame,
    log_files: DataFrame,
    warehouse: Warehouse,
    states: Iterable[str] = STATES,
) -> list[tuple[str, int]]:
    """Process all valid load requests in one job, and return the reloaded ``(uf, turno)`` pairs.

    Invalid requests are rejected with a warning before loading starts and do not block the others.
    """
    validated = validate_requests(
        requests.filter(col("comando") == LOAD_COMMAND), states
    )
    # Collects at most one row per request argument that can fail validation.
    for argument, rejected_count in (
        validated.dropna(subset="erro").groupBy("erro").count().collect()
    ):
        _LOG.warning("refused %d load requests for their %s", rejected_count, argument)
    pairs = get_requested_state_rounds(validated, LOAD_COMMAND)
    load_logs(log_files, warehouse, pairs)
    return pairs


def merge_logs(log_files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append new lines from resent logs to the log table, and return the appended rows.

    Logs are cumulative, so most incoming lines already exist. Only the states in ``log_files`` are
    read, and existing rows are never rewritten. The merge is idempotent for both the log table and
    the quarantine.
    """
    in_resent_states = in_state_rounds(Scope.of(collect_states(log_files)).pairs)
    existing = warehouse.logs.read().filter(in_resent_states)
    max_ids = materialize(get_max_ids(existing))

    def append_lines(staged: DataFrame) -> None:
        warehouse.logs.append(
            offset_ids(find_new_records(existing, staged), max_ids), clustered=True
        )

    def append_rejects(staged: DataFrame) -> None:
        quarantine = warehouse.rejected_lines
        rejects = staged.filter(is_rejected()).withColumnRenamed(
            "log_id", "delivery_id"
        )
        quarantine.append(
            rejects.join(
                quarantine.read(), [*LOG_LINEAGE_COLUMNS, "linha"], "left_anti"
            )
        )

    with scratch_scope(warehouse.spark):
        resent = stage_logs(log_files)
        run_concurrently(
            warehouse.spark,
            [partial(append_lines, resent), partial(append_rejects, resent)],
        )
    return filter_appended_rows(warehouse.logs.read().filter(in_resent_states), max_ids)


def write_deduplicated(
    logs: DataFrame,
    target: Warehouse,
    ufs: Iterable[str] = STATES,
    turnos: Iterable[int] = ROUNDS,
) -> DataFrame:
    """Write deduplicated ``logs`` to another warehouse, and return the deduplication impact."""
    pairs = Scope.of(ufs, turnos).pairs
    source_logs = logs.filter(in_state_rounds(pairs))
    target.logs.replace(deduplicate(source_logs), pairs)
    return measure_deduplication_impact(
        source_logs, target.logs.read().filter(in_state_rounds(pairs))
    )
