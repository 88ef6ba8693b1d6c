"""Compute the gap histogram and rapid run reports from the log table and write them as CSV."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from votegaps.election import MAX_GAP, MIN_COUNT, ROUNDS, STATES, Scope
from votegaps.functions.records import in_state_rounds
from votegaps.operators.gaps import gap_histogram
from votegaps.operators.requests import (
    HISTOGRAM_COMMAND,
    RUNS_COMMAND,
    get_requested_state_rounds,
    validate_requests,
)
from votegaps.operators.runs import find_rapid_runs, search_runs
from votegaps.operators.state_rounds import create_state_rounds_df
from votegaps.schemas import GAP, NO_GAP, STATE_ROUND
from votegaps.scratch import materialize
from votegaps.session import create_local_dataframe, run_concurrently
from votegaps.sources.reports import (
    FOLDED_RUNS_REPORT,
    HISTOGRAM_REPORT,
    RUNS_REPORT,
    ReportFormat,
    write_reports,
)

_LOG = logging.getLogger(__name__)

_RUN_COUNTS_SCHEMA = "uf string, turno int, runs bigint, run_rows bigint"

# Request outcomes, expressed as command exit codes.
EXIT_SUCCESS = 0
EXIT_INVALID = 2


@dataclass(frozen=True)
class PublishedRuns:
    """The reports' ``rows``, and the ``counts`` of runs and rows per state and election round."""

    rows: DataFrame
    counts: DataFrame


def publish_histograms(
    logs: DataFrame,
    root: str,
    ufs: Iterable[str] = STATES,
    turnos: Iterable[int] = ROUNDS,
    fold_names: bool = False,
) -> DataFrame:
    """Write ``frequencias/{uf}-{turno}t.csv`` under ``root``, and return the histograms."""
    pairs = Scope.of(ufs, turnos).pairs
    histogram = materialize(
        gap_histogram(logs.filter(in_state_rounds(pairs)), fold_names)
    )
    write_reports(
        HISTOGRAM_REPORT,
        histogram,
        create_state_rounds_df(logs.sparkSession, pairs),
        root,
    )
    return histogram


def publish_runs(
    logs: DataFrame,
    root: str,
    ufs: Iterable[str] = STATES,
    turnos: Iterable[int] = ROUNDS,
    max_gap: int = MAX_GAP,
    min_count: int = MIN_COUNT,
    drop_last_chain: bool = False,
    fold_names: bool = False,
) -> PublishedRuns:
    """Write ``sequencias/{uf}-{turno}t-{max_gap}s-{min_count}q.csv`` under ``root``.

    See ``find_rapid_runs`` for the options. With ``fold_names``, rows are ordered by normalized
    name. The number of runs in each report is both logged and returned.
    """
    pairs = Scope.of(ufs, turnos).pairs
    logs = logs.filter(in_state_rounds(pairs))
    runs = find_rapid_runs(logs, max_gap, min_count, drop_last_chain, fold_names)
    rows = materialize(runs)
    report_keys = create_state_rounds_df(logs.sparkSession, pairs)
    thresholds = {"segundos": lit(max_gap), "quantidade": lit(min_count)}
    report_format = FOLDED_RUNS_REPORT if fold_names else RUNS_REPORT
    report_inputs = rows.withColumns(thresholds), report_keys.withColumns(thresholds)
    # Only one row per state and election round is collected to the driver.
    report_counts = _with_report_counts(report_keys, rows, STATE_ROUND)
    actions = [
        partial(write_reports, report_format, *report_inputs, root),
        report_counts.collect,
    ]
    counts = sorted(run_concurrently(logs.sparkSession, actions)[1])
    for uf, turno, run_count, _ in counts:
        _LOG.info("%s turno %d: %d runs", uf, turno, run_count)
    return PublishedRuns(
        rows, create_local_dataframe(logs.sparkSession, counts, _RUN_COUNTS_SCHEMA)
    )


def serve_report_requests(
    requests: DataFrame, logs: DataFrame, root: str, states: Iterable[str] = STATES
) -> DataFrame:
    """Write reports for all valid histogram and run requests, and return each request's outcome.

    Requests of the same type are processed in one job regardless of their states and thresholds,
    and duplicate requests share a file. Invalid requests write nothing and do not block the others.
    """
    report_requests = requests.filter(
        col("comando").isin(HISTOGRAM_COMMAND, RUNS_COMMAND)
    )
    validated = materialize(validate_requests(report_requests, states))

    def get_requested_logs(command: str) -> DataFrame:
        return logs.filter(
            in_state_rounds(get_requested_state_rounds(validated, command))
        )

    def serve_histograms(histogram_requests: DataFrame) -> DataFrame:
        rows = gap_histogram(get_requested_logs(HISTOGRAM_COMMAND))
        return _build_request_results(
            histogram_requests, HISTOGRAM_REPORT, rows, root
        ).drop("runs")

    def serve_runs(run_requests: DataFrame) -> DataFrame:
        rows = search_runs(
            get_requested_logs(RUNS_COMMAND),
            run_requests.select(*RUNS_REPORT.named_by).distinct(),
        )
        return _build_request_results(run_requests, RUNS_REPORT, rows, root)

    histogram_results, run_results = run_concurrently(
        logs.sparkSession,
        [
            partial(
                serve_histograms, validated.filter(col("comando") == HISTOGRAM_COMMAND)
            ),
            partial(serve_runs, validated.filter(col("comando") == RUNS_COMMAND)),
        ],
    )
    invalid = validated.dropna(subset="erro")
    rejected = invalid.select("request_id", lit(EXIT_INVALID).alias("exit_code"))
    succeeded = run_results.unionByName(histogram_results, allowMissingColumns=True)
    return succeeded.unionByName(rejected, allowMissingColumns=True)


def _build_request_results(
    requests: DataFrame, report_format: ReportFormat, rows: DataFrame, root: str
) -> DataFrame:
    rows = materialize(rows)
    write_reports(
        report_format, rows, requests.select(*report_format.named_by).distinct(), root
    )
    return _with_report_counts(requests, rows, report_format.named_by).select(
        "request_id",
        lit(EXIT_SUCCESS).alias("exit_code"),
        report_format.relative_path(report_format.file_name()).alias("report"),
        "report_rows",
        "runs",
    )


def _with_report_counts(
    reports: DataFrame, rows: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add ``runs`` and ``report_rows`` counts to each report, using zero for empty reports."""
    run_count = count_if(col(GAP) == NO_GAP)
    counts = rows.groupBy(*join_keys).agg(
        run_count.alias("runs"), count("*").alias("report_rows")
    )
    return reports.join(counts, list(join_keys), "left").fillna(
        0, ["runs", "report_rows"]
    )
