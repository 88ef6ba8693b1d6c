"""Load voting-machine logs and study the time between votes.

Invalid arguments exit with 2 before Spark starts. A load exits with 1 if a state failed or none
was loaded.
"""

from __future__ import annotations

import argparse
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from votegaps.election import MAX_GAP, MIN_COUNT, ROUNDS, STATES, THRESHOLD_PATTERN
from votegaps.plans.load import FAILED, LOADED, load_bundles
from votegaps.plans.maintain import merge_logs
from votegaps.plans.publish import publish_histograms, publish_runs
from votegaps.plans.refresh import refresh_histogram
from votegaps.plans.resume import resume_bundle_load
from votegaps.plans.study import run_study
from votegaps.queries.catalog import QUERIES
from votegaps.session import build_session
from votegaps.sources.bundles import read_bundles
from votegaps.sources.database import Database, publish_logs
from votegaps.sources.inputs import read_input, stream_input
from votegaps.sources.warehouse import Warehouse
from votegaps.streaming.gaps import StreamingGapHistogram, RapidRunAlerts
from votegaps.streaming.ingest import BundleIngest, LatestLogs, LineIngest
from votegaps.streaming.monitors import MachineStatus, RejectRates, VoteWindows

# Maps each streaming job name to its class and source table.
STREAMING_JOBS = {
    "bundles": (BundleIngest, "bundles"),
    "logs": (LatestLogs, "log_files"),
    "lines": (LineIngest, "log_lines"),
    "histogram": (StreamingGapHistogram, "log_records"),
    "runs": (RapidRunAlerts, "log_lines"),
    "windows": (VoteWindows, "log_lines"),
    "status": (MachineStatus, "log_lines"),
    "rejects": (RejectRates, "log_lines"),
}

_Command = Callable[[SparkSession, argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("votegaps").setLevel(logging.INFO)
    return arguments.run(build_session(), arguments) or 0


def _cmd_load(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Replace states of the log table from their ZIP bundles."""
    load_fn = resume_bundle_load if arguments.resume else load_bundles
    bundles_df = read_bundles(spark, arguments.zips)
    statuses = load_fn(
        bundles_df, Warehouse(spark, arguments.warehouse), arguments.uf, arguments.turno
    )
    for uf, status in statuses.items():
        print(uf, status)
    return _exit_code(statuses)


def _cmd_histogram(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Report the votes by seconds since the machine's previous vote."""
    logs_df = _read_log_table(spark, arguments.warehouse)
    scope = arguments.uf, arguments.turno
    publish_histograms(logs_df, arguments.warehouse, *scope, arguments.fold_names)


def _cmd_runs(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Report the runs of votes cast in rapid succession."""
    published = publish_runs(
        _read_log_table(spark, arguments.warehouse),
        arguments.warehouse,
        arguments.uf,
        arguments.turno,
        arguments.max_gap,
        arguments.min_count,
        arguments.drop_last_chain,
        arguments.fold_names,
    )
    for uf, turno, run_count, _ in published.counts.collect():
        print(f"{uf} turno {turno}: {run_count} runs")


def _cmd_study(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Load the bundles, write both reports, and summarise each state and turno."""
    summary_df = run_study(
        read_bundles(spark, arguments.zips),
        Warehouse(spark, arguments.warehouse),
        arguments.uf,
        arguments.turno,
        arguments.max_gap,
        arguments.min_count,
    )
    rows = sorted(summary_df.collect())
    for row in [summary_df.columns, *rows]:
        print(*row, sep="\t")
    return _exit_code({row.uf: row.status for row in rows})


def _merge(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Add the unknown lines of resent logs, and bring the histogram reports up to date."""
    warehouse = Warehouse(spark, arguments.warehouse)
    inserted_df = merge_logs(
        read_input(spark, arguments.tables, "log_files"), warehouse
    )
    changed_buckets_df = refresh_histogram(warehouse.logs.read(), warehouse)
    print(
        f"{inserted_df.count()} lines added, {changed_buckets_df.count()} histogram buckets changed"
    )


def _cmd_export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish the log table to a database, as one table per state and turno."""
    logs_df = _read_log_table(spark, arguments.warehouse)
    publish_logs(
        logs_df,
        Database(arguments.url, arguments.properties),
        arguments.uf,
        arguments.turno,
    )


def _cmd_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a streaming job, or carry on with a stopped one."""
    job_class, table = STREAMING_JOBS[arguments.job]
    job = job_class(spark, arguments.folder)
    stream_df = stream_input(spark, arguments.tables, table)
    if arguments.every:
        job.start(
            stream_df, processingTime=f"{arguments.every} seconds"
        ).awaitTermination()
    else:
        job.catch_up(stream_df)


def _cmd_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run one of the ready-made queries and write its result as Parquet."""
    QUERIES[arguments.name](spark, arguments.tables).write.parquet(arguments.output)


def _read_log_table(spark: SparkSession, root: str) -> DataFrame:
    """Read the log table. Exit if it is missing, so a mistyped path is not read as zero votes."""
    table = Warehouse(spark, root).logs
    if not table.exists():
        raise SystemExit(f"there is no log table at {table.path}; run load first")
    return table.read()


def _exit_code(statuses: Mapping[str, str]) -> int:
    return int(FAILED in statuses.values() or LOADED not in statuses.values())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="votegaps", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: _Command, *option_sets: Callable
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for add_options in option_sets:
            add_options(command)
        return command

    load_parser = add_command(
        "load", _cmd_load, _add_zips_arg, _add_warehouse_arg, _add_scope_args
    )
    load_parser.add_argument(
        "--resume", action="store_true", help="skip the states that are loaded"
    )

    add_command(
        "histogram",
        _cmd_histogram,
        _add_warehouse_arg,
        _add_scope_args,
        _add_fold_names_arg,
    )

    runs_parser = add_command(
        "runs",
        _cmd_runs,
        _add_warehouse_arg,
        _add_scope_args,
        _add_threshold_args,
        _add_fold_names_arg,
    )
    runs_parser.add_argument(
        "--drop-last-chain",
        action="store_true",
        help="omit each report's last chain, as reports published in the past do",
    )

    add_command(
        "study",
        _cmd_study,
        _add_zips_arg,
        _add_warehouse_arg,
        _add_scope_args,
        _add_threshold_args,
    )
    add_command("merge", _merge, _add_tables_arg, _add_warehouse_arg)

    export_parser = add_command(
        "export", _cmd_export, _add_warehouse_arg, _add_scope_args
    )
    export_parser.add_argument("url", help="JDBC address of the database")
    export_parser.add_argument(
        "--properties",
        type=_read_properties,
        default={},
        metavar="FILE",
        help="connection settings such as user and password, one name=value per line",
    )

    stream_parser = add_command("stream", _cmd_stream)
    stream_parser.add_argument("job", choices=STREAMING_JOBS)
    _add_tables_arg(stream_parser)
    stream_parser.add_argument(
        "folder", help="folder of the job's checkpoint and tables"
    )
    stream_parser.add_argument(
        "--every",
        type=_positive_int,
        metavar="SECONDS",
        help="keep running at this interval instead of stopping when caught up",
    )

    query_parser = add_command("query", _cmd_query)
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    _add_tables_arg(query_parser)
    query_parser.add_argument("output", help="new folder for the result")
    return parser


def _add_zips_arg(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "zips", help="folder of bundles named {uf}.zip or {uf}-anything.zip"
    )


def _add_tables_arg(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "tables", help="folder of input tables such as log_files.parquet"
    )


def _add_warehouse_arg(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "warehouse", help="folder of the log table, quarantine and reports"
    )


def _add_scope_args(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--uf",
        nargs="+",
        choices=STATES,
        default=STATES,
        metavar="UF",
        help="default: all states",
    )
    command.add_argument(
        "--turno",
        nargs="+",
        type=int,
        choices=ROUNDS,
        default=ROUNDS,
        help="default: both",
    )


def _add_threshold_args(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--max-gap",
        type=_positive_int,
        default=MAX_GAP,
        help="longest gap in a run, in seconds",
    )
    command.add_argument(
        "--min-count",
        type=_positive_int,
        default=MIN_COUNT,
        help="least votes after a run's first",
    )


def _add_fold_names_arg(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--fold-names",
        action="store_true",
        help="take archive names that differ only in case or accents for one machine",
    )


def _positive_int(text: str) -> int:
    if not re.fullmatch(THRESHOLD_PATTERN, text):
        raise argparse.ArgumentTypeError("must be an integer of at least 1")
    return int(text)


def _read_properties(path: str) -> dict[str, str]:
    try:
        lines = Path(path).read_text().splitlines()
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return dict(line.split("=", 1) for line in lines if "=" in line)
