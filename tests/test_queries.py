"""Test the catalog queries against their reference SQL statements."""

from pathlib import Path

import pytest

from tests.support.awkward import write_tables
from tests.support.compare import assert_matches_sql
from votegaps.queries import feed, gaps
from votegaps.queries.catalog import MODULES, QUERIES

SQL_STATEMENTS = {
    name: getattr(module, f"{name.upper()}_SQL")
    for module in MODULES
    for name in QUERIES
    if hasattr(module, f"{name.upper()}_SQL")
} | {
    "approx_gap_quantiles": gaps.HOURLY_GAP_QUANTILES_SQL,
    "stream_gap_histogram": gaps.GAP_HISTOGRAM_SQL,
    "stream_ingest_lines": feed.ACCEPTED_FEED_LINES_SQL,
    "stream_latest_logs": feed.LATEST_LOGS_SQL,
    "stream_machine_status": feed.MACHINE_STATUS_SQL,
    "stream_rapid_runs": feed.RUN_ALERTS_SQL,
    "stream_reject_rates": feed.REJECT_RATES_SQL,
    "stream_vote_windows": feed.VOTE_WINDOWS_SQL,
}
ONE_ROW_PER_STATE_AND_TURNO = {
    "bundles_to_reports",
    "histogram_csv",
    "load_coverage",
    "run_counts",
    "runs_csv",
}


def test_every_sql_statement_is_covered():
    constants = (constant for module in MODULES for constant in vars(module).items())
    assert {sql for name, sql in constants if name.endswith("_SQL")} == set(
        SQL_STATEMENTS.values()
    )


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"| `{name}` |" not in readme] == []


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL_STATEMENTS[name], data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, tmp_path, name):
    write_tables(tmp_path)
    result = QUERIES[name](spark, str(tmp_path)).toArrow()
    assert result.num_rows == (56 if name in ONE_ROW_PER_STATE_AND_TURNO else 0)
