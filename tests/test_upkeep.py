"""Tests for warehouse maintenance: reloads, resumed loads, merges and refreshes."""

import pytest

from tests.support.build import (
    line,
    make_log_content,
    make_log_file,
    make_log_record,
    table,
    make_votes,
)
from tests.support.compare import collect_sorted_rows
from votegaps.election import InvalidArgumentError, Scope
from votegaps.operators.gaps import gap_histogram
from votegaps.plans import load, maintain, refresh, resume
from votegaps.sources.inputs import read_input
from votegaps.sources.warehouse import Warehouse


def get_file_mtimes(folder, pattern):
    return {path: path.stat().st_mtime_ns for path in folder.glob(pattern)}


def test_logs_are_partitioned_by_state_and_round(spark, warehouse):
    rows = (
        make_votes("AC", 1, a=[0])
        + make_votes("AC", 2, a=[0, 1])
        + make_votes("SP", 2, a=[0])
    )
    warehouse.logs.append(table(spark, "log_records", rows))
    assert spark.read.parquet(f"{warehouse.logs.path}/uf=AC/turno=2").count() == 2


def test_reload_rejects_invalid_state_round_pairs(warehouse):
    with pytest.raises(InvalidArgumentError):
        load.load_logs(None, warehouse, [("AC", 1), ("../AC", 1)])


def test_failed_write_preserves_existing_rows(spark, warehouse):
    logs_df = table(spark, "log_records", make_votes(a=[0, 1]))
    warehouse.logs.append(logs_df)
    failing_df = logs_df.repartition(2).selectExpr(
        "* except (hash)", "raise_error('lost') AS hash"
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.logs.replace(failing_df, [("AC", 2)], clustered=True)
    assert collect_sorted_rows(warehouse.logs.read()) == collect_sorted_rows(logs_df)


def test_resumed_load_matches_uninterrupted_load(
    spark, awkward_dir, warehouse, tmp_path, monkeypatch
):
    log_files_df = read_input(spark, awkward_dir, "log_files")
    states = ["AC", "MG", "SP", "ZZ"]
    original_store_rejects = load._store_rejects

    def fail_during_state_load(lines_df, target, ufs):
        if "MG" in ufs:
            raise InterruptedError
        original_store_rejects(lines_df, target, ufs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(load, "_store_rejects", fail_during_state_load)
        resume.resume_load(log_files_df, warehouse, states, states_per_step=1)
    assert collect_sorted_rows(warehouse.logs.read().select("uf").distinct()) == [
        ("AC",),
        ("MG",),
    ]
    mtimes_before = get_file_mtimes(tmp_path, "warehouse/**/uf=AC/**/*.parquet")

    assert resume.resume_load(log_files_df, warehouse, states) == ["MG", "SP", "ZZ"]
    assert resume.resume_load(log_files_df, warehouse, states) == []
    assert get_file_mtimes(tmp_path, "warehouse/**/uf=AC/**/*.parquet") == mtimes_before
    attempts = dict(
        collect_sorted_rows(resume.get_completed_states(warehouse), "uf", "attempt")
    )
    assert attempts == {"AC": 1, "MG": 2, "SP": 2, "ZZ": 2}

    baseline = Warehouse(spark, str(tmp_path / "unstopped"))
    load.load_logs(log_files_df, baseline, Scope.of(states).pairs)
    for name in ("logs", "rejected_lines", "line_counts"):
        assert collect_sorted_rows(
            getattr(warehouse, name).read()
        ) == collect_sorted_rows(getattr(baseline, name).read())


def test_merge_inserts_new_lines_once_and_is_idempotent(spark, warehouse):
    existing_rows = [
        make_log_record(row_id, 0, "tmp/AC/a.logjez", hash=None) for row_id in (4, 9)
    ]
    warehouse.logs.append(table(spark, "log_records", existing_rows))
    resent_content = make_log_content(
        line(0, check=""), line(9, check="B"), "junk", line(5), line(9, check="B")
    )
    log_files_df = table(spark, "log_files", [make_log_file(1, resent_content)])
    for expected_inserts in ([(10, "B"), (11, "AB")], []):
        assert (
            collect_sorted_rows(
                maintain.merge_logs(log_files_df, warehouse), "id", "hash"
            )
            == expected_inserts
        )
        hashes = dict(collect_sorted_rows(warehouse.logs.read(), "id", "hash"))
        assert hashes == {4: None, 9: None, 10: "B", 11: "AB"}
        assert collect_sorted_rows(
            warehouse.rejected_lines.read(), "linha", "registro"
        ) == [(3, "junk")]


def test_deduplication_keeps_first_record_unchanged(spark, warehouse):
    hashes = {7: "", 3: None, 5: "A", 9: "A", 8: "B"}
    rows = [make_log_record(row_id, 0, hash=value) for row_id, value in hashes.items()]
    maintain.write_deduplicated(table(spark, "log_records", rows), warehouse)
    assert collect_sorted_rows(warehouse.logs.read(), "id", "hash") == [
        (3, None),
        (5, "A"),
        (8, "B"),
    ]


def test_refresh_updates_buckets_and_rewrites_only_changed_reports(
    spark, warehouse, tmp_path
):
    existing_rows = make_votes(a=[10, 40], b=[0, 7]) + make_votes("SP", a=[0, 3])
    refresh.rebuild_histogram(
        table(spark, "log_records", existing_rows), warehouse, ["AC", "SP"]
    )
    mtimes_before = get_file_mtimes(tmp_path, "warehouse/frequencias/SP*")
    new_rows = [
        make_log_record(5, 20),
        make_log_record(1, 0, uf="RR"),
        make_log_record(3, 1, uf="SP", evento="MESA"),
    ]
    logs_df = table(spark, "log_records", existing_rows + new_rows)

    assert collect_sorted_rows(refresh.refresh_histogram(logs_df, warehouse)) == [
        ("AC", 2, 10, 0, 1),
        ("AC", 2, 20, 0, 1),
        ("AC", 2, 30, 1, 0),
        ("RR", 2, -1, 0, 1),
    ]
    assert collect_sorted_rows(refresh.refresh_histogram(logs_df, warehouse)) == []
    assert collect_sorted_rows(
        warehouse.histogram.read().drop("highest_id")
    ) == collect_sorted_rows(gap_histogram(logs_df))
    report = (tmp_path / "warehouse/frequencias/AC-2t.csv").read_text()
    assert report.split()[1:] == ["AC;-1;2", "AC;7;1", "AC;10;1", "AC;20;1"]
    assert (
        mtimes_before
        and get_file_mtimes(tmp_path, "warehouse/frequencias/SP*") == mtimes_before
    )


def test_refresh_after_reload_discards_stale_counts(spark, warehouse):
    def reload_and_refresh(*seconds):
        log_files_df = table(
            spark,
            "log_files",
            [make_log_file(1, make_log_content(*map(line, seconds)))],
        )
        load.load_logs(log_files_df, warehouse, [("AC", 2)])
        logs_df = warehouse.logs.read()
        changed_buckets = collect_sorted_rows(
            refresh.refresh_histogram(logs_df, warehouse).drop("uf", "turno")
        )
        histogram_df = warehouse.histogram.read().drop("highest_id")
        assert collect_sorted_rows(histogram_df) == collect_sorted_rows(
            gap_histogram(logs_df)
        )
        return changed_buckets

    assert reload_and_refresh(0, 5, 10) == [(-1, 0, 1), (5, 0, 2)]
    assert reload_and_refresh(0, 7) == [(5, 2, 0), (7, 0, 1)]
    assert reload_and_refresh() == [(-1, 1, 0), (7, 1, 0)]


def test_invalid_load_request_is_rejected_with_warning(spark, warehouse, caplog):
    base_request = {
        "comando": "processa",
        "turno": "2",
        "segundos": None,
        "quantidade": None,
    }
    requests = [
        base_request | {"request_id": i, "uf": uf}
        for i, uf in enumerate(["AC", "sp", None])
    ]
    requests_df = table(spark, "job_requests", requests)
    log_files_df = table(spark, "log_files", [])
    assert maintain.serve_load_requests(requests_df, log_files_df, warehouse) == [
        ("AC", 2)
    ]
    assert "refused 2 load requests for their uf" in caplog.text
