"""Test the CLI commands end to end, from ZIP files to reports."""

from pathlib import Path

import pytest

from tests.support.awkward import write_tables
from tests.support.build import (
    make_feed_line,
    line,
    make_log_content,
    make_7z,
    table,
    make_votes,
    make_zip,
)
from tests.support.compare import collect_sorted_rows
from votegaps.cli import main
from votegaps.plans import load
from votegaps.streaming.monitors import RejectRates


@pytest.fixture
def zips(spark, tmp_path):
    folder = tmp_path / "zips"
    folder.mkdir()
    machine_archive = make_7z({"log.dat": make_log_content(*map(line, [0, 4, 8, 90]))})
    (folder / "AC.zip").write_bytes(make_zip({"a.logjez": machine_archive}))
    (folder / "AL.zip").write_bytes(b"")
    return str(folder)


def test_load_and_then_report(zips, tmp_path, capsys):
    common_args = [str(tmp_path), "--uf", "AC", "--turno", "2"]
    assert main(["load", zips, *common_args]) == 0
    assert main(["histogram", *common_args]) == 0
    assert main(["runs", *common_args, "--max-gap", "4", "--min-count", "1"]) == 0
    assert capsys.readouterr().out == "AC loaded\nAC turno 2: 1 runs\n"
    histogram = (tmp_path / "frequencias/AC-2t.csv").read_text()
    assert histogram.splitlines()[1:] == ["AC;-1;1", "AC;4;2", "AC;82;1"]
    assert (tmp_path / "sequencias/AC-2t-4s-1q.csv").read_text().splitlines()[1:] == [
        "AC;2;tmp/AC/a.logjez;2022-10-30 08:00:04;-1",
        "AC;3;tmp/AC/a.logjez;2022-10-30 08:00:08;4",
    ]


def test_study_continues_after_failed_state_and_exits_with_code_1(
    zips, tmp_path, capsys
):
    assert main(["study", zips, str(tmp_path), "--uf", "AC", "AL", "--turno", "2"]) == 1
    assert [row.split("\t")[:4] for row in capsys.readouterr().out.splitlines()] == [
        ["uf", "turno", "status", "linhas"],
        ["AC", "2", "loaded", "4"],
        ["AL", "2", "failed", "0"],
    ]


def test_resume_skips_loaded_states_and_retries_failed_ones(zips, tmp_path, capsys):
    command = ["load", zips, str(tmp_path), "--resume", "--uf", "AC", "AL"]
    assert main(command) == 1
    Path(zips, "AL.zip").write_bytes(Path(zips, "AC.zip").read_bytes())
    Path(zips, "AC.zip").write_bytes(b"")
    assert main(command) == 0
    assert capsys.readouterr().out == "AC loaded\nAL failed\nAC loaded\nAL loaded\n"


@pytest.mark.parametrize("trouble", ["unreadable", "stopped"])
def test_resume_retries_failed_or_interrupted_reload(
    zips, warehouse, monkeypatch, trouble
):
    def interrupt(*_):
        raise InterruptedError

    command = ["load", zips, warehouse.root, "--uf", "AC"]
    bundle_path = Path(zips, "AC.zip")
    assert main(command) == 0
    if trouble == "unreadable":
        bundle_path.write_bytes(b"")
        assert main(command) == 1
    else:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(load, "_store_rejects", interrupt)
            main(command)
    bundle_path.write_bytes(
        make_zip(
            {"a.logjez": make_7z({"log.dat": make_log_content(*map(line, range(5)))})}
        )
    )
    assert main([*command, "--resume"]) == 0
    assert warehouse.logs.read().count() == 5


def test_fold_names_option_normalizes_file_names(spark, warehouse, capsys):
    warehouse.logs.append(table(spark, "log_records", make_votes(a=[0, 20], Á=[10])))
    common_args = [warehouse.root, "--uf", "AC", "--turno", "2"]
    for option in ([], ["--fold-names"]):
        assert main(["runs", *common_args, "--min-count", "1", *option]) == 0
        assert main(["histogram", *common_args, *option]) == 0
    assert capsys.readouterr().out == "AC turno 2: 0 runs\nAC turno 2: 1 runs\n"
    assert (
        Path(warehouse.root, "frequencias/AC-2t.csv")
        .read_text()
        .endswith("AC;-1;1\nAC;10;2\n")
    )


def test_runs_stream_and_query_by_name(spark, tmp_path):
    write_tables(tmp_path, log_lines=[make_feed_line(1, line()), make_feed_line(4, "")])
    assert main(["stream", "rejects", str(tmp_path), f"{tmp_path}/job"]) == 0
    assert collect_sorted_rows(
        RejectRates(spark, f"{tmp_path}/job").result(), "reject_share"
    ) == [(0.5,)]
    assert main(["query", "missing_lines", str(tmp_path), f"{tmp_path}/result"]) == 0
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result")) == [
        (1, 2, 3, 2)
    ]


@pytest.mark.parametrize("command", ["histogram", "runs"])
def test_no_report_is_written_without_a_log_table(spark, tmp_path, command):
    with pytest.raises(SystemExit, match="no log table"):
        main([command, str(tmp_path)])
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "option", ["--uf=sp", "--turno=3", "--max-gap=0", "--min-count=+5"]
)
def test_invalid_arguments_exit_with_code_2(tmp_path, option):
    with pytest.raises(SystemExit, match="2"):
        main(["runs", str(tmp_path), option])
