"""Test the exact contents of published report files."""

import csv

import pytest

from tests.support.build import make_log_record, table, make_votes
from tests.support.compare import collect_sorted_rows
from votegaps.election import InvalidArgumentError
from votegaps.plans.publish import (
    publish_histograms,
    publish_runs,
    serve_report_requests,
)
from votegaps.sources.reports import RUNS_REPORT, read_report_records, read_reports

HISTOGRAM_HEADER = "uf;segundos_depois;frequencia\n"
RUNS_HEADER = "uf;id;arquivo;data_hora;segundos_depois\n"


def read_output_files(root):
    visible_paths = (path for path in root.glob("*/*") if not path.name.startswith("."))
    return {
        str(path.relative_to(root)): path.read_bytes().decode()
        for path in visible_paths
    }


def test_histogram_files_are_sorted_by_gap_and_overwritten(spark, tmp_path):
    logs_df = table(
        spark, "log_records", make_votes(a=[0, 100, 109, 109]) + make_votes("SP", a=[0])
    )
    publish_histograms(logs_df, str(tmp_path), ["AC"])
    assert read_output_files(tmp_path) == {
        "frequencias/AC-1t.csv": HISTOGRAM_HEADER,
        "frequencias/AC-2t.csv": HISTOGRAM_HEADER
        + "AC;-1;1\nAC;0;1\nAC;9;1\nAC;100;1\n",
    }
    publish_histograms(logs_df.filter("uf = 'SP'"), str(tmp_path), ["AC", "SP"], [2])
    assert read_output_files(tmp_path) == {
        "frequencias/AC-1t.csv": HISTOGRAM_HEADER,
        "frequencias/AC-2t.csv": HISTOGRAM_HEADER,
        "frequencias/SP-2t.csv": HISTOGRAM_HEADER + "SP;-1;1\n",
    }


def test_publish_runs_names_files_by_thresholds_and_returns_counts(spark, tmp_path):
    logs_df = table(
        spark, "log_records", make_votes(é=[0, 1, 3], Z=[60, 67, 67], a=[0, 1])
    )
    published = publish_runs(logs_df, str(tmp_path), ["AC"], max_gap=7, min_count=1)
    assert collect_sorted_rows(published.counts) == [("AC", 1, 0, 0), ("AC", 2, 2, 4)]
    expected_rows = (
        "AC;5;Z;2022-10-30 08:01:07;-1\n"
        "AC;6;Z;2022-10-30 08:01:07;0\n"
        "AC;2;é;2022-10-30 08:00:01;-1\n"
        "AC;3;é;2022-10-30 08:00:03;2\n"
    )
    assert read_output_files(tmp_path) == {
        "sequencias/AC-1t-7s-1q.csv": RUNS_HEADER,
        "sequencias/AC-2t-7s-1q.csv": RUNS_HEADER + expected_rows,
    }


@pytest.mark.usefixtures("as_if_large")
def test_multi_partition_write_and_read_preserve_row_order(spark, tmp_path, settings):
    root = tmp_path / "relatórios 100%"
    publish_runs(
        table(spark, "log_records", make_votes(a=range(9))), str(root), ["AC"], [2]
    )
    settings({"spark.sql.files.maxPartitionBytes": "5000"})
    publish_runs(
        table(spark, "log_records", make_votes(a=range(2_000))), str(root), ["AC"], [2]
    )
    (text,) = read_output_files(root).values()
    expected_ids = ["id", *map(str, range(2, 2_001))]
    assert [row.split(";")[1] for row in text.splitlines()] == expected_ids
    records_df = read_report_records(spark, RUNS_REPORT, str(root), multiline=[])
    assert collect_sorted_rows(records_df, "line_no", "id") == list(
        enumerate(expected_ids, 1)
    )


def test_names_with_special_characters_round_trip(spark, tmp_path):
    names = sorted(
        ["", " padded ", "a;b", 'a"b', '"', "a\\", "a\nb", "a\r\nb", "a\rb", "#a", "😀"]
    )
    rows = [
        make_log_record(3 * i + offset, offset, name)
        for i, name in enumerate(names)
        for offset in range(3)
    ]
    publish_runs(
        table(spark, "log_records", rows), str(tmp_path), ["AC"], [2], min_count=1
    )
    expected = ["arquivo", *sorted(names * 2)]
    with open(
        tmp_path / "sequencias/AC-2t-10s-1q.csv", newline="", encoding="utf-8"
    ) as file:
        assert [row[2] for row in csv.reader(file, delimiter=";")] == expected
    records_df = read_report_records(spark, RUNS_REPORT, str(tmp_path))
    assert collect_sorted_rows(records_df, "line_no", "arquivo") == list(
        enumerate(expected, 1)
    )


def test_multiline_value_disables_splitting_only_for_its_file(
    spark, tmp_path, settings
):
    rows = make_votes("AC", **{"two\nlines": range(7)}) + make_votes(
        "SP", a=range(2_000)
    )
    publish_runs(table(spark, "log_records", rows), str(tmp_path), ["AC", "SP"], [2])
    settings({"spark.sql.files.maxPartitionBytes": "5000"})
    records_df = read_report_records(
        spark, RUNS_REPORT, str(tmp_path), ["AC-2t-10s-5q.csv"]
    )
    counts_by_name = dict(records_df.groupBy("arquivo").count().collect())
    assert counts_by_name == {"arquivo": 2, "two\nlines": 6, "a": 1_999}
    assert len(records_df.inputFiles()) > 10


def test_fold_names_groups_and_sorts_report_by_normalized_name(spark, tmp_path):
    logs_df = table(
        spark, "log_records", make_votes(B=[0, 1, 2], á=[0, 20], A=[10], b=[50, 51])
    )

    def publish_and_read_names(**options):
        publish_runs(logs_df, str(tmp_path), ["AC"], [2], min_count=1, **options)
        rows = read_output_files(tmp_path)["sequencias/AC-2t-10s-1q.csv"].splitlines()[
            1:
        ]
        return [row.split(";")[2] for row in rows]

    assert publish_and_read_names() == ["B", "B"]
    assert publish_and_read_names(fold_names=True) == ["A", "á", "B", "B"]
    assert publish_and_read_names(fold_names=True, drop_last_chain=True) == [
        "A",
        "á",
        "B",
        "B",
    ]
    logs_df = logs_df.filter("arquivo != 'b'")
    assert publish_and_read_names(fold_names=True, drop_last_chain=True) == ["A", "á"]
    histogram_df = publish_histograms(
        logs_df, str(tmp_path), ["AC"], [2], fold_names=True
    )
    assert collect_sorted_rows(histogram_df, "segundos_depois", "frequencia") == [
        (-1, 2),
        (1, 2),
        (10, 2),
    ]


def test_published_reports_round_trip_as_typed_rows(spark, tmp_path):
    logs_df = table(
        spark, "log_records", make_votes(turno=1, a=range(-20_000, -19_990))
    )
    published_df = publish_runs(logs_df, str(tmp_path), ["AC", "AL"]).rows
    assert collect_sorted_rows(
        read_reports(spark, RUNS_REPORT, str(tmp_path)), *published_df.columns
    ) == collect_sorted_rows(published_df)


def test_equivalent_requests_share_a_file_and_invalid_requests_write_none(
    spark, tmp_path
):
    request_args = [
        ("sequencias", "AC", "2", "3", None),
        ("sequencias", "AC", "2", "3", "5"),
        ("sequencias", "AC", "2", "1", "5"),
        ("frequencias", "RR", "1", "ignored", None),
        ("sequencias", "SP", "2", "03", None),
        ("processa", "SP", "2", None, None),
    ]
    columns = ("request_id", "comando", "uf", "turno", "segundos", "quantidade")
    requests = [
        dict(zip(columns, (i, *args), strict=True))
        for i, args in enumerate(request_args)
    ]
    logs_df = table(spark, "log_records", make_votes(a=range(0, 14, 2)))
    responses_df = serve_report_requests(
        table(spark, "job_requests", requests), logs_df, str(tmp_path)
    )
    assert collect_sorted_rows(responses_df) == [
        (0, 0, "sequencias/AC-2t-3s-5q.csv", 6, 1),
        (1, 0, "sequencias/AC-2t-3s-5q.csv", 6, 1),
        (2, 0, "sequencias/AC-2t-1s-5q.csv", 0, 0),
        (3, 0, "frequencias/RR-1t.csv", 0, None),
        (4, 2, None, None, None),
    ]
    assert {
        name: text.count("\n") for name, text in read_output_files(tmp_path).items()
    } == {
        "frequencias/RR-1t.csv": 1,
        "sequencias/AC-2t-1s-5q.csv": 1,
        "sequencias/AC-2t-3s-5q.csv": 7,
    }


@pytest.mark.parametrize("publish", [publish_histograms, publish_runs])
@pytest.mark.parametrize(
    "scope",
    [{"ufs": ["XX"]}, {"ufs": ["SP "]}, {"turnos": [0]}, {"turnos": ["1"]}],
    ids=str,
)
def test_invalid_scope_fails_fast(tmp_path, publish, scope):
    with pytest.raises(InvalidArgumentError):
        publish(None, str(tmp_path), **scope)
