"""Example-based and property-based tests for vote gaps and rapid runs."""

from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import plain
from tests.support.build import make_log_record, table, make_votes
from tests.support.compare import assert_rows_equal, collect_sorted_rows
from votegaps.election import InvalidArgumentError
from votegaps.operators.gaps import gap_histogram, compute_vote_gaps
from votegaps.operators.runs import find_rapid_runs, get_run_context, vote_bursts

SAMPLE_VOTES = make_votes(
    a=[0, 5, 10, 20, 100, 103, 106, 200], b=[0], c=[0, 11, 11, 15, 25]
)
GAP_COLUMN = "segundos_depois"


def create_logs_df(spark, rows):
    return table(spark, "log_records", rows)


def test_histogram_counts_first_votes_in_minus_one_bucket(spark):
    histogram = dict(
        collect_sorted_rows(
            gap_histogram(create_logs_df(spark, SAMPLE_VOTES)), GAP_COLUMN, "frequencia"
        )
    )
    assert histogram == {-1: 3, 0: 1, 3: 2, 4: 1, 5: 2, 10: 2, 11: 1, 80: 1, 94: 1}


def test_run_excludes_opening_vote_and_marks_first_row(spark):
    runs_df = find_rapid_runs(
        create_logs_df(spark, SAMPLE_VOTES), max_gap=10, min_count=2
    )
    assert collect_sorted_rows(runs_df, "id", GAP_COLUMN) == [
        (2, -1),
        (3, 5),
        (4, 10),
        (12, -1),
        (13, 4),
        (14, 10),
    ]


def test_drop_last_chain_removes_run_only_if_last_chain_is_a_run(spark):
    def get_run_start_ids(rows):
        runs_df = find_rapid_runs(
            create_logs_df(spark, rows), 10, 2, drop_last_chain=True
        )
        return collect_sorted_rows(runs_df.filter(f"{GAP_COLUMN} = -1"), "id")

    assert get_run_start_ids(SAMPLE_VOTES) == [(2,)]
    assert get_run_start_ids(
        [*SAMPLE_VOTES, make_log_record(15, 500, "c"), make_log_record(16, 501, "c")]
    ) == [(2,), (12,)]


def test_run_requires_min_count_plus_two_votes(spark):
    logs_df = create_logs_df(
        spark, make_votes(four=range(4), five=range(5), six=range(6), seven=range(7))
    )
    assert collect_sorted_rows(vote_bursts(logs_df), "votos", "is_run") == [
        (5, False),
        (6, False),
        (7, True),
    ]
    assert collect_sorted_rows(find_rapid_runs(logs_df), "arquivo") == [("seven",)] * 6


def test_votes_with_same_timestamp_are_ordered_by_id(spark, as_if_large):
    ids = [3, 4, 9, 17, 18, 40, 2**40]
    rows = [
        make_log_record(50, 0),
        make_log_record(1, 20),
        *(make_log_record(vote_id, 15) for vote_id in ids),
    ]
    logs_df = create_logs_df(spark, [*rows, make_log_record(5, 15, evento="MESA")])
    expected = zip(
        [50, *ids, 1], [None, 50, *ids], [None, 15, *[0] * 6, 5], strict=True
    )
    assert_rows_equal(
        compute_vote_gaps(logs_df).select("id", "id_anterior", GAP_COLUMN), expected
    )
    assert collect_sorted_rows(
        find_rapid_runs(logs_df).filter(f"{GAP_COLUMN} != 0"), "id", GAP_COLUMN
    ) == [(1, 5), (4, -1)]
    assert collect_sorted_rows(
        get_run_context(logs_df), "run_first_id", "id", "phase"
    ) == [(4, 5, "during")]


def test_fold_names_normalizes_only_case_and_accents(spark):
    equivalent_names = ["seção 1", "SEÇÃO 1", "secao 1", "sec\u0327a\u0303o 1"]
    distinct_names = ["secao1", "secao\xa01", "secao １", "secao 1 ", "secao-1"]
    rows = [
        make_log_record(i, i, name)
        for i, name in enumerate(equivalent_names + distinct_names)
    ]
    histogram_df = gap_histogram(create_logs_df(spark, rows), fold_names=True)
    assert collect_sorted_rows(histogram_df, GAP_COLUMN, "frequencia") == [
        (-1, 6),
        (1, 3),
    ]


@pytest.mark.parametrize("threshold", [0, -1, 1.5, "5", True, None])
def test_thresholds_must_be_positive_integers(threshold):
    for name in ("max_gap", "min_count"):
        with pytest.raises(InvalidArgumentError, match=name):
            find_rapid_runs(None, **{name: threshold})


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from([0, 0, 1, 2, 3, 50]), min_size=8), min_size=5),
    st.integers(1, 3),
    st.integers(1, 4),
    st.randoms(use_true_random=True),
)
def test_gaps_and_runs_match_reference_for_any_input_order(
    spark, machine_gaps, max_gap, min_count, rng
):
    votes = [
        (time, str(name))
        for name, gaps in enumerate(machine_gaps)
        for time in accumulate(gaps)
    ]
    rng.shuffle(votes)
    rows = [make_log_record(3 * i, *vote) for i, vote in enumerate(votes)]
    series = plain.series_gaps(rows).values()
    logs_df = create_logs_df(spark, rows)

    expected_counts = Counter(gap for gaps in series for *_, gap in gaps) + Counter(
        {-1: len(machine_gaps)}
    )
    assert_rows_equal(
        gap_histogram(logs_df).select(GAP_COLUMN, "frequencia"), expected_counts.items()
    )
    expected_run_rows = [
        (vote_id, gap if position else -1)
        for gaps in series
        for run in plain.find_series_runs(gaps, max_gap, min_count)
        for position, (vote_id, _, gap) in enumerate(run)
    ]
    assert_rows_equal(
        find_rapid_runs(logs_df, max_gap, min_count).select("id", GAP_COLUMN),
        expected_run_rows,
    )
