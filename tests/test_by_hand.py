"""Test the statistics queries on small inputs with hand-computed results."""

import math
import random
from datetime import timedelta
from itertools import accumulate

from tests.support.awkward import write_tables
from tests.support.build import (
    RECEIVED_AT,
    poll_time,
    make_feed_line,
    make_log_record,
    make_votes,
)
from tests.support.compare import assert_matches_sql, assert_rows_equal
from votegaps.election import OPENING_MESSAGE
from votegaps.queries.catalog import QUERIES
from votegaps.queries.timeline import VOTER_SESSIONS_SQL


def run(spark, data_dir, query_name, **tables):
    write_tables(data_dir, **tables)
    return QUERIES[query_name](spark, str(data_dir))


def test_expected_run_count_is_two_sevenths_when_six_of_seven_gaps_are_short(
    spark, tmp_path
):
    rows = make_votes(a=[0, 1, 2, 3, 4, 5, 6, 100], b=[0, 1, 50], c=[0])
    result_df = run(spark, tmp_path, "runs_versus_chance", log_records=rows)
    assert_rows_equal(result_df, [("AC", 2, 9, 7, 1, 2 / 7)])


def test_turnout_curve_includes_empty_slots_and_open_machine_counts(spark, tmp_path):
    result_df = run(
        spark,
        tmp_path,
        "turnout_curve",
        log_records=make_votes(a=[599, 1_800], b=[600, 600]),
    )
    assert_rows_equal(
        result_df.drop("uf", "turno"),
        [
            (poll_time(0), 1, 1, 0.25, 1),
            (poll_time(600), 2, 3, 0.75, 2),
            (poll_time(1_200), 0, 3, 0.75, 1),
            (poll_time(1_800), 1, 4, 1.0, 1),
        ],
    )


def test_peak_rate_uses_earliest_half_open_window_with_most_votes(spark, tmp_path):
    rows = make_votes(a=[0, 100, 300, 300, 900, 901, 1_199], b=[7, 307])
    result_df = run(spark, tmp_path, "peak_vote_rate", log_records=rows)
    assert_rows_equal(
        result_df.drop("uf", "turno"),
        [("a", poll_time(100), 3, 7), ("b", poll_time(7), 1, 2)],
    )


def test_pace_outlier_score_uses_lower_medians(spark, tmp_path):
    paces = {"a": 30, "b": 40, "c": 50, "d": 91}
    machines = {name: range(0, 21 * pace, pace) for name, pace in paces.items()}
    rows = make_votes(**machines, too_few=range(20)) + make_votes("SP", a=range(21))
    assert_rows_equal(
        run(spark, tmp_path, "machine_pace_outliers", log_records=rows).drop("turno"),
        [
            ("AC", "a", 30, 40, 10, -1.0, False),
            ("AC", "b", 40, 40, 10, 0.0, False),
            ("AC", "c", 50, 40, 10, 1.0, False),
            ("AC", "d", 91, 40, 10, 5.1, True),
            ("SP", "a", 1, 1, 0, None, False),
        ],
    )


def test_state_distance_can_peak_at_gap_unique_to_one_state(spark, tmp_path):
    gaps_by_uf = {
        "AC": [10, 20, 20, 40],
        "AL": [30, 40],
        "AM": [40, 30, 30, 40],
        "AP": [],
    }
    rows = [
        row
        for uf, gaps in gaps_by_uf.items()
        for row in make_votes(uf, a=accumulate([0, *gaps]))
    ]
    assert_rows_equal(
        run(spark, tmp_path, "state_gap_distance", log_records=rows),
        [
            (2, "AC", "AL", 4, 2, 0.75),
            (2, "AC", "AM", 4, 4, 0.75),
            (2, "AL", "AM", 2, 4, 0.0),
        ],
    )


def test_lateness_is_measured_from_earliest_arrival_of_a_later_line(spark, tmp_path):
    arrivals = [(1, 9.0009), (1, 9.0009), (2, 5), (3, 2), (4, 2), (5, 7)]
    lines = [
        make_feed_line(linha, None)
        | {"received_at": RECEIVED_AT + timedelta(seconds=delay)}
        for linha, delay in arrivals
    ]
    result_df = run(spark, tmp_path, "late_lines", log_lines=lines)
    assert_rows_equal(result_df.select("linha", "late_ms"), [(1, 7_000), (2, 3_000)])


def test_sequence_score_uses_smoothed_transitions_from_all_machines(spark, tmp_path):
    # Three distinct symbols, with transitions X -> Y twice, X -> X once and Y -> X once.
    sequences = {"a": ["X 1", "Y", "X 22", "Y"], "b": ["X 3", "X 4"], "c": ["Z"]}
    lines = [
        (name, message) for name, messages in sequences.items() for message in messages
    ]
    rows = [
        make_log_record(n, -n, name, mensagem=message)
        for n, (name, message) in enumerate(lines)
    ]
    assert_rows_equal(
        run(spark, tmp_path, "event_sequence_surprise", log_records=rows).drop(
            "uf", "turno"
        ),
        [("a", 3, math.log(2), math.log(2)), ("b", 1, math.log(3), math.log(3))],
    )


def make_events(kinds, seconds, name="a", first_id=1):
    fields = {"o": {"mensagem": OPENING_MESSAGE}, "v": {}}
    fields["x"] = fields["o"] | {"evento": "MESA"}
    events = enumerate(zip(kinds, seconds), first_id)
    return [
        make_log_record(n, second, name, **fields[kind]) for n, (kind, second) in events
    ]


def test_sessions_split_the_time_between_votes(spark, tmp_path):
    rows = make_events("vovxvooov", [0, 5, 12, 13, 14, 20, 30, 30, 30])
    assert_rows_equal(
        run(spark, tmp_path, "voter_sessions", log_records=rows).drop(
            "uf", "turno", "arquivo"
        ),
        [
            (2, poll_time(5), 2, 3, 7, None),
            (6, poll_time(20), 0, None, None, 6),
            (7, poll_time(30), 0, None, None, None),
            (8, poll_time(30), 1, 9, 0, None),
        ],
    )


def test_sessions_spanning_blocks_are_merged(spark, tmp_path, settings, as_if_large):
    settings({"spark.sql.shuffle.partitions": "60"})
    rng, rows = random.Random(0), []
    for name, kinds in {"mixed": "oovvx", "long": "o" + "v" * 40, "never": "v"}.items():
        seconds = rng.choices(range(90), k=300)
        rows += make_events(rng.choices(kinds, k=300), seconds, name, len(rows))
    result_df = run(spark, tmp_path, "voter_sessions", log_records=rows)
    assert_matches_sql(result_df, VOTER_SESSIONS_SQL, tmp_path)
