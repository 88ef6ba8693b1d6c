"""Test the audits for lost, duplicated and distorted votes against hand-computed results.

The malformed lines are synthetic.
"""

import math
import random
from itertools import accumulate

import pytest

from tests.support.build import (
    poll_time,
    line,
    make_log_content,
    make_log_file,
    make_log_record,
    table,
    make_votes,
)
from tests.support.compare import collect_sorted_rows
from votegaps.election import VOTE_MESSAGE
from votegaps.operators.deliveries import find_machine_handovers
from votegaps.operators.losses import measure_name_collision_impact, find_rejected_votes
from votegaps.operators.parse import validate_logs
from votegaps.operators.quality import find_back_to_back_votes
from votegaps.operators.timeline import detect_zone_outages


def create_single_archive_df(spark, *contents):
    files = [
        make_log_file(n, content, entry_no=n) for n, content in enumerate(contents, 1)
    ]
    return table(spark, "log_files", files)


def test_finds_votes_in_concatenated_truncated_and_misdated_lines(spark):
    lines = [
        line(0),
        line(1, check="00") + line(2, mensagem="Tecla") + line(poll_time(3, turno=1)),
        line(4).rpartition("\t")[0],
        line("31/09/2022 08:00:00"),
        line("29/10/2022 08:00:00") + "\textra",
        line(5, tipo="INFORMATIVO"),
        line(6)[:40],
        line(7, evento="MESA") + "\textra",
        line(8, evento="DESVOTA") + "\textra",
        line(9, mensagem=f"{VOTE_MESSAGE} em teste") + "\textra",
        line(10, evento=" VOTA ", mensagem=f'"{VOTE_MESSAGE}"') + "\textra",
        "",
    ]
    result_df = find_rejected_votes(
        validate_logs(create_single_archive_df(spark, make_log_content(*lines), None))
    )
    assert collect_sorted_rows(
        result_df, "linha", "place", "erro", "data_hora", "turno"
    ) == [
        (2, 1, "field_count", poll_time(1), 2),
        (2, 2, "field_count", poll_time(3, turno=1), 1),
        (3, 1, "field_count", poll_time(4), 2),
        (4, 1, "timestamp", None, None),
        (6, 1, "too_long", poll_time(5), 2),
        (11, 1, "field_count", poll_time(10), 2),
    ]


def test_run_caused_by_name_collision_disappears_when_logs_are_separated(spark):
    slow_log, offset_log = (
        make_log_content(*map(line, range(start, 80, 20))) for start in (0, 10)
    )
    fast_log = make_log_content(*map(line, range(1_000, 1_007)))
    assert collect_sorted_rows(
        measure_name_collision_impact(
            create_single_archive_df(spark, slow_log, offset_log, fast_log, b"")
        )
    ) == [("AC", 2, "tmp/AC/a.logjez", 3, 15, 13, 6, 2, 1)]
    assert (
        collect_sorted_rows(
            measure_name_collision_impact(create_single_archive_df(spark, fast_log))
        )
        == []
    )


def test_duplicate_delivery_is_not_a_name_collision(spark):
    slow_log = make_log_content(*map(line, range(0, 200, 20)))
    duplicated_df = table(
        spark, "log_files", [make_log_file(1, slow_log), make_log_file(2, slow_log)]
    )
    assert collect_sorted_rows(measure_name_collision_impact(duplicated_df)) == []


def test_handover_gap_starts_at_latest_vote_of_all_earlier_machines(spark):
    def make_delivery(log_id, entry_no, name, *seconds):
        return make_log_file(
            log_id,
            make_log_content(*map(line, seconds)),
            entry_no=entry_no,
            arquivo=name,
        )

    deliveries = [
        make_delivery(1, 1, "main", 0, 500, 500),
        make_delivery(2, 2, "spare", 100, 200),
        make_delivery(3, 3, "late", 1, 2),
        make_delivery(4, 3, "late", 560),
        make_delivery(5, 3, "late") | {"content": None},
        make_delivery(6, 4, "wiped", 9),
        make_delivery(7, 4, "wiped"),
        make_delivery(8, 1, "spare", 0) | {"member_name": "alone"},
    ]
    assert collect_sorted_rows(
        find_machine_handovers(table(spark, "log_files", deliveries))
    ) == [
        ("AC", 2, "a.logjez", "late", 3, 1, poll_time(560), poll_time(560), 60),
        ("AC", 2, "a.logjez", "main", 1, 3, poll_time(0), poll_time(500), None),
        ("AC", 2, "a.logjez", "spare", 2, 2, poll_time(100), poll_time(200), -400),
    ]


def test_votes_are_back_to_back_unless_separated_by_a_line(spark, as_if_large):
    rows = [
        make_log_record(1, 0, hash=None),
        make_log_record(90, 0, hash=""),
        make_log_record(91, 9, evento="MESA"),
        make_log_record(92, 9),
        make_log_record(93, 9, arquivo="other", evento="MESA"),
        make_log_record(94, 9, hash="CD"),
        make_log_record(95, 3, hash="CD"),
    ]
    result_df = find_back_to_back_votes(table(spark, "log_records", rows))
    expected = [(90, 1, True), (94, 92, False), (95, 94, False)]
    assert collect_sorted_rows(result_df, "id", "id_anterior", "is_copy") == expected


def test_outage_requires_all_machines_in_zone_to_be_idle(spark):
    machines = {
        "s-00001-0002-1": [0, 50, 1_000, 2_000, 2_600, 9_000],
        "s-00001-0002-2": [100, 900, 2_000, 2_600],
        "s-00001-0002-3": [1_500],
        "s-00001-0003-1": [500],
        "nameless-1": [0, 5_000],
        "nameless-2": [0, 5_000],
    }
    outages_df = detect_zone_outages(
        table(spark, "log_records", make_votes(**machines))
    )
    # Over 9,000 s, the first machine has 3 pauses of at least 800 s with 5,953 possible start
    # times; the second has 2 with 302.
    probability = pytest.approx(1 - math.exp(-(3 * 302 + 2 * 5_953) / 9_000))
    assert collect_sorted_rows(outages_df) == [
        (
            "AC",
            2,
            "00001",
            "0002",
            poll_time(100),
            poll_time(900),
            800,
            2,
            probability,
            False,
        )
    ]


def test_flags_real_outage_but_not_coincidental_pauses(spark):
    rng, machines = random.Random(0), {}
    for zone in range(200):
        for section in range(2 + zone % 2):
            times = accumulate(int(rng.expovariate(1 / 400)) for _ in range(80))
            vote_times = [
                time for time in times if zone != 1 or not 9_000 < time < 12_600
            ]
            machines[f"s-00001-{zone:04}-{section}"] = vote_times
    logs_df = table(spark, "log_records", make_votes(**machines))
    pauses = collect_sorted_rows(detect_zone_outages(logs_df), "zona", "is_outage")
    flagged = [zone for zone, is_outage in pauses if is_outage]
    assert len(pauses) > 500 and "0001" in flagged and len(flagged) <= 3
