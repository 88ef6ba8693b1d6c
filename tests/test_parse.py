"""Test log decoding, line splitting and validation. The corrupted lines are synthetic."""

import random
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import plain
from tests.support.build import poll_time, line, make_log_content, make_log_file, table
from tests.support.compare import read_input_records, collect_sorted_rows
from votegaps.election import VOTE_MESSAGE
from votegaps.operators import parse
from votegaps.schemas import LINE_FIELDS


def create_log_files_df(spark, *contents):
    return table(
        spark, "log_files", [make_log_file(*entry) for entry in enumerate(contents)]
    )


def verdicts(spark, *contents):
    """Return each line's validation result in the format used by ``plain.judge``."""
    validated_df = parse.validate_logs(create_log_files_df(spark, *contents))
    rows = collect_sorted_rows(
        validated_df, "log_id", "linha", "erro", "turno", *LINE_FIELDS, "voto_computado"
    )
    return [erro or (turno and (turno, *fields)) for _, _, erro, turno, *fields in rows]


def assert_parse_matches_reference(spark, contents):
    expected = [
        plain.judge(text)
        for content in contents
        for text in plain.decode_lines(content)
    ]
    assert verdicts(spark, *contents) == expected


def test_every_byte_decodes_to_its_latin9_character(spark):
    all_bytes = bytes(range(256))
    decoded_df = parse.decode_logs(create_log_files_df(spark, all_bytes, b"", None))
    assert collect_sorted_rows(decoded_df, "log_id", "texto", "non_ascii") == [
        (0, all_bytes.decode("iso8859-15"), 128),
        (1, "", 0),
        (2, None, None),
    ]


def test_lines_end_at_lf_or_crlf_only(spark):
    lines_df = parse.split_lines(
        create_log_files_df(spark, b"a\r\nb\rc\x85d\n\n", b'"x\ny"\r', b"\n", b"", None)
    )
    assert collect_sorted_rows(lines_df, "log_id", "linha", "registro") == [
        (0, 1, "a"),
        (0, 2, "b\rc\x85d"),
        (0, 3, ""),
        (1, 1, '"x'),
        (1, 2, 'y"\r'),
        (2, 1, ""),
    ]


def test_keep_empty_retains_empty_logs_with_zero_counts(spark):
    validated_df = parse.validate_logs(
        create_log_files_df(spark, b"", None), keep_empty=True
    )
    totals_df = validated_df.groupBy("log_id").agg(*parse.line_count_aggregates())
    assert collect_sorted_rows(totals_df) == [
        (0, 0, 0, 0, 0, 0, 0),
        (1, 0, 0, 0, 0, 0, 0),
    ]


def test_fields_are_unquoted_and_then_stripped(spark):
    messages = {
        '"a\tb"': "a\tb",
        '"say ""hi"""': 'say "hi"',
        '"a"b"c': 'ab"c',
        'an "inner" quote': 'an "inner" quote',
        ' "padded"': '"padded"',
        '"\t x \t"': "x",
        '"back\\"': "back\\",
        "\0\v x\r ": "x",
        "\xa0x\x0c": "\xa0x\x0c",
        '""': "",
        "€" * 255 + "  ": "€" * 255,
    }
    results = verdicts(
        spark,
        make_log_content(*(line(mensagem=raw_message) for raw_message in messages)),
    )
    assert [result[5] for result in results] == list(messages.values())


def test_vote_flag_requires_exact_event_and_message_match(spark):
    lines = [
        line(),
        line(evento=" VOTA ", mensagem=f'"{VOTE_MESSAGE}"', check=""),
        line(evento="vota"),
        line(mensagem=VOTE_MESSAGE + "."),
        line(mensagem=VOTE_MESSAGE.lower()),
    ]
    vote_flags = [result[-1] for result in verdicts(spark, make_log_content(*lines))]
    assert vote_flags == [True, True, False, False, False]


def test_timestamps_are_parsed_without_timezone_conversion(spark):
    timestamps = {
        "2/10/2022 2:30:00": (1, datetime(2022, 10, 2, 2, 30)),
        "30/10/2022 00:00:00": (2, datetime(2022, 10, 30)),
        "30/10/2022 23:59:59": (2, poll_time(57_599)),
    }
    results = verdicts(spark, make_log_content(*map(line, timestamps)))
    assert [result[:2] for result in results] == list(timestamps.values())


def test_line_gets_first_matching_rejection_reason(spark):
    expected_reasons = {
        "": "field_count",
        line() + "\t": "field_count",
        line("junk").rpartition("\t")[0]: "field_count",
        line(mensagem='"never closed'): "field_count",
        "\t" * 5: "timestamp",
        line("32/09/2022 08:00:00"): "timestamp",
        line("29/02/2022 08:00:00"): "timestamp",
        line("01/01/0000 08:00:00"): "timestamp",
        line("29/10/2022 24:00:00"): "timestamp",
        line("30/10/2022 08:00:60"): "timestamp",
        line("30/10/2022 08:0:00"): "timestamp",
        line("30/10/2022 08:00:00\r"): "timestamp",
        line("30/10/22 08:00:00"): "timestamp",
        line("2022-10-30 08:00:00", tipo="INFORMATIVO"): "timestamp",
        line(tipo="INFORMATIVO"): "too_long",
        line(mensagem='"' + 'x""' * 50_000 + '"'): "too_long",
        line("29/10/2022 23:59:59", tipo="INFORMATIVO"): None,
        line("29/02/2020 08:00:00"): None,
    }
    assert verdicts(spark, make_log_content(*expected_reasons)) == list(
        expected_reasons.values()
    )


def test_parsing_input_logs_matches_reference(spark, data_dir):
    assert_parse_matches_reference(
        spark, [row["content"] for row in read_input_records(data_dir, "log_files")]
    )


def test_parsing_randomly_corrupted_lines_matches_reference(spark):
    rng = random.Random(3)
    content = bytearray(make_log_content(*[line(mensagem='"a ""b"""')] * 5_000))
    for position in rng.sample(range(len(content)), 8_000):
        content[position] = rng.choice(b'"""\t\t\r\n\0 \\/:0123\xa4\x85')
    assert_parse_matches_reference(spark, [bytes(content)])


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text('"\t a\\\r', max_size=8), min_size=30))
def test_any_mix_of_quotes_and_tabs_splits_like_csv(spark, messages):
    assert_parse_matches_reference(
        spark,
        [make_log_content(line(mensagem=text), line(check=text)) for text in messages],
    )
