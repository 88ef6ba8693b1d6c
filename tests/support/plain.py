"""Row-by-row reference implementation in pure Python, used to verify the Spark jobs."""

import csv
import io
import re
import zipfile
from collections import defaultdict
from datetime import date, datetime
from itertools import count, groupby, pairwise

from tests.support.sevenzip import BadArchiveError, BadEntryError, read_files

_DENIED_SUFFIX_PATTERN = re.compile(r"\.(pdf|bu|busa|imgbu|imgbusa|rdv|vscmr|vscsa)\Z")
_TURNO_BY_DATE = {date(2022, 10, 2): 1, date(2022, 10, 30): 2}


def decode_lines(content):
    *terminated_lines, tail = (content or b"").decode("iso8859-15").split("\n")
    return [text.removesuffix("\r") for text in terminated_lines] + (
        [tail] if tail else []
    )


def parse_fields(text):
    """Split a line with the standard CSV reader, masking carriage returns to preserve them."""
    (fields,) = csv.reader([text.replace("\r", "\ue000")], delimiter="\t")
    return [field.replace("\ue000", "\r") for field in fields]


def judge(text):
    """Return a line's turno and typed fields, a reject reason, or None for a non-election day."""
    fields = parse_fields(text or "")
    if len(fields) != 6:
        return "field_count"
    match = re.fullmatch(
        r"(\d\d?)/(\d\d?)/(\d{4}) (\d\d?):(\d\d):(\d\d)", fields[0], re.ASCII
    )
    try:
        day, month, year, *time_parts = map(int, match.groups())
        timestamp = datetime(year, month, day, *time_parts)
    except (AttributeError, ValueError):
        return "timestamp"
    if timestamp.date() not in _TURNO_BY_DATE:
        return None
    values = [field.strip(" \t\n\r\0\v") for field in fields[1:]]
    if any(
        len(value) > limit
        for value, limit in zip(values, (10, 8, 15, 255, 16), strict=True)
    ):
        return "too_long"
    is_vote = values[2:4] == ["VOTA", "O voto do eleitor foi computado"]
    return (_TURNO_BY_DATE[timestamp.date()], timestamp, *values, is_vote)


def read_zip_members(content):
    """Return a ZIP's top-level files by name, or None if it is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    return {name: archive.read(name) for name in archive.namelist() if "/" not in name}


def is_denied(name):
    return bool(_DENIED_SUFFIX_PATTERN.search(name))


def unpack_bundle(bundle, states):
    """Return a bundle's logs as (member, entry_no, arquivo, name, depth, content), plus faults."""
    members = read_zip_members(bundle["content"])
    if bundle["uf"] not in states or members is None:
        return [], [(None, None, "bad_bundle" if bundle["uf"] in states else "bad_uf")]
    logs, faults = [], []

    def walk(member, entry_counter, name, content, depth):
        arquivo = f"tmp/{bundle['uf']}/{name}"
        try:
            for entry, data in [] if is_denied(name) else read_files(content):
                if entry.endswith(".dat"):
                    logs.append(
                        (member, next(entry_counter), arquivo, entry, depth, data)
                    )
                else:
                    walk(member, entry_counter, entry, data, depth + 1)
        except BadArchiveError:
            faults.append((member, arquivo, "bad_archive"))
        except BadEntryError:
            faults.append((member, arquivo, "bad_entry"))

    for member, content in members.items():
        walk(member, count(1), member, content, 1)
    return logs, faults


def series_gaps(log_rows):
    """Map each series to the (id, timestamp, gap) of every vote after its first."""
    series = defaultdict(list)
    for row in log_rows:
        if row["voto_computado"]:
            series[row["uf"], row["turno"], row["arquivo"]].append(
                (row["data_hora"], row["id"])
            )
    return {
        key: [
            (vote_id, timestamp, int((timestamp - prev_timestamp).total_seconds()))
            for (prev_timestamp, _), (timestamp, vote_id) in pairwise(sorted(votes))
        ]
        for key, votes in series.items()
    }


def find_series_runs(gaps, max_gap=10, min_count=5):
    """Return the runs of consecutive short gaps in one series from ``series_gaps``."""
    runs = (
        list(run)
        for is_short, run in groupby(gaps, lambda gap: gap[2] <= max_gap)
        if is_short
    )
    return [run for run in runs if len(run) > min_count]
