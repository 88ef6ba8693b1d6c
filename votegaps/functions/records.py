"""Predicates and extractors for log record fields and file names."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, regexp_extract, when

from votegaps.election import ELECTION, VOTE_MESSAGE, Election

# Suffixes of the non-log files that accompany a machine's archive.
DENIED_SUFFIXES = (
    ".pdf",
    ".bu",
    ".busa",
    ".imgbu",
    ".imgbusa",
    ".rdv",
    ".vscmr",
    ".vscsa",
)

# The municipality and electoral zone in an archive name such as secao-00831-0047-0003.logjez.
_LOCATION_PATTERN = "-([0-9]{5})-([0-9]{4})-"
UNKNOWN_LOCATION = "unknown"


def is_vote(event: Column, message: Column, election: Election = ELECTION) -> Column:
    """Check whether a line records a counted vote, using an exact, case-sensitive match."""
    return (event == election.vote_event) & (message == election.vote_message)


def resembles_vote(message: Column) -> Column:
    """Check whether a message matches the vote message on ASCII letters only, ignoring case."""
    letters = filter(str.isalpha, VOTE_MESSAGE)
    return message.rlike("[^a-z]*+".join([r"(?i)\A", *letters, r"\z"]))


def has_denied_suffix(file_name: Column) -> Column:
    """Check whether a file name ends with one of ``DENIED_SUFFIXES`` (case-sensitive)."""
    return reduce(
        operator.or_, (file_name.endswith(suffix) for suffix in DENIED_SUFFIXES)
    )


def is_one_of(value: Column, allowed: Iterable) -> Column:
    """Apply a null-safe ``isin`` that returns false for a null value."""
    return value.isNotNull() & value.isin(*allowed)


def in_state_rounds(pairs: Iterable[tuple[str, int]]) -> Column:
    """Build a filter for the given ``(uf, turno)`` pairs that allows partition pruning."""
    states_by_round: dict[int, list[str]] = {}
    for uf, turno in pairs:
        states_by_round.setdefault(turno, []).append(uf)
    predicates = (
        (col("turno") == turno) & col("uf").isin(ufs)
        for turno, ufs in states_by_round.items()
    )
    return reduce(operator.or_, predicates, lit(False))


def municipality(archive_name: Column) -> Column:
    """Extract the five-digit municipality code from an archive name."""
    return _extract_location_code(archive_name, 1)


def electoral_zone(archive_name: Column) -> Column:
    """Extract the four-digit zone code from an archive name."""
    return _extract_location_code(archive_name, 2)


def _extract_location_code(archive_name: Column, group: int) -> Column:
    code = regexp_extract(archive_name, _LOCATION_PATTERN, group)
    return when(code != "", code).otherwise(UNKNOWN_LOCATION)
