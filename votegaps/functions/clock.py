"""Arithmetic on wall-clock timestamps.

Machines log local time without a time zone. ``timestamp_diff``, ``date_trunc`` and ``to_timestamp``
use the session time zone, which shifts results around DST transitions; these helpers do not.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    floor,
    lit,
    regexp_extract_all,
    regexp_replace,
    try_element_at,
    unix_timestamp,
    when,
)

from votegaps.election import ELECTION, ROUNDS, Election

HOUR = 3600

# day/month/year hour:minute:second, where day, month and hour may have a single digit.
_LOG_TIME_PATTERN = (
    r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4}) ((?:[01]?\d|2[0-3]):[0-5]\d:[0-5]\d)\z"
)


def parse_log_time(text: Column) -> Column:
    """Parse a log line's timestamp field, returning null for an invalid format or date."""
    year_first = regexp_replace(text, _LOG_TIME_PATTERN, "$3-$2-$1 $4")
    return when(text.rlike(_LOG_TIME_PATTERN), year_first.try_cast("timestamp_ntz"))


def last_log_time(text: Column) -> Column:
    """Extract the last timestamp in ``text``, returning null if it is missing or invalid."""
    matches = regexp_extract_all(text, lit(r"(\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d)"))
    return parse_log_time(try_element_at(matches, lit(-1)))


def election_round(timestamp: Column, election: Election = ELECTION) -> Column:
    """Return the round (turno) held on the date of ``timestamp``, or null for any other date."""
    day = timestamp.cast("date")
    round_days = zip(ROUNDS, election.days, strict=True)
    return coalesce(
        *(when(day == lit(round_day), turno) for turno, round_day in round_days)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def milliseconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole milliseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(20, 6)") * 1000).cast("bigint")


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    """Add ``seconds`` to ``timestamp``."""
    return timestamp + expr("INTERVAL 1 SECOND") * seconds


def epoch_seconds(timestamp: Column) -> Column:
    """Convert ``timestamp`` to whole seconds since 1970-01-01 in wall-clock time."""
    return unix_timestamp(timestamp)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert the output of ``epoch_seconds`` back to a timestamp."""
    return add_seconds(expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), seconds)


def time_bucket_index(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``timestamp``."""
    return floor(epoch_seconds(timestamp) / bucket_seconds)
