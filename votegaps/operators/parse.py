"""Parse raw log bytes into validated, typed lines without a shuffle or Python UDFs."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    element_at,
    inline,
    length,
    octet_length,
    posexplode,
    posexplode_outer,
    size,
    struct,
    when,
)

from votegaps.election import ELECTION, Election
from votegaps.functions.clock import election_round, parse_log_time
from votegaps.functions.records import is_vote
from votegaps.functions.text import (
    decode_latin1,
    latin1_to_latin9,
    split_on_newlines,
    split_fields,
    strip_padding,
)
from votegaps.schemas import FIELD_WIDTHS, LINE_FIELDS

# Rejection reasons, in the order they are checked.
ERROR_FIELD_COUNT = "field_count"
ERROR_TIMESTAMP = "timestamp"
ERROR_TOO_LONG = "too_long"


def decode_logs(logs: DataFrame) -> DataFrame:
    """Replace ``content`` with ``texto``, decoded as ISO-8859-15, and a ``non_ascii`` byte count."""
    # In UTF-8, Latin-1 characters above 127 take two bytes and all others take one.
    return (
        logs.withColumn("_latin1", decode_latin1(col("content")))
        .withColumn("texto", latin1_to_latin9(col("_latin1")))
        .withColumn(
            "non_ascii", (octet_length("_latin1") - length("content")).cast("bigint")
        )
        .drop("content", "_latin1")
    )


def split_lines(logs: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``content`` into lines, with a 1-based number (``linha``) and text (``registro``).

    Lines end with LF or CRLF; a trailing newline does not add an empty line. With ``keep_empty``,
    an empty log produces one row with both columns null.
    """
    raw_lines = col("_pieces")
    line_count = size(raw_lines) - (element_at(raw_lines, -1) == "").cast("int")
    explode = posexplode_outer if keep_empty else posexplode
    passthrough_cols = [name for name in logs.columns if name != "content"]
    return (
        logs.withColumn("_pieces", split_on_newlines(decode_latin1(col("content"))))
        .select(
            *passthrough_cols,
            explode(F.slice(raw_lines, 1, line_count)).alias("_index", "_line"),
        )
        .select(
            *passthrough_cols,
            (col("_index").cast("bigint") + 1).alias("linha"),
            latin1_to_latin9(col("_line")).alias("registro"),
        )
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Split ``registro`` into six untrimmed string columns, all null if the field count is wrong."""
    fields = col("_fields")
    is_valid_count = size(fields) == len(LINE_FIELDS)
    field_cols = {
        name: when(is_valid_count, fields[i]) for i, name in enumerate(LINE_FIELDS)
    }
    split_df = lines.withColumn("_fields", split_fields(col("registro")))
    return split_df.withColumns(field_cols).drop("_fields")


def validate_lines(lines: DataFrame, election: Election = ELECTION) -> DataFrame:
    """Add typed fields, ``voto_computado`` and the validation result to each line.

    Rejected lines have a reason in ``erro``, and accepted lines have an election round in
    ``turno``. Lines with neither are well-formed but not from an election day. They skip the
    field width check and are later dropped without being quarantined.
    """
    typed_lines = with_fields(lines).withColumns(
        {
            "data_hora": parse_log_time(col("data_hora")),
            **{name: strip_padding(col(name)) for name in FIELD_WIDTHS},
        }
    )
    too_long = reduce(
        operator.or_, (length(name) > width for name, width in FIELD_WIDTHS.items())
    )
    rejection_reason = (
        when(col("tipo").isNull(), ERROR_FIELD_COUNT)
        .when(col("data_hora").isNull(), ERROR_TIMESTAMP)
        .when(col("_turno").isNotNull() & too_long, ERROR_TOO_LONG)
    )
    validation_result = struct(
        col("_erro").alias("erro"),
        when(col("_erro").isNull(), col("_turno")).alias("turno"),
        is_vote(col("evento"), col("mensagem"), election).alias("voto_computado"),
        "data_hora",
    )
    # Emit the result through a single-row generator to block predicate pushdown. A filter would be
    # pushed below a plain projection and repeat the whole parse for every column it references.
    return (
        typed_lines.withColumn("_turno", election_round(col("data_hora"), election))
        .withColumn("_erro", when(col("linha").isNotNull(), rejection_reason))
        .select(*lines.columns, *FIELD_WIDTHS, inline(array(validation_result)))
    )


def validate_logs(
    logs: DataFrame, keep_empty: bool = False, election: Election = ELECTION
) -> DataFrame:
    """Apply ``split_lines`` followed by ``validate_lines``."""
    return validate_lines(split_lines(logs, keep_empty), election)


def is_accepted() -> Column:
    """Return whether a validated line belongs in the log table."""
    return col("turno").isNotNull()


def is_accepted_vote() -> Column:
    """Return whether a validated line is an election-day vote, as opposed to a test vote."""
    return is_accepted() & col("voto_computado")


def is_rejected() -> Column:
    """Return whether a validated line should be quarantined."""
    return col("erro").isNotNull()


def line_count_aggregates() -> list[Column]:
    """Return aggregates that count validated lines by outcome: accepted, other day or rejected."""
    return [
        count("linha").alias("linhas"),
        count_if(col("turno") == 1).alias("turno_1"),
        count_if(col("turno") == 2).alias("turno_2"),
        (count("linha") - count("turno") - count("erro")).alias("other_day"),
        count("erro").alias("rejected"),
        count_if(is_accepted_vote()).alias("votos"),
    ]
