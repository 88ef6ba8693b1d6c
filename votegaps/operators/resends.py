"""Reconcile resent logs with existing records in the log table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count_if, lit, when

from votegaps.functions.records import is_vote
from votegaps.operators.joins import join_lookup
from votegaps.operators.ordering import POSITION, with_row_number
from votegaps.operators.parse import is_accepted
from votegaps.schemas import LINE_FIELDS, LOG_COLUMNS, SERIES_KEY, STATE_ROUND
from votegaps.scratch import materialize

# Deduplication key for log lines. A null hash is treated as ''.
LINE_IDENTITY = (*SERIES_KEY, *LINE_FIELDS)

# Sentinel position for existing lines; sorts before every incoming line.
_STORED = -1


def find_new_records(logs: DataFrame, staged: DataFrame) -> DataFrame:
    """Return accepted ``stage_logs`` lines missing from the log table, in the table's schema.

    Lines are deduplicated and assigned ids from 1 in order of first occurrence. Use ``offset_ids``
    to shift them past the table's existing ids.
    """
    incoming = staged.filter(is_accepted()).select(*LINE_IDENTITY, POSITION)
    incoming_series = materialize(incoming.select(*SERIES_KEY).distinct())
    existing = (
        join_lookup(logs, incoming_series, SERIES_KEY, "left_semi")
        .fillna("", "hash")
        .select(*LINE_IDENTITY, lit(_STORED).alias(POSITION))
    )
    new_records = (
        incoming.unionByName(existing)
        .groupBy(*LINE_IDENTITY)
        .agg(F.min(POSITION).alias("first_seen"))
        .filter(col("first_seen") != _STORED)
        .withColumn("voto_computado", is_vote(col("evento"), col("mensagem")))
    )
    return with_row_number(new_records, STATE_ROUND, ["first_seen"], "id").select(
        *LOG_COLUMNS
    )


def reconcile(logs: DataFrame, validated: DataFrame) -> DataFrame:
    """Compare each series' distinct lines in the log table with those in the incoming logs."""

    def tag_source(df: DataFrame, is_stored: bool) -> DataFrame:
        return df.select(
            *LINE_IDENTITY, "voto_computado", lit(is_stored).alias("is_stored")
        )

    stored = col("stored")
    sent = col("sent")
    vote = col("vote")
    status = (
        when(~bool_or(stored), "new")
        .when(~bool_or(sent), "not_sent")
        .when(~bool_and(sent), "differs")
        .when(~bool_and(stored), "extended")
        .otherwise("same")
    )
    return (
        tag_source(logs.fillna("", "hash"), True)
        .unionByName(tag_source(validated.filter(is_accepted()), False))
        .groupBy(*LINE_IDENTITY)
        .agg(
            bool_or("is_stored").alias("stored"),
            bool_or(~col("is_stored")).alias("sent"),
            bool_or("voto_computado").alias("vote"),
        )
        .groupBy(*SERIES_KEY)
        .agg(
            status.alias("status"),
            count_if(stored & sent).alias("in_both"),
            count_if(~sent).alias("only_stored"),
            count_if(~stored).alias("only_sent"),
            count_if(vote & ~sent).alias("votes_only_stored"),
            count_if(vote & ~stored).alias("votes_only_sent"),
        )
    )
