"""Sessionize logs by voter, with each session running from one opening event to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    struct,
    when,
)

from votegaps.election import OPENING_MESSAGE, VOTE_EVENT
from votegaps.functions.clock import seconds_between
from votegaps.operators.ordering import BLOCK, repartition_by_block, with_blocks
from votegaps.schemas import SERIES_KEY, STATE_ROUND
from votegaps.scratch import materialize


def voter_sessions(
    logs: DataFrame, opening_message: str = OPENING_MESSAGE
) -> DataFrame:
    """Return one row per session with its vote count, time to first vote and preceding idle time.

    Idle time is measured from the previous session's last vote, so it is null after an abandoned
    session. Votes before a series' first opening event belong to no session.

    Sessions are first built within each block of a series. Only fragments at block boundaries
    (at most three per block) are then merged across blocks.
    """
    is_vote = col("voto_computado")
    is_opening = (
        ~is_vote & (col("evento") == VOTE_EVENT) & (col("mensagem") == opening_message)
    )
    sort_key = struct("data_hora", "id")
    lines = logs.filter(is_vote | is_opening)
    row_count = lines.count()
    events = with_blocks(lines, SERIES_KEY, ("data_hora", "id"), row_count).select(
        *SERIES_KEY,
        BLOCK,
        sort_key.alias("start"),
        (~is_vote).alias("opens"),
        is_vote.cast("bigint").alias("votos"),
        when(is_vote, sort_key).alias("first_vote"),
        when(is_vote, col("data_hora")).alias("last_vote"),
        lit(None).cast("struct<time: timestamp_ntz>").alias("before"),
    )
    events = repartition_by_block(events, SERIES_KEY, row_count)
    is_last = lead("start").over(_series_start_window(BLOCK)).isNull()
    is_boundary = col(BLOCK).isNotNull() & (col("before").isNull() | is_last)
    fragments = materialize(
        _merge_session_fragments(events, BLOCK).withColumn("at_edge", is_boundary)
    )
    sessions = _merge_session_fragments(fragments.filter("at_edge"))
    sessions = sessions.union(
        fragments.filter(~col("at_edge")).select(sessions.columns)
    )

    started_at = col("start.data_hora")
    return sessions.filter("opens").select(
        *STATE_ROUND,
        "start.id",
        "arquivo",
        started_at.alias("started_at"),
        "votos",
        col("first_vote.id").alias("vote_id"),
        seconds_between(started_at, col("first_vote.data_hora")).alias(
            "voting_seconds"
        ),
        seconds_between(col("before.time"), started_at).alias("idle_seconds"),
    )


def _series_start_window(*extra_keys: str) -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY, *extra_keys).orderBy("start")


def _merge_session_fragments(fragments: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge each fragment that ``opens`` a session with the non-opening fragments that follow it.

    ``before`` holds the previous session's last vote time, and is null until that session is known.
    """
    merged = (
        fragments.withColumn(
            "session", count_if("opens").over(_series_start_window(*extra_keys))
        )
        .groupBy(*SERIES_KEY, *extra_keys, "session")
        .agg(
            F.min("start").alias("start"),
            bool_or("opens").alias("opens"),
            F.sum("votos").alias("votos"),
            F.min("first_vote").alias("first_vote"),
            F.max("last_vote").alias("last_vote"),
            F.max("before").alias("before"),
        )
    )
    session_end = when(col("opens"), struct(col("last_vote").alias("time")))
    return merged.withColumn(
        "before",
        coalesce("before", lag(session_end).over(_series_start_window(*extra_keys))),
    )
