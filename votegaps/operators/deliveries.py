"""Find pending bundles, duplicate logs, latest deliveries and machine handovers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    row_number,
    sha2,
    struct,
    when,
)

from votegaps.election import STATES
from votegaps.functions.clock import seconds_between
from votegaps.operators.joins import join_lookup
from votegaps.operators.parse import is_accepted_vote, validate_logs
from votegaps.operators.state_rounds import collect_states
from votegaps.schemas import SERIES_SECOND_KEY, STATE_ROUND
from votegaps.scratch import materialize


def find_pending_bundles(
    bundles: DataFrame, logs: DataFrame, states: Iterable[str] = STATES
) -> DataFrame:
    """Return the bundles for valid states that have no rows in the log table yet."""
    # Unlike a join, a literal list can be pushed down so that the scan skips the other states.
    loaded_states = collect_states(logs)
    return bundles.filter(
        col("uf").isin([uf for uf in states if uf not in loaded_states])
    )


def find_name_collisions(log_files: DataFrame) -> DataFrame:
    """Find archive names shared by multiple logs, whose votes merge into a single series."""
    return (
        log_files.withColumn("digest", _content_digest())
        .groupBy("uf", "arquivo")
        .agg(
            count("*").alias("logs"),
            count_distinct("member_name").alias("members"),
            count_distinct("digest").alias("contents"),
            F.min("member_name").alias("first_member"),
        )
        .filter(col("logs") > 1)
    )


def find_duplicate_logs(log_files: DataFrame) -> DataFrame:
    """Return the logs that have byte-for-byte duplicates, each with a summary of its group."""
    logs = materialize(
        log_files.select("log_id", "uf", "arquivo", _content_digest().alias("digest"))
    ).dropna(subset="digest")
    duplicate_groups = materialize(
        logs.groupBy("digest")
        .agg(
            F.min("log_id").alias("first_log_id"),
            count("*").alias("copies"),
            count_distinct("arquivo").alias("arquivos"),
        )
        .filter(col("copies") > 1)
    )
    return join_lookup(logs, duplicate_groups, ["digest"]).drop("digest")


def get_latest_delivery_votes(log_files: DataFrame) -> DataFrame:
    """Return the accepted votes from each log's latest readable delivery, reading each log once."""
    validated = validate_logs(
        log_files.filter(col("content").isNotNull()), keep_empty=True
    )
    # Always keep a delivery's first row, so that a delivery without votes can still be the latest.
    is_first = coalesce("linha", lit(1)) == 1
    columns = (
        "log_id",
        "member_name",
        "entry_no",
        "received_at",
        "linha",
        "voto_computado",
    )
    rows = materialize(
        validated.filter(is_accepted_vote() | is_first).select(
            *SERIES_SECOND_KEY, *columns
        )
    )
    latest_log_id = F.max(struct("received_at", "log_id"))["log_id"].alias("log_id")
    latest_deliveries = (
        rows.filter(is_first)
        .groupBy("uf", "member_name", "entry_no")
        .agg(latest_log_id)
    )
    votes = rows.filter(is_accepted_vote())
    return join_lookup(
        votes, materialize(latest_deliveries.select("log_id")), ["log_id"], "left_semi"
    )


def find_machine_handovers(log_files: DataFrame) -> DataFrame:
    """List the machines of polling sections where more than one counted votes in an election round.

    A section is a ZIP member. ``handover_seconds`` is the time from the last vote on any earlier
    machine to this machine's first vote, and is negative when they overlap.
    """
    section_key = (*STATE_ROUND, "member_name")
    section_window = Window.partitionBy(*section_key).orderBy("first_vote", "arquivo")
    previous_last_vote = F.max("last_vote").over(
        section_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        get_latest_delivery_votes(log_files)
        .groupBy(*section_key, "arquivo")
        .agg(
            count("*").alias("votos"),
            F.min("data_hora").alias("first_vote"),
            F.max("data_hora").alias("last_vote"),
        )
        .withColumn("machines", count("*").over(Window.partitionBy(*section_key)))
        .filter(col("machines") > 1)
        .select(
            *section_key,
            "arquivo",
            row_number().over(section_window).alias("machine_no"),
            *("votos", "first_vote", "last_vote"),
            seconds_between(previous_last_vote, col("first_vote")).alias(
                "handover_seconds"
            ),
        )
    )


def _content_digest() -> Column:
    """Return a SHA-256 digest to shuffle instead of the content; null for a missing or empty log."""
    return when(length("content") > 0, sha2("content", 256))
