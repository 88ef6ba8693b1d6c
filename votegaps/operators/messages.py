"""Log message templates and their frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct

from votegaps.functions.text import mask_numbers


def build_message_catalog(logs: DataFrame) -> DataFrame:
    """Summarize lines by election round, type, event and template (message with numbers masked)."""
    group_cols = ["turno", "tipo", "evento", "template"]
    template = mask_numbers(col("mensagem"))
    # Count distinct messages and machines separately; combined, partial aggregation barely helps.
    message_stats = (
        logs.groupBy("turno", "tipo", "evento", "mensagem")
        .count()
        .withColumn("template", template)
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("linhas"),
            count("*").alias("variants"),
            F.min("mensagem").alias("example"),
        )
    )
    machine_counts = (
        logs.withColumn("template", template)
        .groupBy(*group_cols)
        .agg(count_distinct("uf", "arquivo").alias("series"))
    )
    return message_stats.join(machine_counts, group_cols).select(
        *group_cols, "linhas", "series", "variants", "example"
    )


def find_frequent_messages(logs: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return messages that make up at least ``1 / one_in`` of an election round's non-vote lines.

    Counts are exact. Partial aggregation collapses frequent messages before the shuffle, so an
    approximate sketch would save little.
    """
    non_vote_lines = logs.filter(~col("voto_computado"))
    totals = non_vote_lines.groupBy("turno").agg(count("*").alias("total"))
    # Safe to broadcast: one row per election round.
    return (
        non_vote_lines.groupBy("turno", "evento", "mensagem")
        .agg(count("*").alias("linhas"))
        .join(broadcast(totals), "turno")
        .filter(col("linhas") * one_in >= col("total"))
        .drop("total")
    )
