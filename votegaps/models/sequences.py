"""Model transitions between log events to find machines with anomalous sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, log, xxhash64

from votegaps.functions.text import mask_numbers
from votegaps.operators.joins import join_lookup
from votegaps.operators.ordering import with_lag
from votegaps.schemas import SERIES_KEY
from votegaps.scratch import materialize

_TRANSITION_KEY = ("turno", "source", "symbol")


def event_sequence_surprise(logs: DataFrame) -> DataFrame:
    """Score each series' event sequence under a Markov chain fitted per election round.

    A line's symbol is a 64-bit hash of its event code and its message with numbers masked.
    Transition probabilities use add-one smoothing, and surprisal is the negative log probability.
    """
    symbol = xxhash64("evento", mask_numbers(col("mensagem")))
    lines = logs.select(*SERIES_KEY, "id", symbol.alias("symbol"))
    # A series' first line has no source. It is not a transition, but it adds to the vocabulary.
    transitions = materialize(
        with_lag(lines, SERIES_KEY, col("id"), {"source": "symbol"})
        .groupBy(*SERIES_KEY, "source", "symbol")
        .count()
    )
    count = col("count")
    surprisal = col("surprise")
    return (
        join_lookup(
            transitions,
            materialize(_compute_transition_surprisal(transitions)),
            _TRANSITION_KEY,
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum(count).alias("transitions"),
            (F.sum(count * surprisal) / F.sum(count)).alias("mean_surprise"),
            F.max(surprisal).alias("max_surprise"),
        )
    )


def _compute_transition_surprisal(transitions: DataFrame) -> DataFrame:
    pair_counts = materialize(
        transitions.groupBy(*_TRANSITION_KEY).agg(F.sum("count").alias("seen"))
    )
    source_counts = pair_counts.groupBy("turno", "source").agg(
        F.sum("seen").alias("departures")
    )
    vocab_sizes = pair_counts.groupBy("turno").agg(
        count_distinct("symbol").alias("symbols")
    )
    surprisal = log((col("departures") + col("symbols")) / (col("seen") + 1))
    # The broadcast table has one row per election round.
    return (
        join_lookup(pair_counts, source_counts, ["turno", "source"])
        .join(broadcast(vocab_sizes), "turno")
        .select(*_TRANSITION_KEY, surprisal.alias("surprise"))
    )
