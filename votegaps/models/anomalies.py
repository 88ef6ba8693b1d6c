"""Rank machines for audit by an anomaly score computed over their whole day.

The model follows Li et al., "ECOD: Unsupervised Outlier Detection Using Empirical Cumulative
Distribution Functions" (2022). It estimates each signal's distribution over the machines of an
election round and scores a machine by its tail probabilities. It needs no labels or feature
scaling, and the score is a sum whose largest terms explain it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    format_string,
    inline,
    lit,
    log,
    printf,
    sort_array,
    struct,
    transform,
    when,
)

from votegaps.election import MIN_GAPS, WARNING_TYPES
from votegaps.functions.numbers import log_scale_bucket
from votegaps.operators.machines import vote_profiles
from votegaps.operators.ordering import with_row_number
from votegaps.operators.quality import find_clock_regressions
from votegaps.operators.quantiles import with_cumulative_counts
from votegaps.schemas import SERIES_KEY
from votegaps.scratch import materialize


class Signal(NamedTuple):
    """A column of ``compute_machine_signals``, its anomalous tail, and its reason format string."""

    column: str
    tail: int
    wording: str


HIGH, LOW = 1, -1
SIGNALS = (
    Signal("short_percent", HIGH, "%.1f%% of gaps are short"),
    Signal("zero_percent", HIGH, "%.1f%% of gaps are zero"),
    Signal("run_rows", HIGH, "%.0f votes in rapid runs"),
    Signal("median_gap", LOW, "fast pace, median gap %.0f s"),
    Signal("median_gap", HIGH, "slow pace, median gap %.0f s"),
    Signal("pauses", HIGH, "%.0f long pauses"),
    Signal("max_gap", HIGH, "longest pause %.0f s"),
    Signal("clock_steps", HIGH, "time steps back %.0f times"),
    Signal("seconds_back", HIGH, "time steps back by up to %.0f s"),
    Signal("warning_percent", HIGH, "%.1f%% of lines are warnings or errors"),
    Signal("votos", HIGH, "as many as %.0f votes"),
    Signal("votos", LOW, "only %.0f votes"),
)


def compute_machine_signals(logs: DataFrame) -> DataFrame:
    """Compute the model's input signals, one row per series."""

    def percent(numerator: Column, denominator: Column) -> Column:
        # Percentages from small samples are too noisy to use as signals.
        return when(denominator >= MIN_GAPS, 100 * numerator / denominator)

    warning_count = count_if(col("tipo").isin(*WARNING_TYPES))
    line_stats = logs.groupBy(*SERIES_KEY).agg(
        percent(warning_count, count("*")).alias("warning_percent")
    )
    clock_stats = (
        find_clock_regressions(logs)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("clock_steps"), F.max("seconds_back").alias("seconds_back")
        )
    )
    vote_stats = vote_profiles(logs).select(
        *SERIES_KEY,
        *("votos", "median_gap", "max_gap", "pauses", "run_rows"),
        percent(col("short_gaps"), col("gaps")).alias("short_percent"),
        percent(col("zero_gaps"), col("gaps")).alias("zero_percent"),
    )
    joined = line_stats.join(vote_stats, list(SERIES_KEY), "left").join(
        clock_stats, list(SERIES_KEY), "left"
    )
    return joined.fillna(
        0, ["votos", "pauses", "run_rows", "clock_steps", "seconds_back"]
    )


def rank_anomalies(logs: DataFrame, max_reasons: int = 3) -> DataFrame:
    """Return each series' rank (``place``) in its election round, ``score`` and top reasons."""
    signals = materialize(compute_machine_signals(logs))
    signal_values = signals.select(*SERIES_KEY, _explode_signals()).dropna(
        subset="value"
    )
    level_counts = signal_values.groupBy("turno", "signal", "level").count()
    tail_probs = with_cumulative_counts(
        level_counts, ["turno", "signal"], "level", "count"
    ).select("turno", "signal", "level", (col("up_to") / col("total")).alias("tail"))

    def format_reason(finding: Column) -> Column:
        template = lit([signal.wording for signal in SIGNALS])[finding["signal"]]
        rarity = format_string("(1 machine in %.0f)", 1 / finding["tail"])
        return concat_ws(" ", printf(template, finding["value"]), rarity)

    top_findings = F.slice(
        sort_array(collect_list(struct("tail", "signal", "value"))), 1, max_reasons
    )
    reported_findings = F.filter(
        top_findings, lambda finding, i: (finding["tail"] < 0.5) | (i == 0)
    )
    # The broadcast table has at most one row per election round, signal and level.
    scores = (
        signal_values.join(broadcast(tail_probs), ["turno", "signal", "level"])
        .groupBy(*SERIES_KEY)
        .agg(
            F.round(F.sum(-log("tail")), 6).alias("score"),
            array_join(transform(reported_findings, format_reason), "; ").alias(
                "reasons"
            ),
        )
    )
    ranked = with_row_number(
        scores, ["turno"], [desc("score"), "uf", "arquivo"], "place"
    )
    return ranked.select("turno", "place", "uf", "arquivo", "score", "reasons")


def _explode_signals() -> Column:
    """Unpivot to one row per signal. A lower ``level`` means a more anomalous value."""

    def build_signal_struct(index: int, signal: Signal) -> Column:
        value = col(signal.column).cast("double")
        level = -signal.tail * log_scale_bucket(value)
        return struct(
            lit(index).alias("signal"), value.alias("value"), level.alias("level")
        )

    return inline(
        array(
            *(
                build_signal_struct(index, signal)
                for index, signal in enumerate(SIGNALS)
            )
        )
    )
