"""Detect votes cast in rapid succession.

A *burst* starts at a vote whose gap is null or exceeds ``max_gap`` seconds, and includes subsequent
votes within ``max_gap`` seconds of each other. Its *chain* excludes that opening vote, leaving only
the votes with a short gap. A *run* is a chain of more than ``min_count`` votes: its first vote only
marks the start, and at least ``min_count`` more must follow.

Detection uses the output of ``aggregate_votes_by_second``, so a window partition never has more
rows than there are seconds in a day.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from votegaps.election import MAX_GAP, MIN_COUNT, check_positive
from votegaps.functions.clock import epoch_seconds, add_seconds, seconds_between
from votegaps.functions.numbers import sum_if
from votegaps.functions.text import fold_name
from votegaps.operators.gaps import (
    VOTE_COLUMNS,
    find_dense_series,
    series_time_window,
    aggregate_votes_by_second,
    expand_to_votes,
)
from votegaps.operators.joins import join_lookup, join_periods
from votegaps.schemas import GAP, NO_GAP, SERIES_KEY, STATE_ROUND
from votegaps.scratch import materialize

# Columns that hold each search's max_gap and min_count.
THRESHOLD_COLUMNS = ("segundos", "quantidade")

SWEEP_MAX_GAPS = (5, 10, 15, 20, 30, 45, 60)
SWEEP_MIN_COUNTS = (1, 3, 5, 10)


def mark_bursts(votes_by_second: DataFrame, max_gap: int) -> DataFrame:
    """Add burst boundaries and counts to the output of ``aggregate_votes_by_second``.

    ``opens`` and ``closes`` flag the burst's first and last second, ``burst_votes`` is the running
    vote count within the burst, and ``next_gap`` is the gap to the next row.
    """
    return _with_cumulative_votes(votes_by_second).withColumns(
        {
            "opens": _is_break(col("gap"), max_gap),
            "closes": _is_break(col("next_gap"), max_gap),
            "burst_votes": _burst_votes(max_gap),
        }
    )


def vote_bursts(
    logs: DataFrame, max_gap: int = MAX_GAP, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return one row per burst of at least ``min_count`` votes; ``is_run`` flags those with a run."""
    check_positive(max_gap=max_gap, min_count=min_count)
    # Most rows are single-second bursts, so filter out the small ones before aggregating.
    too_short = col("opens") & col("closes") & (col("votos") < min_count)
    return (
        mark_bursts(aggregate_votes_by_second(logs), max_gap)
        .filter(~too_short)
        .withColumn("burst", count_if("opens").over(_cumulative_window()))
        .groupBy(*SERIES_KEY, "burst")
        .agg(
            min_by("first_id", "data_hora").alias("first_id"),
            max_by("last_id", "data_hora").alias("last_id"),
            F.min("data_hora").alias("started_at"),
            F.max("data_hora").alias("ended_at"),
            F.sum("votos").alias("votos"),
        )
        .filter(col("votos") >= min_count)
        .select(
            *STATE_ROUND,
            *("first_id", "arquivo", "last_id", "started_at", "ended_at", "votos"),
            seconds_between(col("started_at"), col("ended_at")).alias("seconds"),
            (col("votos") - 1 > min_count).alias("is_run"),
        )
    )


def segment_runs(logs: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Return each short-gap vote with its chain's length and sequence number within the series."""
    check_positive(max_gap=max_gap)
    votes = _expand_chains_to_votes(
        _find_chain_seconds(aggregate_votes_by_second(logs), max_gap), logs
    )
    return votes.select(*VOTE_COLUMNS, GAP, "run_id", "chain_rows")


def find_rapid_runs(
    logs: DataFrame,
    max_gap: int = MAX_GAP,
    min_count: int = MIN_COUNT,
    drop_last_chain: bool = False,
    fold_names: bool = False,
) -> DataFrame:
    """Return one row per vote in each run, with the gap set to -1 on the run's first row.

    ``drop_last_chain`` first drops the last chain of each state and election round, ordered by
    archive name and time. This makes results comparable with past reports, which omit that chain.

    ``fold_names`` treats archive names that differ only in case or accents as the same machine. The
    output then includes ``folded_arquivo``, and ``last_chain`` flags the run that would be dropped.

    Runs are rare, so votes are only shuffled for the few series with a sufficiently dense interval.
    """
    check_positive(max_gap=max_gap, min_count=min_count)
    if fold_names:
        archive_name = col("arquivo")
        logs = logs.withColumns(
            {"spelled": archive_name, "arquivo": fold_name(archive_name)}
        )
    needs_last_chain = drop_last_chain or fold_names
    dense_series = materialize(
        find_dense_series(logs, max_gap, 1 if needs_last_chain else min_count + 1)
    )
    logs = join_lookup(logs, dense_series, SERIES_KEY, "left_semi")
    chains = _find_chain_seconds(aggregate_votes_by_second(logs), max_gap)
    if needs_last_chain:
        chains = _flag_last_chain(materialize(chains))
    if drop_last_chain:
        chains = chains.filter(~col("last_chain"))
    runs = chains.filter(col("chain_rows") > min_count)
    if not fold_names:
        return _build_run_rows(runs, logs)
    run_rows = materialize(_build_run_rows(runs, logs, ["last_chain"]))
    original_names = logs.filter("voto_computado").select(*STATE_ROUND, "id", "spelled")
    return (
        join_lookup(original_names, run_rows, [*STATE_ROUND, "id"])
        .withColumns({"arquivo": col("spelled"), "folded_arquivo": col("arquivo")})
        .select(
            *STATE_ROUND,
            "id",
            "arquivo",
            "folded_arquivo",
            "data_hora",
            GAP,
            "last_chain",
        )
    )


def compute_run_spans(
    votes_by_second: DataFrame, max_gap: int, min_count: int
) -> DataFrame:
    """Compute each run's start, end and ``run_rows`` from per-second ``votos`` and ``gap``."""
    starts = _find_run_starts(votes_by_second, max_gap, min_count)
    spans = starts.select(*SERIES_KEY, "data_hora", "ended_at", "chain_rows")
    return spans.withColumnsRenamed(
        {"data_hora": "started_at", "chain_rows": "run_rows"}
    )


def search_runs(logs: DataFrame, searches: DataFrame) -> DataFrame:
    """Find runs as in ``find_rapid_runs`` for a batch of searches, computing the gaps only once.

    ``searches`` must have distinct rows of ``uf``, ``turno`` and the ``THRESHOLD_COLUMNS``, which
    are included in the output.
    """
    votes_by_second = join_lookup(
        aggregate_votes_by_second(logs), searches, STATE_ROUND
    )
    chains = _find_chain_seconds(votes_by_second, col("segundos"), THRESHOLD_COLUMNS)
    return _build_run_rows(
        chains.filter(col("chain_rows") > col("quantidade")), logs, THRESHOLD_COLUMNS
    )


def run_counts(
    logs: DataFrame,
    state_rounds: DataFrame,
    max_gap: int = MAX_GAP,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Count runs, their votes and their series per row of ``state_rounds``, defaulting to zero."""
    check_positive(max_gap=max_gap, min_count=min_count)
    totals = (
        _find_run_starts(aggregate_votes_by_second(logs), max_gap, min_count)
        .groupBy(*SERIES_KEY)
        .agg(count("*").alias("runs"), F.sum("chain_rows").alias("run_rows"))
        .groupBy(*STATE_ROUND)
        .agg(*_run_count_aggregates())
    )
    return state_rounds.join(totals, list(STATE_ROUND), "left").fillna(0)


def get_run_context(
    logs: DataFrame,
    max_gap: int = MAX_GAP,
    min_count: int = MIN_COUNT,
    margin: int = 60,
) -> DataFrame:
    """Return the non-vote lines a machine logged during a run or within ``margin`` seconds of it."""
    check_positive(max_gap=max_gap, min_count=min_count, margin=margin)
    periods = (
        _expand_chains_to_votes(
            _find_run_starts(aggregate_votes_by_second(logs), max_gap, min_count), logs
        )
        .filter("is_first")
        .select(*SERIES_KEY, "id", "data_hora", "ended_at")
        .withColumnsRenamed({"id": "run_first_id", "data_hora": "started_at"})
        .withColumn("period_start", add_seconds(col("started_at"), -margin))
        .withColumn("period_end", add_seconds(col("ended_at"), margin))
    )
    phase = (
        when(col("data_hora") < col("started_at"), "before")
        .when(col("data_hora") > col("ended_at"), "after")
        .otherwise("during")
    )
    lines = join_periods(
        logs.filter(~col("voto_computado")), materialize(periods), 2 * margin
    )
    detail_cols = ("id", "arquivo", "data_hora", "tipo", "evento", "mensagem")
    return lines.select(
        *STATE_ROUND, "run_first_id", *detail_cols, phase.alias("phase")
    )


def run_threshold_sweep(
    logs: DataFrame,
    max_gaps: Sequence[int] = SWEEP_MAX_GAPS,
    min_counts: Sequence[int] = SWEEP_MIN_COUNTS,
) -> DataFrame:
    """Count runs, their votes and their series per state, election round and threshold pair.

    All thresholds are evaluated as columns in one pass, so votes are sorted once for the whole grid.
    """
    grid = list(product(sorted(set(max_gaps)), sorted(set(min_counts))))
    for max_gap, min_count in grid:
        check_positive(max_gap=max_gap, min_count=min_count)

    def chain_length_at_end(max_gap: int) -> Column:
        chain_length = when(
            _is_break(col("next_gap"), max_gap), _burst_votes(max_gap) - 1
        )
        return struct(lit(max_gap).alias("segundos"), chain_length.alias("chain_rows"))

    # Keep each series' last chain even if it is too short, so every threshold pair gets a row.
    should_keep = (col("chain_rows") > min(min_counts)) | col("next_gap").isNull()
    is_run = col("chain_rows") > col("quantidade")
    return (
        _with_cumulative_votes(aggregate_votes_by_second(logs))
        .withColumn("chains", array(*map(chain_length_at_end, sorted(set(max_gaps)))))
        .select(*SERIES_KEY, "next_gap", inline("chains"))
        .filter(should_keep)
        .withColumn("quantidade", explode(lit(sorted(set(min_counts)))))
        .groupBy(*SERIES_KEY, *THRESHOLD_COLUMNS)
        .agg(
            count_if(is_run).alias("runs"),
            sum_if(is_run, "chain_rows").alias("run_rows"),
        )
        .groupBy(*STATE_ROUND, *THRESHOLD_COLUMNS)
        .agg(*_run_count_aggregates())
    )


def _run_count_aggregates() -> list[Column]:
    """Return aggregates that sum per-series ``runs`` and ``run_rows`` and count series with a run."""
    return [
        F.sum("runs").alias("runs"),
        F.sum("run_rows").alias("run_rows"),
        count_if(col("runs") > 0).alias("series"),
    ]


def _cumulative_window(*extra_keys: str) -> WindowSpec:
    return series_time_window(*extra_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def _is_break(gap: Column, max_gap: Column | int) -> Column:
    return gap.isNull() | (gap > max_gap)


def _with_cumulative_votes(votes_by_second: DataFrame) -> DataFrame:
    """Add ``next_gap`` and the series' running vote count, ``votes_so_far``."""
    next_time = lead("data_hora").over(series_time_window())
    return votes_by_second.withColumns(
        {
            "next_gap": epoch_seconds(next_time) - epoch_seconds(col("data_hora")),
            "votes_so_far": F.sum("votos").over(_cumulative_window()),
        }
    )


def _burst_votes(max_gap: int) -> Column:
    """Return the running vote count within a burst, for rows from ``_with_cumulative_votes``."""
    is_burst_start = _is_break(col("gap"), max_gap)
    votes_before_burst = when(is_burst_start, col("votes_so_far") - col("votos"))
    return col("votes_so_far") - F.max(votes_before_burst).over(_cumulative_window())


def _find_chain_seconds(
    votes_by_second: DataFrame, max_gap: Column | int, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return each chain's per-second rows with its ``run_id``, ``chain_rows`` and ``ended_at``.

    ``opens`` flags a second that also contains the burst's opening vote, and ``starts`` flags the
    one with the chain's first vote. ``extra_keys`` adds partition columns to separate copies of a
    series. Short gaps are rare, so these windows process few rows.
    """
    opens = col("opens")
    # If two rows only became adjacent after filtering, a vote with a long gap separates them.
    previous_time = epoch_seconds(
        lag("data_hora").over(series_time_window(*extra_keys))
    )
    is_adjacent = col("gap").eqNullSafe(epoch_seconds(col("data_hora")) - previous_time)
    chain_window = Window.partitionBy(*SERIES_KEY, *extra_keys, "run_id")
    return (
        votes_by_second.withColumn("opens", _is_break(col("gap"), max_gap))
        .filter(~opens | (col("votos") > 1))
        .withColumn("starts", opens | ~is_adjacent)
        .withColumn("run_id", count_if("starts").over(_cumulative_window(*extra_keys)))
        .withColumn(
            "chain_rows",
            F.sum("votos").over(chain_window) - count_if(opens).over(chain_window),
        )
        .withColumn("ended_at", F.max("data_hora").over(chain_window))
    )


def _find_run_starts(
    votes_by_second: DataFrame, max_gap: int, min_count: int
) -> DataFrame:
    """Return the first ``_find_chain_seconds`` row of each run."""
    chains = _find_chain_seconds(votes_by_second, max_gap)
    return chains.filter(col("starts") & (col("chain_rows") > min_count))


def _expand_chains_to_votes(
    chains: DataFrame, logs: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Expand ``_find_chain_seconds`` rows into votes; ``is_first`` flags each chain's first vote."""
    is_opening_vote = col("opens") & col("id_before").isNull()
    opening_id = when(col("opens"), col("first_id"))
    return (
        expand_to_votes(chains, logs, extra_keys)
        .filter(~is_opening_vote)
        .withColumn("is_first", col("starts") & col("id_before").eqNullSafe(opening_id))
    )


def _build_run_rows(
    runs: DataFrame, logs: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    output_gap = when(col("is_first"), NO_GAP).otherwise(col(GAP))
    votes = _expand_chains_to_votes(runs, logs, extra_keys)
    return votes.select(*VOTE_COLUMNS, output_gap.alias(GAP), *extra_keys)


def _flag_last_chain(chains: DataFrame) -> DataFrame:
    chain_key = struct("arquivo", "run_id")
    last_chains = chains.groupBy(*STATE_ROUND).agg(F.max(chain_key).alias("last"))
    # Safe to broadcast: one row per state and election round.
    joined = chains.join(broadcast(last_chains), list(STATE_ROUND))
    return joined.withColumn("last_chain", chain_key == col("last")).drop("last")
