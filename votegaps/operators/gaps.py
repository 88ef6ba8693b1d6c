"""Compute the time gaps between consecutive votes on a machine.

Series are skewed: many machines share one default archive name, and that series grows with the
table. No window here therefore runs over all votes of a series. Votes are either split into blocks
or pre-aggregated in each task to one of two time grains, which bounds the rows per series:

* ``aggregate_votes_by_hour`` returns at most 24, and is used when only gap counts are needed.
* ``aggregate_votes_by_second`` returns at most 86,400, and is used for runs and vote-level output.

Both preserve every gap. The first vote in a second has the gap since the previous second with a
vote, and the remaining votes in that second have gap 0.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    nullif,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from votegaps.election import MAX_GAP, check_positive
from votegaps.functions.clock import (
    HOUR,
    epoch_seconds,
    seconds_between,
    time_bucket_index,
)
from votegaps.functions.text import fold_name
from votegaps.operators import ordering
from votegaps.operators.joins import join_lookup
from votegaps.schemas import (
    FREQUENCY,
    GAP,
    NO_GAP,
    SERIES_SECOND_KEY,
    SERIES_KEY,
    STATE_ROUND,
)
from votegaps.scratch import materialize

VOTE_COLUMNS = (*STATE_ROUND, "id", "arquivo", "data_hora")


def filter_counted_votes(logs: DataFrame) -> DataFrame:
    """Return the counted votes in the log table. Other lines never split a gap or break a run."""
    return logs.filter("voto_computado").select(*VOTE_COLUMNS)


def aggregate_votes_by_hour(logs: DataFrame) -> DataFrame:
    """Aggregate votes to one row per series and ``hour`` (hours since the Unix epoch).

    ``votos`` is the vote count. ``seconds`` lists the distinct seconds of the hour (0 to 3,599)
    that have a vote, in ascending order.
    """
    timestamp = col("data_hora")
    second_of_hour = pmod(epoch_seconds(timestamp), lit(HOUR)).cast("smallint")
    return (
        logs.filter("voto_computado")
        .groupBy(*SERIES_KEY, time_bucket_index(timestamp, HOUR).alias("hour"))
        .agg(
            count("*").alias("votos"),
            sort_array(collect_set(second_of_hour)).alias("seconds"),
        )
    )


def merge_hours(hours: DataFrame) -> DataFrame:
    """Merge partial ``aggregate_votes_by_hour`` results into one row per series and hour."""
    seconds = sort_array(array_distinct(flatten(collect_list("seconds"))))
    aggs = F.sum("votos").alias("votos"), seconds.alias("seconds")
    return hours.groupBy(*SERIES_KEY, "hour").agg(*aggs)


def find_dense_series(logs: DataFrame, max_gap: int, gaps: int) -> DataFrame:
    """Return candidate series that may have ``gaps`` consecutive gaps of at most ``max_gap``.

    This prefilter has no false negatives and few false positives. Each ``aggregate_votes_by_hour``
    row independently scores its two hour boundaries: 3 if the hour contains a whole sequence, 2 if
    the larger part of one lies at that boundary, and 1 if any vote does. A boundary needs a total
    of 3, or 2 if a gap can be long enough to skip the adjacent hour.
    """
    num_seconds = size("seconds")

    def nonzero_gaps_needed(num_gaps: int) -> Column:
        """Return ``num_gaps`` minus the hour's zero gaps, clamped to ``[0, num_seconds]``."""
        return least(
            greatest(num_gaps - (col("votos") - num_seconds), lit(0)), num_seconds
        ).cast("int")

    end_seconds = F.slice("seconds", nonzero_gaps_needed(gaps) + 1, num_seconds)
    min_span = array_min(
        zip_with(end_seconds, "seconds", lambda end, start: end - start)
    )
    fits_in_hour = min_span <= nonzero_gaps_needed(gaps) * float(max_gap)

    boundary_gaps = nonzero_gaps_needed(gaps // (gaps * max_gap // HOUR + 2))

    def score_boundary(
        boundary: Column, distance_fn: Callable[[Column | int], Column]
    ) -> Column:
        score = (
            when(col("inside"), 3)
            .when(distance_fn(boundary_gaps) <= (boundary_gaps + 1) * float(max_gap), 2)
            .when(distance_fn(0) <= max_gap, 1)
        )
        return struct(boundary.alias("edge"), score.alias("points"))

    boundary_scores = array(
        score_boundary(col("hour"), lambda index: get("seconds", index).cast("int")),
        score_boundary(
            col("hour") + 1,
            lambda index: HOUR - get("seconds", num_seconds - 1 - index),
        ),
    )
    return (
        aggregate_votes_by_hour(logs)
        .withColumn("inside", fits_in_hour)
        .select(*SERIES_KEY, inline(boundary_scores))
        .dropna(subset="points")
        .repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY, "edge")
        .agg(F.sum("points").alias("points"))
        .filter(col("points") >= (3 if max_gap < HOUR else 2))
        .select(*SERIES_KEY)
        .distinct()
    )


def compute_weighted_gaps(logs: DataFrame) -> DataFrame:
    """Return each series' gaps (``segundos_depois``), weighted by vote count (``frequencia``).

    ``hora`` is the hour of day of those votes. The gap is null for a series' first vote. The same
    gap can appear in several rows, so sum ``frequencia`` to count it.
    """
    return _compute_gaps_from_hours(aggregate_votes_by_hour(logs))


def _compute_gaps_from_hours(hours: DataFrame) -> DataFrame:
    def make_gap_struct(gap: Column, frequency: Column) -> Column:
        return struct(gap.alias(GAP), frequency.alias(FREQUENCY))

    def make_first_vote_gap(second: Column, index: Column) -> Column:
        prev_second = coalesce(get("seconds", index - 1), col("carried_over"))
        return make_gap_struct(second - prev_second, lit(1))

    hour_start = col("hour") * HOUR
    last_vote_time = hour_start + element_at("seconds", -1)
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("hour")
    zero_gaps = make_gap_struct(lit(0), col("votos") - size("seconds"))
    gap_structs = concat(transform("seconds", make_first_vote_gap), array(zero_gaps))
    return (
        # The last vote before this hour, as a negative offset in seconds from the hour's start.
        hours.withColumn(
            "carried_over", lag(last_vote_time).over(series_window) - hour_start
        )
        .select(
            *SERIES_KEY,
            pmod("hour", lit(24)).cast("int").alias("hora"),
            inline(gap_structs),
        )
        .filter(col(FREQUENCY) > 0)
    )


def count_gaps(logs: DataFrame, *group_cols: str) -> DataFrame:
    """Count votes by gap and the given ``compute_weighted_gaps`` columns, excluding first votes."""
    return (
        compute_weighted_gaps(logs)
        .filter(col(GAP).isNotNull())
        .groupBy(*group_cols, GAP)
        .agg(F.sum(FREQUENCY).alias(FREQUENCY))
    )


def gap_histogram(logs: DataFrame, fold_names: bool = False) -> DataFrame:
    """Count votes by state, election round and gap, with each series' first vote under gap -1.

    With ``fold_names``, archive names that differ only in case or accents are treated as one
    machine, matching a database with a case- and accent-insensitive collation.
    """
    if fold_names:
        logs = logs.withColumn("arquivo", fold_name(col("arquivo")))
    return build_histogram_from_hours(aggregate_votes_by_hour(logs))


def build_histogram_from_hours(hours: DataFrame) -> DataFrame:
    """Build ``gap_histogram`` from the ``aggregate_votes_by_hour`` rows of complete series."""
    return (
        _compute_gaps_from_hours(hours)
        .fillna(NO_GAP, GAP)
        .groupBy(*STATE_ROUND, GAP)
        .agg(F.sum(FREQUENCY).alias(FREQUENCY))
    )


def series_time_window(*extra_partition_cols: str) -> WindowSpec:
    """Return a time-ordered window over each series' ``aggregate_votes_by_second`` rows."""
    return Window.partitionBy(*SERIES_KEY, *extra_partition_cols).orderBy("data_hora")


def aggregate_votes_by_second(logs: DataFrame) -> DataFrame:
    """Aggregate votes to one row per series and second.

    ``votos`` is the vote count, ``first_id`` and ``last_id`` are the minimum and maximum id, and
    ``gap`` is the time since the series' previous vote (null for its first second).
    """
    id_bounds = F.min("id").alias("first_id"), F.max("id").alias("last_id")
    return with_gaps(
        filter_counted_votes(logs)
        .groupBy(*SERIES_SECOND_KEY)
        .agg(count("*").alias("votos"), *id_bounds)
    )


def with_gaps(seconds_df: DataFrame) -> DataFrame:
    """Add the ``gap`` since the previous row. Expects one row per series and second."""
    prev_timestamp = lag("data_hora").over(series_time_window())
    return seconds_df.withColumn(
        "gap", epoch_seconds(col("data_hora")) - epoch_seconds(prev_timestamp)
    )


def expand_to_votes(
    seconds_df: DataFrame, logs: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Expand ``aggregate_votes_by_second`` rows to one row per vote.

    Adds the vote's ``id``, its gap (``segundos_depois``) and the previous id in the same second, if
    any (``id_before``). ``extra_keys`` lists columns that distinguish copies of the same second.

    For a second with one or two votes, ``first_id`` and ``last_id`` already give the ids. Only
    seconds with more votes, which no single machine produces, are joined back to the logs.
    """
    seconds_df = materialize(seconds_df)
    needs_lookup = col("votos") > 2
    votes = (
        seconds_df.filter(~needs_lookup)
        .withColumn("id", explode(array_distinct(array("first_id", "last_id"))))
        .withColumn("id_before", nullif("first_id", "id"))
    )
    lookup_df = seconds_df.filter(needs_lookup)
    lookup_size, max_votes = lookup_df.agg(count("*"), F.max("votos")).first()
    if lookup_size:
        matched_votes = join_lookup(
            filter_counted_votes(logs), lookup_df, SERIES_SECOND_KEY, size=lookup_size
        )
        votes = votes.unionByName(
            _with_previous_id(
                matched_votes, (*SERIES_SECOND_KEY, *extra_keys), max_votes
            )
        )
    gap = when(col("id_before").isNull(), col("gap")).otherwise(0)
    return votes.withColumn(GAP, gap)


def compute_vote_gaps(logs: DataFrame) -> DataFrame:
    """Return every vote with the previous vote's id and the gap since that vote.

    Both are null for a series' first vote. Ties within a second are broken by id. Each vote is
    shuffled once.
    """
    num_votes = filter_counted_votes(logs).count()
    votes = ordering.with_blocks(
        filter_counted_votes(logs), SERIES_KEY, ("data_hora", "id"), num_votes
    )
    block_key = [*SERIES_KEY, ordering.BLOCK]
    vote_struct = struct("data_hora", "id")
    prev_block_end = lag("last").over(
        Window.partitionBy(*SERIES_KEY).orderBy(ordering.BLOCK)
    )
    block_ends = (
        votes.filter(ordering.IS_CUT)
        .groupBy(*block_key)
        .agg(F.max(vote_struct).alias("last"))
    )
    block_window = Window.partitionBy(*block_key).orderBy("data_hora", "id")
    prev_vote = coalesce("previous", "carried")
    return (
        ordering.repartition_by_block(votes, SERIES_KEY, num_votes)
        .withColumn("previous", lag(vote_struct).over(block_window))
        # Safe to broadcast: at most two rows per task.
        .join(
            broadcast(block_ends.select(*block_key, prev_block_end.alias("carried"))),
            block_key,
            "left",
        )
        .select(
            *VOTE_COLUMNS,
            prev_vote["id"].alias("id_anterior"),
            seconds_between(prev_vote["data_hora"], col("data_hora")).alias(GAP),
        )
    )


def find_short_gaps(logs: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Return the ``compute_vote_gaps`` rows with a gap of at most ``max_gap`` seconds."""
    check_positive(max_gap=max_gap)
    return compute_vote_gaps(logs).filter(col(GAP) <= max_gap)


def _with_previous_id(
    votes: DataFrame, second_key: Sequence[str], max_votes: int
) -> DataFrame:
    """Add ``id_before`` per second, using blocks if any second is too large (e.g. a stuck clock)."""
    if max_votes <= ordering.BLOCK_ROWS:
        window = Window.partitionBy(*second_key).orderBy("id")
        return votes.withColumn("id_before", lag("id").over(window))
    # Ids within a second are sparse, so split the id range into as many blocks as its votes fill.
    range_fraction = (col("id") - col("first_id")) / (
        col("last_id") - col("first_id") + 1
    )
    block = floor(range_fraction * col("votos") / ordering.BLOCK_ROWS)
    return ordering.with_lag(votes, second_key, col("id"), {"id_before": "id"}, block)
