"""Time series analysis of voting: turnout, active machines, peak rates and pauses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expm1,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    lead,
    lit,
    max_by,
    product,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from votegaps.election import PAUSE_GAP, WARNING_TYPES, check_positive
from votegaps.functions.clock import (
    epoch_seconds,
    from_epoch_seconds,
    add_seconds,
    seconds_between,
    time_bucket_index,
)
from votegaps.functions.records import UNKNOWN_LOCATION, electoral_zone, municipality
from votegaps.operators.gaps import filter_counted_votes, aggregate_votes_by_second
from votegaps.operators.joins import join_periods, join_skewed
from votegaps.operators.runs import mark_bursts
from votegaps.schemas import ALL, GAP, SERIES_SECOND_KEY, SERIES_KEY, STATE_ROUND
from votegaps.scratch import materialize

# Sentinel hour for rows that aggregate the whole day.
WHOLE_DAY = -1

_ZONE_KEY = (*STATE_ROUND, "municipio", "zona")


def turnout_curve(logs: DataFrame, slot_seconds: int = 600) -> DataFrame:
    """Count votes, cumulative votes and active series per state, election round and time slot.

    Empty slots between the first and last vote are included. A series is active from the slot of
    its first vote through the slot of its last.
    """
    check_positive(slot_seconds=slot_seconds)
    state_window = Window.partitionBy(*STATE_ROUND)
    running_window = state_window.orderBy("slot")
    active_slots = _aggregate_active_slots(logs, slot_seconds).withColumns(
        {
            "cumulative_votos": F.sum("votos").over(running_window),
            "total": F.sum("votos").over(state_window),
            "left_open": F.sum(col("opened") - col("closed")).over(running_window),
            "idle_until": coalesce(lead("slot").over(running_window) - 1, "slot"),
        }
    )
    # Forward-fill the running totals by repeating each active slot for the empty slots after it.
    all_slots = active_slots.withColumn(
        "shown", explode(sequence("slot", "idle_until"))
    )

    def zero_if_idle(column_name: str) -> Column:
        return when(col("shown") == col("slot"), col(column_name)).otherwise(0)

    return all_slots.select(
        *STATE_ROUND,
        from_epoch_seconds(col("shown") * slot_seconds).alias("slot_start"),
        zero_if_idle("votos").alias("votos"),
        "cumulative_votos",
        (col("cumulative_votos") / col("total")).alias("cumulative_share"),
        (col("left_open") + zero_if_idle("closed")).alias("open_series"),
    )


def estimate_active_machines(logs: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Count votes and estimate distinct machines per hour and day, by state and nationally.

    Only one HyperLogLog sketch per task, state and hour is shuffled, and the rollup rows merge
    those sketches. The default precision has a standard error of 0.8%. Vote counts are exact.
    """
    sketch = hll_sketch_agg(xxhash64("uf", "arquivo"), precision_bits)
    grouping_sets = [
        ["uf", "turno", "hora"],
        ["uf", "turno"],
        ["turno", "hora"],
        ["turno"],
    ]
    return (
        filter_counted_votes(logs)
        .groupBy(*STATE_ROUND, hour("data_hora").alias("hora"))
        .agg(count("*").alias("votos"), sketch.alias("sketch"))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.sum("votos").alias("votos"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("machines"),
        )
        .fillna({"uf": ALL, "hora": WHOLE_DAY})
    )


def peak_vote_rate(logs: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Find the time window with the most votes in each series.

    Each window starts at a vote. Ties are broken by the earliest start time.
    """
    check_positive(window_seconds=window_seconds)
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("second")

    def cumulative_votes(offset: int) -> Column:
        return F.sum("votos").over(
            series_window.rangeBetween(Window.unboundedPreceding, offset)
        )

    # Two expanding frames need only one pass; a sliding frame would be recomputed for every row.
    return (
        aggregate_votes_by_second(logs)
        .withColumn("second", epoch_seconds(col("data_hora")))
        .withColumn(
            "in_window",
            cumulative_votes(window_seconds - 1) - cumulative_votes(0) + col("votos"),
        )
        .groupBy(*SERIES_KEY)
        .agg(
            max_by("data_hora", struct("in_window", -col("second"))).alias(
                "peak_start"
            ),
            F.max("in_window").alias("peak_votes"),
            F.sum("votos").alias("votos"),
        )
    )


def find_long_pauses(logs: DataFrame, longer_than: int = PAUSE_GAP) -> DataFrame:
    """Find the votes that end a long pause, and count the lines and warnings strictly inside it."""
    check_positive(longer_than=longer_than)
    pauses = materialize(
        aggregate_votes_by_second(logs)
        .filter(col("gap") > longer_than)
        .select(
            *STATE_ROUND,
            col("first_id").alias("vote_id"),
            "arquivo",
            add_seconds(col("data_hora"), -col("gap")).alias("started_at"),
            col("data_hora").alias("ended_at"),
            col("gap").alias(GAP),
        )
    )
    periods = pauses.select(
        *SERIES_KEY,
        "vote_id",
        add_seconds(col("started_at"), 1).alias("period_start"),
        add_seconds(col("ended_at"), -1).alias("period_end"),
    )
    # Include the message in the join input only for warnings.
    warning = when(
        col("tipo").isin(*WARNING_TYPES), struct("data_hora", "id", "mensagem")
    )
    lines = logs.filter(~col("voto_computado")).select(
        *SERIES_SECOND_KEY, warning.alias("warning")
    )
    pause_stats = (
        join_periods(lines, periods, longer_than)
        .groupBy(*STATE_ROUND, "vote_id")
        .agg(
            count("*").alias("linhas"),
            count("warning").alias("warnings"),
            F.min("warning")["mensagem"].alias("first_warning"),
        )
    )
    return (
        pauses.join(pause_stats, [*STATE_ROUND, "vote_id"], "left")
        .fillna(0, ["linhas", "warnings"])
        .withColumnRenamed("vote_id", "id")
    )


def detect_zone_outages(
    logs: DataFrame,
    longer_than: int = PAUSE_GAP,
    min_machines: int = 2,
    max_chance: float = 0.005,
) -> DataFrame:
    """Find long periods with no votes across an electoral zone, and flag likely outages.

    ``machines`` counts the machines with votes both before and after the period, and must be at
    least ``min_machines``. Low-traffic machines often pause together by coincidence. ``chance`` is
    the probability of a shared pause this long at any time of day, assuming each machine's observed
    pauses occurred at random times. If it is below ``max_chance``, ``is_outage`` is true, which
    indicates an external cause such as a power failure. Archives with no zone in their name are
    excluded.
    """
    check_positive(longer_than=longer_than, min_machines=min_machines)
    # Only the seconds in which a machine starts or ends a burst of votes are needed.
    burst_boundaries = materialize(
        mark_bursts(aggregate_votes_by_second(logs), longer_than)
        .filter(col("opens") | col("closes"))
        .select(*SERIES_SECOND_KEY, "gap", "opens", "closes")
        .withColumn("municipio", municipality(col("arquivo")))
        .withColumn("zona", electoral_zone(col("arquivo")))
        .filter(col("zona") != UNKNOWN_LOCATION)
    )
    machines = burst_boundaries.groupBy(*_ZONE_KEY, "arquivo").agg(
        F.min("data_hora").alias("first_vote"),
        F.max("data_hora").alias("last_vote"),
        collect_list(when(col("opens"), col("gap"))).alias("pauses"),
    )
    # Per machine: the number of seconds at which a pause this long could start, and its voting span.
    eligible_pauses = F.filter("pauses", lambda pause: pause >= col("seconds"))
    possible_starts = aggregate(
        eligible_pauses, lit(0.0), lambda acc, gap: acc + gap - col("seconds") + 1
    )
    voting_span = seconds_between(col("first_vote"), col("last_vote"))
    # A shared pause begins when one machine's pause starts at a possible start for all the others.
    expected_overlaps = (
        F.min(voting_span)
        * product(possible_starts / voting_span)
        * F.sum(size(eligible_pauses) / possible_starts)
    )
    return (
        join_skewed(
            machines, _find_zone_pauses(burst_boundaries, longer_than), _ZONE_KEY
        )
        .filter(col("first_vote") <= col("started_at"))
        .filter(col("last_vote") >= col("ended_at"))
        .groupBy(*_ZONE_KEY, "started_at", "ended_at", "seconds")
        .agg(count("*").alias("machines"), (-expm1(-expected_overlaps)).alias("chance"))
        .filter(col("machines") >= min_machines)
        .withColumn("is_outage", col("chance") < max_chance)
    )


def _find_zone_pauses(burst_boundaries: DataFrame, longer_than: int) -> DataFrame:
    """Find long periods in which none of a zone's machines is in a burst of votes."""
    zone_window = Window.partitionBy(*_ZONE_KEY).orderBy("started_at")
    return (
        burst_boundaries.groupBy(*_ZONE_KEY, col("data_hora").alias("started_at"))
        .agg((count_if("opens") - count_if("closes")).alias("change"))
        .withColumn("voting", F.sum("change").over(zone_window))
        .withColumn("ended_at", lead("started_at").over(zone_window))
        .withColumn("seconds", seconds_between(col("started_at"), col("ended_at")))
        .filter((col("voting") == 0) & (col("seconds") > longer_than))
    )


def _aggregate_active_slots(logs: DataFrame, slot_seconds: int) -> DataFrame:
    """Count votes, series starts and series ends per state, election round and non-empty slot."""
    slot = col("slot")
    series_window = Window.partitionBy(*SERIES_KEY)
    return (
        filter_counted_votes(logs)
        .groupBy(
            *SERIES_KEY, time_bucket_index(col("data_hora"), slot_seconds).alias("slot")
        )
        .count()
        .withColumn("opens", slot == F.min(slot).over(series_window))
        .withColumn("closes", slot == F.max(slot).over(series_window))
        .groupBy(*STATE_ROUND, "slot")
        .agg(
            F.sum("count").alias("votos"),
            count_if("opens").alias("opened"),
            count_if("closes").alias("closed"),
        )
    )
