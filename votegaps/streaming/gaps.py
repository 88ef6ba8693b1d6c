"""Incrementally compute gaps and runs from votes that may arrive out of order.

A late vote can split a gap or merge two runs, so each job stores the seconds in which a series has
votes. This is at most 86,400 entries per series, regardless of the vote count. Each micro-batch
merges in its own seconds, and the batch operators recompute only the affected series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from votegaps.election import MAX_GAP, MIN_COUNT, check_positive
from votegaps.operators.feed import LINE_KEY
from votegaps.operators.gaps import (
    build_histogram_from_hours,
    merge_hours,
    aggregate_votes_by_hour,
    with_gaps,
)
from votegaps.operators.parse import is_accepted_vote, validate_lines
from votegaps.operators.runs import compute_run_spans
from votegaps.schemas import (
    FREQUENCY,
    GAP,
    HISTOGRAM_SCHEMA,
    SERIES_SECOND_KEY,
    SERIES_KEY,
    STATE_ROUND,
)
from votegaps.streaming.job import StreamingJob
from votegaps.streaming.sinks import MergeTable, UpsertTable

_SERIES_KEY_SCHEMA = "uf string, turno int, arquivo string"


class StreamingGapHistogram(StreamingJob):
    """Maintain the gap histogram of a growing log table, correcting gaps split by late votes."""

    _BUCKET = (*STATE_ROUND, GAP)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        hours_schema = (
            f"{_SERIES_KEY_SCHEMA}, hour bigint, votos bigint, seconds array<smallint>"
        )
        self.hours = MergeTable(spark, f"{root}/hours", hours_schema, merge_hours)
        self.histogram = UpsertTable(
            spark, f"{root}/histogram", HISTOGRAM_SCHEMA, self._BUCKET
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        # Filter and prune columns here: operations in foreachBatch are not pushed down to the scan.
        return source_df.filter("voto_computado").select(
            *SERIES_SECOND_KEY, "voto_computado"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        old_df, new_df = self.hours.add(
            batch_id, aggregate_votes_by_hour(batch_df), SERIES_KEY
        )
        retractions = build_histogram_from_hours(old_df).withColumn(
            FREQUENCY, -col(FREQUENCY)
        )
        buckets = (
            self.histogram.read(before=batch_id)
            .unionByName(retractions)
            .unionByName(build_histogram_from_hours(new_df))
            .groupBy(*self._BUCKET)
            .agg(F.sum(FREQUENCY).alias(FREQUENCY))
        )
        self.histogram.upsert(batch_id, buckets, delete_if=col(FREQUENCY) == 0)

    def result(self) -> DataFrame:
        return self.histogram.read()


class RapidRunAlerts(StreamingJob):
    """Maintain one alert per rapid run in the raw line feed.

    All alerts for a series are replaced when it receives new votes, so extended or merged runs
    leave no stale alerts. Changing the thresholds requires a job with a new root directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_gap: int = MAX_GAP,
        min_count: int = MIN_COUNT,
    ):
        check_positive(max_gap=max_gap, min_count=min_count)
        super().__init__(spark, root)
        self._thresholds = max_gap, min_count
        seconds_schema = f"{_SERIES_KEY_SCHEMA}, data_hora timestamp_ntz, votos bigint"
        run_schema = "started_at timestamp_ntz, ended_at timestamp_ntz, run_rows bigint"
        self.seconds = MergeTable(
            spark, f"{root}/seconds", seconds_schema, _sum_votes_per_second
        )
        self.alerts = UpsertTable(
            spark, f"{root}/alerts", f"{_SERIES_KEY_SCHEMA}, {run_schema}", SERIES_KEY
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        votes = (
            validate_lines(source_df)
            .filter(is_accepted_vote())
            .select(*LINE_KEY, *SERIES_SECOND_KEY)
        )
        return votes.dropDuplicates(list(LINE_KEY))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = _sum_votes_per_second(batch_df.withColumn("votos", lit(1)))
        _, merged_counts = self.seconds.add(batch_id, batch_counts, SERIES_KEY)
        # Adding votes never removes all runs from a series, so no keys need to be deleted.
        self.alerts.upsert(
            batch_id, compute_run_spans(with_gaps(merged_counts), *self._thresholds)
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def _sum_votes_per_second(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*SERIES_SECOND_KEY).agg(F.sum("votos").alias("votos"))
