"""Live monitoring aggregates over the raw line feed. Redelivered lines are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    posexplode,
    struct,
    when,
    window,
)

from votegaps.functions.clock import add_seconds, seconds_between
from votegaps.operators.feed import LINE_KEY
from votegaps.operators.parse import (
    ERROR_FIELD_COUNT,
    ERROR_TIMESTAMP,
    ERROR_TOO_LONG,
    is_accepted,
    is_accepted_vote,
    validate_lines,
)
from votegaps.schemas import SERIES_KEY, STATE_ROUND
from votegaps.streaming.job import StreamingJob
from votegaps.streaming.sinks import UpsertTable


class _AggregateMonitor(StreamingJob):
    """A streaming aggregate whose changed rows are upserted after each batch."""

    key: tuple[str, ...]
    schema: str

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.board = UpsertTable(spark, f"{root}/board", self.schema, self.key)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.board.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.board.read()


class VoteWindows(_AggregateMonitor):
    """Count votes and distinct machines per state in 15-minute windows sliding every 5 minutes."""

    key = (*STATE_ROUND, "window_start")
    schema = "uf string, turno int, window_start timestamp_ntz, votos bigint, arquivos bigint"

    def transform(self, source_df: DataFrame) -> DataFrame:
        window_start = col("window_start")
        is_vote = col("is_vote")
        sliding_starts = [
            add_seconds(window_start, -60 * minutes) for minutes in (0, 5, 10)
        ]
        # Streaming does not support countDistinct, and a set of machines per ``uf`` would be one
        # huge state store row. Instead, each vote also emits a machine-only event per window.
        # The vote itself is deduplicated once, under its latest window, and exploded afterwards.
        events = posexplode(array(window_start, *sliding_starts)).alias(
            "event", "window_start"
        )
        dedup_cols = [when(is_vote, col(name)).alias(name) for name in LINE_KEY]
        dedup_cols.append(when(~is_vote, col("arquivo")).alias("arquivo"))
        windows = when(is_vote, array(*sliding_starts)).otherwise(array(window_start))
        return (
            validate_lines(source_df)
            .filter(is_accepted_vote())
            .withColumn("window_start", window("data_hora", "5 minutes")["start"])
            .select(*SERIES_KEY, *LINE_KEY, events)
            .withColumn("is_vote", col("event") == 0)
            .select(*self.key, is_vote, *dedup_cols)
            .dropDuplicates()
            .withColumn("window_start", explode(windows))
            .groupBy(*self.key)
            .agg(count_if(is_vote).alias("votos"), count_if(~is_vote).alias("arquivos"))
        )


class MachineStatus(_AggregateMonitor):
    """Track each machine's line count, vote count, latest message and idle time."""

    key = SERIES_KEY
    schema = (
        "uf string, turno int, arquivo string, linhas bigint, votos bigint, "
        "last_vote timestamp_ntz, last_seen timestamp_ntz, last_mensagem string"
    )

    def transform(self, source_df: DataFrame) -> DataFrame:
        latest_line = F.max(struct("received_at", *LINE_KEY, "mensagem"))
        return (
            validate_lines(source_df)
            .filter(is_accepted())
            .dropDuplicates(list(LINE_KEY))
            .groupBy(*self.key)
            .agg(
                count("*").alias("linhas"),
                count_if("voto_computado").alias("votos"),
                F.max(when(col("voto_computado"), col("data_hora"))).alias("last_vote"),
                latest_line["received_at"].alias("last_seen"),
                latest_line["mensagem"].alias("last_mensagem"),
            )
        )

    def result(self) -> DataFrame:
        """Return each machine's status with its idle time in ``silent_seconds``.

        Idle time is computed on read because it grows whenever another machine in the same state
        and election round sends a line.
        """
        status_df = self.board.read()
        # Safe to broadcast: one row per state and election round.
        latest_df = status_df.groupBy(*STATE_ROUND).agg(
            F.max("last_seen").alias("newest")
        )
        idle_time = seconds_between(col("last_seen"), col("newest")).alias(
            "silent_seconds"
        )
        return status_df.join(broadcast(latest_df), list(STATE_ROUND)).select(
            *status_df.columns, idle_time
        )


class RejectRates(_AggregateMonitor):
    """Track line counts, error counts and the rejection rate per state and arrival hour."""

    key = ("uf", "hour_start")
    schema = (
        "uf string, hour_start timestamp_ntz, linhas bigint, field_count bigint, "
        "bad_timestamp bigint, too_long bigint, reject_share double"
    )

    def transform(self, source_df: DataFrame) -> DataFrame:
        reasons = {
            "field_count": ERROR_FIELD_COUNT,
            "bad_timestamp": ERROR_TIMESTAMP,
            "too_long": ERROR_TOO_LONG,
        }
        return (
            validate_lines(source_df)
            .select(*LINE_KEY, "uf", "received_at", "erro")
            .dropDuplicates(list(LINE_KEY))
            .withColumn("hour_start", window("received_at", "1 hour")["start"])
            .groupBy(*self.key)
            .agg(
                count("*").alias("linhas"),
                *(
                    count_if(col("erro") == error).alias(name)
                    for name, error in reasons.items()
                ),
                (count("erro") / count("*")).alias("reject_share"),
            )
        )
