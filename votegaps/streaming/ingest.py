"""Streaming ingestion of bundles, logs and individual lines."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    struct,
    when,
)

from votegaps.election import ROUNDS, STATES
from votegaps.operators.feed import LINE_KEY
from votegaps.operators.ids import get_accepted_with_ids, offset_ids, stage_bundles
from votegaps.operators.joins import join_lookup
from votegaps.operators.ordering import range_partition
from votegaps.operators.parse import (
    is_accepted,
    is_rejected,
    validate_lines,
    validate_logs,
    line_count_aggregates,
)
from votegaps.plans.load import LOADED
from votegaps.schemas import LOG_SCHEMA, RECORD_SCHEMA, STATE_ROUND
from votegaps.scratch import materialize, scratch_scope
from votegaps.session import run_concurrently
from votegaps.sources.bundles import (
    BAD_BUNDLE,
    BAD_UF,
    archive_faults,
    is_log,
    unpack_bundles,
)
from votegaps.sources.warehouse import ARCHIVE_ERRORS_SCHEMA, REJECTED_LINES_SCHEMA
from votegaps.streaming.job import StreamingJob
from votegaps.streaming.sinks import AppendTable, UpsertTable


class BundleIngest(StreamingJob):
    """Append each incoming bundle to the log table and record its status and counts in a ledger.

    Bundles load independently: an invalid one does not block others from the same state. Ids are
    sequential across batches, so reports can read ``logs`` just like a batch-loaded table.
    """

    _LEDGER = (
        "bundle_id bigint, uf string, status string, logs bigint, turno_1 bigint, turno_2 bigint, "
        "votos bigint, rejected bigint"
    )

    def __init__(self, spark: SparkSession, root: str, states: Iterable[str] = STATES):
        super().__init__(spark, root)
        self.states = tuple(states)
        self.logs = AppendTable(spark, f"{root}/logs", LOG_SCHEMA, STATE_ROUND)
        self.rejected_lines = AppendTable(
            spark, f"{root}/quarantine/lines", REJECTED_LINES_SCHEMA
        )
        self.archive_faults = AppendTable(
            spark, f"{root}/quarantine/archives", ARCHIVE_ERRORS_SCHEMA
        )
        self.ledger = AppendTable(spark, f"{root}/ledger", self._LEDGER)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            staged_df = stage_bundles(unpack_bundles(batch_df, self.states))
            rejected_df = staged_df.filter(is_rejected()).withColumnRenamed(
                "bundle_id", "delivery_id"
            )
            accepted_df = offset_ids(
                get_accepted_with_ids(staged_df), self._highest_ids(batch_id)
            )
            writes = [
                partial(self.logs.append, batch_id, accepted_df),
                partial(self.rejected_lines.append, batch_id, rejected_df),
                partial(
                    self.archive_faults.append, batch_id, archive_faults(staged_df)
                ),
            ]
            run_concurrently(self.spark, writes)
            # Write the ledger last so that it only lists fully written bundles.
            self.ledger.append(batch_id, self._ledger_entries(staged_df))

    def result(self) -> DataFrame:
        num_accepted = (col("turno_1") + col("turno_2")).alias("linhas")
        ledger = self.ledger.read()
        return ledger.select(
            "bundle_id", "uf", "status", "logs", num_accepted, "votos", "rejected"
        )

    def _highest_ids(self, batch_id: int) -> DataFrame:
        """Return the highest id per state and election round before ``batch_id``.

        Ids are contiguous, so summing the ledger counts avoids scanning the log table.
        """
        count_cols = [col(f"turno_{round_no}") for round_no in ROUNDS]
        per_round = explode(map_from_arrays(lit(list(ROUNDS)), array(*count_cols)))
        counts = self.ledger.read(before=batch_id).select(
            "uf", per_round.alias("turno", "rows")
        )
        grouped = counts.filter(col("rows") > 0).groupBy(*STATE_ROUND)
        return grouped.agg(F.sum("rows").alias("highest_id"))

    @staticmethod
    def _ledger_entries(staged_df: DataFrame) -> DataFrame:
        status = (
            when(bool_or(col("fault") == BAD_UF), BAD_UF)
            .when(bool_or(col("fault") == BAD_BUNDLE), BAD_BUNDLE)
            .otherwise(LOADED)
        )
        is_first_log_row = is_log() & (coalesce("linha", lit(1)) == 1)
        return staged_df.groupBy("bundle_id", "uf").agg(
            status.alias("status"),
            count_if(is_first_log_row).alias("logs"),
            *line_count_aggregates(),
        )


class LineIngest(StreamingJob):
    """Deduplicate and parse raw lines into a typed log table, quarantining malformed lines."""

    _ORIGIN = "upload_id bigint, linha bigint, uf string"
    _ROWS_PER_FILE = 250_000

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        accepted_schema = f"{self._ORIGIN}, turno int, {RECORD_SCHEMA}"
        rejected_schema = (
            f"{self._ORIGIN}, arquivo string, registro string, erro string"
        )
        self.logs = AppendTable(spark, f"{root}/logs", accepted_schema, STATE_ROUND)
        self.rejected_lines = AppendTable(
            spark, f"{root}/quarantine/lines", rejected_schema
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        return validate_lines(source_df.dropDuplicates(list(LINE_KEY)))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            batch_df = materialize(batch_df)
            self.rejected_lines.append(batch_id, batch_df.filter(is_rejected()))
            accepted_df = batch_df.filter(is_accepted()).drop("registro")
            # Size output files manually: stateful streams do not use adaptive query execution.
            num_files = 1 + accepted_df.count() // self._ROWS_PER_FILE
            self.logs.append(
                batch_id,
                accepted_df.repartitionByRange(num_files, *STATE_ROUND, *LINE_KEY),
            )

    def result(self) -> DataFrame:
        return self.logs.read()


class _VersionedLines:
    """Lines of current and superseded deliveries, filtered on read to the latest deliveries."""

    def __init__(self, stored: AppendTable, latest_deliveries: UpsertTable):
        self.stored = stored
        self._winners = latest_deliveries

    def read(self) -> DataFrame:
        """Return the accepted lines from the latest delivery of each log."""
        return self.of(self._winners.read())

    def of(self, deliveries: DataFrame) -> DataFrame:
        """Return the lines of ``deliveries``, scanning only the batches that contain them."""
        keys = deliveries.select("log_id", col("stored_in").alias("batch"))
        # Safe to collect: one row per batch directory.
        log_counts = dict(keys.groupBy("batch").count().collect())
        lines = self.stored.read_batches(log_counts)
        matched_df = join_lookup(
            lines, keys, keys.columns, "left_semi", sum(log_counts.values())
        )
        return matched_df.select(lines.drop("batch").columns)


class LatestLogs(StreamingJob):
    """Maintain the latest delivery of each log, regardless of processing order.

    Deliveries are deduplicated by name and timestamp alone, and only a new latest version is
    parsed. Its rows supersede the previous version as soon as the ``winners`` table references
    them. When less than ``LEAST_LIVE_SHARE`` of a batch directory's rows are live, they are
    compacted into a new batch and the directory expires. This avoids full table rewrites.
    """

    LEAST_LIVE_SHARE = 0.5

    _LOG = ("uf", "member_name", "entry_no")
    _NAME = "uf string, member_name string, entry_no int, log_id bigint"
    _STORED = ("linhas", "votos", "stored_in", "folder_rows")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        lines_schema = f"{self._NAME}, linha bigint, turno int, {RECORD_SCHEMA}"
        stats_schema = ", ".join(
            f"{name} bigint" for name in ("deliveries", *self._STORED)
        )
        latest_schema = (
            f"{self._NAME}, arquivo string, received_at timestamp_ntz, {stats_schema}"
        )
        self.winners = UpsertTable(spark, f"{root}/winners", latest_schema, self._LOG)
        lines_table = AppendTable(spark, f"{root}/logs", lines_schema, ("uf",))
        self.logs = _VersionedLines(lines_table, self.winners)

    def transform(self, source_df: DataFrame) -> DataFrame:
        return source_df.filter(col("content").isNotNull())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_df = self.winners.read(before=batch_id)
        is_sparse = F.sum("linhas") < self.LEAST_LIVE_SHARE * F.max("folder_rows")
        # Safe to collect: one row per batch directory.
        sparse_by_batch = dict(
            previous_df.groupBy("stored_in").agg(is_sparse).collect()
        )
        needs_compaction = col("stored_in").isin(
            [b for b in sparse_by_batch if sparse_by_batch[b]]
        )
        is_new = col("stored_in").isNull()
        with scratch_scope(self.spark):
            # Materialize first: a micro-batch is read without column pruning.
            batch_df = materialize(batch_df)
            latest_df = materialize(
                self._compete(
                    batch_df, previous_df, previous_df.filter(needs_compaction)
                )
            )
            new_logs = join_lookup(
                batch_df, latest_df.filter(is_new), ["log_id"], "left_semi"
            )
            parsed_df = validate_logs(range_partition(new_logs, self._LOG)).filter(
                is_accepted()
            )
            compacted_df = self.logs.of(latest_df.filter(needs_compaction))
            self.logs.stored.append(
                batch_id, compacted_df.union(parsed_df.select(compacted_df.columns))
            )

            written_df = self._placed(
                latest_df.filter(is_new | needs_compaction), batch_id
            )
            self.winners.upsert(
                batch_id,
                written_df.unionByName(latest_df.filter(~is_new & ~needs_compaction)),
            )
        self.logs.stored.expire(lambda b: b < batch_id and b not in sparse_by_batch)

    def result(self) -> DataFrame:
        return self.winners.read().drop("stored_in", "folder_rows")

    def _compete(
        self, batch_df: DataFrame, previous_df: DataFrame, to_compact_df: DataFrame
    ) -> DataFrame:
        """Return the latest delivery of each log that is in the batch or due for compaction.

        ``stored_in`` is null for deliveries that have not been written yet.
        """
        incoming_df = batch_df.drop("content").withColumn("deliveries", lit(1))
        affected_keys = (
            incoming_df.select(*self._LOG)
            .union(to_compact_df.select(*self._LOG))
            .distinct()
        )
        existing_df = previous_df.join(affected_keys, list(self._LOG), "left_semi")
        latest_delivery = F.max(
            struct("received_at", "log_id", "arquivo", *self._STORED)
        )
        return (
            existing_df.unionByName(incoming_df, allowMissingColumns=True)
            .groupBy(*self._LOG)
            .agg(
                latest_delivery.alias("winner"), F.sum("deliveries").alias("deliveries")
            )
            .select(*self._LOG, "winner.*", "deliveries")
        )

    def _placed(self, deliveries: DataFrame, batch_id: int) -> DataFrame:
        """Add line counts, vote counts and storage metadata to deliveries written in this batch."""
        lines = self.logs.stored.read_batches([batch_id])
        counts = lines.groupBy("log_id").agg(
            count("*").alias("linhas"), count_if("voto_computado").alias("votos")
        )
        joined_df = (
            deliveries.drop(*self._STORED)
            .join(counts, "log_id", "left")
            .fillna(0, counts.columns)
        )
        storage_cols = {"stored_in": lit(batch_id), "folder_rows": lit(lines.count())}
        return joined_df.withColumns(storage_cols)
