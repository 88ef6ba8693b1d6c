"""Table definitions and storage layout for the batch jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from votegaps.schemas import HISTOGRAM_SCHEMA, LOG_SCHEMA, STATE_ROUND
from votegaps.sources.tables import Table

# A log is identified by its delivery (a bundle or a standalone log), member and entry number.
LOG_LINEAGE_COLUMNS = ("uf", "member_name", "delivery_id", "entry_no", "arquivo")
_LINEAGE_SCHEMA = (
    "uf string, member_name string, delivery_id bigint, entry_no int, arquivo string"
)

REJECTED_LINES_SCHEMA = f"{_LINEAGE_SCHEMA}, linha bigint, registro string, erro string"
ARCHIVE_ERRORS_SCHEMA = (
    "bundle_id bigint, uf string, member_name string, arquivo string, erro string"
)
_LINE_COUNTS_SCHEMA = (
    f"{_LINEAGE_SCHEMA}, linhas bigint, turno_1 bigint, turno_2 bigint, other_day bigint, "
    "rejected bigint, votos bigint"
)


@dataclass(frozen=True)
class Warehouse:
    """The batch tables under a root directory, which also holds the reports."""

    spark: SparkSession
    root: str

    @property
    def logs(self) -> Table:
        """The log table.

        Files are range-partitioned in load order, so a machine's votes are colocated in one task
        and pre-aggregated before any shuffle. Votes are contiguous within each file, which lets
        reports skip non-vote lines.
        """
        layout = {"range_by": ("id",), "sort_by": ("voto_computado", "id")}
        return Table(self.spark, f"{self.root}/logs", LOG_SCHEMA, STATE_ROUND, **layout)

    @property
    def rejected_lines(self) -> Table:
        """Malformed lines, with their lineage, raw text and rejection reason."""
        return self._table("quarantine/lines", REJECTED_LINES_SCHEMA, ("uf",))

    @property
    def archive_faults(self) -> Table:
        """Unreadable bundles and archives; ``state`` is ``uf`` sanitized for the partition path."""
        return self._table(
            "quarantine/archives", f"{ARCHIVE_ERRORS_SCHEMA}, state string", ("state",)
        )

    @property
    def line_counts(self) -> Table:
        """Line counts per log, broken down by validation outcome."""
        return self._table("audit/line_counts", _LINE_COUNTS_SCHEMA, ("uf",))

    @property
    def load_history(self) -> Table:
        """The final status of each bundle load, per requested state and election round."""
        return self._table(
            "audit/loads", "uf string, turno int, status string, ended_at timestamp"
        )

    @property
    def load_starts(self) -> Table:
        """The start time of each bundle load, used to detect loads that never finished."""
        return self._table(
            "audit/load_starts", "uf string, turno int, started_at timestamp"
        )

    @property
    def load_progress(self) -> Table:
        """The attempts of a resumable load and the states completed by each."""
        return self._table("audit/progress", "attempt int, uf string")

    @property
    def histogram(self) -> Table:
        """The materialized gap histogram, covering votes with ids up to ``highest_id``.

        A row of nulls marks its state and election round as stale after a reload.
        """
        return self._table(
            "histogram", f"{HISTOGRAM_SCHEMA}, highest_id bigint", STATE_ROUND
        )

    def _table(
        self, name: str, schema: str, partition_by: tuple[str, ...] = ()
    ) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema, partition_by)
