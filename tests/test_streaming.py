"""Tests for streaming jobs with incremental, out-of-order input and mid-run failures."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, collect_list, sort_array

from tests.support.awkward import arrow_table
from tests.support.build import (
    RECEIVED_AT,
    poll_time,
    make_feed_line,
    line,
    make_log_content,
    make_log_file,
    make_log_record,
)
from tests.support.compare import (
    assert_matches_sql,
    read_input_records,
    collect_sorted_rows,
)
from votegaps.operators.parse import (
    is_accepted,
    is_rejected,
    validate_lines,
    validate_logs,
)
from votegaps.queries import feed, gaps
from votegaps.session import create_local_dataframe
from votegaps.sources.bundles import archive_faults, unpack_bundles
from votegaps.sources.inputs import read_input, stream_input
from votegaps.streaming.gaps import StreamingGapHistogram, RapidRunAlerts
from votegaps.streaming.ingest import BundleIngest, LatestLogs, LineIngest
from votegaps.streaming.monitors import MachineStatus, RejectRates, VoteWindows
from votegaps.streaming.sinks import AppendTable, UpsertTable


class StreamInputDir:
    """A streaming source directory for one input table."""

    def __init__(self, spark, folder, name):
        self.spark = spark
        self.folder = str(folder)
        self.name = name
        self.files = Path(folder) / f"{name}.parquet"
        self.files.mkdir()

    def deliver(self, rows):
        """Write the rows to a new file and return a stream over the whole directory."""
        file_index = len(list(self.files.iterdir()))
        pq.write_table(
            arrow_table(self.name, rows), self.files / f"{file_index}.parquet"
        )
        return stream_input(self.spark, self.folder, self.name)


@pytest.fixture(autouse=True)
def few_state_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def piecemeal(spark, awkward_dir, tmp_path):
    """Run a job over three batches, failing between the second one's write and its checkpoint."""

    def run(job_class, name):
        class FailingJob(job_class):
            def store(self, batch, batch_id):
                super().store(batch, batch_id)
                raise InterruptedError("stopped for the test")

        rows = read_input_records(awkward_dir, name)
        root = f"{tmp_path}/job"
        input_dir = StreamInputDir(spark, tmp_path, name)
        job_class(spark, root).catch_up(input_dir.deliver(rows[0::3]))
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            FailingJob(spark, root).catch_up(input_dir.deliver(rows[1::3]))
        job = job_class(spark, root)
        job.catch_up(input_dir.deliver(rows[2::3]))
        return job

    return run


def assert_stored_rows_match(stored_df, expected_df):
    common_columns = [name for name in stored_df.columns if name in expected_df.columns]
    assert (
        collect_sorted_rows(stored_df, *common_columns)
        == collect_sorted_rows(expected_df, *common_columns)
        != []
    )


@pytest.mark.parametrize(
    ("job_class", "source", "statement"),
    [
        (StreamingGapHistogram, "log_records", gaps.GAP_HISTOGRAM_SQL),
        (RapidRunAlerts, "log_lines", feed.RUN_ALERTS_SQL),
        (VoteWindows, "log_lines", feed.VOTE_WINDOWS_SQL),
        (MachineStatus, "log_lines", feed.MACHINE_STATUS_SQL),
        (RejectRates, "log_lines", feed.REJECT_RATES_SQL),
    ],
    ids=["histogram", "alerts", "windows", "status", "rejects"],
)
def test_streaming_result_matches_batch_query(
    piecemeal, awkward_dir, job_class, source, statement
):
    assert_matches_sql(piecemeal(job_class, source).result(), statement, awkward_dir)


def test_each_line_is_stored_or_quarantined_once(spark, piecemeal, awkward_dir):
    job = piecemeal(LineIngest, "log_lines")
    assert_matches_sql(job.result(), feed.ACCEPTED_FEED_LINES_SQL, awkward_dir)
    validated_df = validate_lines(
        read_input(spark, awkward_dir, "log_lines").distinct()
    )
    assert_stored_rows_match(
        job.rejected_lines.read(), validated_df.filter(is_rejected())
    )


def test_each_bundle_is_loaded_once_with_contiguous_ids(spark, piecemeal, awkward_dir):
    job = piecemeal(BundleIngest, "bundles")
    assert collect_sorted_rows(job.result()) == collect_sorted_rows(
        feed.stream_ingest_bundles(spark, awkward_dir)
    )
    unpacked_df = unpack_bundles(read_input(spark, awkward_dir, "bundles"))
    assert_stored_rows_match(
        spark.read.parquet(job.logs.path),
        validate_logs(unpacked_df).filter(is_accepted()),
    )
    assert_stored_rows_match(
        job.rejected_lines.read(), validate_logs(unpacked_df).filter(is_rejected())
    )
    assert_stored_rows_match(job.archive_faults.read(), archive_faults(unpacked_df))
    state_ids_df = (
        job.logs.read().groupBy("uf", "turno").agg(sort_array(collect_list("id")))
    )
    assert all(
        ids == list(range(1, len(ids) + 1))
        for *_, ids in collect_sorted_rows(state_ids_df)
    )


def test_log_table_keeps_only_latest_deliveries(spark, piecemeal, awkward_dir):
    job = piecemeal(LatestLogs, "log_files")
    assert_matches_sql(job.result(), feed.LATEST_LOGS_SQL, awkward_dir)
    latest_df = read_input(spark, awkward_dir, "log_files").join(
        job.result(), "log_id", "left_semi"
    )
    assert_stored_rows_match(
        job.logs.read(), validate_logs(latest_df).filter(is_accepted())
    )


class SnapshotEveryBatchJob(LatestLogs):
    LEAST_LIVE_SHARE = 2

    def __init__(self, spark, root):
        super().__init__(spark, root)
        self.winners.snapshot_every = 1


@pytest.mark.parametrize(
    ("job_class", "source", "last_table"),
    [
        (BundleIngest, "bundles", "ledger"),
        (LineIngest, "log_lines", "logs"),
        (LatestLogs, "log_files", "winners"),
        (SnapshotEveryBatchJob, "log_files", "winners"),
    ],
    ids=["bundles", "lines", "logs", "snapshots"],
)
def test_recovers_from_failure_between_table_writes(
    spark, awkward_dir, tmp_path, monkeypatch, job_class, source, last_table
):
    original_append = AppendTable.append

    def fail_on_last_table(table, batch_id, rows):
        if table.path.endswith(last_table):
            raise InterruptedError("stopped for the test")
        original_append(table, batch_id, rows)

    rows = read_input_records(awkward_dir, source)
    input_dir = StreamInputDir(spark, tmp_path, source)
    interrupted_job, baseline_job = (
        job_class(spark, f"{tmp_path}/{name}") for name in "ab"
    )
    stream_df = input_dir.deliver(rows[0::2])
    for job in (interrupted_job, baseline_job):
        job.catch_up(stream_df)
    input_dir.deliver(rows[1::2])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(AppendTable, "append", fail_on_last_table)
        interrupted_job.catch_up(stream_df)
    assert collect_sorted_rows(
        interrupted_job.catch_up(stream_df)
    ) == collect_sorted_rows(baseline_job.catch_up(stream_df))
    assert (
        collect_sorted_rows(interrupted_job.logs.read())
        == collect_sorted_rows(baseline_job.logs.read())
        != []
    )


def test_snapshots_preserve_latest_deliveries(piecemeal, awkward_dir):
    job = piecemeal(SnapshotEveryBatchJob, "log_files")
    assert_matches_sql(job.result(), feed.LATEST_LOGS_SQL, awkward_dir)


def test_newer_empty_log_clears_rows_and_older_log_does_not_overwrite(spark, tmp_path):
    job = LatestLogs(spark, f"{tmp_path}/job")
    input_dir = StreamInputDir(spark, tmp_path, "log_files")

    def ingest_log(log_id, hour, content):
        log_file = make_log_file(
            log_id, content, received_at=RECEIVED_AT.replace(hour=hour)
        )
        latest_df = job.catch_up(input_dir.deliver([log_file]))
        (latest_row,) = collect_sorted_rows(latest_df, "log_id", "deliveries", "linhas")
        return (*latest_row, job.logs.read().count())

    assert ingest_log(1, 5, make_log_content(line(0), line(1))) == (1, 1, 2, 2)
    assert ingest_log(2, 4, make_log_content(line(0))) == (1, 2, 2, 2)
    assert ingest_log(3, 9, None) == (1, 2, 2, 2)
    assert ingest_log(4, 5, b"") == (4, 3, 0, 0)


def test_mostly_superseded_batch_is_compacted_and_expired(spark, tmp_path):
    job = LatestLogs(spark, f"{tmp_path}/job")
    input_dir = StreamInputDir(spark, tmp_path, "log_files")
    first_batch = [
        make_log_file(1, make_log_content(*map(line, range(5)))),
        make_log_file(2, make_log_content(line(9)), entry_no=2),
    ]
    for batch in (
        first_batch,
        *(
            [make_log_file(n, make_log_content(line(n)), entry_no=n % 3 + 1)]
            for n in (3, 5, 8)
        ),
    ):
        job.catch_up(input_dir.deliver(batch))
    lines_df = job.logs.read()
    assert collect_sorted_rows(lines_df, "log_id", "data_hora") == [
        (2, poll_time(9)),
        (3, poll_time(3)),
        (8, poll_time(8)),
    ]
    assert not (tmp_path / "job/logs/batch=0").exists()
    plan = lines_df._jdf.queryExecution().analyzed().toString()
    assert plan.index("LeftSemi") < plan.rindex("mensagem") < plan.index("Window")


@pytest.mark.parametrize("snapshot_every", [1, 32])
def test_late_vote_splits_gap_or_becomes_first_vote(spark, tmp_path, snapshot_every):
    job = StreamingGapHistogram(spark, f"{tmp_path}/job")
    input_dir = StreamInputDir(spark, tmp_path, "log_records")
    job.hours.snapshot_every = job.histogram.snapshot_every = snapshot_every

    def ingest_votes(*seconds):
        histogram_df = job.catch_up(
            input_dir.deliver([make_log_record(second, second) for second in seconds])
        )
        return dict(collect_sorted_rows(histogram_df, "segundos_depois", "frequencia"))

    assert ingest_votes(100, 130) == {-1: 1, 30: 1}
    assert ingest_votes(110) == {-1: 1, 10: 1, 20: 1}
    assert ingest_votes(70) == {-1: 1, 10: 1, 20: 1, 30: 1}


def test_late_vote_merges_two_alerts(spark, tmp_path):
    job = RapidRunAlerts(spark, f"{tmp_path}/job", max_gap=10, min_count=1)
    input_dir = StreamInputDir(spark, tmp_path, "log_lines")

    def ingest_votes(*seconds):
        lines = [make_feed_line(second, line(second)) for second in seconds]
        return collect_sorted_rows(
            job.catch_up(input_dir.deliver(lines)), "started_at", "ended_at", "run_rows"
        )

    assert ingest_votes(1, 2, 3, 20, 21, 22) == [
        (poll_time(2), poll_time(3), 2),
        (poll_time(21), poll_time(22), 2),
    ]
    assert ingest_votes(12, 3) == [(poll_time(2), poll_time(22), 6)]


def test_uses_rocksdb_state_store_without_changing_session_config(spark, tmp_path):
    stream_df = StreamInputDir(spark, tmp_path, "log_lines").deliver(
        [make_feed_line(1, line())]
    )
    query = RejectRates(spark, f"{tmp_path}/job").start(stream_df, availableNow=True)
    query.awaitTermination()
    operators = query.lastProgress.stateOperators
    assert operators and all(
        "rocksdbPutCount" in operator.customMetrics for operator in operators
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_upserts_are_idempotent_across_snapshots(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key int, value int", ("key",), snapshot_every=3
    )
    batches = [
        [(1, 1), (1, 2), (2, 1)],
        [(1, 3), (3, 1)],
        [(2, 0)],
        [(3, 0), (4, 1)],
        [],
        [(2, 5)],
    ]
    for batch_id, rows in enumerate(batches):
        for _ in range(2):
            table.upsert(
                batch_id,
                create_local_dataframe(spark, rows, table.schema),
                col("value") == 0,
            )
    assert collect_sorted_rows(table.read(before=1)) == [(1, 1), (1, 2), (2, 1)]
    assert collect_sorted_rows(table.read(before=3)) == [(1, 3), (3, 1)]
    assert collect_sorted_rows(table.read()) == [(1, 3), (2, 5), (4, 1)]
    scanned_partitions = {Path(file).parent.name for file in table.read().inputFiles()}
    assert scanned_partitions <= {"batch=3", "batch=4", "batch=5"}


def test_table_instance_expires_only_superseded_batches_it_wrote(spark, tmp_path):
    for batch_ids in (range(1), range(1, 5)):
        table = UpsertTable(spark, str(tmp_path), "key int", ("key",), snapshot_every=2)
        for batch_id in batch_ids:
            table.upsert(
                batch_id, create_local_dataframe(spark, [(batch_id,)], table.schema)
            )
    assert sorted(folder.name[-1] for folder in tmp_path.iterdir()) == [
        "0",
        "2",
        "3",
        "4",
    ]
    assert table.read().count() == 5 and table.read(before=4).count() == 4
