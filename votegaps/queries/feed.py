"""Queries on the live feed. Streaming queries process all available input, then stop and return."""

from pyspark.sql import DataFrame, SparkSession

from votegaps.operators import feed
from votegaps.queries.definitions import (
    FEED_LINES_CTE,
    LOG_LINES_CTE,
    RECORD_COLUMNS_SQL,
    build_chains_cte,
    build_gaps_cte,
)
from votegaps.scratch import new_scratch_path
from votegaps.sources.inputs import read_input, read_state_codes, stream_input
from votegaps.streaming.gaps import StreamingGapHistogram, RapidRunAlerts
from votegaps.streaming.ingest import BundleIngest, LatestLogs, LineIngest
from votegaps.streaming.monitors import MachineStatus, RejectRates, VoteWindows


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay of out-of-order lines, to show how long live results stay provisional."""
    return feed.late_lines(read_input(spark, data_dir, "log_lines"))


LATE_LINES_SQL = """
SELECT upload_id, linha, uf, arquivo, received_at,
       date_diff('microsecond', overtaken_at, received_at) // 1000 AS late_ms
FROM (SELECT *, min(received_at) OVER (PARTITION BY upload_id ORDER BY linha DESC) AS overtaken_at
      FROM (SELECT DISTINCT * FROM log_lines))
WHERE overtaken_at < received_at
"""


def missing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing line ranges to request again, since a lost vote makes a gap look longer."""
    return feed.missing_lines(read_input(spark, data_dir, "log_lines"))


MISSING_LINES_SQL = """
WITH expected AS (
    SELECT upload_id, unnest(generate_series(1, max(linha))) AS linha
    FROM log_lines GROUP BY upload_id),
missing AS (
    SELECT *, linha - row_number() OVER (PARTITION BY upload_id ORDER BY linha) AS stretch
    FROM expected ANTI JOIN (FROM log_lines WHERE registro IS NOT NULL) USING (upload_id, linha))
SELECT upload_id, min(linha) AS from_linha, max(linha) AS to_linha, count(*) AS linhas
FROM missing GROUP BY upload_id, stretch
"""


def stream_ingest_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest bundles as their downloads finish and return the per-bundle ingestion ledger."""
    job = BundleIngest(
        spark, new_scratch_path(spark), read_state_codes(spark, data_dir)
    )
    return job.catch_up(stream_input(spark, data_dir, "bundles"))


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed and load it into a typed log table, quarantining malformed lines."""
    job = LineIngest(spark, new_scratch_path(spark))
    return job.catch_up(stream_input(spark, data_dir, "log_lines"))


ACCEPTED_FEED_LINES_SQL = f"""
WITH {FEED_LINES_CTE} SELECT upload_id, linha, uf, turno, {RECORD_COLUMNS_SQL} FROM accepted
"""


def stream_latest_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest delivery of each log into a log table and return those deliveries."""
    job = LatestLogs(spark, new_scratch_path(spark))
    return job.catch_up(stream_input(spark, data_dir, "log_files"))


LATEST_LOGS_SQL = f"""
WITH {LOG_LINES_CTE},
winners AS (
    SELECT uf, member_name, entry_no, log_id, arquivo, received_at,
           count(*) OVER same_log AS deliveries
    FROM log_files WHERE content IS NOT NULL
    WINDOW same_log AS (PARTITION BY uf, member_name, entry_no)
    QUALIFY row_number() OVER (same_log ORDER BY received_at DESC, log_id DESC) = 1)
SELECT winners.*, count(linha) AS linhas, count(*) FILTER (voto_computado) AS votos
FROM winners LEFT JOIN accepted USING (log_id) GROUP BY ALL
"""


def stream_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the gap histogram incrementally; the final result matches the batch query."""
    job = StreamingGapHistogram(spark, new_scratch_path(spark))
    return job.catch_up(stream_input(spark, data_dir, "log_records"))


def stream_rapid_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one alert per rapid run, updating alerts when late votes extend or merge runs."""
    job = RapidRunAlerts(spark, new_scratch_path(spark))
    return job.catch_up(stream_input(spark, data_dir, "log_lines"))


RUN_ALERTS_SQL = f"""
WITH {FEED_LINES_CTE},
{build_gaps_cte("(SELECT *, [upload_id, linha] AS id FROM accepted)")}, {build_chains_cte("gaps")}
SELECT uf, turno, arquivo, min(data_hora) AS started_at, max(data_hora) AS ended_at,
       count(*) AS run_rows
FROM chains WHERE chain_rows >= 6 GROUP BY uf, turno, arquivo, burst
"""


def stream_vote_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each state's live voting rate in sliding 15-minute windows."""
    job = VoteWindows(spark, new_scratch_path(spark))
    return job.catch_up(stream_input(spark, data_dir, "log_lines"))


VOTE_WINDOWS_SQL = f"""
WITH {FEED_LINES_CTE}
SELECT uf, turno, time_bucket(INTERVAL 5 MINUTE, data_hora) - to_minutes(back) AS window_start,
       count(*) AS votos, count(DISTINCT arquivo) AS arquivos
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM accepted WHERE voto_computado) GROUP BY ALL
"""


def stream_machine_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each machine's vote count, latest message and time since it was last seen."""
    job = MachineStatus(spark, new_scratch_path(spark))
    return job.catch_up(stream_input(spark, data_dir, "log_lines"))


MACHINE_STATUS_SQL = f"""
WITH {FEED_LINES_CTE}
SELECT *, date_diff('microsecond', last_seen, max(last_seen) OVER (PARTITION BY uf, turno))
          // 1000000 AS silent_seconds
FROM (SELECT uf, turno, arquivo, count(*) AS linhas, count(*) FILTER (voto_computado) AS votos,
             max(data_hora) FILTER (voto_computado) AS last_vote, max(received_at) AS last_seen,
             last(mensagem ORDER BY received_at, upload_id, linha) AS last_mensagem
      FROM accepted GROUP BY ALL)
"""


def stream_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the rate of malformed lines in the feed, per state and hour of arrival."""
    job = RejectRates(spark, new_scratch_path(spark))
    return job.catch_up(stream_input(spark, data_dir, "log_lines"))


REJECT_RATES_SQL = f"""
WITH {FEED_LINES_CTE}
SELECT uf, date_trunc('hour', received_at) AS hour_start, count(*) AS linhas,
       count(*) FILTER (erro = 'field_count') AS field_count,
       count(*) FILTER (erro = 'timestamp') AS bad_timestamp,
       count(*) FILTER (erro = 'too_long') AS too_long, count(erro) / count(*) AS reject_share
FROM judged GROUP BY ALL
"""
