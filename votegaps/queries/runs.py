"""Queries for runs of rapid votes: by default, six or more consecutive gaps of up to 10 seconds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from votegaps.election import MAX_GAP, MIN_COUNT
from votegaps.operators import machines, runs
from votegaps.operators.ordering import with_row_number
from votegaps.operators.state_rounds import collect_state_rounds
from votegaps.plans.publish import publish_runs
from votegaps.queries.definitions import (
    CHAINS_CTE,
    GAPS_CTE,
    PROFILES_CTE,
    STATE_ROUNDS_CTE,
    build_chains_cte,
    build_gaps_cte,
)
from votegaps.schemas import STATE_ROUND
from votegaps.scratch import new_scratch_path
from votegaps.sources.inputs import read_input, read_state_codes, read_state_rounds
from votegaps.sources.reports import (
    FOLDED_RUNS_REPORT,
    RUNS_REPORT,
    read_report_records,
)

_RUN_ROW = (
    "uf, turno, id, arquivo, data_hora, if(place = 1, -1, gap) AS segundos_depois"
)


def rapid_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs in each state and election round, and publish the reports."""
    return publish_runs(
        read_input(spark, data_dir, "log_records"), new_scratch_path(spark)
    ).rows


RAPID_RUNS_SQL = (
    f"WITH {CHAINS_CTE} SELECT {_RUN_ROW} FROM chains WHERE chain_rows >= 6"
)


def rapid_runs_drop_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs, dropping the last chain per state and election round to match legacy reports."""
    return runs.find_rapid_runs(
        read_input(spark, data_dir, "log_records"), drop_last_chain=True
    )


RAPID_RUNS_DROP_LAST_SQL = f"""
WITH {CHAINS_CTE}
SELECT {_RUN_ROW} FROM chains
QUALIFY rank() OVER (PARTITION BY uf, turno ORDER BY arquivo DESC, burst DESC) > 1
        AND chain_rows >= 6
"""


def rapid_runs_folded_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish runs, treating archive names that differ only in case or accents as one machine."""
    logs = read_input(spark, data_dir, "log_records")
    run_rows = publish_runs(logs, new_scratch_path(spark), fold_names=True).rows
    numbered = with_row_number(
        run_rows, STATE_ROUND, FOLDED_RUNS_REPORT.order, "row_no"
    )
    return numbered.select(*run_rows.drop("last_chain").columns, "row_no", "last_chain")


_FOLDED_LOGS = """(
    SELECT * REPLACE (lower(strip_accents(arquivo)) AS arquivo), arquivo AS spelled
    FROM log_records)"""

RAPID_RUNS_FOLDED_NAMES_SQL = f"""
WITH {build_gaps_cte(_FOLDED_LOGS)}, {build_chains_cte("gaps")}
SELECT uf, turno, id, spelled AS arquivo, folded_arquivo, data_hora,
       if(place = 1, -1, gap) AS segundos_depois,
       row_number() OVER (PARTITION BY uf, turno ORDER BY folded_arquivo, data_hora, id) AS row_no,
       from_last = 1 AS last_chain
FROM (SELECT *, arquivo AS folded_arquivo,
             rank() OVER (PARTITION BY uf, turno ORDER BY arquivo DESC, burst DESC) AS from_last
      FROM chains)
WHERE chain_rows >= 6
"""


def runs_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a run report for each state and election round, and read the records back."""
    root = new_scratch_path(spark)
    logs = read_input(spark, data_dir, "log_records")
    run_rows = publish_runs(logs, root, read_state_codes(spark, data_dir)).rows
    multiline_keys = collect_state_rounds(
        run_rows.filter(col("arquivo").rlike(r"[\r\n]"))
    )
    files = [
        RUNS_REPORT.name_pattern % (*key, MAX_GAP, MIN_COUNT) for key in multiline_keys
    ]
    return read_report_records(spark, RUNS_REPORT, root, multiline=files)


RUNS_CSV_SQL = f"""
WITH {CHAINS_CTE}, {STATE_ROUNDS_CTE}
SELECT 'sequencias/' || uf || '-' || turno || 't-10s-5q.csv' AS report,
       1 + row_number() OVER (PARTITION BY uf, turno ORDER BY arquivo, data_hora, id) AS line_no,
       uf, id::TEXT AS id, arquivo, strftime(data_hora, '%Y-%m-%d %H:%M:%S') AS data_hora,
       if(place = 1, -1, gap)::TEXT AS segundos_depois
FROM chains WHERE chain_rows >= 6
UNION ALL
SELECT 'sequencias/' || uf || '-' || turno || 't-10s-5q.csv', 1,
       'uf', 'id', 'arquivo', 'data_hora', 'segundos_depois'
FROM state_rounds
"""


def segment_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive short-gap votes into chains, without applying a minimum length."""
    return runs.segment_runs(read_input(spark, data_dir, "log_records"))


SEGMENT_RUNS_SQL = f"""
WITH {CHAINS_CTE}
SELECT uf, turno, id, arquivo, data_hora, gap AS segundos_depois,
       dense_rank() OVER (PARTITION BY uf, turno, arquivo ORDER BY burst) AS run_id, chain_rows
FROM chains
"""


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs per state and election round, including those with no runs."""
    logs = read_input(spark, data_dir, "log_records")
    return runs.run_counts(logs, read_state_rounds(spark, data_dir))


RUN_COUNTS_SQL = f"""
WITH {CHAINS_CTE}, {STATE_ROUNDS_CTE}
SELECT uf, turno, count(*) FILTER (place = 1) AS runs, count(id) AS run_rows,
       count(DISTINCT arquivo) AS series
FROM state_rounds LEFT JOIN (FROM chains WHERE chain_rows >= 6) USING (uf, turno) GROUP BY ALL
"""


def vote_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of at least five votes, counting the first, and flag those reported as runs."""
    return runs.vote_bursts(read_input(spark, data_dir, "log_records"))


VOTE_BURSTS_SQL = f"""
WITH {CHAINS_CTE}
SELECT uf, turno, first(id ORDER BY data_hora, id) AS first_id, arquivo,
       last(id ORDER BY data_hora, id) AS last_id,
       min(data_hora) AS started_at, max(data_hora) AS ended_at, count(*) AS votos,
       date_diff('second', started_at, ended_at) AS seconds, votos >= 7 AS is_run
FROM chains_bursts GROUP BY uf, turno, arquivo, burst HAVING votos >= 5
"""


def run_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs over a grid of gap and length thresholds."""
    return runs.run_threshold_sweep(read_input(spark, data_dir, "log_records"))


RUN_THRESHOLD_SWEEP_SQL = f"""
WITH {GAPS_CTE},
swept AS (SELECT *, unnest([5, 10, 15, 20, 30, 45, 60]) AS segundos FROM gaps),
{build_chains_cte("swept", max_gap="segundos", search="segundos")}
SELECT uf, turno, segundos, quantidade,
       count(*) FILTER (chain_rows > quantidade AND place = 1) AS runs,
       count(*) FILTER (chain_rows > quantidade) AS run_rows,
       count(DISTINCT arquivo) FILTER (chain_rows > quantidade) AS series
FROM (SELECT *, unnest([1, 3, 5, 10]) AS quantidade
      FROM (SELECT DISTINCT uf, turno, segundos FROM swept))
LEFT JOIN chains USING (uf, turno, segundos) GROUP BY ALL
"""


def run_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a machine's non-vote records from one minute before each run to one minute after."""
    return runs.get_run_context(read_input(spark, data_dir, "log_records"))


RUN_CONTEXT_SQL = f"""
WITH {CHAINS_CTE},
runs AS (
    SELECT uf, turno, arquivo, arg_min(id, place) AS run_first_id,
           min(data_hora) AS started_at, max(data_hora) AS ended_at
    FROM chains WHERE chain_rows >= 6 GROUP BY uf, turno, arquivo, burst)
SELECT uf, turno, run_first_id, id, arquivo, data_hora, tipo, evento, mensagem,
       CASE WHEN data_hora < started_at THEN 'before' WHEN data_hora > ended_at THEN 'after'
            ELSE 'during' END AS phase
FROM runs JOIN log_records USING (uf, turno, arquivo)
WHERE NOT voto_computado
      AND data_hora BETWEEN started_at - INTERVAL 60 SECOND AND ended_at + INTERVAL 60 SECOND
"""


def runs_versus_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed run counts to those expected if each machine's gaps were in random order."""
    return machines.runs_versus_chance(read_input(spark, data_dir, "log_records"))


RUNS_VERSUS_CHANCE_SQL = f"""
WITH {PROFILES_CTE}
SELECT uf, turno, sum(n)::BIGINT AS gaps, sum(k)::BIGINT AS short_gaps, sum(runs)::BIGINT AS runs,
       sum(if(k < 6, 0, (n - k + 1) * list_product([(k - i) / (n - i) FOR i IN range(6)])))
           AS expected_runs
FROM (SELECT uf, turno, runs, gaps AS n, short_gaps AS k FROM profiles) GROUP BY uf, turno
"""
