"""Queries that describe and compare machines."""

from pyspark.sql import DataFrame, SparkSession

from votegaps.operators import machines
from votegaps.queries.definitions import PROFILES_CTE
from votegaps.sources.inputs import read_input


def machine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each machine's lines, votes, first and last vote, gap stats and longest chain."""
    return machines.summarize_machines(read_input(spark, data_dir, "log_records"))


MACHINE_SUMMARY_SQL = f"""
WITH {PROFILES_CTE}
SELECT uf, turno, arquivo, linhas, coalesce(votos, 0) AS votos, first_vote, last_vote,
       min_gap, median_gap, max_gap, coalesce(short_gaps, 0) AS short_gaps,
       coalesce(longest_chain, 0) AS longest_chain
FROM (SELECT uf, turno, arquivo, count(*) AS linhas FROM log_records GROUP BY ALL)
LEFT JOIN profiles USING (uf, turno, arquivo)
"""


def top_rapid_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten machines by share of short gaps for each state and election round."""
    return machines.rank_rapid_machines(read_input(spark, data_dir, "log_records"))


TOP_RAPID_MACHINES_SQL = f"""
WITH {PROFILES_CTE}
SELECT uf, turno,
       row_number() OVER (PARTITION BY uf, turno
                          ORDER BY short_gaps / gaps DESC, short_gaps DESC, arquivo)::INT AS place,
       arquivo, gaps, short_gaps, short_gaps / gaps AS short_share
FROM profiles WHERE gaps >= 20 AND short_gaps > 0 QUALIFY place <= 10
"""


def round_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each machine's vote count, median gap and runs across the two election rounds."""
    return machines.compare_rounds(read_input(spark, data_dir, "log_records"))


ROUND_COMPARISON_SQL = f"""
WITH {PROFILES_CTE}
SELECT uf, arquivo, coalesce(a.votos, 0) AS votos_1, coalesce(b.votos, 0) AS votos_2,
       coalesce(a.runs, 0) AS runs_1, coalesce(b.runs, 0) AS runs_2,
       a.median_gap AS median_gap_1, b.median_gap AS median_gap_2,
       b.median_gap - a.median_gap AS median_change
FROM (FROM profiles WHERE turno = 1) a FULL JOIN (FROM profiles WHERE turno = 2) b
USING (uf, arquivo)
"""


def machine_pace_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each machine's median gap against the state median and flag outliers."""
    return machines.score_pace_outliers(read_input(spark, data_dir, "log_records"))


MACHINE_PACE_OUTLIERS_SQL = f"""
WITH {PROFILES_CTE},
centred AS (
    SELECT uf, turno, arquivo, median_gap,
           quantile_disc(median_gap, 0.5) OVER (PARTITION BY uf, turno) AS state_median
    FROM profiles WHERE gaps >= 20),
spread AS (
    SELECT *, quantile_disc(abs(median_gap - state_median), 0.5)
              OVER (PARTITION BY uf, turno) AS state_spread
    FROM centred)
SELECT *, (median_gap - state_median) / nullif(state_spread, 0) AS score,
       coalesce(abs(score) > 5, false) AS outlier
FROM spread
"""


def zone_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up votes, short gaps and runs from electoral zone to national level."""
    return machines.roll_up_zones(read_input(spark, data_dir, "log_records"))


ZONE_ROLLUP_SQL = f"""
WITH {PROFILES_CTE},
placed AS (
    SELECT *, regexp_extract(arquivo, '-([0-9]{{5}})-([0-9]{{4}})-') AS codes,
           if(codes = '', 'unknown', codes[2:6]) AS town,
           if(codes = '', 'unknown', codes[8:11]) AS area
    FROM profiles)
SELECT turno, coalesce(placed.uf, 'ALL') AS uf, coalesce(town, 'ALL') AS municipio,
       coalesce(area, 'ALL') AS zona, count(*) AS series, sum(votos)::BIGINT AS votos,
       sum(short_gaps)::BIGINT AS short_gaps, sum(runs)::BIGINT AS runs
FROM placed GROUP BY turno, ROLLUP (placed.uf, town, area)
"""


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible, weighted 5% sample of each state's machines for manual audit."""
    return machines.draw_audit_sample(read_input(spark, data_dir, "log_records"))


AUDIT_SAMPLE_SQL = """
SELECT uf, turno, arquivo, ticket, votos,
       count(*) OVER state / ceil(count(*) OVER state / 20) AS weight
FROM (SELECT uf, turno, arquivo, sha256('2022|' || turno || '|' || arquivo) AS ticket,
             count(*) AS votos
      FROM log_records WHERE voto_computado GROUP BY ALL)
WINDOW state AS (PARTITION BY uf, turno)
QUALIFY row_number() OVER (state ORDER BY ticket) <= ceil(count(*) OVER state / 20)
"""
