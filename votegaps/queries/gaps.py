"""Queries on the time between votes and its distribution."""

from pyspark.sql import DataFrame, SparkSession

from votegaps.operators import distributions, gaps
from votegaps.plans.publish import publish_histograms
from votegaps.queries.definitions import GAPS_CTE, STATE_ROUNDS_CTE, build_gaps_cte
from votegaps.scratch import new_scratch_path
from votegaps.sources.inputs import read_input, read_state_codes
from votegaps.sources.reports import HISTOGRAM_REPORT, read_report_lines, read_reports

_HISTOGRAM = """
SELECT uf, turno, coalesce(gap, -1) AS segundos_depois, count(*) AS frequencia
FROM gaps GROUP BY ALL"""

_WITH_NATIONAL = (
    "(SELECT * REPLACE (unnest([uf, 'ALL']) AS uf) FROM gaps WHERE gap IS NOT NULL)"
)


def gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count votes by seconds since the machine's previous vote, and publish the reports."""
    return publish_histograms(
        read_input(spark, data_dir, "log_records"), new_scratch_path(spark)
    )


GAP_HISTOGRAM_SQL = f"WITH {GAPS_CTE} {_HISTOGRAM}"


def gap_histogram_folded_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gap histogram with case- and accent-insensitive matching of archive names."""
    return gaps.gap_histogram(
        read_input(spark, data_dir, "log_records"), fold_names=True
    )


GAP_HISTOGRAM_FOLDED_NAMES_SQL = f"""
WITH {build_gaps_cte("(SELECT * REPLACE (lower(strip_accents(arquivo)) AS arquivo) FROM log_records)")}
{_HISTOGRAM}
"""


def vote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vote with the previous vote on the same machine and the gap in seconds."""
    return gaps.compute_vote_gaps(read_input(spark, data_dir, "log_records"))


VOTE_GAPS_SQL = f"""
WITH {GAPS_CTE} SELECT uf, turno, id, arquivo, data_hora, id_anterior, gap AS segundos_depois FROM gaps
"""


def short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return votes with a gap of at most ten seconds, each with the previous vote's ID."""
    return gaps.find_short_gaps(read_input(spark, data_dir, "log_records"))


SHORT_GAPS_SQL = f"{VOTE_GAPS_SQL} WHERE gap <= 10"


def histogram_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a histogram report for every state and election round, and read back their lines."""
    output_dir = new_scratch_path(spark)
    logs = read_input(spark, data_dir, "log_records")
    publish_histograms(logs, output_dir, read_state_codes(spark, data_dir))
    return read_report_lines(spark, HISTOGRAM_REPORT, output_dir)


HISTOGRAM_CSV_SQL = f"""
WITH {GAPS_CTE}, {STATE_ROUNDS_CTE}
SELECT 'frequencias/' || uf || '-' || turno || 't.csv' AS report,
       row_number() OVER (PARTITION BY uf, turno ORDER BY segundos_depois NULLS FIRST) AS line_no,
       if(frequencia IS NULL, 'uf;segundos_depois;frequencia',
          concat_ws(';', uf, segundos_depois, frequencia)) AS line
FROM (FROM state_rounds UNION ALL BY NAME {_HISTOGRAM})
"""


def national_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the state histogram reports into one national distribution per election round."""
    output_dir = new_scratch_path(spark)
    publish_histograms(read_input(spark, data_dir, "log_records"), output_dir)
    return distributions.build_national_histogram(
        read_reports(spark, HISTOGRAM_REPORT, output_dir)
    )


NATIONAL_HISTOGRAM_SQL = f"""
WITH {GAPS_CTE}
SELECT turno, coalesce(gap, -1) AS segundos_depois, count(*) AS frequencia,
       count(DISTINCT uf) AS ufs,
       nullif(count(gap), 0) / sum(count(gap)) OVER (PARTITION BY turno) AS share,
       nullif(sum(count(gap)) OVER (PARTITION BY turno ORDER BY gap NULLS FIRST), 0)
           / sum(count(gap)) OVER (PARTITION BY turno) AS cumulative_share
FROM gaps GROUP BY turno, gap
"""


def gap_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, mode and exact percentiles of the gaps, per state and nationally."""
    return distributions.compute_gap_percentiles(
        read_input(spark, data_dir, "log_records")
    )


GAP_PERCENTILES_SQL = f"""
WITH {GAPS_CTE},
sorted AS (
    SELECT uf, turno, count(*) AS n, count(*) FILTER (gap <= 10) AS short_gaps,
           avg(gap) AS mean_gap, first(gap ORDER BY equals DESC, gap) AS mode_gap,
           list(gap ORDER BY gap) AS gap
    FROM (SELECT *, count(*) OVER (PARTITION BY uf, turno, gap) AS equals FROM {_WITH_NATIONAL})
    GROUP BY ALL)
SELECT uf, turno, n AS gaps, short_gaps, mean_gap, mode_gap,
       gap[(n + 99) // 100] AS p01, gap[(50 * n + 99) // 100] AS p50,
       gap[(90 * n + 99) // 100] AS p90, gap[(99 * n + 99) // 100] AS p99, gap[n] AS max_gap
FROM sorted
"""


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly p50, p90 and p99 gaps. Approximations would suffice, but these are exact."""
    return distributions.compute_hourly_gap_quantiles(
        read_input(spark, data_dir, "log_records")
    )


HOURLY_GAP_QUANTILES_SQL = f"""
WITH {GAPS_CTE}
SELECT uf, turno, hora, n AS gaps, gap[(50 * n + 99) // 100] AS p50,
       gap[(90 * n + 99) // 100] AS p90, gap[(99 * n + 99) // 100] AS p99
FROM (SELECT uf, turno, hour(data_hora)::INT AS hora, count(*) AS n, list(gap ORDER BY gap) AS gap
      FROM {_WITH_NATIONAL} GROUP BY ALL)
"""


def state_gap_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Kolmogorov-Smirnov distances between the states' gap distributions."""
    return distributions.state_gap_distance(read_input(spark, data_dir, "log_records"))


STATE_GAP_DISTANCE_SQL = f"""
WITH {GAPS_CTE},
counts AS (SELECT uf, turno, gap, count(*) AS n FROM gaps WHERE gap IS NOT NULL GROUP BY ALL),
shares AS (
    SELECT uf, turno, gap, total,
           sum(coalesce(n, 0)) OVER (PARTITION BY uf, turno ORDER BY gap) / total AS share
    FROM (SELECT uf, turno, sum(n)::BIGINT AS total FROM counts GROUP BY ALL)
    JOIN (SELECT DISTINCT turno, gap FROM counts) USING (turno)
    LEFT JOIN counts USING (uf, turno, gap))
SELECT turno, a.uf AS uf_a, b.uf AS uf_b, a.total AS gaps_a, b.total AS gaps_b,
       max(abs(a.share - b.share)) AS distance
FROM shares a JOIN shares b USING (turno, gap) WHERE a.uf < b.uf GROUP BY ALL
"""
