"""Queries on the job requests table."""

from pyspark.sql import DataFrame, SparkSession

from votegaps.operators import requests
from votegaps.plans.publish import serve_report_requests
from votegaps.queries.definitions import GAPS_CTE, REQUESTS_CTE, build_chains_cte
from votegaps.scratch import new_scratch_path
from votegaps.sources.inputs import read_input, read_state_codes


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request before any job starts, reporting its first invalid argument."""
    job_requests = read_input(spark, data_dir, "job_requests")
    return requests.validate_requests(job_requests, read_state_codes(spark, data_dir))


VALIDATE_REQUESTS_SQL = f"""
WITH {REQUESTS_CTE} FROM (SELECT request_id, erro FROM checked) LEFT JOIN valid USING (request_id)
"""


def run_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write reports for valid histogram and rapid-run requests and return each request's status."""
    return serve_report_requests(
        read_input(spark, data_dir, "job_requests"),
        read_input(spark, data_dir, "log_records"),
        new_scratch_path(spark),
        read_state_codes(spark, data_dir),
    )


RUN_REPORT_REQUESTS_SQL = f"""
WITH {REQUESTS_CTE}, {GAPS_CTE},
{build_chains_cte("gaps JOIN valid USING (uf, turno)", max_gap="segundos", search="request_id")}
SELECT request_id, 0 AS exit_code,
       format('sequencias/{{}}-{{}}t-{{}}s-{{}}q.csv', uf, turno, segundos, quantidade) AS report,
       count(place) AS report_rows, count(*) FILTER (place = 1) AS runs
FROM valid
LEFT JOIN (SELECT request_id, place FROM chains WHERE chain_rows > quantidade) USING (request_id)
WHERE comando = 'sequencias' GROUP BY ALL
UNION ALL
SELECT request_id, 0, format('frequencias/{{}}-{{}}t.csv', uf, turno), count(bucket), NULL
FROM valid
LEFT JOIN (SELECT DISTINCT uf, turno, coalesce(gap, -1) AS bucket FROM gaps) USING (uf, turno)
WHERE comando = 'frequencias' GROUP BY ALL
UNION ALL
SELECT request_id, 2, NULL, NULL, NULL
FROM checked WHERE erro IS NOT NULL AND comando IN ('frequencias', 'sequencias')
"""
