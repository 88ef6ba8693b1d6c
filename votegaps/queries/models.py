"""Queries that fit a model to the log table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from votegaps.models import (
    anomalies,
    baseline,
    change_points,
    clusters,
    hours,
    mixture,
    pace,
    sequences,
    templates,
)
from votegaps.sources.inputs import read_input


def clipped_gap_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's baseline pace by iteratively removing outlier gaps."""
    return baseline.compute_clipped_gap_baseline(
        read_input(spark, data_dir, "log_records")
    )


def pace_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each machine's day into segments of steady pace to detect change points."""
    return change_points.detect_pace_change_points(
        read_input(spark, data_dir, "log_records")
    )


def gap_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-component gap mixture per round: a steady queue versus bursts or idle periods."""
    return mixture.fit_gap_mixture(read_input(spark, data_dir, "log_records"))


def hour_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hour-of-day effects on voting pace, controlling for the machine."""
    return hours.fit_hour_effects(read_input(spark, data_dir, "log_records"))


def machine_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group machines into four clusters by the shape of their gap distributions."""
    return clusters.cluster_machines(read_input(spark, data_dir, "log_records"))


def second_round_pace_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's actual and predicted runoff pace to highlight unexpected changes."""
    return pace.predict_runoff_pace(read_input(spark, data_dir, "log_records"))


def event_sequence_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how unusual each machine's event sequence is by the surprisal of its transitions."""
    return sequences.event_sequence_surprise(read_input(spark, data_dir, "log_records"))


EVENT_SEQUENCE_SURPRISE_SQL = """
WITH lines AS (
    SELECT *, [evento, regexp_replace(mensagem, '[0-9]+', '#', 'g')] AS symbol FROM log_records),
steps AS (
    SELECT *, lag(symbol) OVER (PARTITION BY uf, turno, arquivo ORDER BY id) AS source
    FROM lines QUALIFY source IS NOT NULL),
scored AS (
    SELECT *, -ln((count(*) OVER (PARTITION BY turno, source, symbol) + 1)
                  / (count(*) OVER (PARTITION BY turno, source) + symbols)) AS surprise
    FROM steps
    JOIN (SELECT turno, count(DISTINCT symbol) AS symbols FROM lines GROUP BY turno) USING (turno))
SELECT uf, turno, arquivo, count(*) AS transitions, avg(surprise) AS mean_surprise,
       max(surprise) AS max_surprise
FROM scored GROUP BY ALL
"""


def machine_anomaly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all machines for audit by gap, run, pause, clock and error anomalies, with reasons."""
    return anomalies.rank_anomalies(read_input(spark, data_dir, "log_records"))


def learned_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log line with its learned template and its slot values as a JSON array."""
    logs = read_input(spark, data_dir, "log_records")
    logs_with_templates = templates.assign_templates(
        logs, templates.learn_templates(logs)
    )
    return logs_with_templates.withColumn("slot_values", to_json("slot_values"))
