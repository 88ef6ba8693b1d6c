"""Time series queries for voting activity over the day."""

from pyspark.sql import DataFrame, SparkSession

from votegaps.operators import sessions, timeline
from votegaps.queries.definitions import GAPS_CTE
from votegaps.sources.inputs import read_input


def turnout_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute votes, cumulative votes and machines in service per state and ten-minute slot."""
    return timeline.turnout_curve(read_input(spark, data_dir, "log_records"))


TURNOUT_CURVE_SQL = """
WITH votes AS (
    SELECT uf, turno, arquivo, time_bucket(INTERVAL 10 MINUTE, data_hora) AS slot, count(*) AS n
    FROM log_records WHERE voto_computado GROUP BY ALL),
spans AS (
    SELECT *, min(slot) OVER series AS first_slot, max(slot) OVER series AS last_slot
    FROM votes WINDOW series AS (PARTITION BY uf, turno, arquivo)),
slots AS (
    SELECT uf, turno,
           unnest(generate_series(min(slot), max(slot), INTERVAL 10 MINUTE)) AS slot_start
    FROM votes GROUP BY uf, turno)
SELECT uf, turno, slot_start, sum(if(slot = slot_start, n, 0))::BIGINT AS votos,
       sum(if(slot <= slot_start, n, 0))::BIGINT AS cumulative_votos,
       cumulative_votos / sum(n) AS cumulative_share,
       count(DISTINCT arquivo) FILTER (slot_start BETWEEN first_slot AND last_slot) AS open_series
FROM slots JOIN spans USING (uf, turno) GROUP BY uf, turno, slot_start
"""


def approx_active_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many machines recorded votes per hour and per day, by state and nationally."""
    return timeline.estimate_active_machines(read_input(spark, data_dir, "log_records"))


def peak_vote_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each machine's peak five-minute window, which, unlike a run, tolerates a long gap."""
    return timeline.peak_vote_rate(read_input(spark, data_dir, "log_records"))


PEAK_VOTE_RATE_SQL = """
SELECT uf, turno, arquivo, first(data_hora ORDER BY ahead DESC, data_hora) AS peak_start,
       max(ahead) AS peak_votes, count(*) AS votos
FROM (SELECT *, count(*) OVER (PARTITION BY uf, turno, arquivo ORDER BY data_hora
                               RANGE BETWEEN CURRENT ROW AND INTERVAL 299 SECOND FOLLOWING) AS ahead
      FROM log_records WHERE voto_computado)
GROUP BY ALL
"""


def long_pauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pauses of over ten minutes between votes, with the warnings logged during them."""
    return timeline.find_long_pauses(read_input(spark, data_dir, "log_records"))


LONG_PAUSES_SQL = f"""
WITH {GAPS_CTE},
pauses AS (
    SELECT uf, turno, id, arquivo, data_hora - to_seconds(gap) AS started_at,
           data_hora AS ended_at, gap AS segundos_depois
    FROM gaps WHERE gap > 600)
SELECT pauses.*, count(line.id) AS linhas, count(*) FILTER (tipo IN ('ALERTA', 'ERRO')) AS warnings,
       first(mensagem ORDER BY data_hora, line.id) FILTER (tipo IN ('ALERTA', 'ERRO'))
           AS first_warning
FROM pauses LEFT JOIN log_records line
ON line.uf = pauses.uf AND line.turno = pauses.turno AND line.arquivo = pauses.arquivo
   AND data_hora > started_at AND data_hora < ended_at
GROUP BY ALL
"""


def zone_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long pauses across all machines in a zone, and flag statistically significant ones."""
    return timeline.detect_zone_outages(read_input(spark, data_dir, "log_records"))


ZONE_OUTAGES_SQL = f"""
WITH {GAPS_CTE},
votes AS (
    SELECT *, regexp_extract(arquivo, '-([0-9]{{5}})-([0-9]{{4}})-', 1) AS municipio,
           regexp_extract(arquivo, '-([0-9]{{5}})-([0-9]{{4}})-', 2) AS zona
    FROM log_records WHERE voto_computado AND zona <> ''),
silences AS (
    SELECT uf, turno, municipio, zona, data_hora AS started_at,
           lead(data_hora) OVER (PARTITION BY uf, turno, municipio, zona ORDER BY data_hora)
               AS ended_at,
           date_diff('second', started_at, ended_at) AS seconds
    FROM votes QUALIFY seconds > 600),
spans AS (
    SELECT uf, turno, municipio, zona, arquivo,
           min(data_hora) AS first_vote, max(data_hora) AS last_vote
    FROM votes GROUP BY ALL),
involved AS (
    SELECT silences.*, arquivo, date_diff('second', first_vote, last_vote) AS day,
           count(*) AS pauses, sum(gap - seconds + 1) AS leeway
    FROM silences JOIN spans USING (uf, turno, municipio, zona)
                  JOIN gaps USING (uf, turno, arquivo)
    WHERE first_vote <= started_at AND last_vote >= ended_at AND gap >= seconds GROUP BY ALL)
SELECT *, chance < 0.005 AS is_outage
FROM (SELECT uf, turno, municipio, zona, started_at, ended_at, seconds, count(*) AS machines,
             1 - exp(-min(day) * product(leeway / day) * sum(pauses / leeway)) AS chance
      FROM involved GROUP BY ALL HAVING machines >= 2)
"""


def voter_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each voter session with its preceding idle time and the time taken to vote."""
    return sessions.voter_sessions(read_input(spark, data_dir, "log_records"))


VOTER_SESSIONS_SQL = """
WITH events AS (
    SELECT *, count(*) FILTER (NOT voto_computado)
              OVER (PARTITION BY uf, turno, arquivo ORDER BY data_hora, id) AS session
    FROM log_records
    WHERE voto_computado OR evento = 'VOTA' AND mensagem = 'Cabine liberada para a próxima pessoa'),
sessions AS (
    SELECT uf, turno, arquivo, session, min(id) FILTER (NOT voto_computado) AS opening_id,
           min(data_hora) AS started_at, count(*) - 1 AS votos,
           first(id ORDER BY data_hora, id) FILTER (voto_computado) AS vote_id,
           min(data_hora) FILTER (voto_computado) AS first_vote,
           max(data_hora) FILTER (voto_computado) AS last_vote
    FROM events WHERE session > 0 GROUP BY ALL)
SELECT uf, turno, opening_id AS id, arquivo, started_at, votos, vote_id,
       date_diff('second', started_at, first_vote) AS voting_seconds,
       date_diff('second', lag(last_vote) OVER (PARTITION BY uf, turno, arquivo ORDER BY session),
                 started_at) AS idle_seconds
FROM sessions
"""
