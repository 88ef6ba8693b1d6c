"""Data quality checks to run on the stored log table before relying on its reports."""

from pyspark.sql import DataFrame, SparkSession

from votegaps.operators import copies, messages, quality, rhythms
from votegaps.queries.definitions import GAPS_CTE, STATE_ROUNDS_CTE
from votegaps.sources.inputs import read_input, read_state_rounds


def load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which states and election rounds are loaded and how complete each is."""
    logs = read_input(spark, data_dir, "log_records")
    return quality.load_coverage(logs, read_state_rounds(spark, data_dir))


LOAD_COVERAGE_SQL = f"""
WITH {STATE_ROUNDS_CTE}
SELECT uf, turno, count(id) AS linhas, count(*) FILTER (voto_computado) AS votos,
       count(DISTINCT arquivo) AS arquivos,
       arquivos - count(DISTINCT arquivo) FILTER (voto_computado) AS without_votes,
       coalesce(max(in_state), 0) - arquivos AS only_other_round,
       count(id) FILTER (coalesce(hash, '') = '') AS blank_hashes,
       min(data_hora) AS first_time, max(data_hora) AS last_time
FROM state_rounds LEFT JOIN log_records USING (uf, turno)
LEFT JOIN (SELECT uf, count(DISTINCT arquivo) AS in_state FROM log_records GROUP BY uf) USING (uf)
GROUP BY uf, turno
"""


def vote_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines that resemble votes but fail the exact match, to check for missed votes."""
    return quality.find_vote_near_misses(read_input(spark, data_dir, "log_records"))


VOTE_NEAR_MISSES_SQL = """
SELECT uf, turno, evento, mensagem, count(*) AS linhas, count(DISTINCT arquivo) AS arquivos,
       min(id) AS first_id
FROM log_records
WHERE NOT voto_computado
      AND lower(regexp_replace(mensagem, '[^A-Za-z]', '', 'g')) = 'ovotodoeleitorfoicomputado'
GROUP BY ALL
"""


def same_second_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the votes that cause zero-second gaps, separating duplicates from distinct lines."""
    return quality.find_same_second_votes(read_input(spark, data_dir, "log_records"))


SAME_SECOND_VOTES_SQL = """
SELECT uf, turno, arquivo, data_hora, count(*) AS votos, min(id) AS first_id,
       count(DISTINCT nullif(hash, '')) AS hashes, votos - count(nullif(hash, '')) AS blank_hashes
FROM log_records WHERE voto_computado GROUP BY uf, turno, arquivo, data_hora HAVING votos > 1
"""


def clock_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where a machine's timestamps decrease in load order, which interleaves its votes."""
    return quality.find_clock_regressions(read_input(spark, data_dir, "log_records"))


CLOCK_REGRESSIONS_SQL = """
SELECT uf, turno, id, arquivo, data_hora, lag(id) OVER series AS id_anterior,
       date_diff('second', data_hora, lag(data_hora) OVER series) AS seconds_back
FROM log_records WINDOW series AS (PARTITION BY uf, turno, arquivo ORDER BY id)
QUALIFY seconds_back > 0
"""


def back_to_back_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find votes logged directly after another vote, without the usual voter events in between."""
    return quality.find_back_to_back_votes(read_input(spark, data_dir, "log_records"))


BACK_TO_BACK_VOTES_SQL = """
SELECT uf, turno, id, arquivo, data_hora, lag(id) OVER series AS id_anterior,
       data_hora = lag(data_hora) OVER series
       AND coalesce(hash, '') = coalesce(lag(hash) OVER series, '') AS is_copy
FROM log_records WINDOW series AS (PARTITION BY uf, turno, arquivo ORDER BY id)
QUALIFY voto_computado AND lag(voto_computado) OVER series
"""


def message_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog of message templates (numbers masked) with their line and machine counts."""
    return messages.build_message_catalog(read_input(spark, data_dir, "log_records"))


MESSAGE_CATALOG_SQL = """
SELECT turno, tipo, evento, regexp_replace(mensagem, '[0-9]+', '#', 'g') AS template,
       count(*) AS linhas, count(DISTINCT (uf, arquivo)) AS series,
       count(DISTINCT mensagem) AS variants, min(mensagem) AS example
FROM log_records GROUP BY ALL
"""


def frequent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that make up at least 0.1% of an election round's non-vote lines."""
    return messages.find_frequent_messages(read_input(spark, data_dir, "log_records"))


FREQUENT_MESSAGES_SQL = """
SELECT turno, evento, mensagem, count(*) AS linhas
FROM log_records WHERE NOT voto_computado GROUP BY turno, evento, mensagem
QUALIFY 1000 * count(*) >= sum(count(*)) OVER (PARTITION BY turno)
"""


def copied_log_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of archives that share log lines, whose votes may be counted more than once."""
    return copies.find_copied_log_groups(read_input(spark, data_dir, "log_records"))


COPIED_LOG_GROUPS_SQL = """
WITH RECURSIVE
lines AS (SELECT DISTINCT arquivo, data_hora, hash FROM log_records WHERE hash <> ''),
shared AS (
    SELECT a.arquivo, b.arquivo AS other, data_hora, hash
    FROM lines a JOIN lines b USING (data_hora, hash) WHERE a.arquivo <> b.arquivo),
links AS (SELECT DISTINCT arquivo, other FROM shared),
reach AS (
    FROM links
    UNION SELECT reach.arquivo, links.other FROM reach JOIN links ON reach.other = links.arquivo)
FROM (SELECT arquivo, min(other) AS group_arquivo, count(*) AS group_size FROM reach GROUP BY ALL)
JOIN (SELECT arquivo, count(DISTINCT (data_hora, hash)) AS shared_lines FROM shared GROUP BY ALL)
USING (arquivo)
"""


def similar_vote_rhythms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machine pairs with near-duplicate gap sequences, which can indicate a replayed log."""
    return rhythms.find_similar_rhythms(read_input(spark, data_dir, "log_records"))


SIMILAR_VOTE_RHYTHMS_SQL = f"""
WITH {GAPS_CTE},
phrases AS (
    SELECT DISTINCT uf, turno, arquivo,
           list(gap) OVER (PARTITION BY uf, turno, arquivo ORDER BY data_hora, id
                           ROWS 4 PRECEDING) AS phrase
    FROM gaps WHERE gap IS NOT NULL QUALIFY len(phrase) = 5),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY uf, turno, arquivo) AS n FROM phrases QUALIFY n >= 20)
SELECT turno, a.uf AS uf_a, a.arquivo AS arquivo_a, b.uf AS uf_b, b.arquivo AS arquivo_b,
       count(*) / (max(a.n + b.n) - count(*)) AS similarity
FROM sized a JOIN sized b USING (turno, phrase) WHERE (a.uf, a.arquivo) < (b.uf, b.arquivo)
GROUP BY ALL HAVING similarity >= 0.5
"""
