"""Queries on extracted log files, from raw bytes to typed records with IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from votegaps.operators import deliveries, ids, losses, parse
from votegaps.plans.load import audit_line_counts, quarantine_lines
from votegaps.queries.definitions import (
    LOAD_ID_SQL,
    LOG_LINES_CTE,
    RECORD_COLUMNS_SQL,
    TEXTS_CTE,
    build_chains_cte,
    build_gaps_cte,
)
from votegaps.schemas import RECORD_COLUMNS, STATE_ROUND
from votegaps.scratch import new_scratch_path
from votegaps.sources.inputs import read_input
from votegaps.sources.warehouse import Warehouse

_LINE = ("log_id", "linha")


def decode_latin9(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the full content of each log from ISO-8859-15."""
    return parse.decode_logs(
        read_input(spark, data_dir, "log_files").select("log_id", "content")
    )


DECODE_LATIN9_SQL = f"""
WITH {TEXTS_CTE}
SELECT log_id, texto, len(list_filter(bytes, lambda byte: byte > 127)) AS non_ascii FROM texts
"""


def scan_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line with its number and six raw fields, which are null for a malformed line."""
    logs = read_input(spark, data_dir, "log_files").select("log_id", "content")
    return parse.with_fields(parse.split_lines(logs))


SCAN_LOG_LINES_SQL = f"""
WITH {LOG_LINES_CTE}
SELECT log_id, linha, registro, six[1] AS data_hora, six[2] AS tipo, six[3] AS pleito,
       six[4] AS evento, six[5] AS mensagem, six[6] AS hash
FROM (SELECT *, CASE len(field) WHEN 6 THEN field END AS six FROM fields)
"""


def parse_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines from the two election days into typed records and flag the votes."""
    accepted_lines = _read_validated_lines(spark, data_dir).filter(parse.is_accepted())
    return accepted_lines.select(*_LINE, *STATE_ROUND, *RECORD_COLUMNS)


PARSE_LOG_RECORDS_SQL = f"WITH {LOG_LINES_CTE} SELECT log_id, linha, uf, turno, {RECORD_COLUMNS_SQL} FROM accepted"


def filter_round_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid line with its election round, which is null outside the election days."""
    valid_lines = _read_validated_lines(spark, data_dir).filter(~parse.is_rejected())
    return valid_lines.select(*_LINE, "uf", "arquivo", "data_hora", "turno")


FILTER_ROUND_DAY_SQL = f"""
WITH {LOG_LINES_CTE} SELECT log_id, linha, uf, arquivo, data_hora, turno FROM judged WHERE erro IS NULL
"""


def flag_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vote line with its load outcome: counted, filtered out by date or rejected."""
    outcome = coalesce(
        "erro", when(parse.is_accepted(), "counted").otherwise("other_day")
    )
    votes = _read_validated_lines(spark, data_dir).filter("voto_computado")
    return votes.select(*_LINE, "uf", "arquivo", "data_hora", outcome.alias("outcome"))


FLAG_VOTES_SQL = f"""
WITH {LOG_LINES_CTE}
SELECT log_id, linha, uf, arquivo, data_hora,
       coalesce(erro, if(turno IS NULL, 'other_day', 'counted')) AS outcome
FROM judged WHERE is_whole AND voto_computado
"""


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every malformed line with its source, raw text and rejection reason."""
    warehouse = Warehouse(spark, new_scratch_path(spark))
    quarantine_lines(read_input(spark, data_dir, "log_files"), warehouse)
    quarantined_lines = warehouse.rejected_lines.read().withColumnRenamed(
        "delivery_id", "log_id"
    )
    return quarantined_lines.select(*_LINE, "uf", "arquivo", "registro", "erro")


REJECTED_LINES_SQL = f"""
WITH {LOG_LINES_CTE}
SELECT log_id, linha, uf, arquivo, registro, erro FROM judged WHERE erro IS NOT NULL
"""


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs to accepted lines per state and election round, in load order."""
    return ids.assign_ids(read_input(spark, data_dir, "log_files"))


ASSIGN_IDS_SQL = f"WITH {LOG_LINES_CTE} SELECT log_id, linha, uf, turno, {LOAD_ID_SQL} AS id FROM accepted"


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the audit table of each log's line counts by load outcome."""
    warehouse = Warehouse(spark, new_scratch_path(spark))
    audit_line_counts(read_input(spark, data_dir, "log_files"), warehouse)
    line_counts = warehouse.line_counts.read().drop("member_name", "entry_no")
    return line_counts.select(col("delivery_id").alias("log_id"), "*").drop(
        "delivery_id"
    )


INGEST_COUNTS_SQL = f"""
WITH {LOG_LINES_CTE}
SELECT log_id, uf, arquivo, count(linha) AS linhas,
       count(*) FILTER (erro IS NULL AND turno = 1) AS turno_1,
       count(*) FILTER (erro IS NULL AND turno = 2) AS turno_2,
       count(linha) FILTER (erro IS NULL AND turno IS NULL) AS other_day,
       count(erro) AS rejected,
       count(turno) FILTER (erro IS NULL AND voto_computado) AS votos
FROM log_files LEFT JOIN judged USING (log_id, uf, arquivo) GROUP BY ALL
"""


def lines_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and votes per state and calendar day, to show what the date filter drops."""
    return losses.count_lines_by_day(_read_validated_lines(spark, data_dir))


LINES_BY_DAY_SQL = f"""
WITH {LOG_LINES_CTE}
SELECT uf, data_hora::DATE AS dia, turno, count(*) AS linhas, count(DISTINCT arquivo) AS arquivos,
       count(*) FILTER (voto_computado) AS votos
FROM judged WHERE data_hora IS NOT NULL GROUP BY ALL
"""


def votes_in_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find votes lost because their line is malformed, with their timestamp if it is parseable."""
    return losses.find_rejected_votes(_read_validated_lines(spark, data_dir))


_FIELD = r'(?:[ \r\x00\x0b]*{0}[ \r\x00\x0b]*|"[ \r\x00\x0b]*{0}[ \r\x00\x0b]*"[ \r\x00\x0b]*)'
_VOTE = rf"\t{_FIELD.format('VOTA')}\t{_FIELD.format('O voto do eleitor foi computado')}(?:\t|$)"

VOTES_IN_REJECTS_SQL = rf"""
WITH {LOG_LINES_CTE},
found AS (
    SELECT log_id, linha, generate_subscripts(pieces, 1)::INT AS place, uf, arquivo, erro,
           regexp_extract_all(unnest(pieces), '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d:\d\d')[-1] AS written
    FROM (SELECT *, regexp_split_to_array(registro, '{_VOTE}')[:-2] AS pieces
          FROM judged WHERE erro IS NOT NULL))
SELECT * EXCLUDE (written),
       CASE WHEN written NOT LIKE '%/0000 %' THEN try_strptime(written, '%d/%m/%Y %H:%M:%S')
       END AS data_hora,
       CASE data_hora::DATE WHEN '2022-10-02' THEN 1 WHEN '2022-10-30' THEN 2 END AS turno
FROM found WHERE turno IS NOT NULL OR data_hora IS NULL
"""


def shared_name_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many short gaps and runs are artifacts of archive name collisions."""
    return losses.measure_name_collision_impact(
        read_input(spark, data_dir, "log_files")
    )


_NEWEST = f"""{LOG_LINES_CTE},
newest AS (
    FROM accepted SEMI JOIN (
        FROM log_files WHERE content IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY uf, member_name, entry_no
                                   ORDER BY received_at DESC, log_id DESC) = 1) USING (log_id))"""

SHARED_NAME_EFFECT_SQL = f"""
WITH {_NEWEST},
both_ways AS (
    SELECT * REPLACE ({{name: arquivo, log: if(is_apart, log_id, NULL)}} AS arquivo),
           [log_id, linha] AS id
    FROM (SELECT *, unnest([false, true]) AS is_apart FROM newest)),
{build_gaps_cte("both_ways")}, {build_chains_cte("gaps")}
SELECT uf, turno, arquivo.name AS arquivo, count(DISTINCT log_id) AS logs,
       count(*) FILTER (is_apart) AS votos,
       count(place) FILTER (NOT is_apart) AS short_gaps_merged,
       count(place) FILTER (is_apart) AS short_gaps_apart,
       count(*) FILTER (place = 6 AND NOT is_apart) AS runs_merged,
       count(*) FILTER (place = 6 AND is_apart) AS runs_apart
FROM gaps LEFT JOIN (SELECT id, is_apart, place FROM chains) USING (id, is_apart)
GROUP BY 1, 2, 3 HAVING logs > 1
"""


def machine_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sections where multiple machines counted votes, with each handover's gap or overlap."""
    return deliveries.find_machine_handovers(read_input(spark, data_dir, "log_files"))


MACHINE_HANDOVERS_SQL = f"""
WITH {_NEWEST}
SELECT uf, turno, member_name, arquivo, (row_number() OVER earlier)::INT AS machine_no,
       votos, first_vote, last_vote,
       date_diff('second', max(last_vote) OVER earlier, first_vote) AS handover_seconds
FROM (SELECT uf, turno, member_name, arquivo, count(*) AS votos,
             min(data_hora) AS first_vote, max(data_hora) AS last_vote
      FROM newest WHERE voto_computado GROUP BY ALL)
WINDOW earlier AS (PARTITION BY uf, turno, member_name ORDER BY first_vote, arquivo
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER (PARTITION BY uf, turno, member_name) > 1
"""


def archive_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archive names shared by multiple logs, whose merged votes can cause false short gaps."""
    return deliveries.find_name_collisions(read_input(spark, data_dir, "log_files"))


ARCHIVE_NAME_COLLISIONS_SQL = """
SELECT uf, arquivo, count(*) AS logs, count(DISTINCT member_name) AS members,
       count(DISTINCT content) FILTER (octet_length(content) > 0) AS contents,
       min(member_name) AS first_member
FROM log_files GROUP BY ALL HAVING count(*) > 1
"""


def identical_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-for-byte duplicate logs, whether on one machine or across states."""
    return deliveries.find_duplicate_logs(read_input(spark, data_dir, "log_files"))


IDENTICAL_LOGS_SQL = """
SELECT log_id, uf, arquivo, min(log_id) OVER same AS first_log_id, count(*) OVER same AS copies,
       count(DISTINCT arquivo) OVER same AS arquivos
FROM log_files WHERE octet_length(content) > 0
WINDOW same AS (PARTITION BY content) QUALIFY copies > 1
"""


def _read_validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.validate_logs(read_input(spark, data_dir, "log_files"))
