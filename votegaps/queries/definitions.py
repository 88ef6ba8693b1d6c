"""Shared DuckDB CTEs for vote gaps, chains of short gaps and line validation."""


def build_gaps_cte(logs: str, name: str = "gaps") -> str:
    """Build a CTE of the votes in ``logs`` with ``gap`` (seconds) and ``id_anterior`` added."""
    return f"""
{name} AS (
    SELECT *, lag(id) OVER series AS id_anterior,
           date_diff('second', lag(data_hora) OVER series, data_hora) AS gap
    FROM {logs} WHERE voto_computado
    WINDOW series AS (PARTITION BY uf, turno, arquivo ORDER BY data_hora, id))"""


def build_chains_cte(
    gaps: str, name: str = "chains", max_gap: str = "10", search: str = "0"
) -> str:
    """Build CTEs that sessionize short gaps, adding ``burst``, ``place`` and ``chain_rows``."""
    return f"""
{name}_bursts AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > {max_gap})
              OVER (PARTITION BY {search}, uf, turno, arquivo ORDER BY data_hora, id) AS burst
    FROM {gaps}),
{name} AS (
    SELECT *, count(*) OVER chain AS chain_rows,
           row_number() OVER (chain ORDER BY data_hora, id) AS place
    FROM {name}_bursts WHERE gap <= {max_gap}
    WINDOW chain AS (PARTITION BY {search}, uf, turno, arquivo, burst))"""


def build_validation_cte(lines: str) -> str:
    """Build CTEs that parse (``fields``), validate (``judged``) and filter (``accepted``) lines."""
    return rf"""
fields AS (
    SELECT *, list_transform(
        regexp_extract_all(chr(9) || registro, '\t((?:"(?:[^"]|"")*"?)?[^\t]*)', 1),
        lambda field: CASE WHEN field LIKE '"%'
            THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                 || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
            ELSE field END) AS field
    FROM {lines}),
typed AS (
    SELECT * EXCLUDE (field), coalesce(len(field) = 6, false) AS is_whole,
           CASE WHEN is_whole AND regexp_full_match(field[1], '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d:\d\d')
                AND field[1] NOT LIKE '%/0000 %'
                THEN try_strptime(field[1], '%d/%m/%Y %H:%M:%S') END AS data_hora,
           CASE data_hora::DATE WHEN '2022-10-02' THEN 1 WHEN '2022-10-30' THEN 2 END AS turno,
           list_transform(field, lambda text:
               regexp_replace(text, '^[ \t\n\r\x00\x0b]+|[ \t\n\r\x00\x0b]+$', '', 'g')) AS bare,
           bare[2] AS tipo, bare[3] AS pleito, bare[4] AS evento, bare[5] AS mensagem,
           bare[6] AS hash
    FROM fields),
judged AS (
    SELECT *, evento = 'VOTA' AND mensagem = 'O voto do eleitor foi computado' AS voto_computado,
           CASE WHEN NOT is_whole THEN 'field_count'
                WHEN data_hora IS NULL THEN 'timestamp'
                WHEN turno IS NOT NULL AND (length(tipo) > 10 OR length(pleito) > 8
                     OR length(evento) > 15 OR length(mensagem) > 255 OR length(hash) > 16)
                THEN 'too_long' END AS erro
    FROM typed),
accepted AS (SELECT * FROM judged WHERE erro IS NULL AND turno IS NOT NULL)"""


GAPS_CTE = build_gaps_cte("log_records")

CHAINS_CTE = f"{GAPS_CTE}, {build_chains_cte('gaps')}"

PROFILES_CTE = f"""{CHAINS_CTE},
profiles AS (
    SELECT uf, turno, arquivo, count(*) AS votos, count(gap) AS gaps,
           min(data_hora) AS first_vote, max(data_hora) AS last_vote,
           min(gap) AS min_gap, quantile_disc(gap, 0.5) AS median_gap, max(gap) AS max_gap,
           count(chain_rows) AS short_gaps, coalesce(max(chain_rows), 0) AS longest_chain,
           count(*) FILTER (chain_rows >= 6 AND place = 1) AS runs,
           count(*) FILTER (chain_rows >= 6) AS run_rows
    FROM gaps LEFT JOIN (SELECT uf, turno, id, chain_rows, place FROM chains) USING (uf, turno, id)
    GROUP BY ALL)"""

STATE_ROUNDS_CTE = "state_rounds AS (SELECT uf, unnest([1, 2]) AS turno FROM states)"

TEXTS_CTE = """
texts AS (
    SELECT *, list_transform(regexp_extract_all(hex(content), '..'),
                             lambda digits: ('0x' || digits)::INT) AS bytes,
           translate(array_to_string(list_transform(bytes, lambda byte: chr(byte)), ''),
                     '¤¦¨´¸¼½¾', '€ŠšŽžŒœŸ') AS texto
    FROM log_files)"""

LOG_LINES_CTE = rf"""{TEXTS_CTE},
lines AS (
    SELECT log_id, uf, member_name, entry_no, arquivo,
           generate_subscripts(pieces, 1) AS linha, unnest(pieces) AS registro
    FROM (SELECT *, regexp_split_to_array(regexp_replace(texto, '\r?\n$', ''), '\r?\n') AS pieces
          FROM texts WHERE texto <> '')),
{build_validation_cte("lines")}"""

FEED_LINES_CTE = build_validation_cte("(SELECT DISTINCT * FROM log_lines)")

RECORD_COLUMNS_SQL = (
    "data_hora, tipo, pleito, evento, mensagem, hash, voto_computado, arquivo"
)

LOAD_ID_SQL = "row_number() OVER (PARTITION BY uf, turno ORDER BY member_name, entry_no, log_id, linha)"

REQUESTS_CTE = """
checked AS (
    SELECT *, CASE
        WHEN coalesce(comando, '') NOT IN ('processa', 'frequencias', 'sequencias') THEN 'comando'
        WHEN coalesce(uf, '') NOT IN (SELECT uf FROM states) THEN 'uf'
        WHEN coalesce(turno, '') NOT IN ('1', '2') THEN 'turno'
        WHEN comando <> 'sequencias' THEN NULL
        WHEN NOT regexp_full_match(coalesce(segundos, ''), '[1-9][0-9]{0,17}') THEN 'segundos'
        WHEN NOT regexp_full_match(quantidade, '[1-9][0-9]{0,17}') THEN 'quantidade' END AS erro
    FROM job_requests),
valid AS MATERIALIZED (
    SELECT request_id, comando, uf, try_cast(turno AS INT) AS turno,
           CASE comando WHEN 'sequencias' THEN try_cast(segundos AS BIGINT) END AS segundos,
           CASE comando WHEN 'sequencias' THEN try_cast(coalesce(quantidade, '5') AS BIGINT)
           END AS quantidade
    FROM checked WHERE erro IS NULL)"""
