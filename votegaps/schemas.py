"""Keys and schemas of the tables shared across jobs."""

# Identifies a state and election round, the unit for loading, overwriting and reporting.
STATE_ROUND = ("uf", "turno")

# Identifies one machine's election day. The innermost archive name serves as the machine ID.
SERIES_KEY = (*STATE_ROUND, "arquivo")

# Identifies a machine and a timestamp at one-second resolution.
SERIES_SECOND_KEY = (*SERIES_KEY, "data_hora")

# Maximum length, in characters, of each log line field after the timestamp.
FIELD_WIDTHS = {"tipo": 10, "pleito": 8, "evento": 15, "mensagem": 255, "hash": 16}
LINE_FIELDS = ("data_hora", *FIELD_WIDTHS)

# Log table columns populated from each accepted line.
RECORD_COLUMNS = (*LINE_FIELDS, "voto_computado", "arquivo")
RECORD_SCHEMA = (
    "data_hora timestamp_ntz, tipo string, pleito string, evento string, mensagem string, "
    "hash string, voto_computado boolean, arquivo string"
)

LOG_COLUMNS = (*STATE_ROUND, "id", *RECORD_COLUMNS)
LOG_SCHEMA = f"uf string, turno int, id bigint, {RECORD_SCHEMA}"

# Columns of the histogram of votes by gap (seconds since the previous vote).
GAP, FREQUENCY = "segundos_depois", "frequencia"
HISTOGRAM_SCHEMA = "uf string, turno int, segundos_depois bigint, frequencia bigint"

INPUT_SCHEMAS = {
    "bundles": "bundle_id bigint, uf string, received_at timestamp_ntz, content binary",
    "log_files": (
        "log_id bigint, uf string, member_name string, entry_no int, arquivo string, "
        "received_at timestamp_ntz, content binary"
    ),
    "log_lines": (
        "upload_id bigint, linha bigint, uf string, arquivo string, registro string, "
        "received_at timestamp_ntz"
    ),
    "log_records": LOG_SCHEMA,
    "zip_files": "file_id bigint, folder_id bigint, file_name string, content binary",
    "states": "uf string, exterior boolean",
    "job_requests": (
        "request_id bigint, comando string, uf string, turno string, segundos string, "
        "quantidade string"
    ),
}

# Label for rollup rows that aggregate all states, municipalities or zones.
ALL = "ALL"

# Sentinel gap value used in reports for a machine's first vote and a run's first row.
NO_GAP = -1
