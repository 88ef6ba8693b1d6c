"""Generate a full set of small input tables covering the edge cases of every rule.

All data is synthetic, and much of the text is deliberately corrupted for the tests.
"""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.build import (
    RECEIVED_AT,
    poll_time,
    make_bundle,
    line,
    make_log_file,
    make_log_record,
    make_7z,
    make_zip,
)
from votegaps.election import STATES, VOTE_MESSAGE
from votegaps.schemas import INPUT_SCHEMAS, LINE_FIELDS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_GAP_PROFILES = {
    "stuck": [0],
    "crowded": [0, 0, 0, 0, 1, 2, 11],
    "rapid": [0, 1, 5, 9, 10, 10, 11],
    "steady": list(range(20, 130)),
    "slow": [10, 60, 299, 300, 301, 600, 601, 1500],
}
_ARCHIVE_NAMES = (
    "secao-00012-0034-0001.logjez",
    "SEÇÃO-00012-0034-0001.LOGJEZ",
    "sec\u0327a\u0303o-00012-0034-0001.logjez",
    "secao-00012-0035-0002.logjez",
    "x-000123-0034-00099-0001-.jez",
    ' odd; "name"\\ ',
    "two\nlines",
    "Zulu",
    "reserva.jez",
)
_RECORD_OVERRIDES = (
    {"evento": "vota"},
    {"mensagem": VOTE_MESSAGE.upper() + "\xa0."},
    {"mensagem": ""},
    {"mensagem": 'Nota:\t"fila"; 12 pessoas ', "evento": "MESA"},
    {"mensagem": "Tecla 3 presa", "tipo": "ALERTA"},
    {"mensagem": "Tecla 41 presa", "tipo": "ERRO"},
    {"mensagem": "Tecla # presa", "tipo": "erro"},
)
_LINE_MUTATORS = (
    lambda text: "",
    lambda text: text[:27],
    lambda text: text + "\t",
    lambda text: text + "\r",
    lambda text: " " + text,
    lambda text: "31/09" + text[5:],
    lambda text: "29/10" + text[5:],
    lambda text: text.replace(" 08:", " 8:"),
    lambda text: text.replace("INFO", "INFORMATIVO"),
    lambda text: text.replace("INFO", " \x00OBSERVAÇÃO\x0b"),
    lambda text: text.replace("VOTA", '"VOTA"'),
    lambda text: text.replace("VOTA", '"VOTA'),
    lambda text: text.replace("VOTA", '"a\t""b"""c"'),
    lambda text: text.replace("eleitor", "€ Š \x85 \\"),
)


def arrow_table(name, rows):
    fields = (field.split() for field in INPUT_SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema((c, _ARROW_TYPES[dtype]) for c, dtype in fields)
    )


def write_tables(folder, **tables):
    """Write all input tables as Parquet. Omitted tables are empty, except ``states``, which lists every state."""
    tables.setdefault("states", [{"uf": uf, "exterior": uf == "ZZ"} for uf in STATES])
    for name in INPUT_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )


def write_edge_case_tables(folder, seed):
    rng = random.Random(seed)
    log_records = _generate_log_records(rng)
    tables = {
        "log_records": log_records,
        "log_files": _generate_log_files(rng, log_records),
        "log_lines": _generate_log_lines(rng),
        "bundles": _generate_bundles(rng),
        "job_requests": _generate_job_requests(rng),
    }
    write_tables(
        folder, **{name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    )


def _generate_vote_times(rng, n_segments):
    profiles = rng.choices(list(_GAP_PROFILES.values()), k=n_segments)
    gaps = (
        gap
        for profile in profiles
        for gap in rng.choices(profile, k=rng.randint(1, 45))
    )
    return list(accumulate(gaps))


def _generate_log_records(rng):
    rows, last_id = [], defaultdict(int)

    def add_record(uf, turno, name, second, **fields):
        last_id[uf, turno] += rng.choice([1, 1, 1, 2, 30])
        record_hash = rng.choice(
            [None, "", *(f"{rng.getrandbits(40):X}" for _ in range(8))]
        )
        fields = {"hash": record_hash} | fields
        machine_key = (f"tmp/{uf}/{name}", uf, turno)
        rows.append(
            make_log_record(
                last_id[uf, turno], min(second, 57_599), *machine_key, **fields
            )
        )

    for uf, turno in [("AC", 1), ("AC", 2), ("MG", 2), ("SP", 1), ("SP", 2)]:
        for name in rng.sample(_ARCHIVE_NAMES, 8):
            start = rng.choice([0, 0, 7, -22_000, -28_800])
            for second in _generate_vote_times(rng, rng.randint(1, 4)):
                add_record(uf, turno, name, start + second)
                if rng.random() < 0.4:
                    offset = rng.choice([0, 1, 60, 61, 400, -60, -61])
                    add_record(
                        uf,
                        turno,
                        name,
                        start + max(second + offset, 0),
                        **rng.choice(_RECORD_OVERRIDES),
                    )
        replay_times = list(accumulate(rng.choices(_GAP_PROFILES["steady"], k=44)))
        for replay_index, length in enumerate([44, 44, 44, 40, 25, 24]):
            for second in replay_times[:length]:
                add_record(
                    uf, turno, f"replay-{replay_index}.jez", second + 100 * replay_index
                )
        add_record(uf, turno, "one-vote.jez", 5)
        add_record(uf, turno, "no-vote.jez", 5, evento="MESA")
    for second in range(9):
        add_record("AC", 2, "zz-last-run.jez", second)
    add_record("RR", 1, "one-vote.jez", 0)
    add_record("TO", 1, "no-vote.jez", 0, evento="MESA")
    for position, machine in enumerate(rng.sample(range(12), 12)):
        for hash_id in (position, position + 1):
            add_record(
                ("AC", "SP")[machine % 2],
                1,
                f"chain-{machine}.jez",
                hash_id,
                hash=f"L{hash_id}",
            )
    return rows


def _generate_raw_lines(rng):
    lines = [
        line(poll_time(second, turno))
        for turno in (1, 2, 1)
        for second in _generate_vote_times(rng, 1)
    ]
    return [
        rng.choice(_LINE_MUTATORS)(text) if rng.random() < 0.25 else text
        for text in lines
    ]


def _encode_lines(rng, lines):
    newline = rng.choice(["\n", "\r\n"])
    return (newline.join(lines) + rng.choice(["", newline, newline * 2])).encode(
        "iso8859-15"
    )


def _generate_log_files(rng, log_records):
    contents = [
        None,
        b"",
        b"\n",
        *(_encode_lines(rng, _generate_raw_lines(rng)) for _ in range(9)),
    ]
    deliveries = [
        {"content": content, "uf": rng.choice(["AC", "MG", "SP", "ZZ"])}
        for content in [*contents, *rng.choices(contents, k=12)]
    ]
    for sample_fraction in (1.0, 1.0, 0.7):
        source_record = rng.choice(log_records)
        lines = [
            line(*(row[name] or "" for name in LINE_FIELDS))
            for row in log_records
            if row["arquivo"] == source_record["arquivo"]
            and rng.random() < sample_fraction
        ]
        resent_content = _encode_lines(
            rng, lines + _generate_raw_lines(rng)[: rng.choice([0, 20])]
        )
        deliveries.append(
            {
                "content": resent_content,
                "uf": source_record["uf"],
                "arquivo": source_record["arquivo"],
            }
        )
    return [
        make_log_file(
            log_id,
            member_name=rng.choice(["a.logjez", "B.logjez", "é.logjez"]),
            entry_no=rng.choice([1, 2, 10]),
            received_at=RECEIVED_AT + timedelta(hours=rng.randrange(3)),
            **delivery,
        )
        for log_id, delivery in enumerate(deliveries, 1)
    ]


def _generate_log_lines(rng):
    rows = []
    for upload_id in range(1, 9):
        uf = rng.choice(["AC", "SP"])
        name = rng.choice(_ARCHIVE_NAMES[:3])
        upload = {"upload_id": upload_id, "uf": uf, "arquivo": f"tmp/{uf}/{name}"}
        for linha, text in enumerate(_generate_raw_lines(rng), 1):
            delay = timedelta(
                seconds=linha // 2 * 60 + rng.choice([0, 0, 0.0004, 1.9996, 7200])
            )
            registro = None if upload_id == 8 or rng.random() < 0.05 else text
            row = {
                "linha": linha,
                "registro": registro,
                "received_at": poll_time(-22_000, 1) + delay,
            }
            rows += [upload | row] * rng.choice([0, 1, 1, 1, 1, 1, 2])
    return rows


def _generate_bundles(rng):
    def generate_log():
        return _encode_lines(rng, _generate_raw_lines(rng))

    def make_log_archive(name="log.dat"):
        return make_7z({name: generate_log()})

    corrupt_archive = make_7z(
        {"1.dat": generate_log(), "2.pdf": b"x", "3.dat": generate_log()},
        wrong_checksum=["2.pdf"],
    )
    nested_members = {
        "old": None,
        "old/reserva.jez": make_7z(
            {"in.jez": make_log_archive(), "log.dat": generate_log()}
        ),
    }
    full_zip = make_zip(
        {
            "b.logjez": make_7z(
                nested_members
                | {"bad.jez": corrupt_archive, "log.dat": generate_log()},
                solid=False,
            ),
            "Seção (1).PDF": make_log_archive(),
            "a.logjez": make_7z(
                {"empty.dat": b"", "empty.jez": b"", "LOG.DAT": generate_log()}
            ),
            "cut.logjez": make_log_archive()[:-9],
            "loose.dat": generate_log(),
            "denied.rdv": make_log_archive(),
            "sub/": b"",
            "sub/c.logjez": make_log_archive(),
        }
    )
    small_zip = make_zip(
        {"b.logjez": make_log_archive(), "A.logjez": make_log_archive()}
    )
    contents = [
        ("AC", full_zip),
        ("AC", small_zip),
        ("AC", small_zip),
        ("AL", small_zip),
        ("AL", full_zip[:-30]),
    ]
    contents += [
        ("AM", make_zip({})),
        ("AP", b""),
        ("sp", small_zip),
        (None, b"junk"),
        ("", small_zip),
    ]
    return [
        make_bundle(bundle_id, uf, content)
        for bundle_id, (uf, content) in enumerate(contents, 1)
    ]


def _generate_job_requests(rng):
    valid_values = {
        "comando": [
            "processa",
            "frequencias",
            "sequencias",
            "sequencias",
            "sequencias",
        ],
        "uf": ["AC", "MG", "SP", "RR"],
        "turno": ["1", "2"],
        "segundos": ["1", "10", "60", "9" * 18],
        "quantidade": [None, "1", "5", "9" * 18],
    }
    invalid_values = [
        None,
        "",
        "0",
        "01",
        " 1",
        "+1",
        "1\n",
        "５",
        "1.0",
        "9" * 19,
        "sp",
        "Processa",
    ]

    def sample_argument(name):
        return rng.choice(invalid_values if rng.random() < 0.12 else valid_values[name])

    return [
        {name: sample_argument(name) for name in valid_values} | {"request_id": n}
        for n in range(1, 71)
    ]
