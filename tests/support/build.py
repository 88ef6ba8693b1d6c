"""Builders for small test inputs. All log lines, hashes and archives are synthetic."""

import io
import lzma
import struct
import zipfile
import zlib
from datetime import datetime, time, timedelta
from itertools import count

from votegaps.election import ROUND_DAYS, VOTE_MESSAGE
from votegaps.schemas import INPUT_SCHEMAS
from votegaps.session import create_local_dataframe

RECEIVED_AT = datetime(2022, 11, 1)


def poll_time(seconds, turno=2):
    """Return the timestamp ``seconds`` after the polls open in round ``turno``."""
    return datetime.combine(ROUND_DAYS[turno], time(8)) + timedelta(seconds=seconds)


def line(
    when=0,
    tipo="INFO",
    pleito="00000001",
    evento="VOTA",
    mensagem=VOTE_MESSAGE,
    check="AB",
):
    """Build a log line. ``when`` is a string, a datetime, or seconds after the polls open in round 2."""
    when = poll_time(when) if isinstance(when, int) else when
    timestamp = when if isinstance(when, str) else f"{when:%d/%m/%Y %H:%M:%S}"
    return "\t".join([timestamp, tipo, pleito, evento, mensagem, check])


def make_log_content(*lines):
    return "".join(f"{text}\n" for text in lines).encode("iso8859-15")


def make_log_file(log_id, content, uf="AC", member_name="a.logjez", **overrides):
    source_fields = {
        "uf": uf,
        "member_name": member_name,
        "arquivo": f"tmp/{uf}/{member_name}",
    }
    defaults = {"entry_no": 1, "received_at": RECEIVED_AT}
    return {"log_id": log_id, "content": content} | source_fields | defaults | overrides


def make_bundle(bundle_id, uf, content):
    return {
        "bundle_id": bundle_id,
        "uf": uf,
        "received_at": RECEIVED_AT,
        "content": content,
    }


def make_feed_line(linha, registro):
    upload = {"upload_id": 1, "uf": "AC", "arquivo": "a"}
    return upload | {"linha": linha, "registro": registro, "received_at": RECEIVED_AT}


def make_log_record(row_id, seconds, arquivo="a", uf="AC", turno=2, **overrides):
    """Build a ``log_records`` row, defaulting to a vote event."""
    key_fields = {"uf": uf, "turno": turno, "id": row_id, "arquivo": arquivo}
    defaults = {
        "tipo": "INFO",
        "pleito": "00000001",
        "evento": "VOTA",
        "mensagem": VOTE_MESSAGE,
    }
    row = (
        key_fields
        | defaults
        | {"data_hora": poll_time(seconds, turno), "hash": "AB"}
        | overrides
    )
    return {
        "voto_computado": (row["evento"], row["mensagem"]) == ("VOTA", VOTE_MESSAGE)
    } | row


def make_votes(uf="AC", turno=2, **seconds_by_machine):
    """Build vote records for each machine at the given offsets in seconds, with IDs starting at 1."""
    ids = count(1)
    return [
        make_log_record(next(ids), second, machine, uf, turno)
        for machine, seconds in seconds_by_machine.items()
        for second in seconds
    ]


def table(spark, name, rows):
    """Create a DataFrame from dict rows using the schema of the named input table."""
    columns = [field.split()[0] for field in INPUT_SCHEMAS[name].split(", ")]
    return create_local_dataframe(
        spark, ([row[c] for c in columns] for row in rows), INPUT_SCHEMAS[name]
    )


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_7z(files, solid=True, wrong_checksum=()):
    """Build an LZMA2-compressed 7z archive. Entries whose content is None are directories."""
    nonempty_files = {name: content for name, content in files.items() if content}
    blocks = (
        [list(nonempty_files.values())]
        if solid
        else [[content] for content in nonempty_files.values()]
    )
    filters = [{"id": lzma.FILTER_LZMA2, "dict_size": 2**16}]
    packed = [
        lzma.compress(b"".join(block), lzma.FORMAT_RAW, filters=filters)
        for block in blocks
    ]
    checksums = [
        zlib.crc32(content) ^ (name in wrong_checksum)
        for name, content in nonempty_files.items()
    ]
    streams = [
        b"\x04\x06"
        + _encode_numbers(0, len(packed))
        + b"\x09"
        + _encode_numbers(*map(len, packed))
        + b"\x00",
        b"\x07\x0b"
        + _encode_numbers(len(blocks), 0)
        + b"\x01\x21\x21\x01\x08" * len(blocks),
        b"\x0c"
        + _encode_numbers(*(sum(map(len, block)) for block in blocks))
        + b"\x00",
        b"\x08\x0d" + _encode_numbers(*map(len, blocks)),
        b"\x09"
        + _encode_numbers(
            *(len(content) for block in blocks for content in block[:-1])
        ),
        b"\x0a\x01" + struct.pack(f"<{len(checksums)}I", *checksums) + b"\x00\x00",
    ]
    sections = {
        b"\x0e": _pack_flags([not content for content in files.values()]),
        b"\x0f": _pack_flags(
            [content is not None for content in files.values() if not content]
        ),
        b"\x11": b"\x00" + "".join(f"{name}\0" for name in files).encode("utf-16-le"),
    }
    files_info = b"".join(
        tag + _encode_numbers(len(body)) + body
        for tag, body in sections.items()
        if body
    )
    data, streams = (
        (b"".join(packed), b"".join(streams)) if nonempty_files else (b"", b"")
    )
    header = (
        b"\x01"
        + streams
        + b"\x05"
        + _encode_numbers(len(files))
        + files_info
        + b"\x00\x00"
    )
    start_header = struct.pack("<QQI", len(data), len(header), zlib.crc32(header))
    signature = b"7z\xbc\xaf\x27\x1c\x00\x04" + struct.pack(
        "<I", zlib.crc32(start_header)
    )
    return signature + start_header + data + header


def _encode_numbers(*values):
    return b"".join(
        bytes([n]) if n < 128 else b"\xff" + struct.pack("<Q", n) for n in values
    )


def _pack_flags(flags):
    groups = (flags[start : start + 8] for start in range(0, len(flags), 8))
    return bytes(
        sum(flag << 7 - bit for bit, flag in enumerate(group)) for group in groups
    )
