"""List a ZIP file and read single members of it, inside a task."""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Mapping
from typing import BinaryIO

# What it takes to read a member without the ZIP's directory, named as in zipfile.ZipInfo.
MEMBER_METADATA_FIELDS = (
    "header_offset",
    "compress_type",
    "compress_size",
    "file_size",
    "CRC",
)

# The start of a member: a signature, and at the end the lengths of its name and its extra field.
_MEMBER_HEADER_FORMAT = "<4s22xHH"
_MEMBER_SIGNATURE = b"PK\x03\x04"

_CORRUPT_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def list_top_level_files(source: BinaryIO) -> dict[str, dict[str, int]] | None:
    """The place of each file outside any folder, by name; None if the ZIP is not readable."""
    try:
        members = zipfile.ZipFile(source).infolist()
    except _CORRUPT_ZIP_ERRORS:
        return None
    return {
        member.filename: {
            field: getattr(member, field) for field in MEMBER_METADATA_FIELDS
        }
        for member in members
        if "/" not in member.filename
    }


def read_member(source: BinaryIO, place: Mapping[str, int]) -> bytes:
    """A member's bytes. One that will not unzip comes out empty, which is no archive either.

    ``ZipFile`` would read the whole directory first, in each of the tasks that share a large ZIP.
    """
    member = zipfile.ZipInfo()
    for field in MEMBER_METADATA_FIELDS:
        setattr(member, field, place[field])
    try:
        source.seek(member.header_offset)
        header = source.read(struct.calcsize(_MEMBER_HEADER_FORMAT))
        signature, *lengths = struct.unpack(_MEMBER_HEADER_FORMAT, header)
        if signature != _MEMBER_SIGNATURE:
            return b""
        source.seek(sum(lengths), io.SEEK_CUR)
        return zipfile.ZipExtFile(source, "r", member).read()
    except _CORRUPT_ZIP_ERRORS:
        return b""
