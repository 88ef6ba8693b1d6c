"""Tests for reading individual ZIP members. All corruption is synthetic."""

import io
import zipfile

import pytest

from tests.support.build import make_zip
from votegaps.sources.zips import read_member, list_top_level_files

FILES = {"a.logjez": b"first " * 50, "seção (1).bu": b"", "z.logjez": b"last"}
COMPRESSION_METHODS = [
    zipfile.ZIP_STORED,
    zipfile.ZIP_DEFLATED,
    zipfile.ZIP_BZIP2,
    zipfile.ZIP_LZMA,
]


def read_all_members(content):
    source = io.BytesIO(content)
    locations = list_top_level_files(source) or {}
    return {name: read_member(source, location) for name, location in locations.items()}


@pytest.mark.parametrize("method", COMPRESSION_METHODS)
@pytest.mark.parametrize("preamble", [b"", b"bytes before the first member"])
def test_reads_top_level_files_by_location(method, preamble):
    assert (
        read_all_members(
            preamble + make_zip({"sub/": b"", "sub/b": b"x", **FILES}, method)
        )
        == FILES
    )


def test_reads_member_without_central_directory():
    content = make_zip(FILES)
    location = list_top_level_files(io.BytesIO(content))["z.logjez"]
    assert (
        read_member(io.BytesIO(content[: content.index(b"PK\x01\x02")]), location)
        == b"last"
    )


@pytest.mark.parametrize("method", COMPRESSION_METHODS)
def test_single_byte_corruption_never_returns_wrong_content(method):
    valid_zip = make_zip(FILES, method)
    for offset in range(len(valid_zip)):
        content = bytearray(valid_zip)
        content[offset] ^= 0x55
        assert set(read_all_members(bytes(content)).values()) <= set(FILES.values())
