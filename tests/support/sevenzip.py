"""Reference 7z reader used to verify the library's reader. The two share no code."""

from __future__ import annotations

import bz2
import io
import lzma
import struct
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

_SIGNATURE = b"7z\xbc\xaf\x27\x1c"
_DATA_START = 32

# Header section tags (property IDs), as defined by the 7z format.
_END = 0
_HEADER = 1
_MAIN_STREAMS = 4
_FILES = 5
_PACK_INFO = 6
_UNPACK_INFO = 7
_SUBSTREAMS = 8
_SIZES = 9
_CRCS = 10
_BLOCKS = 11
_BLOCK_SIZES = 12
_FILE_COUNTS = 13
_EMPTY_STREAMS = 14
_EMPTY_FILES = 15
_NAMES = 17
_PACKED_HEADER = 23

# Identifiers of the supported compression methods.
_COPY = b"\x00"
_LZMA = b"\x03\x01\x01"
_LZMA2 = b"\x21"
_BZIP2 = b"\x04\x02\x02"
_DEFLATE = b"\x04\x01\x08"
_DELTA = b"\x03"
_X86 = b"\x03\x03\x01\x03"

_CORRUPTION_ERRORS = (ValueError, LookupError, OverflowError, EOFError, OSError)
_CORRUPTION_ERRORS += (struct.error, lzma.LZMAError, zlib.error)


class BadArchiveError(Exception):
    """The bytes cannot be opened as a 7z archive."""


class BadEntryError(Exception):
    """A file cannot be extracted intact, so nothing after it in the archive can be trusted."""


def read_files(archive: bytes) -> Iterator[tuple[str, bytes]]:
    """Yield the name and checksum-verified content of each file, in stored order."""
    try:
        blocks, files = _read_contents(archive)
    except _CORRUPTION_ERRORS as error:
        raise BadArchiveError(str(error)) from error
    contents = (
        content for block in blocks for content in _extract_block(archive, block)
    )
    for name, has_content in files:
        try:
            content = next(contents) if has_content else b""
        except (*_CORRUPTION_ERRORS, StopIteration) as error:
            raise BadEntryError(name) from error
        yield name, content


@dataclass
class _Block:
    """A group of files compressed together, with its byte range in the archive."""

    methods: list[tuple[bytes, bytes]]
    outputs: int
    start: int
    end: int
    sizes: list[int] = field(default_factory=list)
    crcs: list[int | None] = field(default_factory=list)


class _HeaderReader(io.BytesIO):
    """A cursor over the header's primitive values."""

    def exactly(self, size: int) -> bytes:
        """Read exactly ``size`` bytes, or raise EOFError."""
        if len(data := self.read(size)) != size:
            raise EOFError("the header is cut off")
        return data

    def number(self) -> int:
        """Read a varint. Its first byte has a leading 1 per extra byte, then the high bits."""
        first_byte = self.exactly(1)[0]
        extra_bytes = 8 - (first_byte ^ 0xFF).bit_length()
        high_bits = first_byte & (0x7F >> extra_bytes)
        return int.from_bytes(self.exactly(extra_bytes) + bytes([high_bits]), "little")

    def flags(self, count: int) -> list[bool]:
        """Read ``count`` bit-packed booleans, most significant bit first."""
        packed = self.exactly((count + 7) // 8)
        return [bool(packed[i // 8] & (0x80 >> i % 8)) for i in range(count)]

    def has(self, tag: int) -> bool:
        """Return whether the next byte is ``tag``, consuming it only if it matches."""
        found = self.exactly(1)[0] == tag
        if not found:
            self.seek(-1, io.SEEK_CUR)
        return found

    def expect(self, tag: int) -> None:
        """Consume ``tag``, or raise ValueError if it is not the next byte."""
        if not self.has(tag):
            raise ValueError("the header has an unknown layout")

    def crcs(self, count: int) -> list[int | None]:
        """Read an optional list of checksums, with None for each missing one."""
        if not self.has(_CRCS):
            return [None] * count
        defined = [True] * count if self.number() else self.flags(count)
        return [
            int.from_bytes(self.exactly(4), "little") if flag else None
            for flag in defined
        ]


def _read_contents(archive: bytes) -> tuple[list[_Block], list[tuple[str, bool]]]:
    """Locate, verify and parse the archive header, which may itself be compressed."""
    signature, start_crc, offset, size, crc = struct.unpack_from("<6s2xIQQI", archive)
    header_bytes = archive[_DATA_START + offset : _DATA_START + offset + size]
    if signature != _SIGNATURE or zlib.crc32(archive[12:_DATA_START]) != start_crc:
        raise ValueError("not a 7z archive")
    if len(header_bytes) != size or zlib.crc32(header_bytes) != crc:
        raise ValueError("the header is cut off or damaged")
    if not header_bytes:
        return [], []
    header = _HeaderReader(header_bytes)
    if header.has(_PACKED_HEADER):
        header = _HeaderReader(
            b"".join(_extract_block(archive, _read_blocks(header)[0]))
        )
    header.expect(_HEADER)
    blocks = _read_blocks(header) if header.has(_MAIN_STREAMS) else []
    return blocks, _read_names(header) if header.has(_FILES) else []


def _read_blocks(header: _HeaderReader) -> list[_Block]:
    """Read each block's byte range, compression methods and file sizes."""
    offsets, blocks = [], []
    if header.has(_PACK_INFO):
        offsets, count = [_DATA_START + header.number()], header.number()
        header.expect(_SIZES)
        for _ in range(count):
            offsets.append(offsets[-1] + header.number())
        header.crcs(count)
        header.expect(_END)
    if header.has(_UNPACK_INFO):
        header.expect(_BLOCKS)
        count, _external = header.number(), header.number()
        blocks = [_read_block(header, offsets) for _ in range(count)]
        header.expect(_BLOCK_SIZES)
        for block in blocks:
            block.sizes = [header.number() for _ in range(block.outputs)][-1:]
        for block, crc in zip(blocks, header.crcs(count), strict=True):
            block.crcs = [crc]
        header.expect(_END)
    if header.has(_SUBSTREAMS):
        _read_substreams_info(header, blocks)
    header.expect(_END)
    return blocks


def _read_block(header: _HeaderReader, offsets: list[int]) -> _Block:
    """Read a block's methods and consume its byte range from the front of ``offsets``."""
    methods, inputs, outputs = [], 0, 0
    for _ in range(header.number()):
        flags = header.exactly(1)[0]
        method = header.exactly(flags & 0x0F)
        inputs += header.number() if flags & 0x10 else 1
        outputs += header.number() if flags & 0x10 else 1
        methods.append(
            (method, header.exactly(header.number()) if flags & 0x20 else b"")
        )
    packed_streams = inputs - outputs + 1
    for _binding in range(
        2 * (outputs - 1) + (packed_streams if packed_streams > 1 else 0)
    ):
        header.number()
    block = _Block(methods, outputs, offsets[0], offsets[packed_streams])
    del offsets[:packed_streams]
    return block


def _read_substreams_info(header: _HeaderReader, blocks: list[_Block]) -> None:
    """Replace each block's overall size and checksum with per-file values."""
    has_counts = header.has(_FILE_COUNTS)
    counts = [header.number() if has_counts else 1 for _ in blocks]
    header.has(_SIZES)
    for block, count in zip(blocks, counts, strict=True):
        sizes = [header.number() for _ in range(count - 1)]
        block.sizes = [*sizes, block.sizes[0] - sum(sizes)][:count]
    without_crcs = [
        block for block in blocks if len(block.sizes) != 1 or block.crcs == [None]
    ]
    crcs = iter(header.crcs(sum(len(block.sizes) for block in without_crcs)))
    for block in without_crcs:
        block.crcs = [next(crcs) for _ in block.sizes]
    header.expect(_END)


def _read_names(header: _HeaderReader) -> list[tuple[str, bool]]:
    """Return (name, has_content) for each file, skipping directories."""
    count, sections = header.number(), {}
    while tag := header.number():
        sections[tag] = _HeaderReader(header.exactly(header.number()))
    names = (
        sections[_NAMES].read()[1:].decode("utf-16-le", "replace").split("\0")[:count]
    )

    def read_flags(tag: int, size: int) -> list[bool]:
        return sections[tag].flags(size) if tag in sections else [False] * size

    empty_streams = read_flags(_EMPTY_STREAMS, len(names))
    is_file = iter(read_flags(_EMPTY_FILES, sum(empty_streams)))
    entries = zip(names, empty_streams, strict=True)
    return [(name, not empty) for name, empty in entries if not empty or next(is_file)]


def _extract_block(archive: bytes, block: _Block) -> Iterator[bytes]:
    """Decompress a block one file at a time, so later corruption does not affect earlier files."""
    read = _open_block(archive[block.start : block.end], block.methods)
    for size, crc in zip(block.sizes, block.crcs, strict=True):
        content = read(size)
        if len(content) != size or crc not in (None, zlib.crc32(content)):
            raise ValueError("a file is cut off or fails its checksum")
        yield content


def _open_block(
    compressed: bytes, methods: list[tuple[bytes, bytes]]
) -> Callable[[int], bytes]:
    """Return a ``read(size)`` function that decompresses only the next ``size`` bytes."""
    method = methods[0][0]
    source = io.BytesIO(compressed)
    if method == _COPY:
        return source.read
    if method == _DEFLATE:
        inflater = zlib.decompressobj(-zlib.MAX_WBITS)
        return lambda size: inflater.decompress(
            inflater.unconsumed_tail + source.read(), size
        )
    if method == _BZIP2:
        decoder = bz2.BZ2Decompressor()
    else:
        filters = sorted(
            (_build_lzma_filter(*coder) for coder in methods),
            key=lambda spec: "dict_size" in spec,
        )
        decoder = lzma.LZMADecompressor(lzma.FORMAT_RAW, filters=filters)
    return lambda size: decoder.decompress(source.read(), size) if size else b""


def _build_lzma_filter(method: bytes, props: bytes) -> dict[str, int]:
    if method == _X86:
        return {"id": lzma.FILTER_X86}
    if method == _DELTA:
        return {"id": lzma.FILTER_DELTA, "dist": props[0] + 1}
    if method == _LZMA2:
        return {
            "id": lzma.FILTER_LZMA2,
            "dict_size": 2 + props[0] % 2 << props[0] // 2 + 11,
        }
    assert method == _LZMA, f"the tests cannot read compression method {method.hex()}"
    bits, dict_size = struct.unpack("<BI", props)
    options = {"lc": bits % 9, "lp": bits // 9 % 5, "pb": bits // 45}
    return {"id": lzma.FILTER_LZMA1, "dict_size": dict_size, **options}
