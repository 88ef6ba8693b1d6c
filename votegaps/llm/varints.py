"""Variable-length integer (varint) encoding for segments of unsigned integers.

Each segment becomes one binary value. A byte holds seven bits, most significant first, and its high
bit marks an integer's last byte. All segments are encoded together, so the cost scales with the
number of integers rather than the number of segments.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from votegaps.llm.batches import sizes_to_offsets, pack_segments, unpack_segments

_MAX_VARINT_BYTES = 10
# Number of values decoded per chunk, sized to fit in the CPU cache.
_CHUNK_VALUES = 2**15


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each segment of ``values``, delimited by ``offsets``, as one binary value."""
    values = values.astype(np.uint64, copy=False)
    multibyte_indexer = _mask_to_indexer(values > 127)
    if isinstance(multibyte_indexer, slice):
        data, byte_offsets = _encode(values)
        return pack_segments(data, byte_offsets[offsets])
    high_bytes, byte_offsets = _encode(values[multibyte_indexer] >> 7)
    data = np.insert(
        values.astype(np.uint8) | 128,
        np.repeat(multibyte_indexer, np.diff(byte_offsets)),
        high_bytes & 127,
    )
    return pack_segments(
        data, offsets + byte_offsets[multibyte_indexer.searchsorted(offsets)]
    )


def decode_varints(
    encoded: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode_varints`` into the original values and offsets."""
    data, byte_offsets = unpack_segments(encoded, "u1")
    is_last = data > 127
    high_indexer = _mask_to_indexer(~is_last)
    if isinstance(high_indexer, slice):
        last_positions = np.flatnonzero(is_last)
        return _decode(data, last_positions), last_positions.searchsorted(byte_offsets)
    values = (data[is_last] & 127).astype(np.uint64)
    penultimate = np.flatnonzero(is_last[high_indexer + 1])
    values[high_indexer[penultimate] - penultimate] = _decode(
        data, high_indexer[penultimate] + 1
    )
    return values, byte_offsets - high_indexer.searchsorted(byte_offsets)


def encode_delta_varints(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Delta-encode segments sorted in ascending order, then apply ``encode_varints``."""
    deltas = np.diff(values, prepend=np.uint64(0))
    segment_starts = offsets[offsets < len(values)]
    deltas[segment_starts] = values[segment_starts]
    return encode_varints(deltas, offsets)


def decode_delta_varints(
    encoded: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode_delta_varints`` into the original values and offsets."""
    deltas, offsets = decode_varints(encoded)
    # Subtract the previous segment's total from each first delta, so one cumsum decodes them all.
    segment_starts = offsets[np.flatnonzero(np.diff(offsets))]
    if len(segment_starts) > 1:
        deltas[segment_starts[1:]] -= np.add.reduceat(deltas, segment_starts)[:-1]
    return deltas.cumsum(out=deltas), offsets


def _encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated varint bytes and each value's byte offset."""
    length_masks = [
        values >= 1 << bits
        for bits in range(7, int(values.max(initial=0)).bit_length(), 7)
    ]
    byte_offsets = sizes_to_offsets(sum(length_masks, np.ones(len(values), np.uint8)))
    padded = np.empty(_MAX_VARINT_BYTES + byte_offsets[-1], np.uint8)
    last_positions = byte_offsets[1:] - 1
    low_bits = values.astype(np.uint32)
    # Write high bytes first, so excess bytes from shorter values are overwritten by later passes.
    for byte_index in range(len(length_masks), 0, -1):
        indexer = _mask_to_indexer(length_masks[byte_index - 1])
        high_bytes = (
            (low_bits if byte_index < 4 else values)[indexer] >> 7 * byte_index
        ).astype(np.uint8)
        padded[_MAX_VARINT_BYTES - byte_index :][last_positions[indexer]] = (
            high_bytes & 127
        )
    data = padded[_MAX_VARINT_BYTES:]
    data[last_positions] = low_bits.astype(np.uint8) | 128
    return data, byte_offsets


def _decode(data: np.ndarray, last_positions: np.ndarray) -> np.ndarray:
    """Decode the varints ending at ``last_positions``, reading four bytes at a time."""
    padded = np.append(np.full(4, 128, np.uint8), data)
    windows = np.ndarray(len(data), ">u4", padded, offset=1, strides=(1,))
    values = np.empty(len(last_positions), np.uint64)
    for start in range(0, len(last_positions), _CHUNK_VALUES):
        ends = last_positions[start : start + _CHUNK_VALUES]
        chunk = values[start : start + _CHUNK_VALUES]
        chunk[:], fills_window = _decode_trailing_varints(windows[ends])
        pending = np.flatnonzero(fills_window & (padded[ends] < 128))
        bytes_read = 4
        while len(pending):
            high_bits, fills_window = _decode_trailing_varints(
                windows[ends[pending] - bytes_read]
            )
            chunk[pending] |= high_bits.astype(np.uint64) << 7 * bytes_read
            pending = pending[fills_window & (padded[ends[pending] - bytes_read] < 128)]
            bytes_read = bytes_read + 4
    return values


def _decode_trailing_varints(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the last varint's bits in each 4-byte window, and whether it fills the window."""
    bits = windows.astype(np.uint32)
    prior_stop_bits = bits & 0x80808000
    bits &= ((prior_stop_bits & -prior_stop_bits) >> 7) - 1
    bits = bits & 0x007F007F | (bits & 0x7F007F00) >> 1
    return bits & 0x3FFF | bits >> 16 << 14, prior_stop_bits == 0


def _mask_to_indexer(mask: np.ndarray) -> np.ndarray | slice:
    """Return a sparse mask's indices, or else a full slice, which is faster than fancy indexing."""
    return (
        np.flatnonzero(mask) if 5 * np.count_nonzero(mask) < len(mask) else slice(None)
    )
