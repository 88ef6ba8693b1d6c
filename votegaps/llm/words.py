"""Split batches of texts on ASCII whitespace and compute 64-bit word and n-gram hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from votegaps.llm.batches import unpack_segments

# Longer words are rare and are hashed individually.
_SHORT_WORD_BYTES = 48

_PREFIX_BYTE_MASKS = np.array(
    [2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class Words:
    """Word boundaries for a batch of texts stored in a single UTF-8 buffer.

    Each text in ``data`` is followed by a space and a newline. ``text_offsets`` holds each text's
    offset in bytes, and ``offsets`` holds its offset in words.
    """

    def __init__(self, texts: pa.Array):
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()), "\n", " "
        )
        self.data, self.text_offsets = unpack_segments(terminated_texts, "u1")
        self.is_space = (self.data == 32) | (self.data - 9 <= 4)
        boundaries = np.flatnonzero(np.diff(self.is_space, prepend=True))
        self.starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is deterministic across batches and machines."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def update_hash(
            state: np.ndarray, starts: np.ndarray, remaining: np.ndarray
        ) -> np.ndarray:
            return mix64(
                state ^ (windows[starts] & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)])
            )

        seeds = self.lengths.astype(np.uint64) * 0x9E3779B97F4A7C15
        hashes = update_hash(seeds, self.starts, self.lengths)
        pending = np.flatnonzero(self.lengths > 8)
        for bytes_read in range(8, _SHORT_WORD_BYTES, 8):
            remaining = self.lengths[pending] - bytes_read
            hashes[pending] = update_hash(
                hashes[pending], self.starts[pending] + bytes_read, remaining
            )
            pending = pending[remaining > 8]
        for word_index in pending:
            start = self.starts[word_index]
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[start : start + self.lengths[word_index]]
            )
        return hashes


def compute_ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the hash of the n-gram starting at each word, zero-padding after the last word."""
    padded = np.concatenate([hashes, np.zeros(ngram_size - 1, np.uint64)])
    combined = hashes.copy()
    for offset in range(1, ngram_size):
        combined *= 0xD1342543DE82EF95
        combined += padded[offset : offset + len(hashes)]
    return mix64(combined)
