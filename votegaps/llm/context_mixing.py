"""A bit-level language model using logistic context mixing, based on Mahoney's PAQ (2005).

A text's tokens are encoded as bytes, each byte as the hexadecimal digits of a Huffman code, and
each digit as four bits. Five predictors estimate the odds of each bit, each using corpus counts for
one hashed context. A sixth, the match model, predicts from the previous occurrence of the longest
context in the same text.

A mixer computes a weighted sum of their log-odds, gated by the confidence of the long contexts. A
final refinement stage rescales the sum based on its magnitude and the bit's position. Both stages
are trained online by gradient descent on the code length. During scoring, the weights keep adapting
separately for each text, so a text's score is independent of the others in the batch.

Digits are stored in fixed-width lines for vectorized processing with NumPy. All log-odds are signed
so that positive values favour the observed bit; the model is symmetric, so the label does not leak.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from votegaps.llm.batches import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    segment_sums,
)
from votegaps.llm.words import Words

CONTEXTS = ("two_digits", "four_digits", "six_digits", "word", "word_pair")

# Number of low bits in an entry that store its context index and digit.
TAG_BITS = 7

# Only occupied slots are stored. A key is an entry with its digit bits removed.
SLOT = np.dtype([("key", "<u8"), ("summary", "i1", 16)])

_PREDICTORS = len(CONTEXTS) + 1
_LINE = 64
_LEAST_PADDING = 6
# Chunk sizes, in lines, for hashing and mixing. These do not affect scores.
_HASHED_LINES, _MIXED_LINES = 384, 96
# Quantization step for storing log-odds in one byte.
_ODDS_STEP = 1 / 12

# The gate combines the confidence levels of the last _GATED contexts. Level thresholds apply to a
# slot's log-scaled count, 2 * log2(count + 1).
_LEVEL_STARTS = (1, 3, 6, 10, 16)
_GATED, _LEVELS = 3, len(_LEVEL_STARTS) + 1
_LEVEL_OF = np.digitize(np.arange(128), _LEVEL_STARTS).astype(np.uint8)
# Number of bit positions (Huffman nodes x digit tree nodes) and of mixed log-odds magnitude bins.
_PLACES, _SIZES = 17 * 16, 16

_TRAINING_LINES = 16
_MIXER_RATE = 0.06
_REFINER_RATE = 0.02
_TEXT_RATE = 0.03

# Each digit's path through a binary tree (nodes numbered from 1), and its bits as -1 or +1.
_PATHS = (np.arange(16)[:, None] + 16) >> np.arange(4, 0, -1)
_SIGNS = ((np.arange(16)[:, None] >> np.arange(3, -1, -1) & 1) * 2 - 1).astype(np.int8)
_BIT_PLACES = (
    ((np.arange(17)[:, None, None] * 16 + _PATHS) * _SIZES).reshape(-1, 4).astype("i4")
)
# The match model's four log-odds, indexed by match strength, predicted digit and observed digit.
# Log-odds are zero after the first mispredicted bit.
_STRENGTHS = (0, 3, 16, 32, 56, 80, 100, 116, 127)
_RECALLED_ODDS = np.multiply.outer(
    _STRENGTHS, _SIGNS[:, None] * (_PATHS[:, None] == _PATHS)
)


class EncodedTexts(NamedTuple):
    """Texts as lines of digits. A cell packs a Huffman node and digit; padding is not ``live``."""

    coding: CodingScheme
    cells: np.ndarray
    live: np.ndarray
    offsets: np.ndarray
    n_bytes: np.ndarray

    @property
    def slots(self) -> list[np.ndarray]:
        """The slot of each digit in each context's table."""
        hashes = enumerate(self.coding.hashes(self.cells))
        return [
            self.coding.slots(context, h).reshape(-1, _LINE) for context, h in hashes
        ]

    def in_parts(self) -> Iterator[EncodedTexts]:
        """Yield chunks of whole texts, sized so that their hashes fit in the CPU cache."""
        for start, end in pairwise(run_offsets(self.offsets[:-1] // _HASHED_LINES)):
            offsets = self.offsets[start : end + 1]
            cells = self.cells[offsets[0] : offsets[-1]]
            mask = self.live[offsets[0] : offsets[-1]]
            yield EncodedTexts(
                self.coding, cells, mask, offsets - offsets[0], self.n_bytes[start:end]
            )


class CodingScheme:
    """Huffman codes for each byte, and hash table sizes for ``n_tokens`` training tokens."""

    def __init__(
        self, byte_counts: np.ndarray, n_tokens: int, max_bits: Mapping[str, int]
    ):
        # At about eight digits per token, the load factor is under 1% even if every context is new.
        target_bits = n_tokens.bit_length() + 10
        self.bits = [
            min(max_bits.get(context, target_bits), target_bits) for context in CONTEXTS
        ]
        self.spare_bits = 64 - max(self.bits) - TAG_BITS
        codes = _build_huffman_code(byte_counts)
        self._sizes = np.array([len(code) for code in codes])
        self._from_last = np.zeros((self._sizes.max(), len(codes)), np.uint32)
        for byte, code in enumerate(codes):
            self._from_last[: len(code), byte] = code[::-1]
        self._space = codes[ord(" ")][-1]

    def lines(self, words: Words) -> EncodedTexts:
        """Encode texts, terminating each word with a space and each text with a newline."""
        keep_mask = ~words.is_space
        keep_mask[words.starts + words.lengths] = True
        data = words.data.copy()
        data[words.starts + words.lengths] = ord(" ")
        keep_mask[words.text_offsets[1:] - 1] = True
        n_bytes = segment_sums(words.lengths + 1, words.offsets) + 1
        data = data[keep_mask].astype(np.intp)
        byte_offsets = sizes_to_offsets(n_bytes)
        strides = _gather(self._sizes, data)
        pending = np.flatnonzero(strides > 1)

        n_digits = segment_sums(strides, byte_offsets)
        offsets = sizes_to_offsets((n_digits + _LEAST_PADDING - 1) // _LINE + 1)
        text_ids = offsets_to_segment_ids(offsets)
        n_remaining = (
            n_digits[text_ids] - (np.arange(len(text_ids)) - offsets[text_ids]) * _LINE
        )
        mask = np.arange(_LINE, dtype=np.int32) < n_remaining[:, None].astype(np.int32)
        # The stride to a text's first byte also skips the previous text's padding.
        strides[byte_offsets[1:-1]] += (np.diff(offsets) * _LINE - n_digits)[:-1]
        strides[:1] -= 1
        last_positions = strides.cumsum(out=strides)
        cells = np.full(mask.size, self._space, np.uint32)
        cells[last_positions] = _gather(self._from_last[0], data)
        for distance, cell_by_byte in enumerate(self._from_last[1:], 1):
            pending_bytes = data[pending]
            cells[last_positions[pending] - distance] = cell_by_byte[pending_bytes]
            pending = pending[self._sizes[pending_bytes] > distance + 1]
        return EncodedTexts(self, cells.reshape(mask.shape), mask, offsets, n_bytes)

    def hashes(self, cells: np.ndarray) -> Iterator[np.ndarray]:
        """Yield per-digit hashes for each of ``CONTEXTS``. ``cells`` must contain whole texts."""
        return map(_mix_hashes, _iter_contexts(cells.ravel(), self._space))

    def slots(self, context: int, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to slots by shifting their high bits to just above the context/digit tag."""
        return (hashes & 2**64 - 2 ** (64 - self.bits[context])) >> self.spare_bits


def summarise_counts(counts: np.ndarray) -> np.ndarray:
    """Convert each column of 16 digit counts to a log-scaled total and 15 quantized log-odds."""
    level = counts.astype(np.float32, copy=False)
    summary = np.empty(level.shape, np.int8)
    while (n_nodes := len(level) // 2) > 0:
        zeros, ones = level[::2], level[1::2]
        odds = np.log((ones + 0.3) / (zeros + 0.3)) / _ODDS_STEP
        summary[n_nodes : 2 * n_nodes] = np.rint(odds).clip(-127, 127)
        level = zeros + ones
    summary[0] = np.rint(2 * np.log2(level[0] + 1))
    return summary


def read_summaries(
    summaries: np.ndarray, indices: np.ndarray, entries: np.ndarray
) -> np.ndarray:
    """Return ``Predictors.look_up`` results for entries whose slot summaries are at ``indices``."""
    paths = _PATHS.take((entries & 15).astype(np.intp), 0)
    paths += 16 * indices[:, None]
    levels = _LEVEL_OF.take(summaries.take(16 * indices)).astype(np.uint64)
    return levels << 32 | _pack_int8x4(summaries.take(paths))


class Predictors:
    """Predictors backed by ``slots``, which must be sorted by key. Missing slots count as empty."""

    def __init__(self, coding: CodingScheme | None, slots: np.ndarray):
        self.coding = coding
        self._keys = np.append(slots["key"], np.uint64(2**64 - 1))
        self._summaries = np.append(slots["summary"], np.zeros(16, np.int8))

    def look_up(self, entries: np.ndarray) -> np.ndarray:
        """Return each entry's four log-odds (low 32 bits) and slot confidence level (high bits)."""
        indices = self._keys.searchsorted(entries >> 4)
        indices[self._keys.take(indices) != entries >> 4] = len(self._keys) - 1
        return read_summaries(self._summaries, indices, entries)

    def predict(self, lines: EncodedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return log-odds indexed by predictor, line and bit (0 for padding), and gate indices."""
        # Digits that differ only in their last bit share the same tree path.
        entries = (
            slots | (lines.cells & 14 | i << 4) for i, slots in enumerate(lines.slots)
        )
        odds, levels = zip(
            *(_split_odds_and_levels(self.look_up(e.ravel())) for e in entries)
        )
        *_, hashes = lines.coding.hashes(lines.cells)
        preds = Predictions(
            np.stack([_match_model_odds(lines, hashes), *odds]), np.stack(levels)
        )
        return preds.predict(lines)


class Predictions(NamedTuple):
    """Per-digit predictions: four log-odds per predictor and a confidence level per context."""

    odds: np.ndarray
    levels: np.ndarray

    def fill(self, gaps: np.ndarray, results: np.ndarray) -> None:
        """Fill the cache misses at indices ``gaps`` with separately fetched ``look_up`` results."""
        self.odds[1:].ravel()[gaps], self.levels.ravel()[gaps] = _split_odds_and_levels(
            results
        )

    def predict(self, lines: EncodedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return ``Predictors.predict`` output for the lines these predictions were built from."""
        signs = (_gather(_pack_int8x4(_SIGNS), lines.cells & 15) * lines.live).view(
            np.int8
        )
        gates = np.zeros(lines.live.shape, np.uint8)
        for context_levels in self.levels[-_GATED:]:
            gates = gates * _LEVELS + context_levels.reshape(gates.shape)
        return self.odds.reshape(_PREDICTORS, -1, _LINE).view(np.int8) * signs, gates


class SlotCache:
    """A direct-mapped cache of predictions for frequent ``slots``, with one probe per lookup.

    On a bucket collision, only the most frequent slot is kept. The others are cache misses and
    must be fetched along with the rare slots.
    """

    def __init__(self, coding: CodingScheme, slots: np.ndarray):
        self._bits = coding.bits
        self._odds = []
        self._levels = []
        self._tables = []
        for context in range(len(CONTEXTS)):
            ctx_slots = slots[slots["key"] & 7 == context]
            ctx_slots = ctx_slots.take(
                np.argsort(-ctx_slots["summary"][:, 0], kind="stable")
            )
            index_bits = len(ctx_slots).bit_length() + 1
            hashes = ctx_slots["key"] >> TAG_BITS - 4 << TAG_BITS + coding.spare_bits
            buckets, rows = np.unique(hashes >> 64 - index_bits, return_index=True)
            table = np.full(2**index_bits, len(ctx_slots), np.uint64)
            table[buckets] = hashes[rows] << index_bits | rows.astype(np.uint64)
            summaries = np.append(
                ctx_slots["summary"], np.zeros((1, 16), np.int8), axis=0
            )
            self._odds.append(_pack_int8x4(summaries.take(_PATHS[::2], 1)))
            self._levels.append(_LEVEL_OF.take(summaries[:, 0]))
            self._tables.append(table)

    def missing(self, lines: EncodedTexts) -> Iterator[np.ndarray]:
        """Yield the entries of ``lines`` that miss the cache, in chunks."""
        for chunk in lines.in_parts():
            for context, hashes in enumerate(lines.coding.hashes(chunk.cells)):
                yield self._find(chunk, context, hashes)[2]

    def begin(self, lines: EncodedTexts) -> tuple[Predictions, np.ndarray, np.ndarray]:
        """Return partial predictions for ``lines``, plus the index and entry of each cache miss."""
        odds = np.empty((_PREDICTORS, lines.live.size), np.uint32)
        levels = np.zeros((len(CONTEXTS), lines.live.size), np.uint8)
        miss_indices, miss_entries, end = [], [], 0
        for chunk in lines.in_parts():
            start, end = end, end + chunk.live.size
            paths = (chunk.cells.ravel() >> 1 & 7).astype(np.intp)
            for context, hashes in enumerate(lines.coding.hashes(chunk.cells)):
                rows, misses, entries = self._find(chunk, context, hashes)
                if context >= len(CONTEXTS) - _GATED:
                    levels[context, start:end] = _gather(self._levels[context], rows)
                rows <<= 3
                rows |= paths
                odds[context + 1, start:end] = _gather(self._odds[context], rows)
                miss_indices.append(misses + (context * lines.live.size + start))
                miss_entries.append(entries)
            odds[0, start:end] = _match_model_odds(chunk, hashes)
        return (
            Predictions(odds, levels),
            np.concatenate(miss_indices),
            np.concatenate(miss_entries),
        )

    def _find(
        self, lines: EncodedTexts, context: int, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each digit's cache row, plus the index and entry of each cache miss."""
        table = self._tables[context]
        sentinel_row = len(self._levels[context]) - 1
        index_bits = len(table).bit_length() - 1
        rows = hashes & 2**64 - 2 ** (64 - self._bits[context])
        stored = _gather(table, (rows >> 64 - index_bits).view(np.int64))
        # The XOR clears the high bits only on a cache hit, leaving the row index.
        rows <<= index_bits
        rows ^= stored
        misses = np.flatnonzero((rows >= sentinel_row) & lines.live.ravel())
        entries = lines.coding.slots(context, hashes[misses])
        entries |= _gather(lines.cells, misses) & 14 | context << 4
        return np.minimum(rows, sentinel_row, out=rows).view(np.int64), misses, entries


class Mixer:
    """A logistic mixer whose gated weights and refinement scales are views of ``parameters``."""

    _WEIGHTS = _PREDICTORS * _LEVELS**_GATED * 4

    def __init__(self) -> None:
        self.parameters = np.ones(self._WEIGHTS + _PLACES * _SIZES, np.float32)
        # Each gate's initial weights are proportional to the confidence of its contexts.
        # The match model is additional evidence, so it is excluded from the normalization.
        confidence = np.ones((len(CONTEXTS), _LEVELS**_GATED))
        confidence[-_GATED:] = np.indices([_LEVELS] * _GATED).reshape(_GATED, -1) + 0.2
        weights = np.insert(1.2 * confidence / confidence.sum(axis=0), 0, 0.5, axis=0)
        self.parameters[: self._WEIGHTS] = np.repeat(weights, 4)

    def learn(
        self,
        predictors: Predictors | Predictions,
        lines: EncodedTexts,
        grad_sq_sum: np.ndarray,
    ) -> None:
        """Train on ``lines`` with AdaGrad, accumulating squared gradients in ``grad_sq_sum``."""
        odds, gates = predictors.predict(lines)
        weight_ids, scale_ids = np.split(
            np.arange(len(self.parameters)), [self._WEIGHTS]
        )
        weight_ids = weight_ids.reshape(_PREDICTORS, -1, 4)
        rates = np.where(
            np.arange(len(grad_sq_sum)) < self._WEIGHTS, _MIXER_RATE, _REFINER_RATE
        )
        n_steps = len(gates) // _TRAINING_LINES + 1
        for step in range(n_steps):
            line_ids = np.arange(step, len(gates), n_steps)
            inputs, logits, refiner_ids, scale = self._mix(odds, gates, lines, line_ids)
            error = 1 / (1 + np.exp((logits * scale).clip(-30, 30)))
            active_ids = weight_ids.take(gates[line_ids], 1).ravel()
            gradient = np.append(
                np.bincount(
                    active_ids, (inputs * (error * scale)).ravel(), weight_ids.size
                ),
                np.bincount(
                    refiner_ids.ravel(), (error * logits).ravel(), scale_ids.size
                ),
            )
            grad_sq_sum += gradient**2
            self.parameters += rates * gradient / np.sqrt(grad_sq_sum + 1)

    def code_lengths(
        self, predictors: Predictors | Predictions, lines: EncodedTexts
    ) -> np.ndarray:
        """Return each text's code length in bits, adapting its weights at least every 16 lines."""
        odds, gates = predictors.predict(lines)
        text_ids = offsets_to_segment_ids(lines.offsets)
        line_numbers = np.arange(len(text_ids)) - lines.offsets[text_ids]
        block_ids = np.where(
            line_numbers < 16, np.frexp(line_numbers)[1], line_numbers // 16 + 4
        )
        order = np.argsort(block_ids, kind="stable")
        deltas, grad_sq_sum = np.zeros((2, len(lines.n_bytes), _PREDICTORS), np.float32)
        # Padding has zero log-odds and adds four bits per digit, so subtract that cost up front.
        bits = -4.0 * (_LINE - lines.live.sum(axis=1))
        for start, end in pairwise(run_offsets(block_ids[order])):
            line_ids = order[start:end]
            line_gradients = []
            for chunk_start in range(0, len(line_ids), _MIXED_LINES):
                ids = line_ids[chunk_start : chunk_start + _MIXED_LINES]
                inputs, logits, _, scale = self._mix(
                    odds, gates, lines, ids, deltas[text_ids[ids]]
                )
                logits *= -scale
                inverse_odds = np.exp(logits.clip(-np.inf, 80, out=logits), out=logits)
                inverse_prob = inverse_odds + 1
                bits[ids] += np.log2(inverse_prob).sum(axis=1, dtype=np.float64)
                line_gradients.append(
                    np.einsum("clb,lb->lc", inputs, inverse_odds / inverse_prob)
                )
            run_starts = run_offsets(text_ids[line_ids])[:-1]
            gradient = np.add.reduceat(np.concatenate(line_gradients), run_starts)
            active_ids = text_ids[line_ids[run_starts]]
            grad_sq_sum[active_ids] += gradient**2
            deltas[active_ids] += (
                _TEXT_RATE * gradient / np.sqrt(grad_sq_sum[active_ids] + 1_000)
            )
        return segment_sums(bits, lines.offsets)

    def _mix(
        self,
        odds: np.ndarray,
        gates: np.ndarray,
        lines: EncodedTexts,
        line_ids: np.ndarray,
        weight_deltas: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return per-bit inputs, mixed log-odds, refiner indices and scales for ``line_ids``."""
        weights = self.parameters[: self._WEIGHTS]
        scales = self.parameters[self._WEIGHTS :]
        inputs = odds.take(line_ids, 1).astype(np.float32)
        inputs *= np.float32(_ODDS_STEP)
        gated = _gather(
            weights.reshape(_PREDICTORS, -1, 4), gates[line_ids], 1
        ).reshape(inputs.shape)
        if weight_deltas is not None:
            gated += weight_deltas.T[:, :, None]
        logits = np.einsum("clb,clb->lb", inputs, gated)
        refiner_ids = _gather(_BIT_PLACES, lines.cells[line_ids], 0).reshape(
            logits.shape
        )
        refiner_ids += (2 * np.abs(logits)).clip(0, _SIZES - 1).astype(np.int32)
        return inputs, logits, refiner_ids, _gather(scales, refiner_ids)


def _match_model_odds(lines: EncodedTexts, context_hashes: np.ndarray) -> np.ndarray:
    """Return log-odds for the digit that last followed the longest context in the text, if any.

    Match strength increases by one for every four digits in the current run of correct predictions,
    and by one more if the matched digit was itself predicted correctly.
    """
    digits = (lines.cells.ravel() & 15).astype(np.uint16)
    positions = np.arange(len(digits), dtype=np.uint32)
    keys = np.sort(context_hashes & 2**64 - 2**32 | positions)
    order = (keys & 2**32 - 1).view(np.int64)
    contexts = keys >> 32
    prev_positions = np.full(len(digits), -1)
    repeats = np.flatnonzero(contexts[1:] == contexts[:-1])
    prev_positions[order[repeats + 1]] = order[repeats]

    text_starts = lines.offsets[offsets_to_segment_ids(lines.offsets), None] * _LINE
    has_match = (prev_positions.reshape(lines.live.shape) >= text_starts).ravel()
    predicted = digits[prev_positions]
    hits = has_match & (predicted == digits)
    run_length = np.roll(positions - np.maximum.accumulate(positions * ~hits), 1)
    strength = (
        np.minimum(1 + run_length // 4 + hits[prev_positions], len(_STRENGTHS) - 1)
        * has_match
    )
    return _gather(
        _pack_int8x4(_RECALLED_ODDS), strength << 8 | predicted << 4 | digits
    )


def _gather(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Gather values at indices known to be in bounds. ``take``'s default mode is twice as slow."""
    return values.take(indices, axis, mode="wrap")


def _split_odds_and_levels(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ``look_up`` results into log-odds and confidence levels."""
    return packed.astype(np.uint32), (packed >> 32).astype(np.uint8)


def _pack_int8x4(values: np.ndarray) -> np.ndarray:
    """Pack each group of four signed bytes into a uint32 so that one lookup reads all four."""
    return np.ascontiguousarray(values, np.int8).view(np.uint32).ravel()


def _build_huffman_code(byte_counts: np.ndarray) -> list[list[int]]:
    """Build a base-16 Huffman code with 17 internal nodes. Most input bytes need only one digit."""
    codes: list[list[int]] = [[] for _ in range(256)]
    heap = [(int(count) + 1, [byte]) for byte, count in enumerate(byte_counts)]
    heapq.heapify(heap)
    for node in range(17):
        children = [heapq.heappop(heap) for _ in range(16)]
        for digit, (_, symbols) in enumerate(children):
            for byte in symbols:
                codes[byte].insert(0, node * 16 + digit)
        merged = [byte for _, symbols in children for byte in symbols]
        heapq.heappush(heap, (sum(count for count, _ in children), merged))
    return codes


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix the bits of each hash, in place."""
    hashes *= 0xBF58476D1CE4E5B9
    hashes ^= hashes >> 31
    hashes *= 0x94D049BB133111EB
    return hashes


def _iter_contexts(cells: np.ndarray, space_cell: int) -> Iterator[np.ndarray]:
    """Yield the context before each digit for each of ``CONTEXTS``, left-padding texts with spaces.

    Each array is yielded only once no later array depends on it, so callers may modify it in place.
    """
    history = np.concatenate([np.full(6, space_cell, np.uint32), cells[:-1]])
    bigrams = _mix_hashes((history[1:] + (history[:-1] + 1 << 9)).astype(np.uint64))
    order1, order2 = history[5:], bigrams[4:]
    order4 = order2 * 0x2545F4914F6CDD1D + bigrams[2:-2]
    order6 = order4 * 0x2545F4914F6CDD1D + bigrams[:-4]
    yield from (order2, order4, order6)

    is_word_start = order1 == space_cell
    starts = np.flatnonzero(is_word_start)
    word_ids = is_word_start.astype(np.intp).cumsum() - 1
    positions = np.arange(len(cells), dtype=np.uint32) - _gather(
        starts.astype(np.uint32), word_ids
    )
    word_hashes = _mix_hashes((order1 + (positions << 9)).astype(np.uint64)).cumsum()
    word_hashes -= _gather(word_hashes[starts], word_ids)
    pair_hashes = _gather(_mix_hashes(word_hashes[starts - 1] + 1), word_ids)
    pair_hashes += word_hashes
    yield from (word_hashes, pair_hashes)
