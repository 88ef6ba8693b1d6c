"""Heuristic quality rules, applied as a cascade ordered to minimize cost on the corpus.

All rules are first profiled on a small sample. The cascade starts with the rule that rejects the
most texts per second, and each later rule runs only on the remaining texts. The order affects the
cost and which rule a rejection is attributed to, but never whether a text is kept. Only the sampled
texts are shuffled.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from votegaps.llm.batches import (
    in_slices,
    is_duplicated,
    offsets_to_segment_ids,
    segment_sums,
    unpack_segments,
)
from votegaps.llm.documents import texts
from votegaps.llm.words import Words, compute_ngram_hashes

REPEAT_WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"

_SLICE_BYTES = 2**20
_SAMPLE_ROWS_PER_TASK = 500


class TextMetrics(dict):
    """The ``METRICS`` for a batch of texts, keyed by name, computed lazily and cached."""

    def __init__(self, batch: pa.Array):
        super().__init__()
        self.texts = batch
        self._words = None

    @property
    def words(self) -> Words:
        """The tokenized texts."""
        self._words = self._words or Words(self.texts)
        return self._words

    def __missing__(self, name: str) -> np.ndarray:
        self[name] = METRICS[name](self)
        return self[name]

    def only(self, mask: np.ndarray) -> TextMetrics:
        """Return the metrics for the texts selected by ``mask``, preserving cached values."""
        if mask.all():
            return self
        filtered = TextMetrics(self.texts.filter(mask))
        filtered.update({name: values[mask] for name, values in self.items()})
        return filtered


def _make_byte_counter(
    byte_values: Iterable[int],
) -> Callable[[TextMetrics], np.ndarray]:
    lookup_table = np.isin(np.arange(256), list(byte_values)).tobytes()

    def count_bytes(measures: TextMetrics) -> np.ndarray:
        data, offsets = unpack_segments(measures.texts, "u1")
        return segment_sums(
            np.frombuffer(data.tobytes().translate(lookup_table), bool), offsets
        )

    return count_bytes


def _count_duplicate_lines(measures: TextMetrics) -> np.ndarray:
    def count_duplicates(text: bytes) -> int:
        non_blank_lines = [line for line in text.split(b"\n") if line.strip()]
        return len(non_blank_lines) - len(set(non_blank_lines))

    return np.fromiter(
        map(count_duplicates, measures.texts.cast(pa.binary()).to_pylist()), np.int64
    )


def _count_repeated_ngram_words(measures: TextMetrics) -> np.ndarray:
    words = measures.words
    text_ids = offsets_to_segment_ids(words.offsets)
    words_to_end = words.offsets[text_ids + 1] - np.arange(len(text_ids))
    ngram_starts = np.flatnonzero(words_to_end >= REPEAT_WINDOW_WORDS)
    ngram_hashes = compute_ngram_hashes(
        words.hashes(), REPEAT_WINDOW_WORDS
    ) + text_ids.astype(np.uint64)
    duplicate_starts = ngram_starts[is_duplicated(ngram_hashes[ngram_starts])]
    is_covered = np.zeros(len(text_ids), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_covered[duplicate_starts + offset] = True
    return segment_sums(is_covered, words.offsets)


def _count_adjacent_duplicate_words(measures: TextMetrics) -> np.ndarray:
    words = measures.words
    hashes = words.hashes() + offsets_to_segment_ids(words.offsets).astype(np.uint64)
    return segment_sums(np.append(False, hashes[1:] == hashes[:-1]), words.offsets)


def _count_words_with_letters(measures: TextMetrics) -> np.ndarray:
    words = measures.words
    is_letter = ((words.data | 32) - 97 < 26) | (words.data >= 128)
    return segment_sums(np.logical_or.reduceat(is_letter, words.starts), words.offsets)


METRICS: Mapping[str, Callable[[TextMetrics], np.ndarray]] = {
    "n_words": lambda measures: measures.words.counts,
    # Code points in words: all bytes except whitespace and UTF-8 continuation bytes.
    "word_chars": _make_byte_counter(
        set(range(256)) - {*range(9, 14), 32, *range(128, 192)}
    ),
    "n_symbols": _make_byte_counter(SYMBOLS),
    "n_upper": _make_byte_counter(range(65, 91)),
    # Non-blank lines that duplicate an earlier line.
    "n_dup_lines": _count_duplicate_lines,
    "n_lines": lambda measures: pc.count_substring(measures.texts, "\n").to_numpy()
    + np.int64(1),
    # Words covered by n-grams that repeat within their text, including the first occurrence.
    "n_repeat_words": _count_repeated_ngram_words,
    # Words that duplicate the preceding word.
    "n_echo_words": _count_adjacent_duplicate_words,
    # Words containing an ASCII letter or any non-ASCII character.
    "n_letter_words": _count_words_with_letters,
}


class QualityRule(NamedTuple):
    """A named predicate that maps ``TextMetrics`` to a boolean mask of texts to reject."""

    name: str
    rejects: Callable[[TextMetrics], np.ndarray]


BASE_RULES = (
    QualityRule("too_short", lambda m: m["n_words"] < 20),
    QualityRule(
        "repeated_passages", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]
    ),
)

RULES = (
    *BASE_RULES,
    QualityRule("symbols", lambda m: 100 * m["n_symbols"] > 20 * m["n_words"]),
    QualityRule("shouting", lambda m: 100 * m["n_upper"] > 50 * m["word_chars"]),
    QualityRule(
        "repeated_lines",
        lambda m: 100 * m["n_dup_lines"] > 40 * np.maximum(m["n_lines"], 5),
    ),
    QualityRule("stutter", lambda m: 100 * m["n_echo_words"] > 30 * m["n_words"]),
    QualityRule("few_letters", lambda m: 100 * m["n_letter_words"] < 60 * m["n_words"]),
    QualityRule("short_words", lambda m: m["word_chars"] < 2 * m["n_words"]),
    QualityRule("long_words", lambda m: m["word_chars"] > 15 * m["n_words"]),
)


def judge_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2_000,
) -> DataFrame:
    """Return each row's ``doc_id``, the metrics named in ``report``, and its ``rejected_by`` rule.

    ``rejected_by`` is null if the text passes all rules. Null text is treated as empty and is
    therefore too short. Rows are evaluated independently, including duplicates. The rule order is
    chosen from a sample of about ``sample_rows`` rows.
    """
    ordered_rules = plan_cascade(docs, rules, sample_rows)
    rule_names = pa.array([rule.name for rule in ordered_rules] + [None], pa.string())

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, _SLICE_BYTES):
            measures = TextMetrics(batch["text"])
            metric_columns = {name: measures[name] for name in report}
            rejected_by = rule_names.take(run_cascade(measures, ordered_rules))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **metric_columns,
                    "rejected_by": rejected_by,
                }
            )

    schema = StructType([docs.schema["doc_id"]])
    for name in report:
        schema.add(name, "long")
    return texts(docs).mapInArrow(evaluate_batches, schema.add("rejected_by", "string"))


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, sample_rows: int = 2_000
) -> DataFrame:
    """Return the rows that ``judge_quality`` does not reject, unchanged."""
    ordered_rules = plan_cascade(docs, rules, sample_rows)

    @arrow_udf("boolean")
    def passes_all_rules(column: pa.Array) -> pa.Array:
        slices = in_slices(
            [pa.record_batch({"text": column.fill_null("")})], _SLICE_BYTES
        )
        pass_counts = [
            run_cascade(TextMetrics(batch["text"]), ordered_rules) for batch in slices
        ]
        return pa.array(np.concatenate([[], *pass_counts]) == len(ordered_rules))

    return docs.filter(passes_all_rules("text"))


def run_cascade(measures: TextMetrics, rules: Sequence[QualityRule]) -> np.ndarray:
    """Return the number of ``rules`` each text passes before its first rejection."""
    pass_counts = np.zeros(len(measures.texts), np.int64)
    remaining_indices = np.arange(len(pass_counts))
    for rule in rules:
        pass_mask = ~rule.rejects(measures)
        remaining_indices = remaining_indices[pass_mask]
        measures = measures.only(pass_mask)
        if not len(remaining_indices):
            break
        pass_counts[remaining_indices] += 1
    return pass_counts


def plan_cascade(
    docs: DataFrame, rules: Sequence[QualityRule], sample_rows: int
) -> list[QualityRule]:
    """Order ``rules`` to minimize their cost on a sample of about ``sample_rows`` rows."""

    def profile_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, _SLICE_BYTES):
            seconds, rejections = [], []
            for rule in rules:
                start_time = time.thread_time()
                rejections.append(rule.rejects(TextMetrics(batch["text"])))
                seconds.append(time.thread_time() - start_time)
            yield pa.record_batch({"seconds": [seconds], "verdicts": [rejections]})

    if len(rules) < 2:
        return list(rules)
    sample_df = texts(docs).sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
    profiles = (
        sample_df.repartition(1 + sample_rows // _SAMPLE_ROWS_PER_TASK)
        .mapInArrow(
            profile_rules, "seconds array<double>, verdicts array<array<boolean>>"
        )
        .collect()
    )
    if not profiles:
        return list(rules)
    seconds = np.sum([profile.seconds for profile in profiles], axis=0)
    rejections = np.hstack([profile.verdicts for profile in profiles])
    return [rules[index] for index in order_rules_by_efficiency(seconds, rejections)]


def order_rules_by_efficiency(seconds: np.ndarray, rejections: np.ndarray) -> list[int]:
    """Order rules by rejections per second, counting only texts that no earlier rule rejects.

    ``rejections`` has one row per rule and one column per text. Each rule's count is smoothed by
    adding 0.5, so rules with no further rejections are ordered by cost.
    """
    order: list[int] = []
    for _ in seconds:
        efficiency = (rejections.sum(axis=1) + 0.5) / np.maximum(seconds, 1e-9)
        efficiency[order] = -1
        order.append(int(efficiency.argmax()))
        rejections = rejections[:, ~rejections[order[-1]]]
    return order
