"""Score documents with a context-mixing language model and a unigram baseline.

All training texts are counted in distributed tables that grow with the corpus. The most frequent
slots are broadcast, and blocks of texts are joined with the rest. The mixer must learn how to
weight the tables on unseen text, so a fraction of the training texts is initially held out of the
counts. Each held-out shard trains a mixer online, and the resulting mixers are averaged.

The baseline needs exact counts for an unbounded vocabulary. The most frequent words are broadcast,
and each text's remaining words are joined with the full vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from votegaps.llm.batches import (
    broadcast_from_factory,
    in_slices,
    sizes_to_offsets,
    segment_sums,
)
from votegaps.llm.context_mixing import CONTEXTS, CodingScheme, Mixer, SlotCache
from votegaps.llm.context_tables import (
    EncodedSlice,
    ContextTables,
    apply_with_counts,
    get_frequent_slots,
    count_contexts,
    iter_block_slices,
    split_into_passes,
    limit_disk_usage,
    tokenize_batch,
)
from votegaps.llm.documents import texts
from votegaps.llm.words import Words
from votegaps.scratch import materialize

# Maximum number of frequent words to broadcast.
COMMON_WORDS = 1_000_000

_TUNING_SHARD_BYTES = 4 * 2**20
_VOCABULARY_SLICE_BYTES = 8 * 2**20


@dataclass(frozen=True)
class Unigrams:
    """The ``count`` of each hashed ``word``, plus totals that count end-of-text as a token."""

    vocabulary: DataFrame
    byte_counts: np.ndarray
    n_texts: int
    n_tokens: int
    n_types: int


@dataclass(frozen=True)
class LanguageModel:
    """The model returned by ``train``. ``tables`` holds the most frequent slots of ``counts``."""

    unigrams: Unigrams
    coding: CodingScheme
    tables: np.ndarray
    mixer: Mixer
    counts: ContextTables


def train(
    docs: DataFrame, table_bits: Mapping[str, int] | None = None, tuning_share: int = 16
) -> LanguageModel:
    """Train a model on ``docs``. Null text is treated as empty, and duplicate rows all count.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended.

    Each context's table grows with the corpus without limit, unless capped by ``table_bits``.

    All texts are counted, but the mixer is tuned on one in ``tuning_share``, sampled by text hash
    and evaluated against the counts of the others. If the sample is empty, as can happen with a
    small corpus, the mixer keeps its initial weights, which still adapt within each scored text.
    """
    if tuning_share < 2:
        raise ValueError(
            "tuning_share must be at least 2, so that other texts are left to count"
        )
    max_bits = table_bits or {}
    if not all(name in CONTEXTS and 1 <= bits <= 24 for name, bits in max_bits.items()):
        raise ValueError(
            f"table_bits must give 1 to 24 bits to some of {list(CONTEXTS)}"
        )
    texts_df = texts(docs).select("text")
    is_tuning = pmod(xxhash64("text"), lit(tuning_share)) == 0
    with limit_disk_usage(docs.sparkSession):
        unigrams = _count_unigrams(texts_df)
        coding = CodingScheme(unigrams.byte_counts, unigrams.n_tokens, max_bits)
        n_bytes = int(unigrams.byte_counts.sum())
        counts = count_contexts(
            texts_df.withColumn("tuning", is_tuning), coding, n_bytes
        )
        mixer = _tune_mixer(
            texts_df.where(is_tuning),
            n_bytes // tuning_share // _TUNING_SHARD_BYTES + 1,
            counts,
        )
    return LanguageModel(unigrams, coding, get_frequent_slots(counts), mixer, counts)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, two scores and the model's ``bits_per_byte``.

    ``score`` is the model's log10 probability of the whole text. ``base_score`` is the same for a
    unigram model with add-one smoothing and one extra type for all unknown words. ``n_known``
    counts tokens seen in training. Null or empty text has only the end-of-text token. Duplicate
    rows are each scored.
    """
    unigrams = model.unigrams
    with limit_disk_usage(docs.sparkSession):
        scored_df = _score_texts(docs, model)
    rare_stats_df = (
        scored_df.select("row", explode("rare_words").alias("word"))
        .join(unigrams.vocabulary, "word")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(col("count") + 1)).alias("rare_logs"),
        )
    )
    log_count_sum = (
        col("common_logs") + zeroifnull("rare_logs") + math.log10(unigrams.n_texts + 1)
    )
    log_total = math.log10(unigrams.n_tokens + unigrams.n_types + 1)
    return scored_df.join(rare_stats_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_common") + zeroifnull("n_rare") + min(unigrams.n_texts, 1)).alias(
            "n_known"
        ),
        (log_count_sum - col("n_tokens") * log_total).alias("base_score"),
        (col("bits") * -math.log10(2)).alias("score"),
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )


def _count_unigrams(rows: DataFrame) -> Unigrams:
    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, _VOCABULARY_SLICE_BYTES):
            words = tokenize_batch(batch)
            values_by_kind = {
                "word": words.hashes(),
                "byte": words.data,
                "text": np.zeros(len(batch), "u1"),
            }
            for kind, values in values_by_kind.items():
                keys, counts = pc.value_counts(values).flatten()
                kinds = pa.repeat(kind, len(keys))
                keys = keys.cast(pa.int64(), safe=False)
                yield pa.record_batch({"kind": kinds, "key": keys, "n": counts})

    counts_df = rows.mapInArrow(compute_partial_counts, "kind string, key long, n long")
    counts_df = materialize(
        counts_df.groupBy("kind", "key").agg(F.sum("n").alias("count"))
    )
    is_word = col("kind") == "word"
    totals = counts_df.groupBy("kind", when(is_word, 0).otherwise(col("key")))
    totals = totals.agg(F.sum("count"), count("*")).collect()
    totals_by_key = {(kind, key): total for kind, key, total, _ in totals}
    n_texts = totals_by_key.get(("text", 0), 0)
    return Unigrams(
        vocabulary=counts_df.where(is_word).select(col("key").alias("word"), "count"),
        byte_counts=np.array(
            [totals_by_key.get(("byte", byte), 0) for byte in range(256)]
        ),
        n_texts=n_texts,
        n_tokens=totals_by_key.get(("word", 0), 0) + n_texts,
        n_types=sum(n_types for kind, _, _, n_types in totals if kind != "byte"),
    )


def _tune_mixer(rows: DataFrame, n_shards: int, counts: ContextTables) -> Mixer:
    """Train a mixer per shard and average each parameter, weighted by the shard's evidence."""
    slots = get_frequent_slots(counts, "early")
    slot_cache_bc = broadcast_from_factory(
        rows.sparkSession, SlotCache, counts.coding, slots
    )

    def train_shard(shard: Iterable[EncodedSlice]) -> pa.Table:
        mixer = Mixer()
        evidence = np.zeros(len(mixer.parameters))
        for encoded_slice in shard:
            mixer.learn(encoded_slice.predictions, encoded_slice.lines, evidence)
        seen = np.flatnonzero(evidence)
        return pa.table(
            {"place": seen, "value": mixer.parameters[seen], "weight": evidence[seen]}
        )

    blocks_df = (
        rows.distinct()
        .withColumn("order", xxhash64(lit("order"), "text"))
        .withColumn("block", pmod("order", lit(n_shards)))
    )
    schema = "place long, value float, weight double"
    averaged_params = (
        apply_with_counts(
            blocks_df, counts, "early", slot_cache_bc, train_shard, schema, "order"
        )
        .groupBy("place")
        .agg((F.sum(col("value") * col("weight")) / F.sum("weight")).alias("value"))
        .toArrow()
    )
    slot_cache_bc.destroy()
    mixer = Mixer()
    mixer.parameters[averaged_params["place"].to_numpy()] = averaged_params[
        "value"
    ].to_numpy()
    return mixer


def _score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Materialize each text's ``row`` id, code length, frequent-word statistics and rare words."""
    spark = docs.sparkSession
    coding = model.coding
    mixer = model.mixer
    slot_cache_bc = broadcast_from_factory(spark, SlotCache, coding, model.tables)
    frequent_words = _get_frequent_words(model.unigrams)
    log_counts = np.log10(frequent_words["count"].to_numpy() + 1)
    lookup_bc = broadcast_from_factory(
        spark, pd.Series, log_counts, frequent_words["word"].to_numpy()
    )

    def assign_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() << 32
        for block_index, batch in iter_block_slices(batches):
            yield batch.append_column(
                "block", pa.repeat(base_id + block_index, len(batch))
            )

    def score_block(block: Iterable[EncodedSlice]) -> pa.Table:
        return pa.Table.from_batches(list(score_slices(block)))

    def score_slices(block: Iterable[EncodedSlice]) -> Iterator[pa.RecordBatch]:
        # Words missing from the lookup get index -1, which selects the appended zero.
        word_log_counts = np.append(lookup_bc.value.to_numpy(), 0.0)
        for batch, words, lines, predictions in block:
            hashes = words.hashes().view(np.int64)
            indices = lookup_bc.value.index.get_indexer(hashes)
            n_rare = segment_sums(indices < 0, words.offsets)
            rare_offsets = pa.array(sizes_to_offsets(n_rare), pa.int32())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": words.counts + 1,
                    "n_bytes": lines.n_bytes,
                    "bits": mixer.code_lengths(predictions, lines),
                    "n_common": words.counts - n_rare,
                    "common_logs": segment_sums(
                        word_log_counts[indices], words.offsets
                    ),
                    "rare_words": pa.ListArray.from_arrays(
                        rare_offsets, hashes[indices < 0]
                    ),
                }
            )

    metrics_schema = StructType.fromDDL(
        "n_tokens long, n_bytes long, bits double, n_common long, common_logs double, "
        "rare_words array<long>"
    )
    # Materialize the blocks: they are read several times and must be identical on each read.
    block_schema = StructType([*texts(docs).schema]).add("block", "long")
    blocks_df = materialize(texts(docs).mapInArrow(assign_block_ids, block_schema))
    schema = StructType([blocks_df.schema["doc_id"], *metrics_schema])
    pass_dfs = split_into_passes(blocks_df, model.counts)
    scored_dfs = []
    for pass_index, pass_df in enumerate(pass_dfs):
        scored_df = apply_with_counts(
            pass_df, model.counts, "final", slot_cache_bc, score_block, schema
        )
        row_id = monotonically_increasing_id() * len(pass_dfs) + pass_index
        scored_dfs.append(materialize(scored_df.withColumn("row", row_id)))
    return reduce(DataFrame.union, scored_dfs)


def _get_frequent_words(unigrams: Unigrams) -> pa.Table:
    """Return up to ``COMMON_WORDS`` of the most frequent words, using a power-of-two cutoff."""
    bit_length = length(F.bin("count"))
    min_bits, total_words = 65, 0
    for n_bits, n_words in sorted(
        unigrams.vocabulary.groupBy(bit_length).count().collect()
    )[::-1]:
        total_words += n_words
        min_bits = n_bits if total_words <= COMMON_WORDS else min_bits
    return unigrams.vocabulary.where(bit_length >= min_bits).toArrow()
