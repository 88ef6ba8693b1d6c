"""DataFrame-based Bloom filters for pruning most rows before a shuffle.

A 64-bit key maps to one 64-bit word of the filter and ``PROBES`` bits within it. A filter is stored
as a table of at most ``FILTER_WORDS`` non-zero words, so it can always be broadcast. The false
positive rate is about 2% at 30 million keys. A saturated filter only passes more rows to the exact
comparison; it never affects correctness.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    shiftright,
    shiftrightunsigned,
)

from votegaps.scratch import materialize

FILTER_WORDS = 2**22
PROBES = 3

# The filter of all seen keys stays distributed, so it can be much larger than the broadcast one.
_SEEN_WORDS = 2**36


class BloomFilter:
    """A probabilistic set of 64-bit keys. Membership tests can return false positives."""

    def __init__(self, masks_df: DataFrame):
        grouped = masks_df.groupBy(_fold_word_index(col("word")).alias("_word"))
        self._words = materialize(grouped.agg(bit_or("bits").alias("_bits")))

    @classmethod
    def of(cls, rows: DataFrame, key: Column) -> BloomFilter:
        """Build a filter from the keys in ``rows``."""
        return cls(rows.select(_word(key).alias("word"), _bit_mask(key).alias("bits")))

    @classmethod
    def of_repeated(cls, rows: DataFrame, key: Column) -> BloomFilter:
        """Build a filter of the duplicate keys in ``rows`` from the bits set more than once.

        Bit counts are aggregated map-side, so a hot key shuffles only ``PROBES`` rows per task.
        """
        keys = rows.select(key.alias("key"))
        key = col("key")
        hits = keys.select(
            _word(key).alias("word"), explode(array(*_bits(key))).alias("bits")
        )
        return cls(hits.groupBy("word", "bits").count().filter(col("count") > 1))

    def split(self, rows: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` by key into (definitely absent, possibly present) without a shuffle."""
        word = _fold_word_index(_word(col("_key")))
        probe_df = rows.withColumn("_key", key).withColumn("_word", word)
        probe_df = probe_df.join(broadcast(self._words), "_word", "left")
        mask = _bit_mask(col("_key"))
        is_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        return tuple(
            probe_df.filter(cond).select(rows.columns) for cond in (~is_match, is_match)
        )


def _word(key: Column) -> Column:
    return shiftrightunsigned(key, 6 * PROBES).bitwiseAND(_SEEN_WORDS - 1)


def _fold_word_index(word: Column) -> Column:
    return word.bitwiseAND(FILTER_WORDS - 1)


def _bits(key: Column) -> list[Column]:
    shifts = (
        shiftright(key, 6 * probe).bitwiseAND(63).cast("int") for probe in range(PROBES)
    )
    return [call_function("shiftleft", lit(1).cast("long"), shift) for shift in shifts]


def _bit_mask(key: Column) -> Column:
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), _bits(key))
