"""Find machines with near-duplicate gap sequences, a sign of a log replayed with shifted timestamps.

A *phrase* is a shingle (n-gram) of consecutive gaps, and a series' *rhythm* is its shingle set.
Similarity is the Jaccard index of two rhythms. The similarity join is exact, but it deduplicates
identical rhythms first and only compares those that share several of their rarest shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_intersect,
    array_repeat,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from votegaps.election import InvalidArgumentError, check_positive
from votegaps.operators.gaps import aggregate_votes_by_second
from votegaps.operators.joins import join_lookup, join_many_to_many
from votegaps.schemas import SERIES_KEY
from votegaps.scratch import materialize

# Across billions of series, one rare shingle often matches by chance, but three almost never do.
_MIN_PREFIX_MATCHES = 3


def find_similar_rhythms(
    logs: DataFrame,
    min_similarity: float = 0.5,
    phrase_gaps: int = 5,
    min_phrases: int = 20,
) -> DataFrame:
    """Find all pairs of series in the same election round with at least ``min_similarity``."""
    check_positive(phrase_gaps=phrase_gaps, min_phrases=min_phrases)
    if not 0 < min_similarity <= 1:
        raise InvalidArgumentError(
            f"min_similarity must be above 0 and at most 1, not {min_similarity}"
        )
    series = materialize(
        _build_gap_shingles(logs, phrase_gaps).filter(size("phrases") >= min_phrases)
    )
    rhythms = materialize(
        series.groupBy("rhythm").agg(
            any_value("phrases").alias("phrases"), count("*").alias("copies")
        )
    )
    return _expand_to_series_pairs(
        series, materialize(_find_similar_pairs(rhythms, min_similarity))
    )


def _expand_to_series_pairs(series: DataFrame, matches: DataFrame) -> DataFrame:
    """Expand matching rhythm pairs into the corresponding series pairs."""

    def select_machines(side: str) -> DataFrame:
        machine = struct("turno", "uf", "arquivo").alias(side)
        return series.select(col("rhythm").alias(f"rhythm_{side}"), machine)

    matched_rhythms = matches.select("rhythm_b", "copies_b").distinct()
    pairs = join_many_to_many(
        split=join_lookup(select_machines("b"), matched_rhythms, ["rhythm_b"]),
        repeated=join_lookup(select_machines("a"), matches, ["rhythm_a"]),
        key="rhythm_b",
        size="copies_b",
    )
    first = least("a", "b")
    second = greatest("a", "b")
    return pairs.filter("rhythm_a != rhythm_b OR a < b").select(
        first["turno"].alias("turno"),
        first["uf"].alias("uf_a"),
        first["arquivo"].alias("arquivo_a"),
        second["uf"].alias("uf_b"),
        second["arquivo"].alias("arquivo_b"),
        "similarity",
    )


def _build_gap_shingles(logs: DataFrame, shingle_size: int) -> DataFrame:
    """Return each series' sorted shingle hashes (``phrases``) and their digest (``rhythm``).

    Each hash includes ``turno``, so shingles never match across election rounds. Consecutive zero
    gaps are capped at ``shingle_size`` because more would add no new shingles. This limits even the
    densest series to a few rows per second.
    """
    zero_gaps = array_repeat(
        lit(0), least(col("votos") - 1, lit(shingle_size)).cast("int")
    )
    gaps = posexplode(concat(array("gap"), zero_gaps)).alias("step", "length")
    gap_window = Window.partitionBy(*SERIES_KEY).orderBy("data_hora", "step")
    lag_cols = {
        f"back_{lag}": F.lag("length", lag).over(gap_window)
        for lag in range(shingle_size)
    }
    return (
        aggregate_votes_by_second(logs)
        .select(*SERIES_KEY, "data_hora", gaps)
        .withColumns(lag_cols)
        .dropna(subset=list(lag_cols))
        .groupBy(*SERIES_KEY)
        .agg(sort_array(collect_set(xxhash64("turno", *lag_cols))).alias("phrases"))
        .withColumn("rhythm", unhex(sha2(col("phrases").cast("string"), 224)))
    )


def _find_similar_pairs(rhythms: DataFrame, min_similarity: float) -> DataFrame:
    """Find rhythm pairs that meet the threshold, with self-pairs for rhythms of multiple series."""

    def with_suffix(suffix: str) -> DataFrame:
        return rhythms.toDF(*(f"{column}_{suffix}" for column in rhythms.columns))

    overlap = size(array_intersect("phrases_a", "phrases_b"))
    return (
        _generate_candidate_pairs(rhythms, min_similarity)
        .union(rhythms.filter(col("copies") > 1).select("rhythm", "rhythm"))
        .join(with_suffix("a"), "rhythm_a")
        .join(with_suffix("b"), "rhythm_b")
        .withColumn(
            "similarity", overlap / (size("phrases_a") + size("phrases_b") - overlap)
        )
        .filter(col("similarity") >= min_similarity)
        .select("rhythm_a", "rhythm_b", "copies_b", "similarity")
    )


def _generate_candidate_pairs(rhythms: DataFrame, min_similarity: float) -> DataFrame:
    """Use prefix filtering to find pairs of distinct rhythms that could meet ``min_similarity``.

    With shingles sorted by ascending frequency, two rhythms with enough overlap must share some
    shingles in their prefixes (Wang et al., "Can We Beat the Prefix Filtering?", 2012). A frequent
    shingle, such as one found on a third of all machines, sorts last and generates no candidates.
    """
    shingles = _find_shared_shingles(rhythms)
    # Allow for floating-point error so that pairs exactly on the threshold are not dropped.
    threshold = min_similarity - 1e-9

    def min_overlap(size_a: Column, size_b: Column) -> Column:
        return (size_a + size_b) * threshold / (1 + threshold)

    def select_prefix(side: str, min_other_size: Column) -> DataFrame:
        prefix = shingles.filter(
            col("reach") >= min_overlap(col("size"), min_other_size)
        )
        return prefix.select(
            "phrase", "holders", struct("size", "rhythm", "reach").alias(side)
        )

    smaller = select_prefix("a", col("size"))
    larger = select_prefix("b", col("size") * threshold)
    return (
        join_many_to_many(smaller, larger, key="phrase", size="holders")
        .withColumn("needed", min_overlap(col("a.size"), col("b.size")))
        .filter("a < b AND least(a.reach, b.reach) >= needed")
        .groupBy(
            col("a.rhythm").alias("rhythm_a"),
            col("b.rhythm").alias("rhythm_b"),
            "needed",
        )
        .count()
        .filter(col("count") >= least("needed", lit(_MIN_PREFIX_MATCHES)))
        .select("rhythm_a", "rhythm_b")
    )


def _find_shared_shingles(rhythms: DataFrame) -> DataFrame:
    """Return one row per rhythm and shingle, for shingles with a frequency (``holders``) above 1.

    If the shingle is among the ``_MIN_PREFIX_MATCHES`` rarest that two rhythms share, ``reach`` is
    an upper bound on their overlap: those rarest shingles plus all the more frequent ones.
    """
    shingles = rhythms.select(
        "rhythm", size("phrases").alias("size"), explode("phrases").alias("phrase")
    )
    frequencies = shingles.groupBy("phrase").agg(count("*").alias("holders"))
    shared = join_lookup(
        shingles, materialize(frequencies.filter("holders > 1")), ["phrase"]
    )
    frequency_window = Window.partitionBy("rhythm").orderBy(
        desc("holders"), desc("phrase")
    )
    return shared.withColumn(
        "reach", row_number().over(frequency_window) + _MIN_PREFIX_MATCHES - 1
    )
