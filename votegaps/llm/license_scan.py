"""Finding licence wordings by MinHash retrieval and exact containment, in built-in functions only.

A text is read as overlapping windows of shingles, and each band of a window's MinHash signature is
looked up in a broadcast index of the templates' windows. That takes no shuffle. Only the texts
that retrieve a template are then compared with it, shingle by shingle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    transform,
    try_divide,
    when,
    xxhash64,
)

from votegaps.llm.documents import ROW_KEY, join_annotations, let_bind, keyed_texts
from votegaps.llm.license_notices import TEMPLATES, LicenseTemplate
from votegaps.session import create_local_dataframe

SHINGLE_WORDS = 3

# The index is broadcast, and has at most one row per band for every two characters of template.
MAX_INDEX_ROWS = 20_000_000


@dataclass(frozen=True)
class LshBanding:
    """Windows of ``window`` shingles, and as many bands as keep misses below ``miss_rate``.

    Windows overlap by one shingle. So if a text shares two shingles in a row with a template, or
    the only shingle of a very short one, two of their windows have ``least_similarity``.
    """

    window: int = 4
    rows: int = 1
    miss_rate: float = 1e-4

    def __post_init__(self) -> None:
        if self.window < 2 or self.rows < 1 or not 0 < self.miss_rate < 1:
            raise ValueError(f"impossible settings: {self}")

    @property
    def least_similarity(self) -> float:
        """The Jaccard similarity that some pair of windows reaches at the least."""
        return 1 / self.window

    @property
    def bands(self) -> int:
        """The fewest bands of which one collides with probability ``1 - miss_rate``."""
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-self.least_similarity**self.rows)
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = 0.8,
    banding: LshBanding = LshBanding(),
) -> DataFrame:
    """One row per document and template of whose shingles it holds ``min_containment`` or more.

    The columns are ``doc_id``, ``license``, ``template``, ``n_shared``, ``containment`` and
    ``first_word``, the number from 0 of the word that starts the first shared shingle. Words are
    runs of letters and digits in any case. Texts and templates that are null or have fewer than
    three words match nothing. Every matching template is reported, and a repeated row each time.
    A template's ``mark`` and ``unless`` keep it from matching the text of a similar licence.
    """
    if (
        sum(len(template.text or "") for template in templates) * banding.bands
        > 2 * MAX_INDEX_ROWS
    ):
        raise ValueError(
            "too much template text for one scan; scan for a part at a time"
        )
    known = create_local_dataframe(
        docs.sparkSession,
        [(number, *template) for number, template in enumerate(templates)],
        "number int, license string, template string, text string, mark string, unless string",
    )
    index = _band_keys(known, ["number"], banding, stride=1).distinct()
    retrieved = (
        _band_keys(keyed_texts(docs), ROW_KEY, banding, stride=banding.window - 1)
        .join(broadcast(index), "band_key")
        .select(*ROW_KEY, "number")
        .distinct()
        .groupBy(*ROW_KEY)
        .agg(collect_list("number").alias("numbers"))
    )
    return _verify_candidates(
        join_annotations(docs, retrieved, "inner"), known, min_containment
    )


def _band_keys(
    rows: DataFrame, keep: Sequence[str], banding: LshBanding, stride: int
) -> DataFrame:
    """One ``band_key`` per band of each window of ``text``."""

    def windows(hashes: Column) -> Column:
        last = greatest(array_size(hashes) - banding.window + stride, lit(1))
        starts = when(array_size(hashes) > 0, sequence(lit(1), last, lit(stride)))
        return transform(starts, lambda start: F.slice(hashes, start, banding.window))

    window = explode(let_bind(_shingles(col("text"), xxhash64), windows)).alias(
        "window"
    )
    members = {
        f"member_{place}": coalesce(get("window", place), get("window", 0))
        for place in range(banding.window)
    }
    banded = rows.select(*keep, window).withColumns(members)
    banded = banded.select(
        *keep, *members, explode(lit([*range(banding.bands)])).alias("band")
    )
    minima = (
        least(*(xxhash64(col("band") + row * banding.bands, name) for name in members))
        for row in range(banding.rows)
    )
    band_key = reduce(lambda key, minimum: key.bitwiseXOR(minimum), minima)
    return banded.select(*keep, band_key.alias("band_key"))


def _verify_candidates(
    candidates: DataFrame, known: DataFrame, min_containment: float
) -> DataFrame:
    spelled = partial(concat_ws, " ")
    wanted = known.withColumn("wanted", array_distinct(_shingles(col("text"), spelled)))
    pairs = (
        candidates.withColumn("own", _shingles(col("row.text"), spelled))
        .withColumn("body", col("row.text"))
        .select("row.doc_id", "body", "own", explode("numbers").alias("number"))
        .join(broadcast(wanted), "number")
    )
    shared = array_intersect("own", "wanted")
    containment = try_divide(array_size(shared), array_size("wanted"))
    marks, clauses = (
        _count_occurrences(col("body"), col(name)) for name in ("mark", "unless")
    )
    is_this_one = (
        when(col("unless") != "", greatest(marks, lit(1)) > clauses)
        .when(col("mark") != "", marks > 0)
        .otherwise(True)
    )
    return pairs.filter((containment >= min_containment) & is_this_one).select(
        "doc_id",
        "license",
        "template",
        array_size(shared).cast("long").alias("n_shared"),
        containment.alias("containment"),
        (array_position("own", get(shared, 0)) - 1).alias("first_word"),
    )


def _count_occurrences(text: Column, phrase: Column) -> Column:
    pattern = concat(lit("(?<![^ ])"), array_join(_words(phrase), " "), lit("(?![^ ])"))
    return regexp_count(array_join(_words(text), " "), pattern)


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def _shingles(text: Column, combine: Callable[..., Column]) -> Column:
    """``combine`` of every ``SHINGLE_WORDS`` consecutive words, in the text's order."""

    def slide(words: Column) -> Column:
        def shingle(first: Column, at: Column) -> Column:
            return combine(
                first, *(words[at + step] for step in range(1, SHINGLE_WORDS))
            )

        count = greatest(array_size(words) - SHINGLE_WORDS + 1, lit(0))
        return transform(F.slice(words, 1, count), shingle)

    return let_bind(_words(text), slide)
