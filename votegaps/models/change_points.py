"""Detect change points in each machine's voting pace by binary segmentation."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    get,
    posexplode_outer,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from votegaps.election import IDLE_GAP, MIN_GAPS, check_positive
from votegaps.operators.gaps import filter_counted_votes, aggregate_votes_by_second
from votegaps.operators.joins import join_lookup
from votegaps.operators.ordering import with_rank
from votegaps.schemas import SERIES_SECOND_KEY, SERIES_KEY
from votegaps.scratch import materialize

# A segment's first vote is located by "second", a 0-based index into the series' voting seconds,
# and "place", the vote's 1-based rank by id within that second.
_SEGMENT_FIELDS = {
    "second": pa.int32(),
    "place": pa.int64(),
    "gaps": pa.int64(),
    "mean_gap": pa.float64(),
}
_SEGMENT_LIST_TYPE = pa.list_(pa.struct(_SEGMENT_FIELDS))


def detect_pace_change_points(
    logs: DataFrame, min_gaps: int = MIN_GAPS, min_gain_ratio: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Return one row per segment of a series in which the mean non-idle gap is stable.

    A segment is split at the point that most reduces its sum of squared deviations, provided each
    side has at least ``min_gaps`` gaps and the relative reduction exceeds ``min_gain_ratio``. A task
    handles at most 86,400 entries per series, as zero gaps within a second are stored as a count.
    """
    check_positive(min_gaps=min_gaps)

    @arrow_udf(from_arrow_type(_SEGMENT_LIST_TYPE))
    def segment_batch(gaps: pa.Array, vote_counts: pa.Array) -> pa.Array:
        batch = (
            (a.values.to_numpy(), b.values.to_numpy())
            for a, b in zip(gaps, vote_counts)
        )
        return pa.array(
            [list(_segment_series(*row, min_gaps, min_gain_ratio)) for row in batch],
            _SEGMENT_LIST_TYPE,
        )

    # Exclude a series' first vote by treating it as the end of an idle period.
    votes_by_second = aggregate_votes_by_second(logs).fillna(IDLE_GAP + 1, "gap")
    sorted_seconds = sort_array(
        collect_list(struct("data_hora", "gap", "votos", "first_id", "last_id"))
    )
    segments = (
        votes_by_second.groupBy(*SERIES_KEY)
        .agg(sorted_seconds.alias("day"))
        .withColumn("segments", segment_batch("day.gap", "day.votos"))
        .select(
            *SERIES_KEY, "day", posexplode_outer("segments").alias("index", "segment")
        )
        .dropna(subset="index")
        .select(
            *SERIES_KEY,
            (col("index") + 1).alias("segment_no"),
            get("day", col("segment.second")).alias("start"),
            "segment.*",
        )
    )
    with_ids = _with_first_id(materialize(segments), logs)
    return with_ids.select(*SERIES_KEY, "segment_no", "first_id", "gaps", "mean_gap")


def _with_first_id(segments: DataFrame, logs: DataFrame) -> DataFrame:
    """Add each segment's first vote id. Only splits within a second need a lookup in the logs."""
    known_id = when(col("place") == 1, col("start.first_id")).when(
        col("place") == col("start.votos"), col("start.last_id")
    )
    segment_starts = segments.withColumns(
        {"data_hora": col("start.data_hora"), "known_id": known_id}
    )
    unresolved_seconds = segment_starts.where(col("known_id").isNull()).select(
        *SERIES_SECOND_KEY
    )
    candidate_votes = join_lookup(
        filter_counted_votes(logs), unresolved_seconds, SERIES_SECOND_KEY, "left_semi"
    )
    ranked_votes = with_rank(candidate_votes, SERIES_SECOND_KEY, col("id"), "place")
    resolved = segment_starts.join(ranked_votes, [*SERIES_SECOND_KEY, "place"], "left")
    return resolved.withColumn("first_id", coalesce("known_id", "id"))


def _segment_series(
    leading_gaps: np.ndarray,
    vote_counts: np.ndarray,
    min_size: int,
    min_gain_ratio: Fraction,
) -> Iterator[dict]:
    """Yield the segments of one series, given each voting second's gap and vote count."""
    is_active = leading_gaps <= IDLE_GAP
    # Each second contributes its leading gap, unless idle, plus a zero gap per additional vote.
    end_offsets = np.cumsum(is_active + vote_counts - 1)
    gaps = _SparseGaps(
        positions=(end_offsets - vote_counts)[is_active], values=leading_gaps[is_active]
    )
    for start, end in _run_binary_segmentation(
        gaps, int(end_offsets[-1]), min_size, min_gain_ratio
    ):
        second_index = int(end_offsets.searchsorted(start, side="right"))
        gaps_left_in_second = int(end_offsets[second_index]) - start
        yield {
            "second": second_index,
            "place": int(vote_counts[second_index]) - gaps_left_in_second + 1,
            "gaps": end - start,
            "mean_gap": int(gaps.total(start, end)) / (end - start),
        }


def _run_binary_segmentation(
    gaps: _SparseGaps, size: int, min_size: int, min_gain_ratio: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield the final segments from left to right as half-open index ranges."""
    stack = [(0, size)] if size else []
    while stack:
        start, end = stack.pop()
        if end - start >= 2 * min_size and (cost := gaps.cost(start, end)):
            split, gain = gaps.best_cut(start, end, min_size)
            if gain > cost * min_gain_ratio:
                stack += [(split, end), (start, split)]
                continue
        yield start, end


class _SparseGaps:
    """A sparse gap sequence that stores only the nonzero gaps and their positions."""

    def __init__(self, positions: np.ndarray, values: np.ndarray):
        self._positions = positions
        self._sums = np.concatenate([[0], np.cumsum(values)])
        self._squares = np.concatenate([[0], np.cumsum(values**2)])

    def total(self, start: int, end: int | np.ndarray) -> np.ndarray:
        """Return the sum of the gaps in ``[start, end)`` for each ``end``."""
        start_index, end_index = map(self._positions.searchsorted, (start, end))
        return self._sums[end_index] - self._sums[start_index]

    def cost(self, start: int, end: int) -> Fraction:
        """Return the range's sum of squared deviations from its mean."""
        lower, upper = self._squares[
            self._positions.searchsorted([start, end])
        ].tolist()
        return upper - lower - Fraction(int(self.total(start, end)) ** 2, end - start)

    def best_cut(self, start: int, end: int, min_size: int) -> tuple[int, Fraction]:
        """Return the earliest split with the highest gain (cost reduction), and that gain.

        The gain is convex over a run of zeros, so only the run's endpoints need evaluating.
        """
        first, last = start + min_size, end - min_size
        nonzero_positions = self._positions[
            slice(*self._positions.searchsorted([first, last]))
        ]
        splits = np.unique(
            np.concatenate([[first, last], nonzero_positions, nonzero_positions + 1])
        )
        size = end - start
        left_sizes = splits - start
        right_sizes = end - splits
        # The left sum minus its expected value, scaled by the size to keep it an integer.
        excess = self.total(start, splits) * size - self.total(start, end) * left_sizes
        approx_gains = excess.astype(float) ** 2 / left_sizes / right_sizes
        # Prefilter candidates with floats, then compare near-ties with exact fractions.
        gains = {
            int(splits[i]): Fraction(
                int(excess[i]) ** 2, size * int(left_sizes[i]) * int(right_sizes[i])
            )
            for i in np.flatnonzero(approx_gains >= approx_gains.max() * (1 - 1e-9))
        }
        best_split = max(gains, key=gains.get)
        return best_split, gains[best_split]
