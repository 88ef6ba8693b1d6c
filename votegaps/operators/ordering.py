"""Order-dependent operations for skewed groups that are too large for one task.

A regular window sends a whole group to one task, and a single archive name or state can hold a
third of all rows. This module splits each group into consecutive blocks, processes the blocks
independently, and combines only one aggregate row per block across the group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    get,
    lag,
    last,
    least,
    lit,
    lpad,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    split,
    transform,
    when,
    xxhash64,
)

from votegaps.functions.clock import epoch_seconds
from votegaps.scratch import materialize

# Target number of rows per block, i.e. per window partition.
BLOCK_ROWS = 2**15

# Target number of rows per task in window stages, even if few shuffle partitions are configured.
TASK_ROWS = 2**18

# Column added by materialize_sorted and materialize_chunks. Increasing, but not consecutive.
POSITION = "position"

# Columns added by with_blocks.
BLOCK, IS_CUT = "_block", "_is_cut"

# Number of wide rows (whole logs or archives) that justifies another task once all cores are busy.
_WIDE_ROWS_PER_TASK = 200
# Target maximum of wide rows per task, even if few shuffle partitions are configured.
MOST_WIDE_ROWS = 1_000
_SAMPLES_PER_RANGE = 40


def range_partition(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Partition wide rows like ``repartitionByRange``, sampling only ``order`` columns for bounds."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size = rows.count()
    num_ranges = min(
        max(num_cores, size // _WIDE_ROWS_PER_TASK), _get_shuffle_partitions(rows)
    )
    sort_key, bounds = _compute_range_bounds(
        rows, order, size, max(num_ranges, size // MOST_WIDE_ROWS + 1)
    )
    return rows.repartitionById(len(bounds) + 1, _range_index(sort_key, bounds))


def with_blocks(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], size: int | None = None
) -> DataFrame:
    """Split large groups into roughly task-sized blocks, numbered by ``order`` in ``BLOCK``.

    ``IS_CUT`` flags the split groups, which are fewer than the tasks of ``repartition_by_block``.
    Pass the row count as ``size`` if it is known.
    """
    size = rows.count() if size is None else size
    extra_cols = xxhash64(*group), group[-1]
    sort_key, bounds = _compute_range_bounds(
        rows,
        [*group, *order],
        size,
        _estimate_block_partitions(rows, size),
        *extra_cols,
    )
    group_hashes, group_names = ([bound[i] for bound in bounds] for i in (1, 2))
    # The name predicate is redundant, but lets a scan for the split groups skip most files.
    is_split = col(group[-1]).isin(group_names) & xxhash64(*group).isin(group_hashes)
    return rows.withColumns(
        {IS_CUT: is_split, BLOCK: when(is_split, _range_index(sort_key, bounds))}
    )


def repartition_by_block(rows: DataFrame, group: Sequence[str], size: int) -> DataFrame:
    """Repartition ``with_blocks`` output for windows over ``group`` and ``BLOCK``.

    The partition count is based on the row count, ``size``. Shuffle bytes are a poor guide because
    logs compress so well.
    """
    return rows.repartition(_estimate_block_partitions(rows, size), *group, BLOCK)


def with_lag(
    rows: DataFrame,
    key: Sequence[str],
    position: Column,
    values: Mapping[str, str],
    block: Column | None = None,
) -> DataFrame:
    """Add the previous row's values, like ``lag`` partitioned by ``key``, ordered by ``position``.

    ``position`` must be an integer that is unique within a key. ``values`` maps each output column
    to its non-null source column. A block spans ``BLOCK_ROWS`` positions; for sparse positions,
    pass a coarser ``block`` number that is non-decreasing in ``position``.
    """
    last_values = {name: max_by(source, position) for name, source in values.items()}
    joined_df, block_window = _join_prefix_aggregates(
        rows, key, position, last_values, last, block
    )
    lag_cols = {
        name: coalesce(lag(source).over(block_window), name)
        for name, source in values.items()
    }
    return joined_df.withColumns(lag_cols).drop("_block")


def with_preceding_min(
    rows: DataFrame, key: Sequence[str], position: Column, value: str, name: str
) -> DataFrame:
    """Add column ``name``: the minimum ``value`` of the key's rows at lower integer ``position``."""
    joined_df, block_window = _join_prefix_aggregates(
        rows, key, position, {name: F.min(value)}, F.min
    )
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    return joined_df.withColumn(
        name, least(name, F.min(value).over(preceding_window))
    ).drop("_block")


def with_rank(
    rows: DataFrame, key: Sequence[str], position: Column, name: str
) -> DataFrame:
    """Add column ``name``: the row number per key, ordered by the unique integer ``position``."""
    joined_df, block_window = _join_prefix_aggregates(
        rows, key, position, {name: count("*")}, F.sum
    )
    rank = coalesce(name, lit(0)) + row_number().over(block_window)
    return joined_df.withColumn(name, rank).drop("_block")


def with_row_number(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number within each of a few large groups, using any total ordering."""
    partitioned_df = rows.repartitionByRange(*group, *order)
    return number_materialized_rows(
        materialize_sorted(partitioned_df, [*group, *order]), group, name
    )


def materialize_sorted(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort each partition by ``order`` and store it as a chunk for ``number_materialized_rows``.

    This does not shuffle, so the partitions must already be ordered relative to each other.
    """
    return materialize_chunks(rows.sortWithinPartitions(*order), spark_partition_id())


def materialize_chunks(rows: DataFrame, chunk_id: Column) -> DataFrame:
    """Materialize rows with their ``chunk_id`` and their ``POSITION`` in task processing order.

    Positions are persisted before they are counted, so a task retry cannot shift row numbers.
    """
    return materialize(
        rows.withColumns({"_piece": chunk_id, POSITION: monotonically_increasing_id()})
    )


def number_materialized_rows(
    stored: DataFrame, group: Sequence[str], name: str
) -> DataFrame:
    """Number each group's materialized rows from 1, in chunk order, without shuffling them.

    A group's rows must have consecutive positions within each chunk. Groups must be low-cardinality,
    such as states or report files: the broadcast offset table has one row per group, plus one per
    chunk boundary.
    """
    cumulative_window = Window.partitionBy(*group).orderBy("_piece")
    preceding_count = F.sum("_rows").over(cumulative_window) - col("_rows")
    offsets = (
        stored.groupBy(*group, "_piece")
        .agg(count("*").alias("_rows"), F.min(POSITION).alias("_first"))
        .select(
            *group, "_piece", (preceding_count - col("_first") + 1).alias("_offset")
        )
    )
    return (
        stored.join(broadcast(offsets), [*group, "_piece"])
        .withColumn(name, col(POSITION) + col("_offset"))
        .drop("_piece", POSITION, "_offset")
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_block_partitions(rows: DataFrame, size: int) -> int:
    return max(
        min(size // BLOCK_ROWS, _get_shuffle_partitions(rows)), size // TASK_ROWS + 1
    )


def _compute_range_bounds(
    rows: DataFrame,
    order: Sequence[str],
    size: int,
    num_ranges: int,
    *extra_cols: Column | str,
) -> tuple[Column, list[Row]]:
    """Return a sort key for ``order`` and boundary rows (key, ``extra_cols``) for even ranges."""
    sort_key = concat_ws(" ", *(_encode_sort_key(rows, name) for name in order))
    if num_ranges < 2:
        return sort_key, []
    stride = size // (num_ranges * _SAMPLES_PER_RANGE) + 1
    sampled_df = rows.filter(pmod(xxhash64(*order), lit(stride)) == 0)
    # Safe to collect: a few dozen rows per shuffle partition.
    sample = sorted(
        sampled_df.select(sort_key, *extra_cols).collect(), key=itemgetter(0)
    )
    bound_indices = {len(sample) * i // num_ranges for i in range(num_ranges)} - {0}
    return sort_key, [sample[index] for index in sorted(bound_indices)]


def _encode_sort_key(rows: DataFrame, name: str) -> Column:
    """Encode a string, integer or timestamp column as order-preserving hex, with nulls first."""
    column = col(name)
    dtype = dict(rows.dtypes)[name]
    if dtype != "string":
        long_value = (
            epoch_seconds(column) if dtype == "timestamp_ntz" else column.cast("bigint")
        )
        return coalesce(lpad(F.hex(long_value.bitwiseXOR(-(2**63))), 16, "0"), lit(""))
    return coalesce(F.hex(column), lit(""))


def _range_index(key: Column, bounds: Sequence[Row]) -> Column:
    """Count the bounds that are less than or equal to ``key``, using binary search."""
    if not bounds:
        return lit(0)
    bound_keys = split(lit(",".join(bound[0] for bound in bounds)), ",")
    steps = lit([2**power for power in reversed(range(len(bounds).bit_length()))])

    def binary_search(target: Column) -> Column:
        return aggregate(
            steps,
            lit(0),
            lambda low, step: when(
                get(bound_keys, low + step - 1) <= target, low + step
            ).otherwise(low),
        )

    return transform(array(key), binary_search)[0]


def _join_prefix_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    position: Column,
    block_aggs: Mapping[str, Column],
    merge_fn: Callable[[str], Column],
    block: Column | None = None,
) -> tuple[DataFrame, WindowSpec]:
    """Return rows joined to the merged aggregates of their key's earlier blocks, and a block window.

    The join and the window use the same keys, so the rows are shuffled only once.
    """
    blocked_df = rows.withColumn(
        "_block", floor(position / BLOCK_ROWS) if block is None else block
    )
    preceding_window = (
        Window.partitionBy(*key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_df = (
        blocked_df.groupBy(*key, "_block")
        .agg(*(agg_expr.alias(name) for name, agg_expr in block_aggs.items()))
        .withColumns(
            {name: merge_fn(name).over(preceding_window) for name in block_aggs}
        )
    )
    joined_df = blocked_df.join(prefix_df.hint("shuffle_hash"), [*key, "_block"])
    return joined_df, Window.partitionBy(*key, "_block").orderBy(position)
