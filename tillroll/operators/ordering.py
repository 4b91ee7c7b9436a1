"""Exact row positions and running totals without a single-partition sort.

A window over a whole table or a very large group runs in one task. Here the rows are instead
range-partitioned by the sort order. Only the partition totals are accumulated across the table;
a row's running total is its partition's offset plus a window sum within that partition.

The sort key must be unique within each group, since ties cannot be split across partitions.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tillroll.sources.workspace import checkpoint

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row index in this many low bits, below the partition ID.
_ROW_BITS = 33


def running_totals(
    df: DataFrame, order: SortOrder, weights: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<weight>_before`` and ``<weight>_total`` for each non-null weight column.

    These are the sums over the group's preceding rows and over the whole group, respectively.
    """
    # Wrap the grouping keys in a struct to make the join null-safe.
    group_key = struct(*by) if by else lit(0)
    partition_key = struct(
        group_key.alias("group"), spark_partition_id().alias("number")
    )
    partitioned = _slice(df, [*by, *order], partition_key)

    group_window = Window.partitionBy("_slice.group")
    offsets = (
        partitioned.groupBy("_slice")
        .agg(*[F.sum(w).alias(w) for w in weights])
        .select(
            "_slice",
            *[
                _sum_before(w, "_slice.group", ["_slice.number"]).alias(f"_{w}")
                for w in weights
            ],
            *[F.sum(w).over(group_window).alias(f"{w}_total") for w in weights],
        )
    )
    if not by:
        # Safe to broadcast: without groups there is at most one row per shuffle partition.
        offsets = broadcast(offsets)
    prefix_sums = {
        f"{w}_before": col(f"_{w}") + _sum_before(w, "_slice", order) for w in weights
    }
    offset_cols = [f"_{w}" for w in weights]
    return (
        partitioned.join(offsets, "_slice")
        .withColumns(prefix_sums)
        .drop("_slice", *offset_cols)
    )


def collect_rows_at_positions(
    df: DataFrame, order: SortOrder, get_positions: Callable[[int], Iterable[int]]
) -> list[Row]:
    """Collect the rows at a few zero-based positions, given by ``get_positions(row_count)``.

    Only the range partitions containing a requested position are sorted, each one locally.
    """
    partitioned = _slice(df, order, spark_partition_id())
    partition_sizes = sorted(partitioned.groupBy("_slice").count().collect())
    *offsets, total = accumulate((size for _, size in partition_sizes), initial=0)

    def to_row_id(position: int) -> int:
        index = bisect_right(offsets, position) - 1
        return (
            (partition_sizes[index]["_slice"] << _ROW_BITS) + position - offsets[index]
        )

    target_ids = {
        to_row_id(position)
        for position in get_positions(total)
        if 0 <= position < total
    }
    return (
        partitioned.filter(
            col("_slice").isin({row_id >> _ROW_BITS for row_id in target_ids})
        )
        .sortWithinPartitions(*order)
        .withColumn("_row_id", monotonically_increasing_id())
        .filter(col("_row_id").isin(target_ids))
        .select(*df.columns)
        .collect()
    )


def _slice(df: DataFrame, order: SortOrder, partition_key: Column) -> DataFrame:
    # Range boundaries are sampled and vary between evaluations. Checkpoint so that offsets and
    # rows stay consistent even if executors are lost in between.
    return checkpoint(df.repartitionByRange(*order).withColumn("_slice", partition_key))


def _sum_before(weight: str, partition: str, order: SortOrder) -> Column:
    window = (
        Window.partitionBy(partition)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight).over(window) - col(weight)
