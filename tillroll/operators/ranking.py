"""Dense ranking within groups and distributed ``ntile`` over a whole table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import col, dense_rank, explode, lit, struct, when

from tillroll.operators.ordering import SortOrder, collect_rows_at_positions
from tillroll.operators.partitions import small_tasks
from tillroll.sources.workspace import checkpoint


def with_dense_rank(
    df: DataFrame,
    rank_col: str,
    by: Sequence[str],
    order: SortOrder,
    top_n: int | None = None,
) -> DataFrame:
    """Dense-rank aggregated rows per group, optionally keeping the ``top_n`` ranks with all ties.

    When ``top_n`` is set, Spark drops the remaining ranks in each task before shuffling by group.
    """
    ranked = df.withColumn(
        rank_col, dense_rank().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked if top_n is None else ranked.filter(col(rank_col) <= top_n)


def with_tiles(
    df: DataFrame, measures: Mapping[str, Column], key: str, num_tiles: int = 5
) -> DataFrame:
    """Add ``ntile(num_tiles) OVER (ORDER BY measure NULLS FIRST, key)`` under each measure's name.

    ``key`` must be unique and non-null. For descending order, negate the measure.

    Spark's built-in ``ntile`` shuffles the whole table to one partition, once per measure. This
    collects only the tile boundaries, using one range shuffle for all measures, and then assigns
    tiles by comparing each row with those boundaries, without another shuffle.
    """
    with small_tasks(df.sparkSession):
        df = checkpoint(df.withColumns(dict(measures)))
        boundaries = _get_tile_boundaries(df, list(measures), key, num_tiles)
    dtypes = dict(df.dtypes)

    def assign_tile(name: str, boundaries: list[Row]) -> Column:
        # Structs compare field by field, with nulls first.
        sort_key = struct(name, key)
        boundary_flags = [
            sort_key
            >= struct(*[lit(row[c]).cast(dtypes[c]).alias(c) for c in (name, key)])
            for row in boundaries
        ]
        return sum((flag.cast("int") for flag in boundary_flags), lit(1))

    return df.withColumns(
        {name: assign_tile(name, boundaries[name]) for name in measures}
    )


def _get_tile_boundaries(
    df: DataFrame, measures: list[str], key: str, num_tiles: int
) -> dict[str, list[Row]]:
    """Return the starting row of every tile except the first, for each measure."""
    # Stack the measures so one sort covers them all. Separate columns preserve their data types.
    stacked = df.withColumn("_nth", explode(lit(list(range(len(measures)))))).select(
        "_nth",
        *[
            when(col("_nth") == i, col(name)).alias(name)
            for i, name in enumerate(measures)
        ],
        key,
    )

    def get_boundary_positions(stacked_count: int) -> list[int]:
        row_count = stacked_count // len(measures)
        tile_size, remainder = divmod(row_count, num_tiles)
        starts = [
            i * tile_size + min(i, remainder)
            for i in range(1, min(num_tiles, row_count))
        ]
        return [i * row_count + start for i in range(len(measures)) for start in starts]

    boundaries = collect_rows_at_positions(
        stacked, stacked.columns, get_boundary_positions
    )
    return {
        name: [row for row in boundaries if row["_nth"] == i]
        for i, name in enumerate(measures)
    }
