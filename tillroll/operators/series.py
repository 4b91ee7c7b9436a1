"""Time series indexed by integer day or month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, lag, lead, sequence, when


def fill_gaps(
    df: DataFrame, by: Sequence[str], period: str, first: Column, last: Column
) -> DataFrame:
    """Add zero-filled rows for each group's missing periods from ``first`` to ``last``.

    ``df`` must have at most one row per group and period, all within that range, so group size is
    bounded by the number of periods. Each row is exploded to fill the gap after it, which avoids
    joining the groups to a calendar table.
    """
    window = Window.partitionBy(*by).orderBy(period)
    start = when(lag(period).over(window).isNull(), first).otherwise(col(period))
    end = coalesce(lead(period).over(window) - 1, last)
    measures = [name for name in df.columns if name not in (*by, period)]
    is_original = col("_period") == col(period)
    return (
        df.withColumn("_periods", sequence(start, end))
        .withColumn("_period", explode("_periods"))
        .select(
            *by,
            col("_period").alias(period),
            *[
                when(is_original, col(name)).otherwise(0).alias(name)
                for name in measures
            ],
        )
    )
