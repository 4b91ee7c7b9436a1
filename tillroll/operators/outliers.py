"""Outlier detection and treatment using the interquartile range (IQR) or z-scores.

Both methods compute a lower and an upper bound in one pass. Each value is then compared with those
bounds, so rows are filtered or updated without a join or shuffle. In the IQR functions, ``reach``
is the IQR multiplier that sets the Tukey fences.
"""

from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from tillroll.operators.distribution import box_plot_stats, value_counts, zscore_bounds
from tillroll.sources.workspace import checkpoint

Limit = Column | Decimal | None

_TRIMMING_PASS_TYPE = pa.struct(
    {
        "pass_no": pa.int32(),
        "values_in": pa.int64(),
        "mean": pa.float64(),
        "stddev": pa.float64(),
        "removed": pa.int64(),
    }
)


def is_outside(column: str, low: Limit, high: Limit) -> Column:
    """Check whether a value is strictly out of bounds; false for a null value or null bounds."""
    return coalesce(~col(column).between(low, high), lit(False))


def iqr_bounds(rows: DataFrame, column: str, reach: float = 1.5) -> DataFrame:
    """Return one row with a column's exact quartiles and Tukey fences, all null if it is empty."""
    summary = box_plot_stats(value_counts(rows, column), reach)
    return summary.select("q1", "q3", "iqr", "min_value", "max_value")


def iqr_outliers(rows: DataFrame, column: str, reach: float = 1.5) -> DataFrame:
    """Return the IQR outliers with their ``side`` (low or high) and the ``fence`` they exceed."""
    bounds = iqr_bounds(rows, column, reach).first()
    is_low = col(column) < lit(bounds.min_value)
    fence = when(is_low, lit(bounds.min_value)).otherwise(lit(bounds.max_value))
    return rows.filter(
        is_outside(column, bounds.min_value, bounds.max_value)
    ).withColumns(
        {"side": when(is_low, "low").otherwise("high"), "fence": fence.cast("double")}
    )


def drop_iqr_outliers(rows: DataFrame, column: str, reach: float = 1.5) -> DataFrame:
    """Drop IQR outliers, keeping nulls and values exactly on a fence."""
    bounds = iqr_bounds(rows, column, reach).first()
    return rows.filter(~is_outside(column, bounds.min_value, bounds.max_value))


def zscore_outliers(rows: DataFrame, column: str, threshold: float = 2) -> DataFrame:
    """Return the rows whose absolute sample z-score exceeds ``threshold``, adding ``z_score``."""
    stats = zscore_bounds(value_counts(rows, column), threshold).first()
    z_score = try_divide(col(column).cast("double") - stats.mean, lit(stats.stddev))
    return rows.filter(is_outside(column, stats.low, stats.high)).withColumn(
        "z_score", z_score
    )


def replace_zscore_outliers(
    rows: DataFrame, column: str, threshold: float = 2
) -> DataFrame:
    """Replace z-score outliers with the mean of all values, outliers included, in one pass.

    The mean is rounded half away from zero to preserve the column's data type.
    """
    stats = zscore_bounds(value_counts(rows, column), threshold).first()
    if stats.low is None:
        return rows
    mean = (stats.total / stats.n).quantize(stats.total, ROUND_HALF_UP)
    replacement = lit(mean).cast(rows.schema[column].dataType)
    is_outlier = is_outside(column, stats.low, stats.high)
    return rows.withColumn(column, when(is_outlier, replacement).otherwise(col(column)))


def flag_outliers(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows that are outliers under any rule, with one flag column per rule.

    ``outside_fences`` is the IQR rule; ``over_two`` and ``over_three`` are the z-score rule with
    the conventional thresholds of 2 and 3.
    """
    counts = checkpoint(value_counts(rows, column))
    fences = box_plot_stats(counts).first()
    two_sigma = zscore_bounds(counts, 2).first()
    three_sigma = zscore_bounds(counts, 3).first()
    flagged = rows.withColumns(
        {
            "outside_fences": is_outside(column, fences.min_value, fences.max_value),
            "over_two": is_outside(column, two_sigma.low, two_sigma.high),
            "over_three": is_outside(column, three_sigma.low, three_sigma.high),
        }
    )
    return flagged.filter(col("outside_fences") | col("over_two"))


def trim_until_stable(rows: DataFrame, column: str, threshold: float = 3) -> DataFrame:
    """Iteratively remove z-score outliers until none remain, and return statistics for each pass.

    Large outliers inflate the standard deviation and mask smaller ones in a single pass. The input
    is scanned once; every pass runs on its value counts. The result has the columns ``pass_no``,
    ``values_in``, ``mean``, ``stddev`` and ``removed``.
    """
    counts = checkpoint(value_counts(rows, column))
    stats = zscore_bounds(counts, threshold).first()
    low, high = stats.low, stats.high
    passes = []
    while stats.n:
        next_stats = stats
        if stats.low is not None:
            low = max(low, stats.low)
            high = min(high, stats.high)
            next_stats = zscore_bounds(
                counts.filter(col("value").between(low, high)), threshold
            ).first()
        num_removed = stats.n - (next_stats.n or 0)
        passes.append((len(passes) + 1, stats.n, stats.mean, stats.stddev, num_removed))
        if num_removed == 0:
            break
        stats = next_stats
    summary = pa.Table.from_struct_array(pa.array(passes, _TRIMMING_PASS_TYPE))
    return rows.sparkSession.createDataFrame(summary)
