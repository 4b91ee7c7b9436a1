"""Exact statistics of a numeric column, for a whole table or per group.

All statistics are computed from :func:`value_counts`, so the input is scanned once and very
frequent values do not skew the shuffle.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    every,
    floor,
    lit,
    sqrt,
    try_divide,
    try_multiply,
    try_sum,
    when,
)
from pyspark.sql.types import DataType, DecimalType, IntegralType

from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Accuracy of approximate quantiles: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each distinct non-null ``value`` of a column and its ``frequency``, per group."""
    return (
        df.groupBy(*by, col(column).alias("value")).agg(
            count(column).alias("frequency")
        )
        # Filtering on the value would be pushed down and evaluate a derived column twice.
        .filter(col("frequency") > 0)
    )


def quantiles(
    counts: DataFrame, probabilities: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact quantiles from value counts, with one column per named probability.

    Quantile ``p`` of ``n`` values is at zero-based position ``p * (n - 1)``, interpolated
    linearly. Spark's ``percentile`` is equivalent but holds all distinct values in one task.
    Integer and decimal inputs produce decimal results, so comparisons against them are exact.
    """
    cumulative = running_totals(counts, ["value"], ["frequency"], by)

    def value_at(position: Column) -> Column:
        return F.max(when(col("frequency_before") <= position, col("value")))

    def interpolate(probability: float) -> Column:
        position = _decimal_literal(probability) * (col("frequency_total") - 1)
        upper_weight = F.max(position % 1)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return (1 - upper_weight) * lower + upper_weight * upper

    return cumulative.groupBy(*by).agg(
        *[interpolate(p).alias(name) for name, p in probabilities.items()]
    )


def with_fences(quartiles: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Add ``iqr`` and the Tukey fences ``min_value`` and ``max_value`` from ``q1`` and ``q3``."""
    iqr = col("q3") - col("q1")
    return quartiles.withColumns(
        {
            "iqr": iqr,
            "min_value": col("q1") - _decimal_literal(iqr_multiplier) * iqr,
            "max_value": col("q3") + _decimal_literal(iqr_multiplier) * iqr,
        }
    )


def box_plot_stats(
    counts: DataFrame, iqr_multiplier: float = 1.5, by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact quartiles and Tukey fences from value counts."""
    return with_fences(quantiles(counts, QUARTILES, by), iqr_multiplier)


def zscore_bounds(
    counts: DataFrame, threshold: float, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``stddev`` and z-score outlier bounds from value counts.

    A value is more than ``threshold`` standard deviations from the mean if and only if it is below
    ``low`` or above ``high``. Both are null unless ``stddev`` is positive. ``total`` is the exact
    sum. Nullable grouping keys must be wrapped in a struct.

    Values must be integers or decimals with a scale of at most 3. They are centred on their rounded
    mean before squaring to avoid catastrophic cancellation. Floating-point error can still
    misclassify a value exactly on the threshold, so each bound is estimated with doubles and then
    corrected with decimal arithmetic, provided that fits in 38 digits of precision.
    """
    scale = _get_decimal_scale(counts.schema["value"].dataType)
    decimal_type = DecimalType(38, scale)
    value = col("value").cast(decimal_type)
    frequency = col("frequency")
    rounded_mean = (F.sum(value * frequency) / F.sum(frequency)).cast(decimal_type)
    means = counts.groupBy(*by).agg(rounded_mean.alias("centre"))
    with_mean = (
        lookup_join(counts, means, by)
        if by
        else counts.withColumn("centre", means.scalar())
    )
    deviation = value - col("centre")
    weighted_square = _product(deviation, deviation, frequency)
    sums = with_mean.groupBy(*by).agg(
        F.sum(frequency).alias("n"),
        F.sum(value * frequency).alias("total"),
        F.max("centre").alias("centre"),
        F.sum(deviation * frequency).alias("offsets"),
        F.sum(F.pow(deviation, 2) * frequency).alias("squares"),
        when(every(weighted_square.isNotNull()), try_sum(weighted_square)).alias(
            "exact_squares"
        ),
    )

    # "spread" is the variance scaled by n * (n - 1), which avoids division.
    n = col("n")
    deviation_sum = col("offsets")
    scaled_variance = col("spread")
    moments = sums.withColumns(
        {
            "mean": col("total").cast("double") / n,
            "stddev": sqrt(
                try_divide(col("squares") - F.pow(deviation_sum, 2) / n, n - 1)
            ),
            "spread": _product(n, col("exact_squares"))
            - _product(deviation_sum, deviation_sum),
        }
    )

    def compute_bound(sign: int) -> Column:
        estimate = deviation_sum.cast("double") / n + sign * threshold * col("stddev")
        candidate = estimate.cast(decimal_type)
        distance = sign * (_product(n, candidate) - deviation_sum)
        threshold_squared = Fraction(str(threshold)) ** 2
        is_outlier = (distance > 0) & (
            _product(distance, distance, n - 1, lit(threshold_squared.denominator))
            > _product(scaled_variance, n, lit(threshold_squared.numerator))
        )
        is_outlier = coalesce(is_outlier, sign * (candidate - estimate) > 0)
        correction = when(is_outlier, lit(sign * Decimal(1).scaleb(-scale))).otherwise(
            0
        )
        return when(col("stddev") > 0, col("centre") + candidate - correction)

    return moments.select(
        *by,
        n,
        "total",
        "mean",
        "stddev",
        compute_bound(-1).alias("low"),
        compute_bound(1).alias("high"),
    )


def _decimal_literal(number: float) -> Column:
    return lit(Decimal(str(number)))


def _product(*factors: Column) -> Column:
    """Multiply the factors exactly, returning null on overflow."""
    return reduce(try_multiply, factors)


def _get_decimal_scale(data_type: DataType) -> int:
    if isinstance(data_type, IntegralType):
        return 0
    if isinstance(data_type, DecimalType) and data_type.scale <= 3:
        return data_type.scale
    raise TypeError(
        f"Round {data_type.simpleString()} values to a decimal of up to three places first"
    )
