"""Data quality checks for missing, malformed and duplicate values in the raw, all-string export."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    length,
    lit,
    min_by,
    struct,
    trim,
    when,
)

from tillroll.functions.money import sum_or_zero
from tillroll.functions.parsing import is_not_blank
from tillroll.store.cleaning import PARSERS, REQUIRED, cast_columns, split_contact_name


def null_blank_counts(lines: DataFrame, columns: Sequence[str] = REQUIRED) -> DataFrame:
    """Return one row with the count of null or empty values per column, as ``<column>_nb``.

    Whitespace-only values are not counted. The counts are null if the input is empty.
    """

    def is_missing(column: str) -> Column:
        return col(column).isNull() | (col(column).cast("string") == "")

    return lines.agg(
        *[F.sum(is_missing(c).cast("int")).alias(f"{c}_nb") for c in columns]
    )


def cast_report(raw: DataFrame) -> DataFrame:
    """Count the valid, null, blank and malformed values in each column to be cast.

    A column is ``castable`` if a strict cast would succeed; nulls are allowed.
    ``first_malformed`` is the lexicographically smallest malformed value, included as a sample.
    """

    def build_column_stats(column: str) -> Column:
        raw_value = col(column)
        is_valid = col(f"{column}_is_valid")
        is_malformed = is_not_blank(raw_value) & ~is_valid
        return struct(
            lit(column).alias("column_name"),
            count_if(is_valid).alias("valid_rows"),
            count_if(raw_value.isNull()).alias("null_rows"),
            count_if(trim(raw_value) == "").alias("blank_rows"),
            count_if(is_malformed).alias("malformed_rows"),
            F.min(when(is_malformed, raw_value)).alias("first_malformed"),
        )

    valid_flags = {
        f"{c}_is_valid": parse(col(c)).isNotNull() for c, parse in PARSERS.items()
    }
    return (
        raw.withColumns(valid_flags)
        .agg(array(*map(build_column_stats, PARSERS)).alias("findings"))
        .select(inline("findings"))
        .withColumn("castable", col("blank_rows") + col("malformed_rows") == 0)
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Profile each string column: null, empty, padded and distinct counts, max length and mode.

    All columns are profiled in one scan and one large shuffle. Ties for the mode resolve to the
    smallest value.
    """
    grouped = raw.unpivot([], raw.columns, "column_name", "value").groupBy(
        "column_name", "value"
    )
    # A zero-count row keeps each column in the profile even if the table is empty.
    placeholders = raw.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(raw.columns)), lit(None), lit(0)
    )
    value, count = col("value"), col("count")

    def count_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, count))

    return (
        grouped.count()
        .union(placeholders)
        .groupBy("column_name")
        .agg(
            count_where(value.isNull()).alias("null_rows"),
            count_where(value == "").alias("empty_rows"),
            count_where(value.startswith(" ") | value.endswith(" ")).alias(
                "padded_rows"
            ),
            F.count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            min_by(value, when(value.isNotNull(), struct(-count, value))).alias(
                "top_value"
            ),
            F.max(when(value.isNotNull(), count).otherwise(0)).alias("top_rows"),
        )
    )


def find_duplicate_line_keys(raw: DataFrame) -> DataFrame:
    """Return the duplicate order line keys, each with its number of distinct ``versions``.

    Order and line numbers are compared as integers, the other columns as raw strings. One version
    means exact duplicates; keys with more are flagged as ``conflicting``.
    """
    key_columns = ["ordernumber", "orderlinenumber"]
    # Exclude null keys inside the count, because a filter would parse every key a second time.
    has_key = col("ordernumber").isNotNull() & col("orderlinenumber").isNotNull()
    return (
        cast_columns(raw, *key_columns)
        .groupBy(*raw.columns)
        .agg(count_if(has_key).alias("copies"))
        .groupBy(*key_columns)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("versions"))
        .filter(col("row_count") > 1)
        .withColumn("conflicting", col("versions") > 1)
    )


def contact_directory(raw: DataFrame) -> DataFrame:
    """Return each normalised contact name with its line count and number of ``spellings``.

    Spellings that differ only in case or padding are merged into one contact. Lines are aggregated
    first, so each spelling is normalised only once.
    """
    return (
        raw.filter(col("contactfullname").isNotNull())
        .groupBy("contactfullname")
        .count()
        .transform(split_contact_name, lower_rest=True, trim=True)
        .groupBy("contactlastname", "contactfirstname")
        .agg(F.sum("count").alias("line_count"), F.count("*").alias("spellings"))
    )
