"""Transformations that turn the raw, all-string export into the clean table."""

from collections.abc import Callable, Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    format_string,
    month,
    quarter,
    raise_error,
    struct,
    to_date,
    when,
    year,
)
from pyspark.sql.types import StringType

from tillroll.functions.names import capitalise, split_once
from tillroll.functions.parsing import (
    is_not_blank,
    parse_double,
    parse_int,
    parse_timestamp,
)
from tillroll.operators.outliers import drop_iqr_outliers, replace_zscore_outliers

Parsers = Mapping[str, Callable[[Column], Column]]
Treatment = Literal["zscore", "iqr"]

QUANTITY = "quantityordered"

# Parser for each column whose target type is not string, in schema order.
PARSERS: Parsers = {
    "ordernumber": parse_int,
    "quantityordered": parse_int,
    "priceeach": parse_double,
    "orderlinenumber": parse_int,
    "sales": parse_double,
    "orderdate": parse_timestamp,
    "msrp": parse_int,
}

# Columns that must be populated for an order line to be usable.
REQUIRED = (
    "ordernumber",
    "quantityordered",
    "priceeach",
    "orderlinenumber",
    "sales",
    "orderdate",
)

OUTLIER_TREATMENTS = {"zscore": replace_zscore_outliers, "iqr": drop_iqr_outliers}
DEFAULT_OUTLIER_THRESHOLDS = {"zscore": 2, "iqr": 1.5}


def is_string_column(lines: DataFrame, column: str) -> bool:
    """Return whether a column has string type."""
    return isinstance(lines.schema[column].dataType, StringType)


def typed(lines: DataFrame, column: str, parsers: Parsers = PARSERS) -> Column:
    """Return a column as its target type, parsing it only if it is still a string."""
    return (
        parsers[column](col(column)) if is_string_column(lines, column) else col(column)
    )


def cast_columns(
    lines: DataFrame, *columns: str, strict: bool = False, parsers: Parsers = PARSERS
) -> DataFrame:
    """Cast the given columns, by default all that have a parser, to their target types.

    Unparseable values, including blanks, become null. With ``strict``, they fail the job instead.
    """

    def cast(column: str) -> Column:
        value = typed(lines, column, parsers)
        if not strict:
            return value
        cast_error = raise_error(format_string(f"Cannot retype {column}: '%s'", column))
        return coalesce(value, when(col(column).isNotNull(), cast_error))

    return lines.withColumns({column: cast(column) for column in columns or parsers})


def cast_with_raw_text(raw: DataFrame) -> DataFrame:
    """Cast permissively and preserve each row's original values in the ``raw_text`` struct."""
    return cast_columns(raw.withColumn("raw_text", struct(*raw.columns)))


def cast_and_flag_malformed(raw: DataFrame) -> DataFrame:
    """Cast permissively and list the non-blank columns that failed to parse in ``bad_columns``.

    Malformed rows retain their ``raw_text`` to avoid data loss.
    """
    bad_column_names = [
        when(col(column).isNull() & is_not_blank(col(f"raw_text.{column}")), column)
        for column in PARSERS
    ]
    return (
        cast_with_raw_text(raw)
        .withColumn("bad_columns", concat_ws(",", *bad_column_names))
        .withColumn("raw_text", when(col("bad_columns") != "", col("raw_text")))
    )


def split_contact_name(
    lines: DataFrame,
    column: str = "contactfullname",
    separator: str = "-",
    lower_rest: bool = False,
    trim: bool = False,
) -> DataFrame:
    """Add ``contactlastname`` and ``contactfirstname`` from a full name written last name first.

    The name is split on the first separator; if there is none, the first name is null. The first
    character of each part is uppercased. ``lower_rest`` lowercases the remaining characters, and
    ``trim`` strips surrounding spaces.
    """
    name_columns = ("contactlastname", "contactfirstname")
    parts = [
        F.trim(part) if trim else part for part in split_once(col(column), separator)
    ]
    split_df = lines.withColumns(dict(zip(name_columns, parts)))
    return split_df.withColumns(
        {c: capitalise(col(c), lower_rest) for c in name_columns}
    )


def add_date_parts(lines: DataFrame, column: str = "orderdate") -> DataFrame:
    """Add the calendar ``qtr_id``, ``month_id`` and ``year_id`` of the order date."""
    return (
        lines.withColumn("_day", to_date(typed(lines, column)))
        .withColumns(
            {
                "qtr_id": quarter("_day"),
                "month_id": month("_day"),
                "year_id": year("_day"),
            }
        )
        .drop("_day")
    )


def treat_outliers(
    lines: DataFrame, treatment: Treatment, limit: float | None = None
) -> DataFrame:
    """Replace quantity outliers with the mean (``zscore``) or drop their rows (``iqr``).

    ``limit`` is the z-score threshold or IQR multiplier. It defaults to the treatment's entry in
    ``DEFAULT_OUTLIER_THRESHOLDS``.
    """
    limit = DEFAULT_OUTLIER_THRESHOLDS[treatment] if limit is None else limit
    return OUTLIER_TREATMENTS[treatment](lines, QUANTITY, limit)


def clean_lines(
    raw: DataFrame,
    treatment: Treatment = "zscore",
    limit: float | None = None,
    lower_rest: bool = False,
) -> DataFrame:
    """Build the clean table: cast types, treat outliers, split contact names and add date parts."""
    return (
        cast_columns(raw)
        .transform(treat_outliers, treatment, limit)
        .transform(split_contact_name, lower_rest=lower_rest)
        .transform(add_date_parts)
    )
