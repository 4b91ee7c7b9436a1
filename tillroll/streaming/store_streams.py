"""Streaming jobs on the store's raw order lines.

Each function starts its queries in a :class:`StreamJob` and returns a function that reads the
current result.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, year

from tillroll.functions.money import ratio
from tillroll.functions.periods import in_period
from tillroll.operators.distribution import value_counts, zscore_bounds
from tillroll.operators.joins import lookup_join
from tillroll.operators.outliers import is_outside
from tillroll.sources import files
from tillroll.sources.saved import SavedTables, apply_once
from tillroll.sources.workspace import cached
from tillroll.store.cleaning import (
    QUANTITY,
    REQUIRED,
    cast_columns,
    cast_with_raw_text,
    typed,
)
from tillroll.store.revenue import line_amount
from tillroll.streaming.job import Reader, StreamJob

_ACCEPTED = "accepted"
_QUARANTINE = "quarantine"
_SUMMARY_INPUT_SCHEMA = "outcome string, orderdate string, sales string"
_ALERTS_SCHEMA = (
    "ordernumber string, orderlinenumber string, productline string, quantityordered int, "
    "z_score double"
)


def ingest_store_lines(job: StreamJob, raw: DataFrame) -> Reader:
    """Append valid lines to ``accepted`` as typed rows, and the rest to ``quarantine`` as raw text.

    A quarantined line's ``outcome`` names the first required column that is missing or malformed.
    The result summarizes both tables by outcome and year.
    """

    def route_batch(tables: SavedTables, batch_df: DataFrame) -> None:
        with cached(_with_outcome(batch_df)) as lines_df:
            is_accepted = col("outcome") == _ACCEPTED
            tables.append(lines_df.filter(is_accepted).select(*raw.columns), _ACCEPTED)
            tables.append(
                lines_df.filter(~is_accepted).select("raw_text.*", "outcome"),
                _QUARANTINE,
            )

    open_tables = job.merge(raw, "store_lines", route_batch)

    def read_summary() -> DataFrame:
        tables = open_tables()
        accepted_df = tables.read(_ACCEPTED, or_empty=_SUMMARY_INPUT_SCHEMA).withColumn(
            "outcome", lit(_ACCEPTED)
        )
        return _summarize_outcomes(accepted_df).unionByName(
            _summarize_outcomes(
                tables.read(_QUARANTINE, or_empty=_SUMMARY_INPUT_SCHEMA)
            )
        )

    return read_summary


def alert_on_quantities(
    job: StreamJob,
    raw: DataFrame,
    history: DataFrame,
    since: date,
    threshold: float = 3,
) -> Reader:
    """Append lines dated ``since`` or later whose quantity is an outlier for their product line.

    The baseline is the mean and standard deviation of the quantities in ``history`` dated before
    ``since``. It is saved on the first run, so that a restart uses the same baseline.
    """

    def build_baseline(tables: SavedTables) -> None:
        prior_lines_df = _parse_quantity_readings(history).filter(
            in_period("orderdate", None, since)
        )
        bounds_df = zscore_bounds(
            value_counts(prior_lines_df, QUANTITY, ["line"]), threshold, ["line"]
        )
        tables.replace(bounds_df.filter(col("stddev") > 0))

    step_id = f"{threshold} deviations, before {since}"
    baseline_df = apply_once(
        job.spark, files.join(job.folder, "norms"), step_id, build_baseline
    ).read()
    z_score = ratio(col(QUANTITY) - col("mean"), col("stddev"))
    columns = ["ordernumber", "orderlinenumber", "productline", QUANTITY]

    def append_alerts(tables: SavedTables, batch_df: DataFrame) -> None:
        is_outlier = is_outside(QUANTITY, col("low"), col("high"))
        outliers_df = lookup_join(batch_df, baseline_df, "line").filter(is_outlier)
        tables.append(outliers_df.select(*columns, z_score.alias("z_score")))

    recent_lines_df = (
        _parse_quantity_readings(raw)
        .filter(in_period("orderdate", since, None))
        .select("line", *columns)
    )
    open_tables = job.merge(recent_lines_df, "alerts", append_alerts)
    return lambda: open_tables().read(or_empty=_ALERTS_SCHEMA)


def _with_outcome(raw: DataFrame) -> DataFrame:
    first_invalid_column = coalesce(
        *[when(col(column).isNull(), column) for column in REQUIRED]
    )
    return cast_with_raw_text(raw).withColumns(
        {
            "outcome": coalesce(first_invalid_column, lit(_ACCEPTED)),
            "raw_text": when(first_invalid_column.isNotNull(), col("raw_text")),
        }
    )


def _summarize_outcomes(lines_df: DataFrame) -> DataFrame:
    return lines_df.groupBy(
        "outcome", year(typed(lines_df, "orderdate")).alias("year_id")
    ).agg(
        count("*").alias("row_count"),
        F.sum(line_amount(lines_df)).cast("double").alias("revenue"),
    )


def _parse_quantity_readings(raw: DataFrame) -> DataFrame:
    # Wrap the product line in a struct to make the join key null-safe.
    return cast_columns(raw, QUANTITY, "orderdate").withColumn(
        "line", struct("productline")
    )
