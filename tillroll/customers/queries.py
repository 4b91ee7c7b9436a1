"""RFM score and segment queries over the tables in a data directory.

``rfm_metrics`` measures recency from today unless given a run date, as do the operators and the
CLI. The other functions are year-end close reports and default to ``RUN_DATE``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.customers import metrics, segments
from tillroll.customers.scoring import SCORE_COLUMNS, with_approx_scores, with_scores
from tillroll.defaults import RUN_DATE
from tillroll.functions.money import decimals_as_doubles
from tillroll.functions.periods import shift_months
from tillroll.sources.catalog import (
    CUSTOMERS,
    ITEMS,
    LEDGER,
    ORDERS,
    SEGMENTS,
    read_table,
    read_tables,
)


def rfm_metrics(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Return RFM metrics for each known customer with sales, as of today by default."""
    return decimals_as_doubles(_load_rfm_metrics(spark, data_dir, run_date))


def rfm_metrics_at_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM metrics as of the first day after the year-end close."""
    return rfm_metrics(spark, data_dir, RUN_DATE)


def rfm_scores(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return exact quintile scores per customer, ranking all three metrics in descending order."""
    scored = with_scores(_load_rfm_metrics(spark, data_dir, run_date))
    return scored.select("customer_id", *SCORE_COLUMNS, "rfm_score")


def rfm_segments(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the segment of each customer whose RFM score is in the segment lookup table."""
    scored = with_scores(_load_rfm_metrics(spark, data_dir, run_date))
    segmented = segments.with_segment(scored, read_table(spark, data_dir, SEGMENTS))
    return segmented.select("customer_id", "segment")


def rfm_segments_high_is_best(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return RFM scores and segments, with 5 as the best score for all three metrics."""
    scored = with_scores(
        _load_rfm_metrics(spark, data_dir, run_date), high_is_best=True
    )
    segmented = segments.with_segment(scored, read_table(spark, data_dir, SEGMENTS))
    return segmented.select("customer_id", "rfm_score", "segment")


def rfm_champions(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    segment: str = segments.BEST_SEGMENT,
) -> DataFrame:
    """Return the customers in the given segment (Champions by default)."""
    customer_metrics = _load_rfm_metrics(spark, data_dir, run_date)
    return segments.customers_in_segment(
        customer_metrics, read_table(spark, data_dir, SEGMENTS), segment
    )


def rfm_segment_summary(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return customer count, mean recency, mean frequency and revenue per segment."""
    segment_lookup = read_table(spark, data_dir, SEGMENTS)
    summary = segments.segment_summary(
        _load_rfm_metrics(spark, data_dir, run_date), segment_lookup
    )
    return decimals_as_doubles(summary)


def rfm_segment_migration(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, months: int = 12
) -> DataFrame:
    """Count customers per segment transition over the given months before the run date."""
    tables = read_tables(spark, data_dir, CUSTOMERS, LEDGER, SEGMENTS)
    return segments.segment_migration(
        *tables, shift_months(run_date, -months), run_date
    )


def approx_rfm_scores(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Score customers using approximate quintile boundaries, so tied values get the same score."""
    complete_metrics = metrics.compute_complete_metrics(
        read_table(spark, data_dir, LEDGER), run_date
    )
    return decimals_as_doubles(with_approx_scores(complete_metrics))


def shop_user_rfm(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return RFM metrics, score and segment per online shop buyer, with 555 as the best score."""
    orders, items, segment_lookup = read_tables(
        spark, data_dir, ORDERS, ITEMS, SEGMENTS
    )
    user_metrics = metrics.compute_shop_user_metrics(orders, items, run_date)
    scored = with_scores(user_metrics, "user_id", high_is_best=True)
    segmented = segments.with_segment(scored, segment_lookup, "left")
    return decimals_as_doubles(
        segmented.select(*user_metrics.columns, "rfm_score", "segment")
    )


def _load_rfm_metrics(
    spark: SparkSession, data_dir: str, run_date: date | None
) -> DataFrame:
    return metrics.rfm_metrics(
        *read_tables(spark, data_dir, CUSTOMERS, LEDGER), run_date
    )
