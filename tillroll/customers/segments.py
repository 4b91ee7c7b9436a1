"""Segment lookup by RFM score, and segment-level reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from tillroll.customers.metrics import rfm_metrics
from tillroll.customers.scoring import with_scores
from tillroll.operators.joins import lookup_join

BEST_SEGMENT = "Champions"


def with_segment(
    scored: DataFrame, segment_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Look up ``segment`` by ``rfm_score``. Unmatched rows are dropped unless ``how="left"``."""
    score_to_segment = segment_lookup.select(
        col("scores").alias("rfm_score"), "segment"
    )
    return lookup_join(scored, score_to_segment, "rfm_score", how)


def customers_in_segment(
    metrics: DataFrame, segment_lookup: DataFrame, segment: str = BEST_SEGMENT
) -> DataFrame:
    """Score all customers and return those in the given segment."""
    segmented = with_segment(with_scores(metrics), segment_lookup)
    return segmented.filter(col("segment") == segment).select("customer_id", "segment")


def segment_summary(metrics: DataFrame, segment_lookup: DataFrame) -> DataFrame:
    """Return customer count, mean recency, mean frequency and total spend per segment.

    The best score is 555. Customers with unmatched scores are grouped under a null segment.
    """
    return (
        with_segment(with_scores(metrics, high_is_best=True), segment_lookup, "left")
        .groupBy("segment")
        .agg(
            count("*").alias("customers"),
            avg("r").alias("mean_r"),
            avg("f").alias("mean_f"),
            F.sum("m").alias("total_m"),
        )
    )


def segment_migration(
    customers: DataFrame,
    lines: DataFrame,
    segment_lookup: DataFrame,
    from_date: date,
    to_date: date,
) -> DataFrame:
    """Count customers per segment transition between two dates.

    Scores for each date use only the ledger lines before it, with 555 as the best score. Customers
    with no lines before ``from_date`` start as ``new``; unmatched scores are labelled ``unlisted``.
    """

    def get_segments_as_of(as_of_date: date, output_col: str) -> DataFrame:
        metrics = rfm_metrics(
            customers, lines.filter(col("order_date") < as_of_date), as_of_date
        )
        scored = with_scores(metrics, high_is_best=True)
        return with_segment(scored, segment_lookup, "left").select(
            "customer_id", coalesce("segment", lit("unlisted")).alias(output_col)
        )

    return (
        get_segments_as_of(to_date, "to_segment")
        .join(get_segments_as_of(from_date, "from_segment"), "customer_id", "left")
        .fillna({"from_segment": "new"})
        .groupBy("from_segment", "to_segment")
        .agg(count("*").alias("customers"))
    )
