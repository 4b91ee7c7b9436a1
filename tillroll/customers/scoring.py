"""Quintile scores for recency, frequency and monetary value (RFM)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, percentile_approx

from tillroll.operators.distribution import QUANTILE_ACCURACY
from tillroll.operators.ranking import with_tiles
from tillroll.sources.workspace import checkpoint

SCORE_COLUMNS = ("r_score", "f_score", "m_score")


def with_scores(
    metrics: DataFrame,
    key: str = "customer_id",
    tiles: int = 5,
    high_is_best: bool = False,
) -> DataFrame:
    """Add the three exact scores and their concatenation, ``rfm_score``.

    Customers are ranked into ``tiles`` equal-sized buckets per metric. Nulls sort first, and ties
    are broken by ``key`` to keep scores deterministic. By default all three metrics are ranked in
    descending order, so the best customers score ``511``. With ``high_is_best`` they score
    ``555``, as most segment tables assume.
    """
    sign = 1 if high_is_best else -1
    sort_exprs = dict(zip(SCORE_COLUMNS, (-col("r"), sign * col("f"), sign * col("m"))))
    scored = with_tiles(metrics, sort_exprs, key, tiles)
    return scored.withColumn(
        "rfm_score", concat(*[col(c).cast("string") for c in SCORE_COLUMNS])
    )


def with_approx_scores(metrics: DataFrame, tiles: int = 5) -> DataFrame:
    """Score non-null metrics using approximate quantile boundaries; higher scores are better.

    Customers are not ranked, so tied values get the same score and bucket sizes may be uneven.
    """
    metrics = checkpoint(metrics)
    metric_exprs = [expr.cast("double") for expr in (-col("r"), col("f"), col("m"))]
    probabilities = [i / tiles for i in range(1, tiles)]
    boundaries = metrics.agg(
        *[
            percentile_approx(expr, probabilities, QUANTILE_ACCURACY)
            for expr in metric_exprs
        ]
    ).first()

    def compute_score(expr: Column, thresholds: list[float] | None) -> Column:
        return sum(
            ((expr > threshold).cast("int") for threshold in thresholds or []), lit(1)
        )

    return metrics.withColumns(
        dict(zip(SCORE_COLUMNS, map(compute_score, metric_exprs, boundaries)))
    )
