"""Generate co-purchase candidates for each user's top recommendations, using threshold pruning.

A best seller's buyers and co-purchased products both grow with the dataset, so joining them has
quadratic cost. Most of those links are too weak to affect the result and can be pruned.

The popularity rankings alone give each user a threshold, ``bar``: a lower bound on the weight of
their last recommendation. If the user bought ``size`` products, popularity contributes at most
``size * share_of_chart + prior * share_of_all`` to a candidate, and at most ``size`` links must
cover the gap to the threshold, ``lack``. Links that each contribute less than ``lack / (2 * size)``
cover less than half of the gap, so strong links must cover the other half. Only strong links are
therefore joined up front, and weak links are looked up afterwards for the few candidates that
remain. The result is exact: no recommendation is lost, and its weight includes every link.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    xxhash64,
)

from tillroll.models.product_model import OVERALL, ProductModel
from tillroll.operators.joins import HotKeyDetector, salted_join, lookup_join
from tillroll.operators.partitions import task_count_by_rows, task_count
from tillroll.operators.totals import sum_by_key
from tillroll.sources.workspace import (
    checkpoint,
    run_with_compressed_checkpoints,
    checkpoint_with_stats,
)

# Lower the threshold slightly so that rounding errors cannot prune a borderline link.
_ROUNDING_TOLERANCE = 1e-9

# All weaker strengths, including zero, are capped at this level.
_MAX_LEVEL = 40

# Process users in up to this many batches, so that only one batch's pairs are on disk at a time.
_MAX_PASSES = 4

_CANDIDATE_KEY = ["user_id", "companion_id"]
_LINK_KEY = ["product_id", "companion_id"]


def contending_companions(
    bought: DataFrame, bars: DataFrame, model: ProductModel, prior: float, pull: float
) -> DataFrame:
    """Return unpurchased candidates as ``user_id``, ``product_id`` and total ``affinity``.

    Includes every co-purchased product whose weight reaches the user's highest threshold (``bar``).
    Nothing is pruned for users without a row in ``bars``. ``pull`` is the affinity weight.
    """
    links = checkpoint_with_stats(_get_links_with_levels(model, prior, pull))
    sources = checkpoint(_get_source_products(bought, bars, links))
    num_batches = min(task_count_by_rows(sources), _MAX_PASSES)
    batch_filters = [
        pmod(xxhash64("user_id"), num_batches) == i for i in range(num_batches)
    ]
    batch_results = [
        run_with_compressed_checkpoints(
            _compute_total_affinities,
            sources.filter(in_batch),
            links,
            bought.filter(in_batch),
            prior,
            pull,
        )
        for in_batch in batch_filters
    ]
    return reduce(DataFrame.unionByName, batch_results)


def _compute_total_affinities(
    sources: DataFrame, links: DataFrame, bought: DataFrame, prior: float, pull: float
) -> DataFrame:
    candidates = checkpoint(
        _get_strong_link_candidates(sources, links, bought, prior, pull)
    )
    strong_affinities = candidates.select(*_CANDIDATE_KEY, "affinity")
    totals = sum_by_key(
        _CANDIDATE_KEY, strong_affinities, _get_weak_links(candidates, sources, links)
    )
    return totals.withColumnRenamed("companion_id", "product_id")


def _strength_level(strength: Column) -> Column:
    """Bucket a strength as ``floor(-log2(strength))``. Higher levels are weaker."""
    return floor(-log2(greatest(strength, lit(0.5**_MAX_LEVEL)))).cast("int")


def _get_links_with_levels(model: ProductModel, prior: float, pull: float) -> DataFrame:
    """Return links to catalogue products with their level. Strength < ``bar / size`` is weak."""
    shares = model.charts.filter(col("chart") != OVERALL).select(
        col("product_id").alias("companion_id"), "share_of_chart", "share_of_all"
    )
    popularity_weight = col("share_of_chart") + prior * col("share_of_all")
    strength = popularity_weight + 2 * pull * col("affinity")
    return lookup_join(model.companions, shares, "companion_id").withColumn(
        "level", _strength_level(strength)
    )


def _get_source_products(
    bought: DataFrame, bars: DataFrame, links: DataFrame
) -> DataFrame:
    """Return purchased products that have links, with their level range, ``first`` to ``last``.

    ``depth`` is the highest level at which a link counts as strong for the user.
    """
    level_ranges = checkpoint_with_stats(
        links.groupBy("product_id").agg(
            F.min("level").alias("first"), F.max("level").alias("last")
        )
    )
    user_stats = (
        bought.unionByName(bars, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            count("product_id").alias("size"),
            coalesce(F.max("bar"), lit(0.0)).alias("bar"),
        )
    )
    detector = HotKeyDetector(bought, "product_id", "user_id")
    linked_purchases = lookup_join(bought, level_ranges, "product_id", probe=detector)
    max_strong_level = _strength_level(
        (1 - _ROUNDING_TOLERANCE) * col("bar") / col("size")
    )
    return lookup_join(
        linked_purchases, user_stats, "user_id", probe=detector
    ).withColumn("depth", max_strong_level)


def _get_strong_link_candidates(
    sources: DataFrame, links: DataFrame, bought: DataFrame, prior: float, pull: float
) -> DataFrame:
    """Return unpurchased candidates whose strong links cover at least half the gap (``lack``)."""
    source_levels = sources.filter(col("first") <= col("depth")).withColumn(
        "level", explode(sequence("first", least("last", "depth")))
    )
    max_popularity_weight = col("size") * col("share_of_chart") + prior * col(
        "share_of_all"
    )
    return (
        lookup_join(source_levels, links, ["product_id", "level"])
        .select(
            *_CANDIDATE_KEY,
            "affinity",
            (col("bar") - max_popularity_weight).alias("lack")
        )
        .repartition(task_count(source_levels, bought), *_CANDIDATE_KEY)
        .groupBy(*_CANDIDATE_KEY)
        .agg(F.sum("affinity").alias("affinity"), F.max("lack").alias("lack"))
        .filter(2 * pull * col("affinity") >= col("lack"))
        .join(
            bought.withColumnRenamed("product_id", "companion_id"),
            _CANDIDATE_KEY,
            "left_anti",
        )
    )


def _get_weak_links(
    candidates: DataFrame, sources: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the candidates' pruned weak links. A candidate with ``lack <= 0`` has none."""
    lookup_keys = salted_join(
        candidates.filter(col("lack") > 0).select(*_CANDIDATE_KEY),
        sources.filter(col("last") > col("depth")).select(
            "user_id", "product_id", "depth"
        ),
        "user_id",
    )
    matched_links = lookup_join(
        checkpoint(lookup_keys),
        links.select(*_LINK_KEY, "level", "affinity"),
        _LINK_KEY,
    )
    return matched_links.filter(col("level") > col("depth")).select(
        *_CANDIDATE_KEY, "affinity"
    )
