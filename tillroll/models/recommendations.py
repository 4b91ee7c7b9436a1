"""Product recommendations based on category preferences and co-purchase affinity.

The weight of product ``p`` for a user is

    P(category of p | user) * P(p | its category)  +  affinity_weight * mean affinity to p

The first factor is the category's share of the user's purchases, smoothed towards its global share,
and the mean is over the user's purchased products. New users therefore get best sellers, while
regular users get products from their preferred categories and products often bought with their own.
The full purchase history is used, regardless of its length.

The top ``k`` is exact, without scoring any user against the full catalogue. Apart from co-purchased
products, the order within a category follows popularity, as does the order across all categories
the user has not bought from. The candidates are thus the co-purchased products plus the first ``k``
unpurchased products in the overall ranking and in each of the user's category rankings. Popularity
candidates set a threshold, and only co-purchased products that could reach it are scored.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    desc,
    explode,
    getbit,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    when,
)

from tillroll.models.contenders import contending_companions
from tillroll.models.product_model import OVERALL, ProductModel
from tillroll.operators.joins import lookup_join
from tillroll.operators.partitions import task_count
from tillroll.operators.time_ranges import filter_created_between
from tillroll.sources.workspace import (
    checkpoint,
    run_with_compressed_checkpoints,
    checkpoint_with_stats,
)

# Smoothing weight of the global preferences, as an equivalent number of purchased products. The
# best value depends on the dataset, and can be tuned with backtest().
PRIOR_PRODUCTS = 30.0

# How strongly co-occurrence in a basket predicts a purchase in a later one.
AFFINITY_WEIGHT = 0.3

# Number of top ranks that fit in a 64-bit mask. Few users own nearly all of these products.
_TOP_RANK_COUNT = 64

_RANKING_ENTRY_KEY = ["chart", "place"]
_USER_RANKING_KEY = ["user_id", "chart"]


def bought_products(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return distinct ``(user_id, product_id)`` pairs from orders in any status.

    An order has one buyer. If its records disagree, the latest loaded ``user_id`` is used.
    """
    buyers = (
        orders.dropna(subset="user_id")
        .groupBy("order_id")
        .agg(max_by("user_id", struct("loaded_at", "user_id")).alias("user_id"))
    )
    lines = items.select("order_id", "product_id").dropna()
    return (
        lookup_join(lines, buyers, "order_id")
        .select("user_id", "product_id")
        .distinct()
    )


def recommend(
    orders: DataFrame,
    bought: DataFrame,
    model: ProductModel,
    count: int = 5,
    prior: float = PRIOR_PRODUCTS,
    affinity_weight: float = AFFINITY_WEIGHT,
) -> DataFrame:
    """Return the top ``count`` unpurchased catalogue products for each user.

    ``bought`` is a checkpoint of :func:`bought_products`. Each row has a one-based ``rank`` and its
    weight as ``score``. A user gets fewer rows only if too few unpurchased products remain.
    """
    ranking_entries = model.charts.select("product_id", *_RANKING_ENTRY_KEY)
    owned = lookup_join(bought, ranking_entries, "product_id").drop("product_id")
    ownership = run_with_compressed_checkpoints(
        _summarize_ownership, owned, orders.select("user_id").dropna()
    )
    popularity_candidates = run_with_compressed_checkpoints(
        _get_popularity_candidates, owned, ownership, model.charts, count, prior
    )
    last_ranked = popularity_candidates.filter(col("rank") == count)
    thresholds = last_ranked.select("user_id", col("weight").alias("bar"))
    affinities = run_with_compressed_checkpoints(
        contending_companions, bought, thresholds, model, prior, affinity_weight
    )
    affinity_candidates = _get_top_candidates(
        _score_candidates(
            _with_rank_and_ownership(affinities, ownership, model.charts),
            prior,
            affinity_weight,
        ),
        count,
    )
    num_partitions = task_count(popularity_candidates, affinities)
    recommendations = _rank_recommendations(
        popularity_candidates.unionByName(affinity_candidates).repartition(
            num_partitions, "user_id"
        ),
        count,
    )
    score = col("weight") / (col("owned") + prior)
    return recommendations.select(
        "user_id", "rank", "product_id", "category", score.alias("score")
    )


def backtest(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    cutoff: date,
    count: int = 5,
    prior: float = PRIOR_PRODUCTS,
    affinity_weight: float = AFFINITY_WEIGHT,
) -> DataFrame:
    """Train on orders before ``cutoff`` and compute the hit rate per ``rank`` on later orders.

    Only returning users are evaluated, since the others cannot produce a hit.
    """
    train_orders = filter_created_between(orders, None, cutoff)
    train_items = lookup_join(
        items, train_orders.select("order_id").distinct(), "order_id", "left_semi"
    )
    bought = run_with_compressed_checkpoints(bought_products, train_orders, items)
    model = ProductModel.learn(bought, train_items, products)
    test_purchases = run_with_compressed_checkpoints(
        bought_products, filter_created_between(orders, cutoff, None), items
    )
    recommendations = recommend(
        train_orders, bought, model, count, prior, affinity_weight
    )
    return (
        recommendations.join(test_purchases.select("user_id").distinct(), "user_id")
        .join(
            test_purchases.withColumn("is_hit", lit(True)),
            ["user_id", "product_id"],
            "left",
        )
        .groupBy("rank")
        .agg(F.count("*").alias("offers"), F.count("is_hit").alias("hits"))
        .withColumn("hit_rate", col("hits") / col("offers"))
        .orderBy("rank")
    )


def _summarize_ownership(owned: DataFrame, buyers: DataFrame) -> DataFrame:
    """Return the ``owned`` product count and a bitmask of owned top ranks per user and ranking.

    Every user gets a row for the overall ranking, even if they own no catalogue products.
    """
    rank_bit = call_function("shiftleft", lit(1).cast("long"), col("place").cast("int"))
    top_rank_bit = when(col("place") < _TOP_RANK_COUNT, rank_bit).otherwise(0)
    return (
        owned.unionByName(
            buyers.withColumn("chart", lit(OVERALL)), allowMissingColumns=True
        )
        .groupBy(*_USER_RANKING_KEY)
        .agg(F.count("place").alias("owned"), bit_or(top_rank_bit).alias("top_owned"))
    )


def _get_popularity_candidates(
    owned: DataFrame, shelves: DataFrame, charts: DataFrame, count: int, prior: float
) -> DataFrame:
    """Return each user's best candidates from the top ranks and the lower ranks, ranked separately.

    ``shelves`` is the output of :func:`_summarize_ownership`.
    """

    def score_and_rank(candidates: DataFrame) -> DataFrame:
        return _rank_recommendations(
            _score_candidates(candidates.withColumn("affinity", lit(0)), prior, 0),
            count,
        )

    top_entries = checkpoint_with_stats(charts.filter(col("place") < _TOP_RANK_COUNT))
    # Repartition by user before exploding into unowned ranks, to shuffle far fewer rows.
    ownership_by_user = shelves.repartition(task_count(shelves, times=count), "user_id")
    top_candidates = score_and_rank(
        lookup_join(
            _get_unowned_top_ranks(ownership_by_user, count),
            top_entries,
            _RANKING_ENTRY_KEY,
        )
    )
    needs_lower_ranks = shelves.filter(_TOP_RANK_COUNT - bit_count("top_owned") < count)
    if needs_lower_ranks.isEmpty():
        return top_candidates
    lower_ranks = checkpoint(
        _get_unowned_lower_ranks(owned, checkpoint_with_stats(needs_lower_ranks), count)
    )
    return top_candidates.unionByName(
        score_and_rank(lookup_join(lower_ranks, charts, _RANKING_ENTRY_KEY))
    )


def _get_unowned_top_ranks(shelves: DataFrame, count: int) -> DataFrame:
    """Return up to the first ``count`` unowned ranks within the top ``_TOP_RANK_COUNT``."""
    max_rank = least(bit_count("top_owned") + count, lit(_TOP_RANK_COUNT)) - 1
    unowned_ranks = F.filter(
        sequence(lit(0), max_rank), lambda rank: getbit("top_owned", rank) == 0
    )
    return shelves.select(
        *_USER_RANKING_KEY,
        "owned",
        explode(F.slice(unowned_ranks, 1, count)).alias("place")
    )


def _get_unowned_lower_ranks(
    owned: DataFrame, shelves: DataFrame, count: int
) -> DataFrame:
    """Return the first ``count`` unowned ranks after the top ``_TOP_RANK_COUNT``.

    Each is at most ``count`` positions after the last top rank or an owned rank. Candidates can
    therefore be generated row by row, without collecting a user's full history in one task.
    """
    rank = col("place")
    shelves = shelves.drop("top_owned")
    owned_ranks = checkpoint(
        lookup_join(
            owned.filter(rank >= _TOP_RANK_COUNT), shelves, _USER_RANKING_KEY
        ).filter(rank < _TOP_RANK_COUNT + col("owned") + count)
    )
    return (
        owned_ranks.unionByName(shelves.withColumn("place", lit(_TOP_RANK_COUNT - 1)))
        .withColumn("place", explode(sequence(rank + 1, rank + count)))
        .subtract(owned_ranks)
        .withColumn(
            "nth",
            row_number().over(Window.partitionBy(*_USER_RANKING_KEY).orderBy(rank)),
        )
        .filter(col("nth") <= count)
        .drop("nth")
    )


def _with_rank_and_ownership(
    candidates: DataFrame, shelves: DataFrame, charts: DataFrame
) -> DataFrame:
    """Add each candidate's category ranking entry and the user's ``owned`` count in the category."""
    ranked = lookup_join(
        candidates, charts.filter(col("chart") != OVERALL), "product_id"
    )
    return lookup_join(ranked, shelves, _USER_RANKING_KEY, "left").fillna({"owned": 0})


def _score_candidates(
    candidates: DataFrame, prior: float, affinity_weight: float
) -> DataFrame:
    # Products in the user's categories also appear via the category ranking, with a higher weight.
    category_purchases = when(col("chart") == OVERALL, 0).otherwise(col("owned"))
    popularity_weight = category_purchases * col("share_of_chart") + prior * col(
        "share_of_all"
    )
    weight = popularity_weight + affinity_weight * col("affinity")
    return candidates.select(
        "user_id", "product_id", "category", "owned", weight.alias("weight")
    )


def _get_top_candidates(candidates: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` candidates per user. Spark pushes the limit below the shuffle."""
    rank_window = Window.partitionBy("user_id").orderBy(desc("weight"), "product_id")
    ranked = candidates.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= count)


def _rank_recommendations(candidates: DataFrame, count: int) -> DataFrame:
    """Deduplicate and rank candidates. Each user has only a few per popularity ranking.

    ``owned`` is set to the user's maximum, which is their count in the overall ranking.
    """
    deduplicated = (
        candidates.groupBy("user_id", "product_id", "category")
        .agg(F.max("weight").alias("weight"), F.max("owned").alias("owned"))
        .withColumn("owned", F.max("owned").over(Window.partitionBy("user_id")))
    )
    return _get_top_candidates(deduplicated, count)
