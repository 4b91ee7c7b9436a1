"""Test data skew, where a single key or basket accounts for a large share of the rows."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.compare import assert_rows
from tillroll.models.recommendations import bought_products
from tillroll.operators.cooccurrence import frequent_pairs
from tillroll.operators.joins import salted_join, lookup_join, partition_unless_hot
from tillroll.shop.category_reports import category_monthly_metrics
from tillroll.shop.order_reports import monthly_order_value


def make_skewed_df(session, num_rows, hot):
    key = when(col("id") % 2 == 0, lit(hot)).otherwise(col("id") % 1001)
    return session.range(0, num_rows, numPartitions=16).withColumn(
        "key", key.cast("int")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", [7, None])
def test_salted_lookup_matches_regular_join(spread_spark, spread_frame, how, hot):
    skewed_df = make_skewed_df(spread_spark, 4000, hot)
    lookup_rows = [(key, f"no. {key}") for key in range(500)] + [
        (7, "again"),
        (None, "unknown"),
    ]
    lookup_df = spread_frame("key bigint, name string", lookup_rows)
    assert_rows(
        lookup_join(skewed_df, lookup_df, "key", how),
        skewed_df.join(lookup_df, "key", how).collect(),
    )


@pytest.fixture
def session(spark):
    """Return a session with auto-broadcast and AQE off, so Spark does not mitigate skew itself."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def test_salted_join_distributes_hot_keys_from_either_side(session):
    def make_join_input(hot_key):
        key = when(col("id") % 2 == 0, hot_key).otherwise(col("id"))
        return session.range(0, 80_000, numPartitions=16).select(key.alias("key"))

    joined_df = salted_join(make_join_input(7), make_join_input(9), "key")
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 120_000 and max(partition_sizes) < 20_000


@pytest.mark.parametrize("hot", [7, None])
def test_lookup_join_distributes_hot_key_across_partitions(session, hot):
    lookup_df = session.range(1001).select(
        col("id").alias("key"), lit("x").alias("name")
    )
    joined_df = lookup_join(
        make_skewed_df(session, 80_000, hot), lookup_df, "key", "left"
    )
    partition_stats = (
        joined_df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.max("name"))
        .collect()
    )
    assert max(count for _, count, _ in partition_stats) < 80_000 / 5


def test_repartitions_by_key_only_without_hot_keys(spread_spark):
    skewed_df = make_skewed_df(spread_spark, 80_000, hot=7)
    assert partition_unless_hot(skewed_df, "key") is skewed_df
    partitioned_df = partition_unless_hot(skewed_df.filter("key <> 7"), "key")
    assert partitioned_df.select("key", spark_partition_id()).distinct().count() == 1000


def test_order_id_duplicated_on_both_sides_does_not_explode_join(
    spread_spark, spread_frame
):
    duplicates_df = spread_spark.range(200_000).select(lit(1).alias("order_id"))
    items_df = duplicates_df.selectExpr("*", "5 AS product_id", "2.50 AS sale_price")
    orders_df = duplicates_df.selectExpr(
        "*",
        "9 AS user_id",
        "TIMESTAMP_NTZ '2022-01-01' AS created_at",
        "2 AS num_of_item",
    )
    products_df = spread_frame(
        "id int, category string, cost decimal(18,2)", [(5, "Kites", "1.00")]
    )
    metrics_df = category_monthly_metrics(items_df, products_df, orders_df).select(
        "tpv", "tpo"
    )
    assert_rows(metrics_df, [(5 * 200_000**2, 1)])
    assert_rows(monthly_order_value(items_df, orders_df), [("2022-01", 1, 5)])


def test_shared_order_id_does_not_cross_join_buyers_and_products(spark):
    df = spark.range(100_000).withColumn("order_id", lit(1))
    orders_df = df.selectExpr(
        "order_id", "id AS user_id", "timestamp_seconds(-id) AS loaded_at"
    )
    purchases_df = bought_products(orders_df, df.withColumnRenamed("id", "product_id"))
    assert_rows(purchases_df.groupBy("user_id").count(), [(0, 100_000)])


@pytest.mark.parametrize(("min_baskets", "block_size"), [(3, 128), (3, 4), (1, 4)])
def test_frequent_pairs_match_brute_force(spread_frame, min_baskets, block_size):
    rng = random.Random(0)
    sizes = [40, 40, 33, 20, 9, 5, *rng.choices([1, 2, 3, 4], k=120)]
    baskets = [sorted(rng.sample(range(45), size)) for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    basket_items_df = spread_frame(
        "basket bigint, item bigint",
        [(i, item) for i, basket in enumerate(baskets) for item in basket],
    )
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    ]
    assert_rows(frequent_pairs(basket_items_df, min_baskets, block_size), expected)


def test_counts_large_baskets_without_enumerating_all_pairs(spark, frame):
    # Enumerating all pairs in these two baskets would produce ten billion rows.
    large_df = spark.range(200_000).selectExpr(
        "-1 - id % 2 AS basket", "id DIV 2 AS item"
    )
    basket_items = [(1, 10), (1, 11), (2, 10), (2, 11), (2, 12), (3, 13)]
    small_df = frame("basket bigint, item bigint", basket_items)
    assert_rows(
        frequent_pairs(large_df.union(small_df), 3),
        [(10, 11, 4), (10, 12, 3), (11, 12, 3)],
    )
