"""Test that recommendations stay exact without joining buyers to every co-purchased product."""

import random
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tests.compare import assert_rows
from tests.tables import deliver, make_frame
from tillroll.models import queries
from tillroll.models.contenders import contending_companions
from tillroll.models.product_model import OVERALL, ProductModel
from tillroll.models.recommendations import recommend
from tillroll.operators.partitions import ROWS_PER_TASK_SETTING
from tillroll.sources import files
from tillroll.sources.catalog import ITEMS, ORDERS, PRODUCTS

CHARTS_SCHEMA = (
    "chart string, place bigint, product_id bigint, category string,"
    " share_of_chart double, share_of_all double"
)


@pytest.fixture
def checkpointed(spark, monkeypatch) -> list[int]:
    """Record the row count of every checkpoint in the test, including compressed Parquet ones."""
    row_counts = []
    original_checkpoint = DataFrame.checkpoint
    original_parquet = DataFrameWriter.parquet

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    def parquet_spy(writer, path, **options):
        original_parquet(writer, path, **options)
        row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return row_counts


@pytest.fixture
def written(monkeypatch) -> list[str]:
    """Record each Parquet output path. Fail on DataFrame.checkpoint, which leaves files behind."""
    output_paths = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        original_parquet(writer, path, **options)
        output_paths.append(path)

    monkeypatch.setattr(
        DataFrame, "checkpoint", lambda df: pytest.fail("A checkpoint stays")
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return output_paths


def write_best_seller_tables(data_dir) -> int:
    """Write tables where product 0 has 600 buyers and 200 low-affinity pairs; return the item count."""
    baskets = [(0, 100 + user % 200) for user in range(600)]
    baskets += [(1 + user % 6,) for user in range(1800)]
    items = [
        (user, product) for user, basket in enumerate(baskets) for product in basket
    ]
    orders = [(user, user, "2022-01-01") for user in range(len(baskets))]
    deliver(data_dir, ORDERS, "order_id user_id created_at", orders)
    deliver(data_dir, ITEMS, "order_id product_id", items)
    deliver(
        data_dir, PRODUCTS, "id category", {(product, "Kites") for _, product in items}
    )
    return len(items)


def test_recommendations_avoid_best_seller_join_fanout(spark, tmp_path, checkpointed):
    item_count = write_best_seller_tables(tmp_path)
    recommendations_df = queries.product_recommendations(
        spark, str(tmp_path), str(tmp_path / "model")
    )
    first_buyer_df = recommendations_df.filter("user_id = 0").select(
        "rank", "product_id"
    )
    assert_rows(first_buyer_df, [(rank, rank) for rank in range(1, 6)])
    assert max(checkpointed) < 5 * item_count


def test_backtest_avoids_best_seller_join_fanout(spark, tmp_path, checkpointed):
    item_count = write_best_seller_tables(tmp_path)
    deliver(tmp_path, ORDERS, "order_id user_id created_at", [(9000, 0, "2023-08-01")])
    deliver(tmp_path, ITEMS, "order_id product_id", [(9000, 2)])
    backtest_df = queries.recommendation_backtest(spark, str(tmp_path))
    assert_rows(
        backtest_df.drop("hit_rate"),
        [(rank, 1, int(rank == 2)) for rank in range(1, 6)],
    )
    assert max(checkpointed) < 5 * item_count


def test_recommendations_leave_only_step_outputs_on_disk(spark, tmp_path, written):
    write_best_seller_tables(tmp_path)
    recommendations_df = queries.product_recommendations(
        spark, str(tmp_path), str(tmp_path / "model")
    )
    assert recommendations_df.count() == 5 * 2400
    # Six step outputs plus the two tables of the saved model.
    assert sum(bool(files.list_names(spark, path)) for path in written) == 8


def test_backtest_leaves_only_step_outputs_on_disk(spark, tmp_path, written):
    write_best_seller_tables(tmp_path)
    deliver(tmp_path, ORDERS, "order_id user_id created_at", [(9000, 0, "2023-08-01")])
    deliver(tmp_path, ITEMS, "order_id product_id", [(9000, 2)])
    assert queries.recommendation_backtest(spark, str(tmp_path)).count() == 5
    assert sum(bool(files.list_names(spark, path)) for path in written) == 7


def test_processes_all_buyers_in_batches(spark, checkpointed):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, 10)
    user_ids, companion_ids = range(40), range(1, 51)
    purchases_df = make_frame(
        session, "user_id bigint, product_id bigint", [(u, 0) for u in user_ids]
    )
    thresholds_df = make_frame(
        session, "user_id bigint, bar double", [(u, 0.01) for u in user_ids]
    )
    rankings_df = make_frame(
        session, CHARTS_SCHEMA, [("A", p, p, "A", 0.02, 0.02) for p in companion_ids]
    )
    affinities_df = make_frame(
        session,
        "product_id bigint, companion_id bigint, affinity double",
        [(0, p, 1 / p) for p in companion_ids],
    )
    candidates_df = contending_companions(
        purchases_df, thresholds_df, ProductModel(rankings_df, affinities_df), 30.0, 0.3
    )
    expected = [(u, p, 1 / p) for u in user_ids for p in companion_ids]
    assert_rows(candidates_df, expected)
    assert max(checkpointed) < len(expected) / 2


@pytest.mark.parametrize(("prior", "pull"), [(30.0, 0.3), (1.0, 2.0)])
def test_recommendations_match_brute_force_with_low_affinity_pairs(
    spread_frame, prior, pull
):
    rng = random.Random(1)
    categories = {product: rng.choice("AB") for product in range(300)}
    sales = {product: 1 / (1 + product) for product in categories}
    rankings, shares = [], {}
    for scope in (OVERALL, "A", "B"):
        products = [
            product
            for product, category in categories.items()
            if scope in (OVERALL, category)
        ]
        total_sales = sum(sales[product] for product in products)
        shares[scope] = {product: sales[product] / total_sales for product in products}
        rankings += [
            (scope, rank, p, categories[p], shares[scope][p], shares[OVERALL][p])
            for rank, p in enumerate(products)
        ]
    # Product IDs of 300 and above are not in the catalogue.
    affinities = {
        (source, target): 10 ** rng.uniform(-4, 0)
        for source in range(310)
        for target in rng.sample(range(310), 40)
    }
    history = {user: set(rng.sample(range(310), 1 + user % 40)) for user in range(120)}
    history |= {200: set(range(298)), 201: set(range(200)), 202: set(range(400, 500))}
    # No single affinity is high enough to recommend product 299 to user 202, but their sum is.
    affinities |= {(source, 299): 0.05 for source in history[202]}

    expected = []
    for user, purchased in history.items():
        category_counts = Counter(
            categories[product] for product in purchased & categories.keys()
        )
        scores = {
            product: category_counts[category] * shares[category][product]
            + prior * shares[OVERALL][product]
            + pull * sum(affinities.get((source, product), 0) for source in purchased)
            for product, category in categories.items()
            if product not in purchased
        }
        top_products = sorted(scores, key=lambda product: (-scores[product], product))[
            :5
        ]
        expected += [
            (
                user,
                rank,
                product,
                categories[product],
                scores[product] / (category_counts.total() + prior),
            )
            for rank, product in enumerate(top_products, 1)
        ]
    assert (202, 299) in {(user, product) for user, _, product, _, _ in expected}

    affinities_df = spread_frame(
        "product_id bigint, companion_id bigint, affinity double",
        [(*pair, affinity) for pair, affinity in affinities.items()],
    )
    purchases_df = spread_frame(
        "user_id bigint, product_id bigint",
        [
            (user, product)
            for user, purchased in history.items()
            for product in purchased
        ],
    )
    model = ProductModel(spread_frame(CHARTS_SCHEMA, rankings), affinities_df)
    assert_rows(recommend(purchases_df, purchases_df, model, 5, prior, pull), expected)
