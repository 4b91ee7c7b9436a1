"""Tests that evaluate models on held-out data or against brute-force implementations."""

import random
from collections import Counter
from datetime import date
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from tests.compare import assert_rows
from tests.tables import deliver, make_store_line
from tillroll.defaults import CUTOFF
from tillroll.models import lifetime_value, queries, recommendations, repeat_purchase
from tillroll.models.history import purchase_days
from tillroll.models.product_model import ProductModel
from tillroll.models.storage import load_model
from tillroll.sources.catalog import (
    CUSTOMERS,
    ITEMS,
    LEDGER,
    ORDERS,
    PRODUCTS,
    STORE_LINES,
    read_table,
)


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_rfm_clusters_are_compact_and_converged(spark, sample_dir, tmp_path):
    customers = queries.rfm_clusters(spark, sample_dir, str(tmp_path)).toPandas()
    features = np.log1p(customers[["r", "f", "m"]].clip(lower=0))
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(customers.cluster_id).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(features)), customers.cluster_id - 1]
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (assigned_distances == distances.min(axis=1)).mean() > 0.98
    assert assigned_distances.sum() < 0.4 * (features**2).to_numpy().sum()
    scaler, k_means = load_model(spark, str(tmp_path)).stages
    assert (len(scaler.std), len(k_means.clusterCenters())) == (3, 5)


def test_repeat_purchase_model_beats_baselines_without_data_leakage(spark, sample_dir):
    scored = queries.repeat_purchase_model(spark, sample_dir)
    customers = scored.toPandas()
    labels = customers.bought_again
    assert area_under_curve(customers.probability, labels) > area_under_curve(
        -customers.recency, labels
    )
    assert ((customers.probability - labels) ** 2).mean() < 0.8 * labels.var()

    train = purchase_days(
        read_table(spark, sample_dir, LEDGER).where(col("order_date") < CUTOFF)
    )
    rescored = repeat_purchase.score(
        train, repeat_purchase.fit(train, CUTOFF, 6), CUTOFF, 6
    )
    assert_rows(rescored.drop("bought_again"), scored.drop("bought_again").collect())


def test_spend_forecasts_beat_prior_year_baseline(spark, sample_dir):
    days = purchase_days(read_table(spark, sample_dir, LEDGER))
    cutoff = date(2023, 1, 1)
    last_year = (
        days.where(year("order_date") == 2022)
        .groupBy("customer_id")
        .agg(F.sum("spend").cast("double").alias("last_year"))
    )
    ids = days.where(col("order_date") < cutoff).select("customer_id").distinct()
    forecasts = lifetime_value.predict(
        days, ids, lifetime_value.fit(days, ids, cutoff), cutoff
    )
    customers = forecasts.join(last_year, "customer_id", "left").fillna(0).toPandas()
    actual = customers.later_spend
    assert customers.predicted_spend.min() >= 0
    mae = customers[["predicted_spend", "last_year"]].sub(actual, axis=0).abs().mean()
    assert mae.predicted_spend < mae.last_year
    assert customers.predicted_spend.sum() == pytest.approx(actual.sum(), rel=0.25)

    deciles = lifetime_value.build_calibration_table(forecasts).collect()
    assert [row.decile for row in deciles] == list(range(1, 11))
    assert sum(row.customers for row in deciles) == len(customers)
    assert deciles[0].actual_spend > 5 * deciles[-1].actual_spend


def test_customer_models_handle_single_new_customer(spark, tmp_path):
    deliver(tmp_path, CUSTOMERS, "customer_id", [(1,)])
    deliver(tmp_path, LEDGER, "customer_id order_date sales", [(1, "2023-06-30", -5.0)])
    assert (
        0 < queries.repeat_purchase_model(spark, str(tmp_path)).first().probability < 1
    )
    assert (
        queries.customer_lifetime_value(spark, str(tmp_path)).first().predicted_spend
        == 0
    )
    assert queries.rfm_clusters(spark, str(tmp_path)).first().cluster_id == 1


def test_customers_without_sales_get_saved_cold_start_estimate(spark, tmp_path):
    deliver(tmp_path, CUSTOMERS, "customer_id", [(1,), (2,), (3,), (3,), (4,)])
    sales = [(1, "2021-05-01", 10.0), (2, "2023-05-01", 90.0)]
    sales += [(3, None, 5.0), (9, "2023-05-01", 7.0)]
    deliver(tmp_path, LEDGER, "customer_id order_date sales", sales)
    forecasts = queries.customer_lifetime_value(
        spark, str(tmp_path), str(tmp_path / "model")
    )
    assert_rows(
        forecasts.select("customer_id", "visits"), [(1, 1), (2, 1), (3, 0), (4, 0)]
    )
    assert_rows(
        forecasts.where("visits = 0").select("predicted_spend"), [(30.0,), (30.0,)]
    )
    model = lifetime_value.SpendModel.load(spark, str(tmp_path / "model"))
    assert (model.typical_visit, model.newcomer_spend) == (10.0, 30.0)


def test_deal_size_model_predicts_held_out_orders_and_imputes_labels(spark, sample_dir):
    lines = queries.store_dealsize_model(spark, sample_dir).toPandas()
    labelled = lines.dealsize.isin(["Small", "Medium", "Large"])
    assert (lines.predicted == lines.dealsize)[labelled & lines.held_out].mean() > 0.85
    assert lines.filled_dealsize.equals(lines.dealsize.where(labelled, lines.predicted))
    assert lines.filled_dealsize.notna().all()


@pytest.mark.parametrize(
    ("trained_on", "predicted"), [("Small", "Small"), ("SMALL", None)]
)
def test_held_out_labels_are_excluded_from_training(
    spark, tmp_path, trained_on, predicted
):
    lines = [make_store_line(ordernumber=" 15 ", dealsize="Large")] * 3
    lines += [
        make_store_line(ordernumber=None, dealsize=trained_on),
        make_store_line(sales="NaN"),
    ]
    deliver(tmp_path, STORE_LINES, "*", lines)
    imputed = queries.store_dealsize_model(spark, str(tmp_path))
    assert_rows(
        imputed.select("held_out", "predicted", "filled_dealsize"),
        [(True, predicted, "Large")] * 3 + [(False, predicted, predicted)],
    )


def test_recommendations_match_brute_force_scoring(spark, tmp_path):
    rng = random.Random(0)
    category_names = [None, "", "overall"] + ["Kites"] * 5
    category = {product: rng.choice(category_names) for product in range(150)}
    weights = [1 / (1 + product) for product in range(150)]
    history = {
        user: set(rng.choices(range(150), weights, k=1 + user % 12))
        for user in range(60)
    }
    history |= {97: {999}, 98: set(range(150)) - {3, 149}, 99: set(range(140)) - {5}}
    history |= {100 + user: {140 + user % 2, 142 + user % 2} for user in range(24)}
    history |= {130: {140}, 131: {143, 0}}

    counts = Counter(product for owned in history.values() for product in owned)
    cooccurrences = Counter(
        pair for owned in history.values() for pair in permutations(owned, 2)
    )
    affinity = {product: {} for product in counts}
    for (src, dst), support in sorted(cooccurrences.items()):
        lift = support * len(history) / (counts[src] * counts[dst])
        if support > 2 and lift >= 3:
            affinity[src][dst] = (
                support / counts[src] * ((1 - 1 / lift) * (1 - 2 / support))
            )

    buyers = Counter(
        product for owned in history.values() for product in owned & category.keys()
    )
    category_totals = Counter(category[product] for product in buyers.elements())
    prior = recommendations.PRIOR_PRODUCTS
    expected = []
    for user, owned in history.items():
        user_profile = Counter(category[product] for product in owned & category.keys())
        score = {
            product: user_profile[name] * (buyers[product] / category_totals[name])
            + prior * (buyers[product] / buyers.total())
            + recommendations.AFFINITY_WEIGHT
            * sum(affinity[src].get(product, 0) for src in owned)
            for product, name in category.items()
            if product not in owned
        }
        top_products = sorted(score, key=lambda product: (-score[product], product))[:5]
        expected += [
            (
                user,
                rank,
                product,
                category[product],
                score[product] / (user_profile.total() + prior),
            )
            for rank, product in enumerate(top_products, 1)
        ]

    orders = [(user, user) for user in history] * 2 + [(0, None)]
    purchases = [
        (user, product) for user, owned in history.items() for product in owned
    ]
    deliver(tmp_path, ORDERS, "order_id user_id", orders)
    deliver(
        tmp_path, ITEMS, "order_id product_id", purchases * 2 + [(None, 1), (1, None)]
    )
    deliver(tmp_path, PRODUCTS, "id category", category.items())
    output = str(tmp_path / "model")
    assert_rows(queries.product_recommendations(spark, str(tmp_path), output), expected)
    saved_affinities = ProductModel.load(spark, output).companions.where(
        "product_id = 140"
    )
    assert_rows(saved_affinities, [(140, 142, affinity[140][142])])


def test_lowest_affinity_product_can_be_top_recommendation(spark, tmp_path):
    # Products 0-29 are bought together. User 4 lacks only product 29, so its affinity is lowest.
    history = {user: range(30) for user in range(4)} | {4: range(29)}
    history |= {user: [100 + user % 5] for user in range(5, 55)}
    purchases = [
        (user, product) for user, owned in history.items() for product in owned
    ]
    deliver(tmp_path, ORDERS, "order_id user_id", [(user, user) for user in history])
    deliver(tmp_path, ITEMS, "order_id product_id", purchases)
    deliver(
        tmp_path,
        PRODUCTS,
        "id category",
        {(product, "Kites") for _, product in purchases},
    )
    output = str(tmp_path / "model")
    recommended = queries.product_recommendations(spark, str(tmp_path), output)
    assert_rows(
        recommended.where("user_id = 4 AND rank = 1").select("product_id"), [(29,)]
    )
    assert ProductModel.load(spark, output).companions.count() == 30 * 29


def test_recommendations_beat_popularity_baseline_after_tuning_period(
    spark, sample_dir
):
    # The prior and affinity weight were tuned on orders from before the cutoff.
    ranks = queries.recommendation_backtest(spark, sample_dir, CUTOFF).collect()
    assert [row["rank"] for row in ranks] == [1, 2, 3, 4, 5]
    assert ranks[0].hit_rate > ranks[-1].hit_rate

    orders = read_table(spark, sample_dir, ORDERS)
    items = read_table(spark, sample_dir, ITEMS)
    train, holdout = (
        set(recommendations.bought_products(orders.where(period), items).collect())
        for period in (col("created_at") < CUTOFF, col("created_at") >= CUTOFF)
    )
    best_sellers = [
        product for product, _ in Counter(p for _, p in sorted(train)).most_common()
    ]
    baseline_hits = 0
    for user in {user for user, _ in train} & {user for user, _ in holdout}:
        recommended = [
            product for product in best_sellers if (user, product) not in train
        ][:5]
        baseline_hits += sum((user, product) in holdout for product in recommended)
    assert sum(row.hits for row in ranks) > 1.1 * baseline_hits
