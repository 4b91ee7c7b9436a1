"""Tests for physical plan properties that affect query scalability."""

import re
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.tables import deliver
from tillroll.customers import queries as customers
from tillroll.shop import queries as shop
from tillroll.shop.order_reports import monthly_order_value
from tillroll.sources.catalog import ITEMS, ORDERS, PRODUCTS, read_table, table_path
from tillroll.store import queries as store


@pytest.fixture
def plan_of(spread_spark, sample_dir, capsys):
    def explain(query):
        query(spread_spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_field(plan, field_name):
    return " ".join(re.findall(rf"^{field_name}: (.*)$", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (shop.daily_category_revenue, "GreaterThanOrEqual(created_at,2022-01-15"),
        (shop.monthly_order_value, "LessThan(created_at,2022-05-01"),
        (shop.monthly_completed_orders, "EqualTo(status,Complete)"),
        (store.best_productline_in_country, "EqualTo(country,UK)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, query, pushed):
    assert pushed in get_plan_field(plan_of(query), "PushedFilters")


def test_partitions_outside_date_range_are_pruned(spark, table, tmp_path):
    deliver(tmp_path, PRODUCTS, "id", [(1,)])
    items = table(
        ITEMS, "product_id created_at", [(1, "2022-01-15"), (1, "2022-04-15 23:59:59")]
    )
    path = Path(table_path(str(tmp_path), ITEMS))
    dated_items = items.withColumn("created_on", items.created_at.cast("date"))
    dated_items.write.partitionBy("created_on").parquet(str(path))
    (path / "created_on=2022-04-16").mkdir()
    (path / "created_on=2022-04-16" / "part.parquet").write_text(
        "Made unreadable for the test."
    )
    assert shop.daily_category_revenue(spark, str(tmp_path)).count() == 2


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (shop.cohort_retention, {"user_id", "created_at"}),
        (shop.age_extreme_counts, {"gender", "age"}),
        (store.month_rank_per_year, {"sales", "orderdate"}),
        (store.store_zscore_outliers, {"quantityordered"}),
    ],
)
def test_unused_columns_are_pruned(plan_of, query, columns):
    assert (
        set(re.findall(r"(\w+):", get_plan_field(plan_of(query), "ReadSchema")))
        == columns
    )


def test_bucketed_tables_join_without_shuffle(
    spread_spark, sample_dir, tmp_path, capsys
):
    for name in (ITEMS, ORDERS):
        writer = read_table(spread_spark, sample_dir, name).write.bucketBy(
            4, "order_id"
        )
        writer.saveAsTable(name, path=str(tmp_path / name))
    monthly_order_value(spread_spark.table(ITEMS), spread_spark.table(ORDERS)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [order_id" in plan
    assert "hashpartitioning(order_id" not in plan


def test_rank_limit_is_applied_before_shuffle(plan_of, monkeypatch):
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df: df)
    assert re.search(
        r"dense_rank\(.*, 5, Partial", plan_of(shop.monthly_product_profit_rank)
    )


@pytest.mark.parametrize(
    "query",
    [
        shop.category_month_over_month,
        shop.top_categories_by_gender_age,
        customers.rfm_metrics,
    ],
)
def test_broadcast_is_not_forced_on_unbounded_tables(plan_of, query):
    assert "Broadcast" not in plan_of(query)


@pytest.mark.parametrize("query", [customers.rfm_scores, shop.product_abc_classes])
def test_global_ranking_avoids_single_partition(plan_of, query):
    assert "SinglePartition" not in plan_of(query)


@pytest.mark.parametrize(
    "query",
    [
        shop.category_revenue_to_date,
        shop.trailing_active_buyers,
        store.store_outlier_review,
    ],
)
def test_date_spines_and_outlier_bounds_avoid_cross_joins(plan_of, query):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan_of(query))


@pytest.mark.parametrize(
    "query", [shop.category_month_over_month, shop.top_categories_by_gender_age]
)
def test_items_and_orders_are_each_sampled_once(plan_of, monkeypatch, query):
    calls, sample = [], DataFrame.sample
    monkeypatch.setattr(
        DataFrame, "sample", lambda *a, **k: calls.append(a) or sample(*a, **k)
    )
    plan_of(query)
    assert len(calls) == 2


def test_only_first_order_items_are_aggregated(plan_of):
    tree = plan_of(shop.cohort_retention_by_first_category).split("\n\n")[0]
    assert tree.rindex("SortAggregate") < tree.index("LeftSemi")


def test_month_filter_does_not_parse_dates_twice(plan_of):
    filtered = plan_of(store.productline_rank_in_month)
    baseline = plan_of(store.month_rank_per_year)
    assert filtered.count("orderdate#") == baseline.count("orderdate#")
