"""Tests for shop reports, using small datasets with hand-calculated expected results."""

from datetime import date

import pytest

from tests.compare import assert_rows
from tillroll.functions.money import decimals_as_doubles
from tillroll.shop import (
    category_reports,
    cohorts,
    order_reports,
    product_reports,
    user_reports,
)
from tillroll.shop.baskets import frequent_category_sets
from tillroll.sources.catalog import ITEMS, ORDERS, PRODUCTS, USERS

# Each entry is (order_id, user_id, created_at, status, [(product_id, sale_price), ...]).
SALES = [
    (1, 1, "2022-01-31 23:59:59", "Complete", [(1, "10.00"), (2, "30.00")]),
    (2, 2, "2022-01-15 00:00:00", "Complete", [(1, "10.00")]),
    (3, 1, "2022-02-01 00:00:00", "Cancelled", [(2, "30.00")]),
    (4, 3, "2022-01-14 12:00:00", "Complete", [(3, "22.00")]),
    (5, 2, "2022-04-15 23:00:00", "Complete", [(1, "15.00")]),
    (6, 1, "2022-05-01 00:00:00", "Complete", [(3, "22.00")]),
]


@pytest.fixture
def products(table):
    rows = [
        (1, "Cap", "Hats", "4"),
        (2, "Fedora", "Hats", "10"),
        (3, "Boot", "Shoes", "10"),
    ]
    return table(PRODUCTS, "*", rows)


@pytest.fixture
def orders(table):
    rows = [(*order, len(lines)) for *order, lines in SALES]
    return table(ORDERS, "order_id user_id created_at status num_of_item", rows)


@pytest.fixture
def items(table):
    rows = [
        (order_id, ts, *line) for order_id, _, ts, _, lines in SALES for line in lines
    ]
    return table(ITEMS, "order_id created_at product_id sale_price", rows)


def collect_rows(report):
    return [tuple(row) for row in decimals_as_doubles(report).collect()]


def test_months_are_sorted_with_nulls_first(table, orders):
    null_date_orders = table(ORDERS, "order_id", [(9,)])
    assert collect_rows(
        order_reports.monthly_users_orders(orders.union(null_date_orders))
    ) == [
        (None, 0, 1),
        ("2022-01", 3, 3),
        ("2022-02", 1, 1),
        ("2022-04", 1, 1),
        ("2022-05", 1, 1),
    ]


def test_monthly_counts_filter_by_status_and_date_range(orders):
    date_range = date(2022, 1, 15), date(2022, 5, 1)
    report = order_reports.monthly_users_orders(orders, "Complete", *date_range)
    assert collect_rows(report) == [("2022-01", 2, 2), ("2022-04", 1, 1)]


def test_weighted_and_per_order_averages_differ_for_multi_item_orders(items, orders):
    weighted = order_reports.monthly_order_value(items, orders, end=date(2022, 5, 1))
    assert collect_rows(weighted) == [
        ("2022-01", 3, 28.0),
        ("2022-02", 1, 30.0),
        ("2022-04", 1, 15.0),
    ]
    per_order = order_reports.monthly_value_per_order(items, orders.union(orders))
    assert collect_rows(per_order)[0] == ("2022-01", 3, 3, 72.0, 24.0)


def test_single_age_in_group_is_both_youngest_and_oldest(table):
    rows = [("F", 12), ("F", 12), ("F", 70), ("F", None), ("M", 30), ("X", 5)]
    users = table(USERS, "gender age", rows)
    expected = [
        ("F", "youngest", 2),
        ("F", "oldest", 1),
        ("M", "youngest", 1),
        ("M", "oldest", 1),
    ]
    assert_rows(user_reports.age_extreme_counts(users), expected)
    assert_rows(
        user_reports.age_extremes(users).groupBy("gender", "tag").count(), expected
    )
    assert_rows(user_reports.age_extremes(users, ["X"]).select("age"), [(5,), (5,)])


@pytest.mark.parametrize(
    ("descending", "leaders"), [(False, [(1, 12), (3, 12)]), (True, [(2, 20)])]
)
def test_profit_ranks_keep_ties(items, products, descending, leaders):
    ranked = product_reports.monthly_product_profit_rank(items, products, 1, descending)
    assert_rows(
        ranked.filter("month_year = '2022-01'").select("product_id", "profit"), leaders
    )


def test_product_starting_at_80_percent_cumulative_share_is_class_b(table, products):
    sales = table(
        ITEMS, "product_id sale_price", [(1, "80.00"), (2, "15.00"), (3, "5.00")]
    )
    classes = product_reports.product_abc_classes(sales, products)
    assert_rows(
        classes, [(1, 80, 1, 0.8, "A"), (2, 15, 2, 0.95, "B"), (3, 5, 3, 1.0, "C")]
    )


def test_daily_revenue_includes_start_and_end_dates(items, products):
    report = category_reports.daily_category_revenue(
        items, products, date(2022, 4, 15), 3
    )
    assert collect_rows(report) == [
        ("2022-01-15", "Hats", 10.0),
        ("2022-01-31", "Hats", 40.0),
        ("2022-02-01", "Hats", 30.0),
        ("2022-04-15", "Hats", 15.0),
    ]


def test_category_metrics_default_to_weighted_with_lead_growth(items, products, orders):
    metrics = category_reports.category_monthly_metrics(items, products, orders)
    assert_rows(
        decimals_as_doubles(metrics),
        [
            ("2022-01", "2022", "Hats", 90.0, 2, 32.0, "-66.67%", "-50%", 58.0, 1.81),
            ("2022-02", "2022", "Hats", 30.0, 1, 10.0, "-50%", "0%", 20.0, 2.0),
            ("2022-04", "2022", "Hats", 15.0, 1, 4.0, None, None, 11.0, 2.75),
            ("2022-01", "2022", "Shoes", 22.0, 1, 10.0, "0%", "0%", 12.0, 1.2),
            ("2022-05", "2022", "Shoes", 22.0, 1, 10.0, None, None, 12.0, 1.2),
        ],
    )


def test_category_metrics_unweighted_with_lag_growth(items, products, orders):
    metrics = category_reports.category_monthly_metrics(
        items, products, orders, False, "lag"
    )
    assert_rows(
        metrics.filter("product_category = 'Hats'").select(
            "month", "tpv", "revenue_growth"
        ),
        [("2022-01", 50, None), ("2022-02", 30, "-40%"), ("2022-04", 15, "-50%")],
    )


def test_cohorts_count_calendar_months(orders):
    retention_rates = ("100%", "33.33%", "0%", "33.33%")
    assert collect_rows(cohorts.cohort_retention(orders)) == [
        ("2022-01", *retention_rates)
    ]
    assert collect_rows(cohorts.cohort_counts(orders, months=5)) == [
        ("2022-01", 3, 1, 0, 1, 1)
    ]
    assert_rows(
        cohorts.cohort_activity(orders, 2).select("month_index", "cnt"),
        [(1, 3), (2, 1)],
    )


def test_itemset_at_minimum_support_is_frequent(table, products):
    # In floating point, 7% of 100 baskets evaluates to slightly more than 7.
    lines = [(order, 1) for order in range(100)] + [(order, 3) for order in range(7)]
    actual = frequent_category_sets(
        table(ITEMS, "order_id product_id", lines), products, 0.07
    )
    assert_rows(
        actual,
        [("Hats", 1, 100, 1.0), ("Shoes", 1, 7, 0.07), ("Hats|Shoes", 2, 7, 0.07)],
    )
