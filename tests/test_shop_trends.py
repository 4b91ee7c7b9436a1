"""Tests for buyer and category trends, using small datasets with hand-calculated results."""

from datetime import date, datetime

from tests.compare import assert_rows
from tillroll.shop import activity, category_reports, cohorts, trends, user_reports
from tillroll.sources.catalog import ITEMS, ORDERS, PRODUCTS, USERS


def test_classifies_buyers_as_new_retained_returning_or_churned(table):
    purchases = [
        (1, "2022-01-05"),
        (1, "2022-02-05"),
        (1, "2022-05-05"),
        (2, "2022-01-31"),
    ]
    orders = table(ORDERS, "user_id created_at", purchases * 2 + [(None, "2022-09-01")])
    assert_rows(
        activity.monthly_buyer_lifecycle(orders),
        [
            ("2022-01", 2, 2, 0, 0, 0),
            ("2022-02", 1, 0, 1, 0, 1),
            ("2022-03", 0, 0, 0, 0, 1),
            ("2022-05", 1, 0, 0, 1, 0),
        ],
    )


def test_trailing_window_counts_distinct_buyers(table):
    purchases = [
        (1, "2022-01-01"),
        (1, "2022-01-02"),
        (2, "2022-01-02"),
        (1, "2022-01-06"),
    ]
    counts = activity.trailing_active_buyers(
        table(ORDERS, "user_id created_at", purchases), [1, 3]
    )
    expected = [(1, 1), (2, 2), (0, 2), (0, 2), (0, 0), (1, 1)]
    assert_rows(
        counts, [(date(2022, 1, day), *row) for day, row in enumerate(expected, 1)]
    )


def test_repeat_purchase_gaps_use_distinct_purchase_dates(table):
    days = [
        "2022-01-01 09:00",
        "2022-01-01 17:00",
        "2022-01-03 00:00",
        "2022-01-13 00:00",
    ]
    orders = table(
        ORDERS, "user_id created_at", [*((1, day) for day in days), (2, days[0])]
    )
    assert_rows(
        cohorts.repeat_purchase_gaps(orders), [("2022-01", 2, 1, 2.0, 6.0, 9.2)]
    )


def test_lapsed_users_are_evaluated_as_of_report_date(table):
    sign_ups = [(1, None), (2, None), (3, "2022-04-15 23:59:59"), (4, "2022-04-16")]
    purchases = [(1, "2022-01-14 23:59:59"), (1, "2022-04-16"), (2, "2022-01-15")]
    users = table(USERS, "id created_at", sign_ups)
    orders = table(ORDERS, "user_id created_at", purchases)
    assert_rows(
        user_reports.lapsed_users(users, orders, date(2022, 4, 15), 3),
        [(1, "lapsed", datetime(2022, 1, 14, 23, 59, 59)), (3, "never", None)],
    )


def test_cumulative_revenue_includes_days_without_sales(table):
    sales = [
        (1, "2022-02-01", "5.00"),
        (1, "2022-02-02", None),
        (1, "2022-02-04", "-2.00"),
    ]
    items = table(ITEMS, "product_id created_at sale_price", sales)
    products = table(PRODUCTS, "id", [(1,)])
    report = category_reports.category_revenue_to_date(
        items, products, date(2022, 3, 1), 1
    )
    assert [row.revenue_to_date for row in sorted(report.collect())] == [5] * 3 + [
        3
    ] * 26


def test_detects_seasonality_with_flat_trend(table):
    # 24 units are sold each year, 13 of them in December.
    months = [
        f"{year}-{month:02}-15" for year in (2020, 2021, 2022) for month in range(1, 13)
    ]
    sales = [(1, day) for day in months for _ in range(13 if "-12-" in day else 1)]
    items = table(ITEMS, "product_id created_at", sales)
    products = table(PRODUCTS, "id", [(1,)])
    assert_rows(
        trends.category_seasonality(items, products),
        [(None, month, 2, 6.5 if month == 12 else 0.5) for month in range(1, 13)],
    )


def test_forecast_treats_missing_months_as_zero(table):
    sales = [
        (1, "2022-10-01", "9.00"),
        (2, "2022-12-01", "4.00"),
        (2, "2023-05-01", None),
    ]
    items = table(ITEMS, "product_id created_at sale_price", sales)
    products = table(PRODUCTS, "id category", [(1, "Kites"), (2, "Hats")])
    assert_rows(
        trends.category_revenue_forecast(items, products, horizon=1),
        [("Kites", "2023-01", -6.0, -4.5, 3), ("Hats", "2023-01", 4.0, 0.0, 1)],
    )
