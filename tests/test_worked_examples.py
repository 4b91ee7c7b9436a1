"""Tests that check reports on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime, timedelta
from functools import partial

import pytest

from tests.compare import assert_rows
from tests.tables import deliver, make_store_line
from tillroll.registry import all_queries
from tillroll.sources.catalog import (
    CUSTOMERS,
    ITEMS,
    LEDGER,
    ORDERS,
    PRODUCTS,
    SEGMENTS,
    STORE_LINES,
    USERS,
)
from tillroll.sources.saved import load_table

PRICED_ITEM_COLUMNS = "order_id product_id sale_price"


@pytest.fixture
def given(tmp_path):
    deliver(
        tmp_path,
        PRODUCTS,
        "id category cost",
        [(1, "A", "1"), (2, "B", None), (3, None, "2")],
    )
    return partial(deliver, tmp_path)


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **options: all_queries()[name](spark, str(tmp_path), **options)


def test_order_value_outliers(given, report):
    # The quartiles are 11 and 15, so the IQR fences are 5 and 21. Order 8 has two items.
    prices = ["4.99", "5", "11", "12", "13", "14", "15", "21", "11"]
    given(
        ITEMS,
        "order_id sale_price",
        [*enumerate(prices), (8, "11"), (9, None), (None, "99")],
    )
    assert_rows(
        report("order_value_outliers"), [(0, 4.99, "low", 5.0), (8, 22.0, "high", 21.0)]
    )


def test_top_categories_by_gender_age(given, report):
    given(PRODUCTS, "id category", [(4, "C"), (5, "D")])
    given(
        USERS, "id gender age", [(1, "F", 20), (2, "F", 29), (3, "M", 30), (4, "f", 20)]
    )
    given(ORDERS, "order_id user_id", [(1, 1), (1, 1), (2, 2), (3, 3), (4, 4)])
    items = [
        (1, 1, "4"),
        (2, 1, "5"),
        (1, 2, "9"),
        (1, 3, "3"),
        (1, 3, "3"),
        (2, 4, "2"),
    ]
    given(ITEMS, PRICED_ITEM_COLUMNS, [*items, (2, 5, "1"), (3, 1, None), (4, 1, "50")])
    assert_rows(
        report("top_categories_by_gender_age"),
        [
            ("F", 20, "A", 9.0, 2, 1),
            ("F", 20, "B", 9.0, 1, 1),
            ("F", 20, None, 6.0, 1, 2),
            ("F", 20, "C", 2.0, 1, 3),
            ("M", 30, "A", 0.0, 1, 1),
        ],
    )


def test_month_over_month_requires_consecutive_months(given, report):
    orders = [
        (1, "2022-01-05"),
        (1, "2022-01-06"),
        (2, "2022-02-01"),
        (3, "2022-02-28"),
    ]
    given(ORDERS, "order_id created_at", [*orders, (4, "2023-01-31")])
    given(
        ITEMS, PRICED_ITEM_COLUMNS, [(1, 1, "8"), (2, 1, "4"), (3, 1, "6"), (4, 1, "2")]
    )
    assert_rows(
        report("category_month_over_month"),
        [
            ("2022-01", "A", 8.0, 1.0, 7.0, 1, None, None, None),
            ("2022-02", "A", 10.0, 2.0, 8.0, 2, 25.0, 100.0, None),
            ("2023-01", "A", 2.0, 1.0, 1.0, 1, None, None, -75.0),
        ],
    )


def test_category_price_outliers(given, report):
    given(
        ITEMS,
        "product_id sale_price",
        [(1, "10")] * 8 + [(1, "19"), (1, None), (3, "7")],
    )
    assert_rows(
        report("category_price_outliers"),
        [
            ("A", 9, 10.0, 10.0, 10.0, 11.0, 3.0, 0, 1, 1),
            (None, 1, 7.0, 7.0, 7.0, 7.0, None, 0, 0, 0),
        ],
    )


def test_category_growth_drivers(given, report):
    given(PRODUCTS, "id category", [(4, "A"), (5, "A"), (6, "A")])
    items_2021 = [(1, "10"), (4, "1"), (4, "2"), (5, "7"), (2, "4")]
    items_2022 = [(1, "12"), (1, "12"), (1, "12"), (4, "1"), (6, "5"), (6, None)]
    items = [(*item, "2021-12-31") for item in items_2021] + [
        (*item, "2022-01-01") for item in items_2022
    ]
    given(ITEMS, "product_id sale_price created_at", items)
    # Products sold in both years grew from three units (revenue 13) to four, worth 17.33 at the
    # prior-year average price and 31.50 at prior-year product prices.
    assert_rows(
        report("category_growth_drivers"),
        [
            ("A", 2022, 20.0, 42.0, 4.33, 14.17, 5.5, 5.0, -7.0),
            ("B", 2022, 4.0, 0.0, 0.0, 0.0, 0.0, 0.0, -4.0),
        ],
    )


def test_sales_table_quarantines_invalid_items(spark, tmp_path, given, report):
    day_1 = "2022-01-01"
    day_2 = "2022-01-02"
    output_dir = str(tmp_path / "out")
    given(USERS, "id age", [(7, 30)])
    orders = [(1, 8, "Open", day_1, day_1), (1, 7, "Complete", day_1, day_2)]
    orders += [(2, 9, None, None, day_2)]
    given(ORDERS, "order_id user_id status created_at loaded_at", orders)
    items = [
        (1, 1, 1, "5"),
        (1, 1, 1, "5"),
        (2, None, 9, "5"),
        (3, 2, 9, "5"),
        (4, 2, 1, None),
    ]
    items = [(*item, day_2) for item in [*items, (5, 1, 1, None)]] + [
        (1, 2, 2, "9", day_1)
    ]
    given(ITEMS, "id order_id product_id sale_price loaded_at", items)
    for _ in range(2):
        sales_df = report("shop_sales_table", output_dir=output_dir)
    assert_rows(
        sales_df.select("item_id", "status", "age", "profit", "outcome"),
        [
            (1, "Complete", 30, 4, "accepted"),
            (2, None, None, None, "unknown_order"),
            (3, None, None, None, "unknown_product"),
            (4, None, None, None, "undated"),
            (5, "Complete", 30, None, "unpriced"),
        ],
    )
    assert [
        load_table(spark, output_dir, name).count() for name in ("rows", "quarantine")
    ] == [1, 4]


def test_cohort_revenue(given, report):
    orders = [(1, 7, "2022-01-31"), (2, 8, "2022-01-01"), (3, 7, "2023-01-01")]
    orders += [(4, 8, "2022-02-01"), (5, None, "2022-01-01"), orders[0]]
    given(ORDERS, "order_id user_id created_at", orders)
    given(ITEMS, "order_id sale_price", [(1, "3"), (1, "3"), (3, "5"), (5, "99")])
    assert_rows(
        report("cohort_revenue"),
        [
            ("2022-01", 1, 2, 6.0, 6.0, 3.0),
            ("2022-01", 2, 2, 0.0, 6.0, 3.0),
            ("2022-01", 13, 2, 5.0, 11.0, 5.5),
        ],
    )


def test_retention_by_first_category(given, report):
    orders = [(2, 7, "2021-12-01"), (1, 7, "2021-12-01"), (3, 7, "2022-01-31")]
    orders += [(4, 7, "2022-03-01"), (5, 7, "2022-04-01"), (6, 8, "2021-05-01")]
    orders += [(7, 9, "2021-05-01"), (8, 9, "2021-07-01")]
    given(ORDERS, "order_id user_id created_at", orders)
    items = [
        (1, 3, "5"),
        (1, 2, "5"),
        (1, 1, None),
        (1, 9, "50"),
        (2, 1, "90"),
        (7, 2, None),
    ]
    given(ITEMS, PRICED_ITEM_COLUMNS, items)
    expected = [(2021, "B", 2, 1, 1, 1), (2021, None, 1, 0, 0, 0)]
    assert_rows(report("cohort_retention_by_first_category"), expected)


def test_store_column_profile(given, report):
    given(
        STORE_LINES,
        "country",
        [(value,) for value in ["uk", "uk", "UK", "UK", " 𠀋é", "", None]],
    )
    profile_df = report("store_column_profile")
    assert profile_df.count() == 11
    assert_rows(
        profile_df.filter("column_name IN ('country', 'msrp')"),
        [("country", 1, 1, 1, 4, 3, "UK", 2), ("msrp", 7, 0, 0, 0, None, None, 0)],
    )


def test_store_repeated_line_keys(given, report):
    lines = [("7", "1", None), (" 7 ", "+1", None), ("7", "2", None), ("7", "2", "")]
    lines += [("7", "2", ""), ("8", "1", None), ("n/a", "1", None), ("n/a", "1", None)]
    given(STORE_LINES, "ordernumber orderlinenumber country", lines)
    assert_rows(
        report("store_repeated_line_keys"), [(7, 1, 2, 1, False), (7, 2, 3, 2, True)]
    )


def test_store_outlier_review(given, report):
    # Both quartiles are 10. The mean is 10.25 and the standard deviation is 2.94.
    quantities = ["10"] * 17 + ["11", "3", " 21", "n/a"]
    given(
        STORE_LINES,
        "*",
        [make_store_line(quantityordered=quantity) for quantity in quantities],
    )
    flags = [(11, True, False, False), (3, True, True, False), (21, True, True, True)]
    assert_rows(
        report("store_outlier_review"), [("7", "1", "285.00", *row) for row in flags]
    )


def test_store_revenue_and_subtotals(given, report):
    lines = [("A", "1/1/2021 0:00", "1.005")] * 2 + [
        (None, "2021-12-31 23:59:59", "-1")
    ]
    given(
        STORE_LINES,
        "productline orderdate sales",
        [*lines, ("A", "2/30/2021 0:00", "NaN")],
    )
    assert_rows(
        report("revenue_by_line_year_dealsize"),
        [("A", 2021, None, 2.02), (None, 2021, None, -1.0), ("A", None, None, None)],
    )
    # Deal size is always null, so each subtotal appears twice: with and without deal size in the
    # grouping set.
    subtotals = [
        ("py", "A", 2021, 2, 2.02),
        ("py", None, 2021, 1, -1.0),
        ("py", "A", None, 1, None),
        ("p-", "A", None, 3, 2.02),
        ("p-", None, None, 1, -1.0),
        ("-y", None, 2021, 3, 1.02),
        ("-y", None, None, 1, None),
        ("--", None, None, 4, 1.02),
    ]
    expected = [
        (grain + d, p, y, None, *sums) for grain, p, y, *sums in subtotals for d in "d-"
    ]
    assert_rows(report("store_revenue_subtotals"), expected)


def test_best_productline_per_country(given, report):
    lines = [
        ("UK", "A", "0.10"),
        ("UK", "A", "0.20"),
        ("UK", None, "0.30"),
        ("UK", "B", "0.15"),
    ]
    lines += [(None, "A", "5"), (None, "B", "-5"), ("uk", "A", "n/a")]
    dated_lines = [(*line, "1/1/2021 0:00") for line in lines]
    given(STORE_LINES, "country productline sales orderdate", dated_lines)
    assert_rows(
        report("best_productline_per_country"),
        [
            ("UK", 2021, "A", 0.3, 0.4),
            ("UK", 2021, None, 0.3, 0.4),
            (None, 2021, "A", 5.0, None),
        ],
    )


def test_all_sources_monthly_revenue(given, report):
    given(ITEMS, "created_at sale_price", [("2021-01-31", "1.50")] * 2 + [(None, "9")])
    given(
        STORE_LINES,
        "orderdate sales",
        [("1/2/2021 0:00", "0.995"), ("2/1/2021 0:00", "2")],
    )
    given(
        LEDGER, "order_date sales", [("2021-02-01", -2.0), ("2021-01-01", float("inf"))]
    )
    assert_rows(
        report("all_sources_monthly_revenue"),
        [
            ("2021-01", "web", 2, 3.0, 0.75),
            ("2021-01", "store", 1, 1.0, 0.25),
            ("2021-02", "store", 1, 2.0, None),
            ("2021-02", "ledger", 1, -2.0, None),
        ],
    )


def test_segment_summary_and_migration(given, report):
    given(CUSTOMERS, "customer_id", [(1,), (2,), (3,)])
    given(SEGMENTS, "*", [("111", "Lost"), ("333", "Best")])
    lines = [
        (1, 1, "2022-01-01", 1.0),
        (2, 2, "2022-12-31", 9.0),
        (3, 3, "2023-12-01", 2.0),
    ]
    given(
        LEDGER,
        "customer_id order_id order_date sales",
        [*lines, (1, 4, "2023-12-31", 20.0)],
    )
    # The RFM codes of customers 1 and 2 go from 111 and 222 to 333 and 112. Customer 3 gets 221.
    expected_summary = [("Best", 1, 1.0, 2.0, 21.0), (None, 2, 198.5, 1.0, 11.0)]
    assert_rows(report("rfm_segment_summary"), expected_summary)
    expected_migrations = [
        ("Lost", "Best", 1),
        ("unlisted", "unlisted", 1),
        ("new", "unlisted", 1),
    ]
    assert_rows(report("rfm_segment_migration"), expected_migrations)


def test_shop_user_rfm(given, report):
    given(SEGMENTS, "*", [("221", "Best")])
    orders = [(1, 7, "2023-12-01"), (1, 7, "2023-12-01"), (2, 8, "2023-12-31 23:59:59")]
    given(
        ORDERS,
        "order_id user_id created_at",
        [*orders, (3, 8, "2020-01-01"), (4, 9, None)],
    )
    given(ITEMS, "order_id sale_price", [(1, "2.50"), (1, "2.50"), (2, None)])
    expected = [(7, 31, 1, 5.0, "112", None), (8, 1, 2, 0.0, "221", "Best")]
    assert_rows(report("shop_user_rfm"), expected)


def test_items_match_from_1_hour_before_to_72_hours_after_order(given, report):
    ordered_at = datetime(2022, 3, 10, 0, 30)
    epsilon = timedelta(microseconds=1)
    start = ordered_at - timedelta(hours=1)
    end = ordered_at + timedelta(hours=72)
    given(
        ITEMS,
        "id order_id created_at",
        [(1, 5, start - epsilon), (2, 5, start), (3, 6, ordered_at)],
    )
    given(
        ITEMS,
        "id order_id created_at",
        [(4, 5, end), (5, 5, end + epsilon), (6, 5, None)],
    )
    given(ORDERS, "order_id", [])
    given(ORDERS, "order_id user_id created_at", [(5, 7, ordered_at)] * 2)
    expected = [
        (2, 5, 7, ordered_at, start, None),
        (4, 5, 7, ordered_at, end, None),
    ] * 2
    assert_rows(report("stream_order_item_match", files_per_batch=1), expected)


def test_stream_daily_category_revenue(given, report):
    columns = "product_id created_at sale_price"
    day = date(2022, 3, 10)
    given(
        ITEMS,
        columns,
        [(1, "2022-03-10", "2"), (3, "2022-03-10", None), (1, None, "9")],
    )
    given(
        ITEMS,
        columns,
        [(1, "2022-03-10 23:59:59", "2"), (9, "2022-03-10 00:00:00", "9")],
    )
    totals_df = report("stream_daily_category_revenue", files_per_batch=1)
    assert_rows(totals_df, [(day, "A", 2, 4.0), (day, None, 1, None)])
