"""Tests for shop audits, using data with one data quality violation of each type."""

import pytest

from tests.compare import assert_rows
from tillroll.shop import audit
from tillroll.sources.catalog import ITEMS, ORDERS, PRODUCTS, USERS


@pytest.fixture
def products(table):
    return table(PRODUCTS, "id category cost", [(1, "Kites", "1.00"), (2, "", None)])


@pytest.fixture
def orders(table):
    rows = [(1, 7, "2022-01-31", 3), (1, 7, "2022-01-31", 2), (2, None, None, None)]
    return table(ORDERS, "order_id user_id created_at num_of_item", rows)


@pytest.fixture
def items(table):
    rows = [(10, 1, 1, "2022-02-01", "5.00")] * 2 + [(11, 9, 99, None, None)]
    return table(ITEMS, "id order_id product_id created_at sale_price", rows)


def test_each_integrity_check_detects_its_violation(table, products, orders, items):
    users = table(USERS, "id", [(7,)])
    checks = audit.shop_integrity_audit(users, products, orders, items).collect()
    assert len({row.check_name for row in checks}) == 12
    for name, failing_rows, total_rows in checks:
        assert (failing_rows, total_rows) == (
            1,
            2 if name.startswith("products") else 3,
        )


def test_item_count_check_ignores_duplicate_items(orders, items):
    assert_rows(
        audit.order_item_count_mismatches(orders, items),
        [
            (1, 3, 1, "items_missing"),
            (2, None, 0, "not_stated"),
            (9, None, 1, "no_order"),
        ],
    )


def test_revenue_reconciliation_tracks_month_shift_fanout_and_weighting(
    products, orders, items
):
    assert_rows(
        audit.monthly_revenue_reconciliation(items, products, orders),
        [("2022-02", 10, 0, 0, 0), ("2022-01", 0, 10, 20, 50)],
    )
