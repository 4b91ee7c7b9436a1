"""Tests that compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.compare import connect_duckdb
from tillroll.customers.queries import approx_rfm_scores
from tillroll.shop import queries, sketches
from tillroll.sources.saved import load_table


@pytest.fixture
def exact(sample_dir):
    with connect_duckdb(sample_dir) as conn:
        yield lambda statement: conn.sql(statement).fetchall()


def test_buyer_rollup(spark, sample_dir, exact, tmp_path):
    expected = exact("""
        SELECT period, count(*), count(DISTINCT user_id), count(DISTINCT order_id)
        FROM (SELECT *, unnest([strftime(created_at, '%Y-%m'), strftime(created_at, '%Y'), 'all'])
                            AS period
              FROM web_orders WHERE created_at IS NOT NULL)
        GROUP BY period
    """)
    actual = queries.approx_buyer_rollup(spark, sample_dir, str(tmp_path)).collect()
    by_period = {row.period: row for row in actual}
    assert len(actual) == len(expected)
    for period, row_count, user_count, order_count in expected:
        row = by_period[period]
        assert (row.grain, row.row_count) == (
            {7: "month", 4: "year", 3: "all"}[len(period)],
            row_count,
        )
        assert (row.approx_users, row.approx_orders) == pytest.approx(
            (user_count, order_count), rel=0.03
        )
    assert load_table(spark, str(tmp_path)).count() == sum(
        row.grain == "month" for row in actual
    )


def test_order_value_quantiles(spark, sample_dir, exact):
    order_totals = exact("""
        SELECT CAST(sum(sale_price) AS DOUBLE) FROM web_order_items
        WHERE order_id IS NOT NULL AND sale_price IS NOT NULL GROUP BY order_id ORDER BY 1
    """)
    values = [value for (value,) in order_totals]
    actual = queries.approx_order_value_fences(spark, sample_dir).first()
    assert actual.order_count == len(values)
    for column, probability in {
        "q1": 0.25,
        "median": 0.5,
        "q3": 0.75,
        "p99": 0.99,
    }.items():
        assert bisect_left(values, actual[column]) / len(values) <= probability + 0.001
        assert bisect_right(values, actual[column]) / len(values) >= probability - 0.001
    assert actual.max_value == pytest.approx(actual.q3 + 1.5 * (actual.q3 - actual.q1))


def test_best_sellers_when_product_cardinality_exceeds_sketch_size(spark):
    # Products 1, 2 and 3 have 30%, exactly 1% and 0.4% of the units; all others sell once.
    items_df = spark.range(200_000).selectExpr(
        """CASE WHEN id % 1000 < 300 THEN 1 WHEN id % 1000 < 310 THEN 2 WHEN id % 1000 < 314 THEN 3
           ELSE id END AS product_id""",
        "TIMESTAMP_NTZ '2022-06-01' AS created_at",
    )
    actual = sketches.approx_best_sellers(items_df).collect()
    assert {(row.year_id, row.year_items) for row in actual} == {(2022, 200_000)}
    units_by_product = {row.product_id: row.approx_units for row in actual}
    assert units_by_product == pytest.approx({1: 60_000, 2: 2_000}, abs=80)


def test_approximate_rfm_scores(spark, sample_dir):
    customers = approx_rfm_scores(spark, sample_dir).collect()
    for metric, sign in {"r": -1, "f": 1, "m": 1}.items():
        signed_values = sorted(sign * row[metric] for row in customers)
        value_scores = sorted(
            {(sign * row[metric], row[f"{metric}_score"]) for row in customers}
        )
        assert len(value_scores) == len(set(signed_values))
        assert [score for _, score in value_scores] == sorted(
            score for _, score in value_scores
        )
        for value, score in value_scores:
            assert (
                bisect_left(signed_values, value) / len(signed_values)
                <= score / 5 + 0.002
            )
            assert (
                bisect_right(signed_values, value) / len(signed_values)
                >= (score - 1) / 5 - 0.002
            )
