from datetime import date

import pytest
from pyspark.sql.functions import current_date

from tests.compare import assert_rows
from tillroll.customers.metrics import rfm_metrics
from tillroll.customers.scoring import with_scores
from tillroll.customers.segments import customers_in_segment, with_segment
from tillroll.sources.catalog import CUSTOMERS, LEDGER, SEGMENTS


@pytest.fixture
def best_to_worst(frame):
    rows = [(n, 10 * n, 8 - n, str(100 * (8 - n))) for n in range(1, 8)]
    return frame("customer_id bigint, r int, f bigint, m decimal(38,2)", rows)


def test_duplicate_customer_doubles_monetary_value(table):
    customers_df = table(CUSTOMERS, "customer_id", [(1,), (1,), (2,), (3,)])
    ledger_df = table(
        LEDGER,
        "customer_id order_id order_date sales",
        [
            (1, 10, "2023-12-01", 2.5),
            (1, 10, "2024-01-03", 2.5),
            (2, None, None, float("nan")),
            (9, 11, "2023-12-01", 1.0),
        ],
    )
    metrics_df = rfm_metrics(customers_df, ledger_df, date(2024, 1, 1))
    assert_rows(metrics_df, [(1, -2, 1, 10), (2, None, 0, None)])


def test_run_date_defaults_to_today(table):
    customers_df = table(CUSTOMERS, "customer_id", [(1,)])
    ledger_df = table(LEDGER, "customer_id", [(1,)]).withColumn(
        "order_date", current_date() - 3
    )
    assert rfm_metrics(customers_df, ledger_df).first().r == 3


@pytest.mark.parametrize(
    ("high_is_best", "codes"),
    [(False, "511 411 322 222 233 144 155"), (True, "555 444 333 222 222 111 111")],
)
def test_ntile_assigns_remainder_to_first_buckets(best_to_worst, high_is_best, codes):
    scored_df = with_scores(best_to_worst, high_is_best=high_is_best)
    assert_rows(
        scored_df.select("customer_id", "rfm_score"), enumerate(codes.split(), 1)
    )


def test_score_codes_and_segments_require_exact_match(table, best_to_worst):
    segment_rows = [
        ("511", "Champions"),
        ("411 ", "Champions"),
        ("322", "champions"),
        ("155", "Lost"),
    ]
    segments_df = table(SEGMENTS, "*", segment_rows)
    assert_rows(customers_in_segment(best_to_worst, segments_df), [(1, "Champions")])


def test_decile_scoring_preserves_all_customers(frame, table):
    metrics_df = frame(
        "customer_id bigint, r int, f bigint, m int", [(n,) * 4 for n in range(20)]
    )
    segments_df = table(
        SEGMENTS, "*", [(str(score) * 3, "Listed") for score in range(1, 11)]
    )
    assert with_segment(with_scores(metrics_df, tiles=10), segments_df).count() == 20
