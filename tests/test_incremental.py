"""Tests for incremental jobs covering replays, interruptions and late-arriving data."""

from datetime import date, datetime

import pytest

from tests.compare import assert_matches_sql, assert_rows
from tests.tables import deliver, corrupt_files, write_edge_case_tables
from tillroll import plain_sql
from tillroll.incremental import queries
from tillroll.incremental.current_orders import CURRENT_ORDERS, upsert_orders
from tillroll.incremental.status_history import HISTORY, merge_status_history
from tillroll.sources.catalog import ITEMS, LEDGER, ORDERS, PRODUCTS, table_path
from tillroll.sources.saved import SavedTables, load_table

JOBS = [
    queries.orders_upsert,
    queries.order_status_history,
    queries.category_metrics_refresh,
    queries.cohort_refresh,
    queries.rfm_metrics_merge,
]


def append_sale(data_dir, order_id, loaded_at):
    """Append one order as a new file in each of the orders, items and ledger tables."""
    order_date = f"2022-0{order_id}-01"
    order = (order_id, order_id % 2, order_date, 1, loaded_at)
    deliver(
        data_dir, ORDERS, "order_id user_id created_at num_of_item loaded_at", [order]
    )
    item = (order_id, 5, "2.00", loaded_at)
    deliver(data_dir, ITEMS, "order_id product_id sale_price loaded_at", [item])
    deliver(
        data_dir, LEDGER, "*", [(order_id % 2, order_id, order_date, 1.5, loaded_at)]
    )


def figures(report):
    """Drop the report rows and columns that only describe the last merge."""
    if "cnt_before" in report.columns:
        return report.filter("cnt > 0").drop("cnt_before")
    return report.drop("outcome")


@pytest.mark.parametrize("job", JOBS)
def test_interrupted_merge_resumes_idempotently(spark, tmp_path, stop_at_commit, job):
    write_edge_case_tables(tmp_path, seed=2, size=100)
    data_dir = str(tmp_path)
    output = str(tmp_path / "out")
    stop_at_commit(lambda tables: tables.version == 1)
    with pytest.raises(InterruptedError):
        job(spark, data_dir, output)
    assert SavedTables(spark, output).version == 1
    assert load_table(spark, output).collect()

    statement = plain_sql.load_sql_statement(job.__name__)
    assert_matches_sql(job(spark, data_dir, output), statement, data_dir)
    final_version = SavedTables(spark, output).version
    assert_matches_sql(job(spark, data_dir, output), statement, data_dir)
    assert SavedTables(spark, output).version == final_version


@pytest.mark.parametrize("job", JOBS)
def test_merges_late_split_and_far_future_loads(spark, tmp_path, job):
    data_dir = tmp_path / "in 100%"
    output = str(tmp_path / "out")
    deliver(data_dir, PRODUCTS, "id cost", [(5, "1.00")])
    append_sale(data_dir, 3, "2023-08-01")
    append_sale(data_dir, 4, "9999-12-31")
    job(spark, str(data_dir), output)
    append_sale(data_dir, 1, "2020-01-01")
    append_sale(data_dir, 2, "2023-08-01")
    full_refresh_rows = figures(job(spark, str(data_dir))).collect()
    assert_rows(figures(job(spark, str(data_dir), output)), full_refresh_rows)


def test_refresh_backfills_months_for_late_or_updated_products(spark, table, tmp_path):
    def refresh_with_products(*products):
        products_df = table(PRODUCTS, "id category", products)
        products_df.write.parquet(table_path(str(tmp_path), PRODUCTS), "overwrite")
        result = queries.category_metrics_refresh(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return result.select("month", "product_category", "tpv", "tpo")

    columns = "order_id product_id sale_price loaded_at"
    orders = [(1, "2022-01-05", 1, "2022-01-06"), (2, None, 1, "2022-01-06")]
    deliver(tmp_path, ORDERS, "order_id created_at num_of_item loaded_at", orders)
    deliver(
        tmp_path,
        ITEMS,
        columns,
        [(1, 6, "20.00", "2022-01-06"), (2, 5, "1.00", "2022-01-06")],
    )
    assert_rows(refresh_with_products((5, "Kites")), [(None, "Kites", 1.0, 1)])
    deliver(tmp_path, ITEMS, columns, [(1, 6, "5.00", "2023-09-01")])
    expected = [(None, "Toys", 1.0, 1), ("2022-01", "Toys", 25.0, 1)]
    assert_rows(refresh_with_products((5, "Toys"), (6, "Toys")), expected)


def test_rewritten_input_files_are_not_counted_twice(spark, table, tmp_path):
    ledger = table(
        LEDGER, "customer_id sales loaded_at", [(1, 2.5, "2022-01-01 10:00:00")] * 2
    )
    for _ in range(2):
        ledger.write.parquet(
            table_path(str(tmp_path), LEDGER), "overwrite", partitionBy="loaded_at"
        )
        totals = queries.rfm_metrics_merge(spark, str(tmp_path), str(tmp_path / "out"))
        assert_rows(totals.select("m", "outcome"), [(5.0, "unchanged")])


def test_single_key_upsert_does_not_read_or_rewrite_other_buckets(
    spark, table, tmp_path
):
    columns = "order_id status loaded_at"
    tables = SavedTables(spark, str(tmp_path))
    upsert_orders(
        tables, table(ORDERS, columns, [(n, "Open", "2022-01-01") for n in range(200)])
    )
    existing_files = set(tables.read().inputFiles())
    bucket = tables.read().filter("order_id = 7").first().bucket
    corrupt_files(file for file in existing_files if f"bucket={bucket}/" not in file)
    upsert_orders(tables, table(ORDERS, columns, [(7, "Complete", "2022-02-01")]))
    (new_file,) = existing_files ^ set(tables.read().inputFiles())
    assert_rows(
        spark.read.parquet(new_file).select("order_id", "status"), [(7, "Complete")]
    )


@pytest.mark.parametrize("step", [1, -1], ids=["in order", "in reverse"])
def test_late_arriving_load_splits_status_interval(spark, table, tmp_path, step):
    days = [datetime(2022, 1, day) for day in range(1, 6)]
    batches = [
        [
            (1, "Open", days[0]),
            (1, "Open", days[1]),
            (1, "Open", days[3]),
            (2, None, days[0]),
        ],
        [
            (1, "Complete", days[2]),
            (1, None, days[2]),
            (2, None, days[1]),
            (2, "", days[4]),
        ],
    ]
    tables = SavedTables(spark, str(tmp_path))
    for rows in [*batches[::step], batches[0]]:
        merge_status_history(tables, table(ORDERS, "order_id status loaded_at", rows))
    assert_rows(
        HISTORY.read(tables),
        [
            (1, 1, "Open", days[0], days[2], False),
            (1, 2, "Complete", days[2], days[3], False),
            (1, 3, "Open", days[3], None, True),
            (2, 1, None, days[0], days[4], False),
            (2, 2, "", days[4], None, True),
        ],
    )


@pytest.mark.parametrize("step", [1, -1], ids=["in order", "in reverse"])
def test_upsert_keeps_latest_record_even_with_nulls(spark, table, tmp_path, step):
    batches = [
        [(1, 7, "Open", "2022-01-01"), (2, 7, None, "2022-01-01")],
        [(1, None, None, "2022-03-01"), (2, 7, "", "2022-01-01")],
    ]
    tables = SavedTables(spark, str(tmp_path))
    for rows in [*batches[::step], batches[0]]:
        upsert_orders(tables, table(ORDERS, "order_id user_id status loaded_at", rows))
    january = datetime(2022, 1, 1)
    march = datetime(2022, 3, 1)
    assert_rows(
        CURRENT_ORDERS.read(tables).drop("created_at", "num_of_item"),
        [(1, None, None, march, january), (2, 7, "", january, january)],
    )


def test_refresh_rewrites_only_affected_month_partitions(spark, tmp_path):
    early, late = "2023-06-30", "2023-07-01"
    deliver(tmp_path, PRODUCTS, "id cost", [(5, "1.00")])
    orders = [
        (1, "2022-01-05", 1, early),
        (2, "2022-02-05", 1, early),
        (3, "2022-03-05", 1, late),
    ]
    deliver(tmp_path, ORDERS, "order_id created_at num_of_item loaded_at", orders)
    items = [(1, 5, "10.00", early), (2, 5, None, early), (3, 5, "30.00", early)]
    items += [(2, 5, "20.00", late)]
    deliver(tmp_path, ITEMS, "order_id product_id sale_price loaded_at", items)

    output = str(tmp_path / "out")
    assert_rows(
        queries.category_metrics_refresh(spark, str(tmp_path), output),
        [
            ("2022-01", None, 10.0, 1, 1.0, "unchanged"),
            ("2022-02", None, 20.0, 1, 2.0, "updated"),
            ("2022-03", None, 30.0, 1, 1.0, "inserted"),
        ],
    )
    before, after = (
        set(SavedTables(spark, output, n).read().inputFiles()) for n in (1, 2)
    )
    (unchanged_file,) = before & after
    assert "month=2022-01" in unchanged_file


def test_late_arriving_first_order_empties_previous_cohort(spark, tmp_path):
    orders = [(7, "2022-03-05", "2022-03-06"), (7, "2022-06-05", "2022-06-06")]
    orders += [(7, "2022-01-31", "2023-09-01")]
    deliver(tmp_path, ORDERS, "user_id created_at loaded_at", orders)
    assert_rows(
        queries.cohort_refresh(spark, str(tmp_path), str(tmp_path / "out")),
        [
            ("2022-03", 1, 1, 0),
            ("2022-03", 4, 1, 0),
            ("2022-01", 1, 0, 1),
            ("2022-01", 3, 0, 1),
        ],
    )
    assert load_table(spark, str(tmp_path / "out")).count() == 2


def test_subsequent_run_merges_new_loads(spark, tmp_path):
    columns = "customer_id order_id order_date sales loaded_at"
    deliver(tmp_path, LEDGER, columns, [(1, 10, "2022-05-01", 1.25, "2022-05-02")])
    queries.rfm_metrics_merge(spark, str(tmp_path), str(tmp_path / "out"))
    deliver(tmp_path, LEDGER, columns, [(1, 10, "2021-01-01", 1.25, "2022-05-03")])
    totals = queries.rfm_metrics_merge(spark, str(tmp_path), str(tmp_path / "out"))
    assert_rows(totals.drop("outcome"), [(1, date(2022, 5, 1), 1, 2.5)])
