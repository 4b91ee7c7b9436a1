"""End-to-end pipeline tests covering interruptions and restarts."""

from datetime import date

import pytest

from tests.compare import assert_matches_sql, assert_rows
from tests.tables import deliver, write_edge_case_tables
from tillroll import plain_sql
from tillroll.plans.publishing import publish_tables
from tillroll.plans.shop_analysis import shop_analysis_run
from tillroll.plans.store_analysis import store_analysis_run
from tillroll.sources.catalog import (
    ITEMS,
    ORDERS,
    PRODUCTS,
    USERS,
    InputError,
    table_path,
)
from tillroll.sources.saved import SavedTables, attach_tables, load_table


def versions(spark, output):
    return {
        path.name: SavedTables(spark, str(path)).version for path in output.iterdir()
    }


@pytest.mark.parametrize(
    ("run", "stopped"),
    [
        (shop_analysis_run, "cohort_retention"),
        (store_analysis_run, "month_rank_per_year"),
    ],
)
def test_restart_builds_only_missing_reports(
    spark, tmp_path, stop_at_commit, run, stopped
):
    write_edge_case_tables(tmp_path, seed=1)
    data_dir = str(tmp_path)
    output = tmp_path / "reports"
    stop_at_commit(lambda tables: tables.path.endswith(stopped))
    with pytest.raises(InterruptedError):
        run(spark, data_dir, str(output))
    with pytest.raises(FileNotFoundError):
        load_table(spark, str(output / stopped))
    assert sorted(versions(spark, output).values()) == [0, 1, 1, 1, 1, 1, 1]

    totals = run(spark, data_dir, str(output))
    assert_matches_sql(totals, plain_sql.load_sql_statement(run.__name__), data_dir)
    for name, version in versions(spark, output).items():
        assert version == 1
        saved_report = load_table(spark, str(output / name))
        assert_matches_sql(saved_report, plain_sql.load_sql_statement(name), data_dir)


def test_changed_report_date_rebuilds_only_dependent_reports(spark, tmp_path):
    write_edge_case_tables(tmp_path, size=30)
    output = tmp_path / "reports"
    shop_analysis_run(spark, str(tmp_path), str(output))
    shop_analysis_run(spark, str(tmp_path), str(output), report_date=date(2023, 1, 31))
    rebuilt = [name for name, version in versions(spark, output).items() if version > 1]
    assert rebuilt == ["daily_category_revenue"]


def test_changed_input_rebuilds_reports(spark, tmp_path):
    write_edge_case_tables(tmp_path, size=30)
    data_dir = str(tmp_path)
    output = str(tmp_path / "reports")
    shop_analysis_run(spark, data_dir, output)
    deliver(tmp_path, ORDERS, "order_id created_at", [(999, "2020-05-05")])
    totals = shop_analysis_run(spark, data_dir, output)
    assert_matches_sql(
        totals, plain_sql.load_sql_statement("shop_analysis_run"), data_dir
    )


def test_interrupted_publish_preserves_previous_version(
    spark, tmp_path, stop_at_commit
):
    write_edge_case_tables(tmp_path, size=60)
    data_dir = str(tmp_path)
    output = str(tmp_path / "published")
    publisher = spark.newSession()
    reader = spark.newSession()
    publish_tables(publisher, data_dir, output)
    stop_at_commit(lambda tables: True)
    with pytest.raises(InterruptedError):
        publish_tables(publisher, data_dir, output, weighted=False, segment="Lost")

    assert attach_tables(reader, output) == [
        "store_clean",
        "dashboard",
        "segment_customers",
    ]
    assert_rows(publisher.table("dashboard"), reader.table("dashboard").collect())
    for name, report in [
        ("store_clean", "store_clean_table"),
        ("dashboard", "category_monthly_metrics"),
        ("segment_customers", "rfm_champions"),
    ]:
        assert_matches_sql(
            reader.table(name), plain_sql.load_sql_statement(report), data_dir
        )


def test_column_type_mismatch_fails_before_writing(spark, table, tmp_path):
    for name in (USERS, PRODUCTS, ORDERS):
        deliver(tmp_path, name, "*", [])
    items = table(ITEMS, "id", [(1,)])
    items = items.withColumn("sale_price", items.sale_price.cast("string"))
    items.write.parquet(table_path(str(tmp_path), ITEMS))
    with pytest.raises(InputError, match="sale_price"):
        shop_analysis_run(spark, str(tmp_path), str(tmp_path / "reports"))
    assert not (tmp_path / "reports").exists()
