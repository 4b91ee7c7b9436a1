from datetime import date

import pytest

from tests.compare import assert_rows
from tests.tables import deliver, make_store_line
from tillroll.cli import build_parser, main
from tillroll.registry import all_queries
from tillroll.sources import catalog


def test_help_lists_every_query():
    words = build_parser().format_help().split()
    assert all(name in words for name in all_queries())


def test_query_parameters_become_typed_options():
    parse = build_parser().parse_args
    assert parse(["rfm_scores", "tables", "--run-date", "2023-05-06"]).run_date == date(
        2023, 5, 6
    )
    assert parse(["month_rank_per_year", "tables", "--top", "1"]).top == 1
    with pytest.raises(SystemExit):
        parse(["rfm_scores", "tables", "--run-date", "soon"])


def test_prints_or_exports_result(spark, sample_dir, tmp_path, capsys):
    main(["cohort_retention", sample_dir, "--months", "2", "--show", "3"])
    assert capsys.readouterr().out.count("100%") == 3
    main(["age_extreme_counts", sample_dir, "--export", str(tmp_path / "ages")])
    assert spark.read.parquet(str(tmp_path / "ages")).count() == 4


def test_unreadable_input_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="web_users cannot be read"):
        main(["shop_analysis_run", str(tmp_path)])


@pytest.fixture
def exported(spark, tmp_path, tmp_path_factory):
    """Return a function that runs a CLI command on the tables in tmp_path and reads its export."""

    def run_command(command):
        query_name, *options = command.split()
        output_path = str(tmp_path_factory.mktemp("export") / "rows")
        main([query_name, str(tmp_path), *options, "--export", output_path])
        return spark.read.parquet(output_path)

    return run_command


def test_cleaning_job_options(tmp_path, exported):
    # The quantity 19 is 2.67 standard deviations from the mean of 11.
    lines = [
        make_store_line(quantityordered=q, contactfullname="VEL-ANA")
        for q in ["10"] * 8 + ["19"]
    ]
    deliver(tmp_path, catalog.STORE_LINES, "*", lines)
    max_exprs = ["max(quantityordered)", "max(contactlastname)"]
    assert_rows(exported("store_clean_table").selectExpr(*max_exprs), [(11, "VEL")])
    lenient_df = exported("store_clean_table --threshold 3 --lower-rest")
    assert_rows(lenient_df.selectExpr(*max_exprs), [(19, "Vel")])
    updated_df = exported("store_update_zscore_outliers --threshold 3")
    assert_rows(updated_df.selectExpr(max_exprs[0]), [(19,)])
    assert (
        exported("store_contact_names --lower-rest").first().contactfirstname == "Ana"
    )


def test_category_monthly_metrics_options(tmp_path, exported):
    deliver(tmp_path, catalog.PRODUCTS, "id", [(5,)])
    orders = [(1, "2022-01-01", 3), (2, "2022-02-01", 3)]
    deliver(tmp_path, catalog.ORDERS, "order_id created_at num_of_item", orders * 2)
    deliver(
        tmp_path,
        catalog.ITEMS,
        "order_id product_id sale_price",
        [(1, 5, "8"), (2, 5, "9")],
    )
    metrics_df = exported("category_monthly_metrics --no-weighted --growth lag")
    assert_rows(
        metrics_df.select("tpv", "revenue_growth"), [(16.0, None), (18.0, "12.5%")]
    )


def test_segment_option_and_default_run_date(spark, tmp_path, exported):
    deliver(tmp_path, catalog.CUSTOMERS, "customer_id", [(1,)])
    deliver(tmp_path, catalog.LEDGER, "customer_id order_date", [(1, date.today())])
    deliver(tmp_path, catalog.SEGMENTS, "*", [("111", "Lost")])
    assert_rows(exported("rfm_champions --segment Lost"), [(1, "Lost")])
    assert build_parser().parse_args(["rfm_scores", "tables"]).run_date == date.today()
    assert all_queries()["rfm_metrics"](spark, str(tmp_path)).first().r == 0
