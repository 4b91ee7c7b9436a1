"""End-to-end store analysis pipeline."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillroll.customers.metrics import rfm_metrics
from tillroll.customers.segments import BEST_SEGMENT, customers_in_segment
from tillroll.defaults import RUN_DATE
from tillroll.plans.outputs import Output, Run
from tillroll.sources.catalog import (
    CUSTOMERS,
    LEDGER,
    SCHEMAS,
    SEGMENTS,
    STORE_LINES,
    validate_schemas,
    ensure_parallelism,
    read_tables,
)
from tillroll.store import revenue
from tillroll.store.audit import null_blank_counts
from tillroll.store.cleaning import QUANTITY, REQUIRED, clean_lines

REQUIRED_COLUMNS = {
    STORE_LINES: tuple(SCHEMAS[STORE_LINES]),
    CUSTOMERS: ("customer_id",),
    LEDGER: ("customer_id", "order_id", "order_date", "sales"),
    SEGMENTS: ("scores", "segment"),
}

REVENUE_REPORTS = {
    "revenue_by_line_year_dealsize": revenue.revenue_by_line_year_dealsize,
    "month_rank_per_year": revenue.month_rank_per_year,
    "productline_rank_in_month": revenue.productline_rank_in_month,
    "best_productline_in_country": revenue.best_productline_in_country,
}


def store_analysis_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    threshold: float = 2,
    lower_rest: bool = False,
    segment: str = BEST_SEGMENT,
) -> DataFrame:
    """Audit and clean the export, save its reports and best customers, and return control totals.

    Each output is written atomically to its own subdirectory of ``output_dir``.
    A rerun builds only the missing outputs, or rebuilds all of them if an input file has changed.
    Cleaning always starts from the raw export, so outliers are never treated twice.
    """
    validate_schemas(spark, data_dir, REQUIRED_COLUMNS)
    run = Run.over(spark, data_dir, REQUIRED_COLUMNS, output_dir)
    raw, customers, ledger, segment_score = read_tables(
        spark, data_dir, *REQUIRED_COLUMNS
    )

    missing_count = sum(col(f"{column}_nb") for column in REQUIRED)
    audit_output = Output(
        "store_null_blank_counts", lambda: null_blank_counts(raw), missing_count
    )
    run.save(audit_output)

    cleaning_settings = f"threshold {threshold:g}, lower rest {lower_rest}"
    clean_output = Output(
        "store_clean_table",
        lambda: clean_lines(ensure_parallelism(raw), "zscore", threshold, lower_rest),
        col(QUANTITY),
        cleaning_settings,
    )
    metrics = rfm_metrics(customers, ledger, run_date)
    segment_output = Output(
        "rfm_champions",
        lambda: customers_in_segment(metrics, segment_score, segment),
        lit(1),
        settings=f"run date {run_date}, segment {segment}",
    )
    run.save(clean_output, segment_output)

    order_lines = run.read(clean_output)
    reports = [
        Output(name, partial(build_report, order_lines), col("revenue"))
        for name, build_report in REVENUE_REPORTS.items()
    ]
    run.save(*reports)
    return run.control_totals(audit_output, clean_output, *reports, segment_output)
