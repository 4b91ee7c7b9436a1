"""Publish the cleaned store data, dashboard dataset and a segment's customers as SQL tables.

All three are updated in one atomic commit. Other sessions can query them by name, without
recomputing them, after calling :func:`tillroll.sources.saved.attach_tables`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.customers.metrics import rfm_metrics
from tillroll.customers.segments import BEST_SEGMENT, customers_in_segment
from tillroll.defaults import RUN_DATE
from tillroll.functions.money import decimals_as_doubles
from tillroll.operators.partitions import small_tasks
from tillroll.shop.category_reports import Growth, category_monthly_metrics
from tillroll.sources import catalog
from tillroll.sources.saved import SavedTables, attach_tables
from tillroll.sources.workspace import checkpoint, resolve_output_dir
from tillroll.store.cleaning import clean_lines

_CONTROL_TOTALS_SQL = """
    SELECT measure, value
    FROM (
        SELECT double(count(*)) AS lines,
               double(coalesce(sum(quantityordered), 0)) AS quantity,
               double(count(DISTINCT contactlastname)) AS last_names
        FROM store_clean
    ) UNPIVOT (value FOR measure IN (lines, quantity, last_names))
    UNION ALL
    SELECT measure, value
    FROM (
        SELECT double(coalesce(sum(CAST(tpv AS DECIMAL(38, 2))), 0)) AS tpv,
               double(coalesce(sum(CAST(replace(revenue_growth, '%') AS DECIMAL(38, 2))), 0))
                   AS growth
        FROM dashboard
    ) UNPIVOT (value FOR measure IN (tpv, growth))
    UNION ALL
    SELECT 'customers', double(count(*)) FROM segment_customers
"""


def publish_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = 2,
    lower_rest: bool = False,
    weighted: bool = True,
    growth: Growth = "lead",
    segment: str = BEST_SEGMENT,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish ``store_clean``, ``dashboard`` and ``segment_customers`` and return control totals.

    The tables are built from the raw inputs and replace any previous version. The control totals
    are queried from the published tables immediately after the commit.
    """

    def read_inputs(*table_names: str) -> list[DataFrame]:
        return catalog.read_tables(spark, data_dir, *table_names)

    raw, segment_score = read_inputs(catalog.STORE_LINES, catalog.SEGMENTS)
    shop_dfs = read_inputs(catalog.ITEMS, catalog.PRODUCTS, catalog.ORDERS)
    metrics = rfm_metrics(*read_inputs(catalog.CUSTOMERS, catalog.LEDGER), run_date)
    outputs = {
        "store_clean": clean_lines(
            catalog.ensure_parallelism(raw), "zscore", threshold, lower_rest
        ),
        "dashboard": decimals_as_doubles(
            category_monthly_metrics(*shop_dfs, weighted, growth)
        ),
        "segment_customers": customers_in_segment(metrics, segment_score, segment),
    }
    tables = SavedTables(spark, resolve_output_dir(spark, output_dir))
    with small_tasks(spark):
        for name, df in outputs.items():
            tables.replace(df, name)
    tables.commit()
    attach_tables(spark, tables.path)
    return checkpoint(spark.sql(_CONTROL_TOTALS_SQL))


def publish_named_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = 3,
    lower_rest: bool = True,
    weighted: bool = False,
    growth: Growth = "lag",
    segment: str = "Steady Regulars",
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish with the default settings, then the given ones; return control totals for both."""
    path = resolve_output_dir(spark, output_dir)
    default_totals = publish_tables(spark, data_dir, path, run_date=run_date)
    settings = threshold, lower_rest, weighted, growth, segment, run_date
    revised_totals = publish_tables(spark, data_dir, path, *settings)
    version_1, version_2 = (lit(version).alias("edition") for version in (1, 2))
    return default_totals.select(version_1, "*").union(
        revised_totals.select(version_2, "*")
    )
