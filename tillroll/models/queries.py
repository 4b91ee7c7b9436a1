"""Entry points that train and apply models on the tables in a data directory.

Fitted models are saved to ``output_dir``, by default a new subdirectory of the shared directory.
Load them with :func:`tillroll.models.storage.load_model` or the model class's ``load`` method.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tillroll.customers.metrics import compute_complete_metrics
from tillroll.defaults import CUTOFF, RUN_DATE
from tillroll.functions.money import decimals_as_doubles
from tillroll.functions.periods import shift_months
from tillroll.models import (
    clusters,
    deal_size,
    lifetime_value,
    recommendations,
    repeat_purchase,
)
from tillroll.models.history import purchase_days
from tillroll.models.product_model import ProductModel
from tillroll.models.recommendations import PRIOR_PRODUCTS
from tillroll.models.storage import save_model
from tillroll.sources.catalog import (
    CUSTOMERS,
    ITEMS,
    LEDGER,
    ORDERS,
    PRODUCTS,
    STORE_LINES,
    read_table,
    read_tables,
)
from tillroll.sources.workspace import (
    checkpoint,
    run_with_compressed_checkpoints,
    resolve_output_dir,
)


def rfm_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    metrics = checkpoint(
        compute_complete_metrics(read_table(spark, data_dir, LEDGER), run_date)
    )
    model = _save_model_if_present(spark, clusters.fit(metrics), output_dir)
    return decimals_as_doubles(clusters.assign_clusters(metrics, model))


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
    months: int = 6,
) -> DataFrame:
    """Return repeat purchase predictions as of the cutoff, alongside the actual outcomes."""
    daily_spend = checkpoint(purchase_days(read_table(spark, data_dir, LEDGER)))
    model = _save_model_if_present(
        spark, repeat_purchase.fit(daily_spend, cutoff, months), output_dir
    )
    return repeat_purchase.score(daily_spend, model, cutoff, months)


def customer_lifetime_value(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Predict spend over the next twelve months for each customer in the customers table."""
    return _forecast_spend(spark, data_dir, output_dir, run_date).drop("later_spend")


def lifetime_value_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Compare the forecast as of a year before the run date with actual spend, by decile."""
    year_before = shift_months(run_date, -lifetime_value.HORIZON_MONTHS)
    return lifetime_value.build_calibration_table(
        _forecast_spend(spark, data_dir, output_dir, year_before)
    )


def store_dealsize_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on labelled store lines and impute missing and misspelt deal sizes."""
    lines = deal_size.prepare_priced_lines(read_table(spark, data_dir, STORE_LINES))
    return deal_size.fill_deal_sizes(
        lines, _save_model_if_present(spark, deal_size.fit(lines), output_dir)
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    count: int = 5,
    prior: float = PRIOR_PRODUCTS,
) -> DataFrame:
    """Recommend products that each user has not purchased yet."""
    orders, items, products = read_tables(spark, data_dir, ORDERS, ITEMS, PRODUCTS)
    bought = run_with_compressed_checkpoints(
        recommendations.bought_products, orders, items
    )
    model = ProductModel.learn(bought, items, products).save(
        resolve_output_dir(spark, output_dir)
    )
    return recommendations.recommend(orders, bought, model, count, prior)


def recommendation_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    prior: float = PRIOR_PRODUCTS,
) -> DataFrame:
    """Return the hit rate, by rank, of recommendations generated as of the cutoff."""
    tables = read_tables(spark, data_dir, ORDERS, ITEMS, PRODUCTS)
    return recommendations.backtest(*tables, cutoff, prior=prior)


def _forecast_spend(
    spark: SparkSession, data_dir: str, output_dir: str | None, run_date: date
) -> DataFrame:
    customers, lines = read_tables(spark, data_dir, CUSTOMERS, LEDGER)
    customer_ids = customers.select("customer_id").distinct()
    daily_spend = checkpoint(purchase_days(lines).join(customer_ids, "customer_id"))
    model = lifetime_value.fit(daily_spend, customer_ids, run_date).save(
        spark, resolve_output_dir(spark, output_dir)
    )
    return lifetime_value.predict(daily_spend, customer_ids, model, run_date)


def _save_model_if_present(
    spark: SparkSession, model: PipelineModel | None, output_dir: str | None
) -> PipelineModel | None:
    return (
        None
        if model is None
        else save_model(spark, model, resolve_output_dir(spark, output_dir))
    )
