"""Price-volume-mix analysis of year-over-year category revenue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, when, year

from tillroll.functions.money import MONEY, rounded_ratio, sum_or_zero
from tillroll.shop.sales import catalogue
from tillroll.sources.workspace import checkpoint


def category_growth_drivers(items: DataFrame, products: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year revenue change into five additive effects.

    Products sold in only one of the two years give the ``new`` and ``lost`` effects. For the
    others, ``volume`` is the change in units at the prior-year average price, ``mix`` the shift
    between products at prior-year prices, and ``price`` the remainder. Only catalogue items with a
    timestamp and price count. The output runs from the second year with such an item to the last.
    """
    units, revenue = col("units"), col("revenue")
    prior_units = col("old_units")
    prior_revenue = col("old_revenue")

    def sum_continuing(metric: Column) -> Column:
        return sum_or_zero(when((units > 0) & (prior_units > 0), metric))

    def value_at_prior_prices(
        base_revenue: Column, base_units: Column, new_units: Column
    ) -> Column:
        return coalesce(
            rounded_ratio(base_revenue * new_units, base_units), lit(0).cast(MONEY)
        )

    yearly_totals = checkpoint(
        _year_over_year_sales(items)
        .join(catalogue(products, "category"), "product_id")
        .groupBy("category", "year_id")
        .agg(
            F.sum(prior_revenue).alias("previous_revenue"),
            F.sum(revenue).alias("revenue"),
            sum_continuing(prior_revenue).alias("base"),
            value_at_prior_prices(
                *map(sum_continuing, (prior_revenue, prior_units, units))
            ).alias("scaled"),
            sum_continuing(
                value_at_prior_prices(prior_revenue, prior_units, units)
            ).alias("remixed"),
            sum_continuing(revenue).alias("repriced"),
        )
    )
    min_year, max_year = (
        yearly_totals.agg(agg_fn("year_id")).scalar() for agg_fn in (F.min, F.max)
    )
    return yearly_totals.filter(
        (col("year_id") > min_year) & (col("year_id") < max_year)
    ).select(
        "category",
        "year_id",
        "previous_revenue",
        "revenue",
        (col("scaled") - col("base")).alias("volume_effect"),
        (col("remixed") - col("scaled")).alias("mix_effect"),
        (col("repriced") - col("remixed")).alias("price_effect"),
        (revenue - col("repriced")).alias("new_effect"),
        (col("base") - col("previous_revenue")).alias("lost_effect"),
    )


def _year_over_year_sales(items: DataFrame) -> DataFrame:
    """Return units and revenue per product and year, alongside the prior year's values."""
    is_prior = col("years_on") == 1
    metrics = ("units", "revenue")
    return (
        items.dropna(subset=["created_at", "sale_price"])
        .groupBy("product_id", year("created_at").alias("year_id"))
        .agg(count("*").alias("units"), F.sum("sale_price").alias("revenue"))
        # Each product now has at most one row per year. The catalogue join reuses this shuffle.
        .repartition("product_id")
        .withColumn("years_on", explode(lit([0, 1])))
        .groupBy("product_id", (col("year_id") + col("years_on")).alias("year_id"))
        .agg(
            *[sum_or_zero(when(~is_prior, col(name))).alias(name) for name in metrics],
            *[
                sum_or_zero(when(is_prior, col(name))).alias(f"old_{name}")
                for name in metrics
            ],
        )
    )
