"""Product popularity rankings and co-purchase affinities, computed from purchase history."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    inline,
    lit,
    struct,
)

from tillroll.functions.money import ratio
from tillroll.operators.ordering import running_totals
from tillroll.shop.baskets import product_pairs
from tillroll.shop.sales import catalogue
from tillroll.sources.saved import SavedTables
from tillroll.sources.workspace import checkpoint, run_with_compressed_checkpoints

OVERALL = "overall"

# Rare pairs co-occur by chance, so discount each pair's basket count by a fixed amount and require
# a minimum lift (observed frequency relative to that of independent products).
_CHANCE_BASKETS = 2
_MIN_LIFT = 3


@dataclass(frozen=True)
class ProductModel:
    """Popularity rankings (``charts``) and co-purchase affinities (``companions``)."""

    charts: DataFrame
    companions: DataFrame

    @classmethod
    def learn(
        cls, bought: DataFrame, items: DataFrame, products: DataFrame
    ) -> "ProductModel":
        """Compute popularity rankings from user purchases, and affinities from order baskets."""
        return cls(
            run_with_compressed_checkpoints(_rank_by_popularity, bought, products),
            run_with_compressed_checkpoints(_compute_product_affinities, items),
        )

    def save(self, path: str) -> "ProductModel":
        """Save this model as the current version at ``path`` and return the reloaded model."""
        tables = SavedTables(self.charts.sparkSession, path)
        tables.replace(self.charts, "charts")
        tables.replace(self.companions, "companions")
        tables.commit()
        return self.load(tables.spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ProductModel":
        """Load the latest model saved at ``path``."""
        tables = SavedTables(spark, path)
        return cls(tables.read("charts"), tables.read("companions"))


def _rank_by_popularity(bought: DataFrame, products: DataFrame) -> DataFrame:
    """Rank products by buyer count, overall and per category. ``place`` is the zero-based rank."""
    popularity = checkpoint(
        catalogue(products, "category")
        .join(
            bought.groupBy("product_id").agg(count("*").alias("buyers")),
            "product_id",
            "left",
        )
        .fillna({"buyers": 0})
    )
    category_key = coalesce(concat(lit("category "), "category"), lit("no category"))
    ranking_entries = popularity.withColumns(
        {"chart": explode(array(lit(OVERALL), category_key)), "products": lit(1)}
    )
    sort_order = [desc("buyers"), "product_id"]

    def buyer_share(total: Column) -> Column:
        return coalesce(ratio(col("buyers"), total), lit(0.0))

    return running_totals(
        ranking_entries, sort_order, ["products", "buyers"], by=["chart"]
    ).select(
        "chart",
        col("products_before").alias("place"),
        "product_id",
        "category",
        buyer_share(col("buyers_total")).alias("share_of_chart"),
        buyer_share(popularity.agg(F.sum("buyers")).scalar()).alias("share_of_all"),
    )


def _compute_product_affinities(items: DataFrame) -> DataFrame:
    """Compute each pair's ``affinity`` in both directions: its confidence, adjusted for chance."""
    pairs = product_pairs(items, _CHANCE_BASKETS + 1).filter(col("lift") >= _MIN_LIFT)
    shrinkage = (1 - 1 / col("lift")) * (1 - _CHANCE_BASKETS / col("baskets"))
    directed_pairs = [
        struct(
            col(f"product_{source}").alias("product_id"),
            col(f"product_{target}").alias("companion_id"),
            (col(f"confidence_{source}{target}") * shrinkage).alias("affinity"),
        )
        for source, target in ("ab", "ba")
    ]
    return pairs.select(inline(array(*directed_pairs)))
