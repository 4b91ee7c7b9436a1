"""Shop reports on user demographics, category preferences and lapsed users."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    desc,
    lit,
    max_by,
    min_by,
    pmod,
    when,
)

from tillroll.functions.money import sum_or_zero
from tillroll.functions.periods import trailing_months, timestamp_ntz_literal, in_period
from tillroll.operators.joins import HotKeyDetector, lookup_join
from tillroll.operators.partitions import task_count
from tillroll.operators.ranking import with_dense_rank
from tillroll.operators.time_ranges import filter_created_between
from tillroll.shop.sales import order_categories

# Gender codes included in the reports. Matching is exact, so "f" and "M " are excluded.
GENDERS = ("F", "M")


def age_extremes(users: DataFrame, genders: Sequence[str] = GENDERS) -> DataFrame:
    """Return users at their gender's minimum or maximum age, tagged ``youngest`` or ``oldest``.

    If a gender has only one distinct age, its users appear under both tags.
    """
    users_with_age = _filter_known_age(users, genders)
    extremes = (
        users_with_age.groupBy("gender")
        .agg(F.min("age").alias("youngest"), F.max("age").alias("oldest"))
        .unpivot("gender", ["youngest", "oldest"], "tag", "age")
    )
    # Safe to broadcast: there are only two rows per requested gender.
    tagged = users_with_age.join(broadcast(extremes), ["gender", "age"])
    return tagged.select("first_name", "last_name", "gender", "age", "tag")


def age_extreme_counts(users: DataFrame, genders: Sequence[str] = GENDERS) -> DataFrame:
    """Compute the row counts of :func:`age_extremes` per gender and tag in a single scan."""
    return (
        _filter_known_age(users, genders)
        .groupBy("gender", "age")
        .count()
        .groupBy("gender")
        .agg(
            min_by("count", "age").alias("youngest"),
            max_by("count", "age").alias("oldest"),
        )
        .unpivot("gender", ["youngest", "oldest"], "tag", "user_count")
    )


def top_categories_by_gender_age(
    users: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    top_n: int = 3,
) -> DataFrame:
    """Return the top categories by revenue per gender and ten-year age band, including ties.

    An order counts once per distinct user, regardless of duplicate order rows.
    """
    demographics = _filter_known_age(users, GENDERS).select(
        col("id").alias("user_id"),
        "gender",
        (col("age") - pmod("age", lit(10))).alias("age_band"),
    )
    order_users = orders.select("order_id", "user_id")
    detector = HotKeyDetector(order_users, "user_id", "order_id")
    buyers = lookup_join(
        order_users, demographics, "user_id", probe=detector
    ).distinct()
    sales = order_categories(items, products, task_count(items, orders))
    totals = (
        lookup_join(buyers, sales, "order_id", probe=detector)
        .groupBy("gender", "age_band", "category")
        .agg(
            sum_or_zero("revenue").alias("revenue"),
            count_distinct("user_id").alias("buyers"),
        )
    )
    return with_dense_rank(
        totals, "r", ["gender", "age_band"], [desc("revenue")], top_n
    )


def lapsed_users(
    users: DataFrame, orders: DataFrame, report_date: date, months: int
) -> DataFrame:
    """Return users with no orders in the trailing ``months`` months, as of ``report_date``.

    ``kind`` is ``lapsed`` for users with an earlier order and ``never`` otherwise. Users who signed
    up after the report date are excluded; users with a null sign-up time are included.
    """
    start, end = trailing_months(report_date, months)
    latest_orders = (
        filter_created_between(orders, None, end)
        .groupBy("user_id")
        .agg(F.max("created_at").alias("last_order_at"))
    )
    never_ordered = col("last_order_at").isNull()
    return (
        users.filter(col("created_at").isNull() | in_period("created_at", None, end))
        .select(col("id").alias("user_id"))
        .join(latest_orders, "user_id", "left")
        .filter(never_ordered | (col("last_order_at") < timestamp_ntz_literal(start)))
        .withColumn("kind", when(never_ordered, "never").otherwise("lapsed"))
        .select("user_id", "kind", "last_order_at")
    )


def _filter_known_age(users: DataFrame, genders: Sequence[str]) -> DataFrame:
    return users.filter(col("gender").isin(*genders) & col("age").isNotNull())
