"""Compare distributed running totals, tiles and quantiles with Spark's single-task equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc,
    desc_nulls_first,
    lit,
    ntile,
    percentile,
    when,
)

from tests.compare import assert_rows
from tillroll.operators.distribution import quantiles, value_counts
from tillroll.operators.ordering import collect_rows_at_positions, running_totals
from tillroll.operators.ranking import with_tiles
from tillroll.operators.series import fill_gaps


def generate_tied_rows(count):
    rng = random.Random(count)
    amounts = [None, "-1.50", "0.00", "0.00", "0.01", "7.25", "9999999999999999.99"]
    return [
        (key, *map(rng.choice, ([None, "a", "a", "b"], [None, 1, 1, 1, 2], amounts)))
        for key in rng.sample(range(-1000, 1000), count)
    ]


@pytest.fixture
def tied(spread_frame):
    schema = "id bigint, team string, visits int, spend decimal(18,2)"
    return lambda count: spread_frame(schema, generate_tied_rows(count))


@pytest.mark.parametrize("by", [[], ["team"]])
def test_running_totals_match_window_sums(tied, by):
    df = tied(200).withColumn("weight", col("id") % 7)
    order = [desc("spend"), "id"]
    window = Window.partitionBy(*by)
    expected = df.select(
        "id",
        F.sum("weight").over(window.orderBy(*order)) - df.weight,
        F.sum("weight").over(window),
    )
    actual = running_totals(df, order, ["weight"], by)
    assert_rows(
        actual.select("id", "weight_before", "weight_total"), expected.collect()
    )


def test_collect_rows_at_positions_skips_out_of_range_positions(tied):
    ids = sorted(row[0] for row in generate_tied_rows(100))
    actual = collect_rows_at_positions(
        tied(100), ["id"], lambda n: [-1, 0, 25, 50, n - 1, n]
    )
    assert sorted(row.id for row in actual) == [ids[0], ids[25], ids[50], ids[99]]


@pytest.mark.parametrize(
    ("count", "tiles"), [(0, 5), (1, 5), (4, 5), (7, 5), (203, 5), (40, 1)]
)
def test_tiles_match_ntile(tied, count, tiles):
    df = tied(count)
    measures = {"by_visits": df.visits, "by_spend": -df.spend, "by_team": df.team}
    sorts = [
        asc_nulls_first("visits"),
        desc_nulls_first("spend"),
        asc_nulls_first("team"),
    ]
    expected = df.select(
        "*", *[ntile(tiles).over(Window.orderBy(s, "id")) for s in sorts]
    )
    assert_rows(with_tiles(df, measures, "id", tiles), expected.collect())


@pytest.mark.parametrize("by", [[], ["team"]])
def test_quantiles_match_percentile(tied, by):
    df = tied(150).withColumn("size", when(col("visits").isNotNull(), col("id") % 40))
    probabilities = {"least": 0.0, "q1": 0.25, "third": 0.333, "p90": 0.9, "most": 1.0}
    expected = df.groupBy(*by).agg(
        *[percentile("size", p) for p in probabilities.values()]
    )
    actual = quantiles(value_counts(df, "size", by), probabilities, by)
    as_doubles = actual.select(
        *by, *[col(name).cast("double") for name in probabilities]
    )
    assert_rows(as_doubles, expected.collect())


def test_fills_leading_interior_and_trailing_gaps(frame):
    series = frame(
        "shop string, day int, sold int", [(None, 2, 5), (None, 4, None), ("b", 5, 1)]
    )
    filled = fill_gaps(series, ["shop"], "day", lit(1), lit(5))
    expected = {None: [0, 5, 0, None, 0], "b": [0, 0, 0, 0, 1]}
    assert_rows(
        filled,
        [
            (shop, day, n)
            for shop, sold in expected.items()
            for day, n in enumerate(sold, 1)
        ],
    )
