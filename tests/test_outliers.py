from decimal import Decimal

import pytest

from tests.compare import assert_rows
from tillroll.operators import outliers
from tillroll.operators.distribution import value_counts, zscore_bounds

QUANTITIES = [10, 11, 12, 13, 14, 15, 16, 73, None]


@pytest.fixture
def column(frame):
    return lambda values, dtype="int": frame(
        f"q {dtype}", [(value,) for value in values]
    )


def values(df):
    return [row.q for row in df.collect()]


def test_quartiles_are_interpolated(column):
    assert_rows(
        outliers.iqr_bounds(column(QUANTITIES), "q"), [(11.75, 15.25, 3.5, 6.5, 20.5)]
    )


def test_iqr_splits_input_into_inliers_and_outliers(column):
    df = column([-20, *QUANTITIES])
    assert values(outliers.drop_iqr_outliers(df, "q")) == [
        10,
        11,
        12,
        13,
        14,
        15,
        16,
        None,
    ]
    assert_rows(outliers.iqr_outliers(df, "q"), [(-20, "low", 5.0), (73, "high", 21.0)])


def test_iqr_bounds_are_inclusive(column):
    within_bounds = [5, 10, 11, 12, 13, 14, 15, 16, 21]
    assert (
        values(outliers.drop_iqr_outliers(column(within_bounds), "q")) == within_bounds
    )


def test_iqr_bounds_support_doubles(column):
    df = column([0.5, 0.6, 0.7, 0.8, 9.5], "double")
    assert values(outliers.drop_iqr_outliers(df, "q")) == [0.5, 0.6, 0.7, 0.8]


def test_zscores_use_sample_stddev(column):
    (outlier,) = outliers.zscore_outliers(column(QUANTITIES), "q").collect()
    assert outlier == (73, pytest.approx(2.4639, abs=1e-4))


@pytest.mark.parametrize("sign", [1, -1])
def test_replacement_mean_rounds_half_away_from_zero(column, sign):
    df = column([value and sign * value for value in QUANTITIES])
    replaced = outliers.replace_zscore_outliers(df, "q")
    assert replaced.dtypes == df.dtypes
    assert values(replaced)[-3:] == [sign * 16, sign * 21, None]


@pytest.mark.parametrize("shift", [0, 1_999_999_999])
def test_value_at_zscore_threshold_is_not_an_outlier(column, shift):
    # Before shifting, these values have mean 0 and sample standard deviation 3.
    df = column([shift + value for value in (-6, 6, 0, 0, 0, 0, 0, 0, 0)])
    assert outliers.zscore_outliers(df, "q", threshold=2).count() == 0
    assert outliers.zscore_outliers(df, "q", threshold=1.999).count() == 2


def test_decimal_zscore_bounds_are_exact_to_the_cent(column):
    prices = column(["0.10", "0.70", *["0.40"] * 7], "decimal(18,2)")
    bounds = zscore_bounds(value_counts(prices, "q"), 2).first()
    assert (bounds.low, bounds.high) == (Decimal("0.10"), Decimal("0.70"))


def test_max_decimal_values_do_not_overflow(column):
    max_amount = "9999999999999999.99"
    prices = column([max_amount] * 200 + ["1.00"] * 2000, "decimal(18,2)")
    assert values(outliers.zscore_outliers(prices, "q")) == [Decimal(max_amount)] * 200


@pytest.mark.parametrize("unit", [10**8, 10**9, 10**11])
def test_stddev_is_numerically_stable_for_large_values_and_counts(frame, unit):
    counts = [
        (2 * 10**9, 10 * unit),
        (2 * 10**9 + 1, 10 * unit),
        (2 * 10**9 + 10, unit),
    ]
    bounds = zscore_bounds(frame("value int, frequency bigint", counts), 2).first()
    assert bounds.stddev == pytest.approx((110 / 21 - (20 / 21) ** 2) ** 0.5)
    assert (bounds.low, bounds.high) == (2 * 10**9 - 3, 2 * 10**9 + 5)


def test_zscores_reject_floating_point_columns(column):
    with pytest.raises(TypeError, match="double"):
        outliers.zscore_outliers(column([0.1], "double"), "q")


@pytest.mark.parametrize("quantities", [[None], [7], [7, 7, None, 7]])
def test_no_outliers_when_variance_is_zero_or_undefined(column, quantities):
    df = column(quantities)
    assert values(outliers.drop_iqr_outliers(df, "q")) == quantities
    assert values(outliers.replace_zscore_outliers(df, "q")) == quantities
    assert outliers.flag_outliers(df, "q").count() == 0


def test_iterative_trimming_detects_masked_outliers(column):
    iterations = outliers.trim_until_stable(column([10] * 30 + [100, 100_000]), "q")
    assert_rows(iterations.drop("mean", "stddev"), [(1, 32, 1), (2, 31, 1), (3, 30, 0)])


def test_trimming_handles_single_value(column):
    assert_rows(outliers.trim_until_stable(column([4]), "q"), [(1, 1, 4.0, None, 0)])
