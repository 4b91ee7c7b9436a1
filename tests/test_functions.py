from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from itertools import product

from pyspark.sql.functions import col

from tillroll.functions.money import format_percent, rounded_ratio, to_money
from tillroll.functions.parsing import (
    parse_double,
    parse_int,
    parse_money,
    parse_timestamp,
)
from tillroll.functions.periods import (
    format_month,
    month_number,
    shift_months,
    trailing_months,
)

# Deliberately malformed inputs that every parser must reject.
INVALID_INPUTS = dict.fromkeys(
    [None, "", " ", "n/a", "NaN", "Infinity", "1e3", "7\n", "\t7", "٣", "7d"]
)


def assert_maps(frame, data_type, column_fn, expected):
    df = frame(f"value {data_type}", [(value,) for value in expected])
    actual = [row[0] for row in df.select(column_fn(col("value"))).collect()]
    assert dict(zip(expected, actual)) == expected


def test_parse_int(frame):
    valid = {
        " 12 ": 12,
        "+012": 12,
        "-0": 0,
        "-2147483648": -(2**31),
        "0" * 40 + "7": 7,
    }
    invalid = dict.fromkeys(
        ["12.5", "12.", "2147483648", "4006381333931", "1 2", "+", "--1"]
    )
    assert_maps(frame, "string", parse_int, valid | invalid | INVALID_INPUTS)


def test_parse_double(frame):
    valid = {" 52 ": 52.0, "-0.125": -0.125, "+1.50": 1.5, "9" * 15: 999999999999999.0}
    invalid = dict.fromkeys(["$61.20", "74,50", "(310.00)", ".5", "5.", "9" * 16])
    assert_maps(frame, "string", parse_double, valid | invalid | INVALID_INPUTS)


def test_parse_money_rounds_half_away_from_zero(frame):
    valid = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.004" + "9" * 60: Decimal("1.00"),
        "9" * 15 + ".995": Decimal(10**15),
    }
    assert_maps(frame, "string", parse_money, valid | INVALID_INPUTS)


def test_to_money_accepts_only_finite_doubles(frame):
    valid = {0.125: Decimal("0.13"), -2.675: Decimal("-2.68"), 1e20: Decimal(10**20)}
    invalid = dict.fromkeys([None, float("nan"), float("inf"), float("-inf")])
    assert_maps(frame, "double", to_money, valid | invalid)


def test_parse_timestamp_ignores_session_time_zone(spread_frame):
    valid = {
        "4/1/2021 0:00": datetime(2021, 4, 1),
        " 02/29/2020 23:59  ": datetime(2020, 2, 29, 23, 59),
        "2021-03-31 23:59:59": datetime(2021, 3, 31, 23, 59, 59),
        "1/1/0001 0:00": datetime(1, 1, 1),
        # This time falls in a DST gap in the session time zone.
        "3/13/2022 0:30": datetime(2022, 3, 13, 0, 30),
    }
    out_of_range = [
        "2/29/2021 0:00",
        "25/11/2022 0:00",
        "1/1/2021 24:00",
        "2021-01-01 00:00:60",
    ]
    malformed = [
        "44521",
        "2021-01-01",
        "1/1/21 0:00",
        "1/1/2021 0:00:00",
        "0000-01-01 00:00:00",
    ]
    expected = valid | dict.fromkeys(out_of_range + malformed) | INVALID_INPUTS
    assert_maps(spread_frame, "string", parse_timestamp, expected)


def test_rounded_ratio_matches_exact_arithmetic(frame):
    numerators = [
        "0.00",
        "1.00",
        "-1.00",
        "2.01",
        "49999999.99",
        "50000000.00",
        "9" * 24 + ".99",
    ]
    denominators = ["2.00", "-2.00", "3.00", "200.00", "-0.03", "10000000000.00"]
    df = frame(
        "top decimal(38,2), bottom decimal(38,2)", product(numerators, denominators)
    )
    for numerator, denominator, actual in df.withColumn(
        "q", rounded_ratio(df.top, df.bottom)
    ).collect():
        exact = 100 * Fraction(numerator) / Fraction(denominator)
        hundredths = int(abs(exact) + Fraction(1, 2))
        assert 100 * Fraction(actual) == (hundredths if exact > 0 else -hundredths)


def test_format_percent_drops_trailing_zeros(frame):
    expected = {
        (1, 1): "100%",
        (1, 10): "10%",
        (1, 8): "12.5%",
        (-2, 3): "-66.67%",
        (0, 5): "0%",
        (-1, 10**6): "0%",
        (1, 2000): "0.05%",
        (1, 0): None,
        (None, 1): None,
    }
    df = frame("part bigint, whole bigint", expected)
    actual = df.select(format_percent(df.part, df.whole)).collect()
    assert [row[0] for row in actual] == list(expected.values())


def test_format_month_ignores_session_time_zone(spread_frame):
    expected = {
        "2022-01-31 23:59:59": "2022-01",
        "2022-02-01 00:00:00": "2022-02",
        "1969-12-31 12:00:00": "1969-12",
        "0987-06-05 00:00:00": "0987-06",
        None: None,
    }
    assert_maps(
        spread_frame,
        "timestamp_ntz",
        lambda ts: format_month(month_number(ts)),
        expected,
    )


def test_shift_months_and_trailing_months():
    assert shift_months(date(2020, 5, 31), -3) == date(2020, 2, 29)
    assert shift_months(date(2023, 7, 1), 6) == date(2024, 1, 1)
    assert trailing_months(date(2022, 4, 15), 3) == (
        date(2022, 1, 15),
        date(2022, 4, 16),
    )
