import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import Column, SparkSession

from stayfold.functions.arithmetic import finite_or_null, rounded_ratio
from stayfold.functions.dates import period_start, parse_utc_date, whole_days_until
from stayfold.functions.labels import price_tier, response_band, stay_total
from stayfold.functions.statistics import two_proportion_z, two_sided_p
from stayfold.functions.text import parse_boolean, parse_percent
from tests.marketplace import at


def evaluate(spark: SparkSession, schema: str, inputs, expression: Column) -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def check(spark: SparkSession, schema: str, expression: Column, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, schema, cases, expression))) == cases


def test_rounded_ratio_avoids_double_rounding(spark):
    randint = random.Random(0).randint
    pairs = [
        (Decimal(randint(-(10**9), 10**9)) / 100, randint(1, 400)) for _ in range(300)
    ]
    just_below_midpoint = (Decimal("4999999999.99"), 10**12)
    pairs += [(Decimal(1), 8), (Decimal(-1), 8), (Decimal(1), -8), just_below_midpoint]

    def round_half_away_from_zero(numerator: Decimal, denominator: int) -> float:
        quotient = Fraction(numerator) / denominator
        return math.copysign(
            math.floor(abs(quotient) * 100 + Fraction(1, 2)) / 100, quotient
        )

    ratios = evaluate(
        spark, "a decimal(38,2), b bigint", pairs, rounded_ratio("a", "b", 2)
    )
    assert ratios == [round_half_away_from_zero(*pair) for pair in pairs]


def test_rounded_ratio_returns_default_for_null_input_or_zero_denominator(spark):
    undefined = [(1, 0), (None, 3), (3, None)]
    assert (
        evaluate(spark, "a int, b int", undefined, rounded_ratio("a", "b", 2))
        == [None] * 3
    )
    assert (
        evaluate(spark, "a int, b int", undefined, rounded_ratio("a", "b", 2, 0.5))
        == [0.5] * 3
    )


def test_finite_or_null_maps_nan_and_infinity_to_null(spark):
    numbers = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, "x double", numbers, finite_or_null("x")) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_price_tier_uses_price_rounded_to_integer(spark):
    tiers = {
        "99.49": "LOW",
        "99.50": "MEDIUM",
        "199.49": "MEDIUM",
        "199.50": "HIGH",
        "-1": "LOW",
    }
    cases = {Decimal(price): tier for price, tier in tiers.items()} | {None: "HIGH"}
    check(spark, "price decimal(12,2)", price_tier("price"), cases)


def test_response_band_lower_bounds_are_exclusive(spark):
    cases = {
        95.1: "VERY GOOD",
        95.0: "GOOD",
        80.0: "AVERAGE",
        60.0: "POOR",
        None: "POOR",
    }
    check(spark, "rate double", response_band("rate"), cases)


def test_stay_total_propagates_nulls(spark):
    cases = {
        (3, Decimal("33.33"), Decimal(10)): Decimal("109.99"),
        (3, Decimal(1), None): None,
    }
    schema = "nights int, rate decimal(12,2), fee decimal(12,2)"
    check(spark, schema, stay_total("nights", "rate", "fee"), cases)


def test_parse_utc_date_converts_to_utc_and_returns_null_for_invalid_input(spark):
    valid = {
        "2024-06-10": date(2024, 6, 10),
        "02/29/2024": date(2024, 2, 29),
        "2024-03-10 02:30:00": date(2024, 3, 10),
        "2024-06-10T23:59:59.999999999Z": date(2024, 6, 10),
        "2024-01-01T08:59:59+09:00": date(2023, 12, 31),
        "2024-01-01T09:00:00+09:00": date(2024, 1, 1),
        "2024-02-28 20:30:00-03:30": date(2024, 2, 29),
    }
    invalid = [None, "", "2024", "2024-6-1", "2023-02-29", "13/01/2024", "0000-01-01"]
    invalid += [
        "2024-06-10T25:00:00",
        "2024-06-10 10:00",
        "2024-06-10Z",
        "2024-06-10\n",
    ]
    check(spark, "text string", parse_utc_date("text"), valid | dict.fromkeys(invalid))


def test_period_start_truncates_weeks_to_monday_and_rejects_unknown_grain(spark):
    cases = {date(2024, 6, 16): date(2024, 6, 10), date(2024, 6, 17): date(2024, 6, 17)}
    check(spark, "day date", period_start("day", "week"), cases)
    with pytest.raises(ValueError, match="hour"):
        period_start("day", "hour")


def test_whole_days_until_floors_positive_and_negative_intervals(spark):
    cases = {
        at("2024-06-01"): 9,
        at("2024-06-01 00:00:01"): 8,
        at("2024-06-10 16:00"): -1,
    }
    check(
        spark,
        "made timestamp_ntz",
        whole_days_until("DATE '2024-06-10'", "made"),
        cases,
    )


def test_parses_booleans_and_percentages_from_dirty_strings(spark):
    flags = {"TRUE": True, " y\t": True, "1": True, "no": False, "": False, None: None}
    check(spark, "text string", parse_boolean("text"), flags)
    percentages = {" 95 % ": 95, "95.5%%": 95.5, "-3": -3, ".5e2": 50, "7.": 7}
    invalid = [None, "", "%", "NaN", "87,5", "9% %", "1d", "0x10"]
    check(
        spark,
        "text string",
        parse_percent("text"),
        percentages | dict.fromkeys(invalid),
    )


def test_two_sided_p_matches_erfc(spark):
    z_scores = [step / 8 for step in range(-80, 81)]
    p_values = evaluate(spark, "z double", z_scores, two_sided_p("z"))
    assert p_values == pytest.approx(
        [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores], abs=1e-14
    )


def test_two_proportion_z_handles_empty_and_zero_variance_groups(spark):
    groups = [(840, 1200, 960, 1250), (0, 10, 0, 20), (5, 5, 7, 7), (0, 0, 3, 9)]
    z = evaluate(
        spark,
        "a int, n int, b int, m int",
        groups,
        two_proportion_z("a", "n", "b", "m"),
    )
    assert z == [pytest.approx(3.8111, abs=1e-4), 0, 0, None]
