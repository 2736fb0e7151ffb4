"""Tests for column expressions on edge cases where Spark's defaults give the wrong result."""

import math
import random
from decimal import ROUND_HALF_DOWN, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import lit

from tests.support import day, create_df
from tidegauge.functions import dates, numbers, text, verdicts


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(data_type, values, expression):
        df = create_df(spark, f"place int, x {data_type}", enumerate(values))
        return [row[1] for row in sorted(df.select("place", expression).collect())]

    return evaluate_expression


def test_parse_amount_parses_decimals_and_defaults_to_zero(evaluate):
    cases = {
        " 47.04 ": "47.04",
        "+109.8": "109.80",
        "-0.005": "-0.01",
        ".5": "0.50",
        "1e3": "1000.00",
    }
    cases |= dict.fromkeys(
        [None, "", "$49", "1,200.00", "NaN", "Infinity", "5d", "1e30"], "0"
    )
    assert evaluate("string", cases, numbers.parse_amount("x")) == list(
        map(Decimal, cases.values())
    )


def test_cents_conversion_round_trips(evaluate):
    amounts = [Decimal("9999999999999999.99"), Decimal("-0.01"), Decimal("0.10"), None]
    assert (
        evaluate(numbers.MONEY_TYPE, amounts, numbers.from_cents(numbers.to_cents("x")))
        == amounts
    )


def test_non_finite_values_become_null(evaluate):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate("double", values, numbers.finite_or_null("x")) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_subtract_with_tolerance_ignores_only_rounding_error(evaluate):
    diffs = evaluate(
        "double",
        [0.1 + 0.2, 0.3 + 1e-13, None],
        numbers.subtract_with_tolerance("x", lit(0.3)),
    )
    assert diffs == [0.0, pytest.approx(1e-13, rel=0.01, abs=0), None]


@pytest.mark.parametrize(
    ("frequency", "expected"),
    [
        ("daily", ["2024-02-29", "2023-01-01", "1969-11-30"]),
        ("weekly", ["2024-02-26", "2022-12-26", "1969-11-24"]),
        ("monthly", ["2024-02-01", "2023-01-01", "1969-11-01"]),
        ("quarterly", ["2024-01-01", "2023-01-01", "1969-10-01"]),
    ],
)
def test_dates_truncate_to_period_start(evaluate, frequency, expected):
    input_dates = map(day, ["2024-02-29", "2023-01-01", "1969-11-30"])
    period_start = dates.period_date(dates.period_number("x", frequency), frequency)
    assert evaluate("date", input_dates, period_start) == list(map(day, expected))


def test_parse_date_prefix_requires_valid_iso_date(evaluate):
    raw_values = [
        "2024-02-29T09:30",
        "2023-02-29",
        "2024-2-9",
        " 2024-02-09",
        "2024",
        "0000-01-01",
    ]
    parsed = evaluate("string", raw_values, dates.parse_date_prefix("x"))
    assert parsed == [day("2024-02-29")] + [None] * 5


def test_text_normalization(evaluate):
    raw_values = ["\u00a0 Q4 / audit!\u2003\n", "严格", " \t", "a\nb"]
    assert evaluate("string", raw_values, text.trim_to_null("x")) == [
        "Q4 / audit!",
        "严格",
        None,
        "a\nb",
    ]
    assert evaluate("string", raw_values, text.slug("x")) == ["q4_audit", "", "", "a_b"]


def _format_with_decimal(value, value_format):
    sign = "-" if value < 0 else ""
    if value_format in ("integer", "currency"):
        rounded = Decimal(abs(value)).quantize(
            1, ROUND_HALF_DOWN if sign else ROUND_HALF_UP
        )
        return f"{'$' if value_format == 'currency' else ''}{sign}{rounded:,}"
    if value_format == "percent":
        return f"{sign}{Decimal(abs(value * 100)).quantize(Decimal('0.1'), ROUND_HALF_UP)}%"
    return f"{sign}{Decimal(abs(value)).quantize(Decimal('0.01'), ROUND_HALF_UP)}"


@pytest.mark.parametrize(
    ("direction", "rise", "fall"),
    [
        ("higher", "opportunity", "risk"),
        (None, "opportunity", "risk"),
        ("lower", "risk", "opportunity"),
    ],
)
def test_tone_depends_on_metric_direction(evaluate, direction, rise, fall):
    direction = lit(direction).cast("string")
    tones = evaluate(
        "double", [1e-300, -2.0, -0.0, None], verdicts.change_tone("x", direction)
    )
    assert tones == [rise, fall, "normal", None]
    signals = ["above_band", "below_band", "warming_up"]
    tones = evaluate("string", signals, verdicts.range_tone("x", direction))
    assert tones == [rise, fall, "normal"]
