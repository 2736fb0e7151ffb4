"""Numeric parsing, monetary arithmetic and comparisons with floating-point tolerance.

Missing numbers are always represented as null. NaN is filtered out here because Spark sorts it
above every number and propagates it through sums and averages.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, when

from tidegauge.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(18,2)"

# Types for integer cents. The wide type can sum any amount over all rows of a file without overflow.
CENTS_TYPE = "bigint"
WIDE_CENTS_TYPE = "decimal(38,0)"

# Relative rounding error possible when averaging a small number of doubles: about nine ULPs.
FLOAT_TOLERANCE = 2e-15

_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return when(F.abs(value) < float("inf"), as_column(value))


def parse_number(text: ColumnOrName, data_type: str) -> Column:
    """Parse a plain decimal string as ``data_type``; return null otherwise (e.g. $49 or 1,200)."""
    text = as_column(text).cast("string")
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type))


def parse_amount(text: ColumnOrName) -> Column:
    """Parse an exported amount as ``MONEY_TYPE``, defaulting to 0 if missing or invalid."""
    return coalesce(parse_number(text, MONEY_TYPE), expr(f"CAST(0 AS {MONEY_TYPE})"))


def to_cents(amount: ColumnOrName, cents_type: str = CENTS_TYPE) -> Column:
    """Convert an amount to integer cents, which sum exactly and much faster than decimals."""
    return (as_column(amount) * 100).cast(cents_type)


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to ``MONEY_TYPE``; return null on overflow."""
    return (as_column(cents) * expr("0.01BD")).try_cast(MONEY_TYPE)


def subtract_with_tolerance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Subtract two averages, returning exactly 0 if they are within floating-point tolerance."""
    diff = as_column(left) - as_column(right)
    return when(F.abs(diff) <= F.abs(right) * FLOAT_TOLERANCE, 0.0).otherwise(diff)
