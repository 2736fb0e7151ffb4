"""Column expressions that classify metric changes and flag small sample sizes.

A tone is ``risk``, ``opportunity`` or ``normal``. A metric is better when higher unless its
direction is exactly ``lower``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    expr,
    get,
    lit,
    signum,
    when,
)

from tidegauge.functions.columns import ColumnOrName, as_column, lookup

BREACH_SIGNALS = ("above_band", "below_band")

# Minimum denominators for a churn rate to be considered reliable.
MIN_STARTING_CUSTOMERS = 20
MIN_STARTING_MRR = 10_000


def is_breach(signal: ColumnOrName) -> Column:
    """Return whether the signal is above the upper band or below the lower band."""
    return as_column(signal).isin(*BREACH_SIGNALS)


def improvement(change: ColumnOrName, direction: ColumnOrName) -> Column:
    """Return the change, negated for metrics where lower is better."""
    return as_column(change) * lookup(direction, {"lower": -1}, default=1)


def change_tone(change: ColumnOrName, direction: ColumnOrName) -> Column:
    """Return the tone of a change. Zero maps to ``normal`` and null stays null."""
    sign = signum(improvement(change, direction)).cast("int")
    return get(expr("array('risk', 'normal', 'opportunity')"), sign + 1)


def range_tone(signal: ColumnOrName, direction: ColumnOrName) -> Column:
    """Return the tone of a range signal, which is ``normal`` unless a band is breached."""
    return change_tone(
        lookup(signal, {"above_band": 1, "below_band": -1}, default=0), direction
    )


def overall_tone(*tones: ColumnOrName) -> Column:
    """Return the highest-priority tone: ``risk``, then ``opportunity``, otherwise ``normal``."""
    tone_array = array(*tones)
    return (
        when(array_contains(tone_array, "risk"), "risk")
        .when(array_contains(tone_array, "opportunity"), "opportunity")
        .otherwise("normal")
    )


def has_small_customer_base(starting_customers: ColumnOrName) -> Column:
    """Return whether the starting customer count is missing or below the minimum. Never null."""
    return coalesce(as_column(starting_customers) < MIN_STARTING_CUSTOMERS, lit(True))


def has_small_revenue_base(
    starting_mrr: ColumnOrName, churn_rate: ColumnOrName
) -> Column:
    """Return whether starting MRR is missing or too low, or churn exceeds 100%. Never null."""
    is_small_base = coalesce(as_column(starting_mrr) < MIN_STARTING_MRR, lit(True))
    return is_small_base | coalesce(as_column(churn_rate) > 1, lit(False))


def caution_for_metric(
    metric: ColumnOrName, customer_caution: Column, revenue_caution: Column
) -> Column:
    """Return the caution flag for ``metric``, or false if it is not one of the two churn rates."""
    caution_by_metric = {
        "customer_churn_rate": customer_caution,
        "revenue_churn_rate": revenue_caution,
    }
    return lookup(metric, caution_by_metric, default=False)
