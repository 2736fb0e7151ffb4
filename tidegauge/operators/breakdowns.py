"""Revenue and exact customer counts at multiple grains, computed from a single ledger.

Revenue is additive across grains; distinct customer counts are not, because an account can belong
to several groups. Each grain therefore gets its own count while the data is still partitioned by
account, and rows are exploded by grain only after aggregating across accounts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, zeroifnull

from tidegauge.catalog import PERIODS_PER_YEAR
from tidegauge.functions.columns import lookup, sum_columns, explode_variants
from tidegauge.functions.dates import from_epoch_month, period_date, period_number
from tidegauge.functions.numbers import from_cents
from tidegauge.operators import kpis, ledger
from tidegauge.operators.ledger import ACCOUNT_TIMELINE
from tidegauge.operators.timeline import Timeline, compute_running_totals

_PLAN_COLUMNS = ("plan_tier", "billing_frequency")
_GRAINS = {
    "plan_billing": ("plan_tier", "billing_frequency"),
    "plan": ("plan_tier",),
    "billing": ("billing_frequency",),
    "total": (),
}

# Flows that count distinct accounts per period, mapped to their source ledger measure.
_DISTINCT_COUNT_MEASURES = {"new_customers": "started", "churned_customers": "stopped"}


def aggregate_by_frequency(subscriptions: DataFrame) -> DataFrame:
    """Aggregate revenue, customers and churn by day, week, month and quarter."""
    frequencies = explode_variants(
        {"frequency": frequency, "period": period_number("day", frequency)}
        | {name: col(f"{frequency}_{name}") for name in _DISTINCT_COUNT_MEASURES}
        for frequency in PERIODS_PER_YEAR
    )
    flows = (
        _aggregate_daily_flows(subscriptions)
        .select("*", frequencies)
        .groupBy("frequency", "period")
        .agg(*sum_columns(kpis.FLOW_AGGREGATIONS))
    )
    period_starts = {
        frequency: period_date("period", frequency) for frequency in PERIODS_PER_YEAR
    }
    return kpis.compute_period_totals(flows, ["frequency"]).select(
        "frequency",
        lookup("frequency", period_starts).alias("period_start"),
        "active_customers",
        "starting_customers",
        "churned_customers",
        "mrr",
        "starting_mrr",
        "churned_mrr",
        "customer_churn_rate",
        "revenue_churn_rate",
        "mrr_growth_rate",
    )


def aggregate_by_plan(subscriptions: DataFrame) -> DataFrame:
    """Aggregate monthly revenue and customers by plan tier, billing frequency, both and overall."""
    active_counts = {
        grain: F.sum("active_change").over(ACCOUNT_TIMELINE.split_by(*columns).so_far())
        for grain, columns in _GRAINS.items()
    }
    customer_changes = (
        expr(
            f"sum(int({grain} > 0) - int({grain} > active_change)) FILTER (WHERE is_customer)"
        )
        for grain in _GRAINS
    )
    finest_grain_changes = (
        ledger.build_subscription_ledger(subscriptions, _PLAN_COLUMNS)
        .filter("period IS NOT NULL")
        .withColumns(active_counts | {"is_customer": col("account_id").isNotNull()})
        .groupBy(*_PLAN_COLUMNS, "period")
        .agg(
            F.sum("active_change").alias("active_subscriptions"),
            F.sum("cents_change").alias("cents"),
            *(
                zeroifnull(total).alias(grain)
                for grain, total in zip(_GRAINS, customer_changes)
            ),
        )
    )
    grains = explode_variants(
        {"grain": grain, "active_customers": col(grain)}
        | {
            name: expr(name if name in columns else "string(NULL)")
            for name in _PLAN_COLUMNS
        }
        for grain, columns in _GRAINS.items()
    )
    totals = compute_running_totals(
        finest_grain_changes.select("period", "active_subscriptions", "cents", grains),
        Timeline(("grain", *_PLAN_COLUMNS)),
        ["active_subscriptions", "active_customers", "cents"],
        until=ledger.last_month_subquery(subscriptions),
    )
    return totals.filter("active_subscriptions > 0").select(
        from_epoch_month("period").alias("month"),
        "grain",
        *_PLAN_COLUMNS,
        "active_subscriptions",
        "active_customers",
        from_cents("cents").alias("mrr"),
        expr(kpis.ARPU_SQL),
    )


def _aggregate_daily_flows(subscriptions: DataFrame) -> DataFrame:
    """Aggregate flows by day, with one column per frequency for ``_DISTINCT_COUNT_MEASURES``."""
    preceding_window = ACCOUNT_TIMELINE.ordered().rowsBetween(
        Window.unboundedPreceding, -1
    )
    previous_event_dates = {
        f"last_{measure}": expr(f"max(IF({measure} > 0, day, NULL))").over(
            preceding_window
        )
        for measure in _DISTINCT_COUNT_MEASURES.values()
    }
    additive_aggs = (
        expr(f"{agg_sql} AS {name}")
        for name, agg_sql in kpis.FLOW_AGGREGATIONS.items()
        if name not in _DISTINCT_COUNT_MEASURES
    )
    distinct_count_aggs = (
        _count_first_in_period(measure, frequency).alias(f"{frequency}_{name}")
        for frequency in PERIODS_PER_YEAR
        for name, measure in _DISTINCT_COUNT_MEASURES.items()
    )
    return (
        ledger.compute_account_balances(
            ledger.build_subscription_ledger(subscriptions, frequency="daily")
        )
        .withColumn("day", period_date("period", "daily"))
        .withColumns(previous_event_dates)
        .groupBy("day")
        .agg(*additive_aggs, *distinct_count_aggs)
    )


def _count_first_in_period(measure: str, frequency: str) -> Column:
    current_period, previous_period = (
        period_number(day, frequency) for day in ("day", f"last_{measure}")
    )
    return count_if(
        expr(f"account_id IS NOT NULL AND {measure} > 0")
        & ~current_period.eqNullSafe(previous_period)
    )
