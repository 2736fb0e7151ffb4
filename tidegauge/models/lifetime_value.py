"""Lifetime value per plan, modeled as a Markov chain of plan changes and churn."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    expr,
    lead,
    lit,
    struct,
)

from tidegauge.catalog import GROSS_MARGIN
from tidegauge.folders import materialize
from tidegauge.functions.columns import sum_columns
from tidegauge.functions.text import normalize_category
from tidegauge.operators import ledger
from tidegauge.operators.ledger import ACCOUNT_TIMELINE

HORIZON_MONTHS = 60
_CHECKPOINT_INTERVAL = 10


def compute_plan_transitions(subscriptions: DataFrame) -> DataFrame:
    """Sum account ``months`` and ``cents`` per ``plan`` and ``next_plan`` (null means churned).

    An account's plan is that of its largest subscription. It can change only when a subscription
    starts or stops, so it is computed for those months only and weighted by its duration.
    """
    plan = coalesce(normalize_category("plan_tier"), lit("unknown")).alias("plan")
    largest_first = struct((-col("cents")).alias("size"), "subscription_id", plan)
    spans = (
        ledger.build_subscription_spans(subscriptions)
        .filter("account_id IS NOT NULL AND start < coalesce(stop, start + 1)")
        .groupBy("account_id", "start", "stop")
        .agg(F.sum("cents").alias("cents"), F.min(largest_first).alias("top"))
    )
    account_window = Window.partitionBy("account_id")
    change_periods = array_union(
        *(collect_set(boundary).over(account_window) for boundary in ("start", "stop"))
    )
    ordered_window = ACCOUNT_TIMELINE.ordered()
    lead_columns = {
        "until": lead("period").over(ordered_window),
        "later_plan": lead("plan").over(ordered_window),
    }
    plan_intervals = (
        spans.withColumn("changes", change_periods)
        .selectExpr("*", "explode(changes) AS period")
        .filter("period BETWEEN start AND coalesce(stop, period)")
        .groupBy("account_id", "period")
        .agg(
            expr("sum(cents) FILTER (WHERE NOT period <=> stop) AS cents"),
            expr("min(top) FILTER (WHERE NOT period <=> stop)")["plan"].alias("plan"),
        )
        .withColumns(lead_columns)
        .filter("plan IS NOT NULL")
        .withColumn("last_month", ledger.last_month_subquery(subscriptions))
    )
    transitions_sql = """inline(array(
        struct(plan AS next_plan, coalesce(until - 1, last_month) - period AS months),
        struct(later_plan AS next_plan, int(until IS NOT NULL) AS months)))"""
    return (
        plan_intervals.selectExpr("plan", "cents", transitions_sql)
        .filter("months > 0")
        .withColumn("cents", expr("double(cents) * months"))
        .groupBy("plan", "next_plan")
        .agg(*sum_columns(["months", "cents"]))
    )


def lifetime_value(
    subscriptions: DataFrame,
    gross_margin: float = GROSS_MARGIN,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Return each plan's expected margin per account over the next ``horizon`` months."""
    transitions = materialize(compute_plan_transitions(subscriptions), "plan-moves")
    plan_metrics = transitions.groupBy("plan").agg(
        expr("sum(months) AS account_months"),
        expr("sum(cents) / sum(months) / 100 AS arpu"),
        expr("sum(IF(next_plan IS NULL, months, 0)) / sum(months) AS churn_rate"),
    )
    ltv = col("future_cents") * (gross_margin / 100)
    revenue = _project_revenue(transitions, horizon)
    return plan_metrics.join(revenue, "plan").select(
        *plan_metrics.columns, ltv.alias("ltv")
    )


def _project_revenue(transitions: DataFrame, horizon: int) -> DataFrame:
    """Project revenue per plan by iterating the Markov chain one month at a time.

    Each step is one join and one aggregation, linear in the number of transitions. Matrix powers
    would take fewer steps, but become dense when many rare plans connect through a common one.
    """
    # Treat churn as a zero-weight self-transition so the inner join never drops a plan.
    transitions = transitions.selectExpr(
        "plan",
        "cents",
        "months",
        "coalesce(next_plan, plan) AS next_plan",
        "IF(next_plan IS NULL, 0, months) AS staying",
    )
    projection = transitions.selectExpr("plan", "0D AS future_cents").distinct()
    expected_revenue = expr(
        "sum(cents + staying * future_cents) / sum(months) AS future_cents"
    )
    for step in range(1, horizon + 1):
        projection = transitions.join(
            projection.toDF("next_plan", "future_cents"), "next_plan"
        )
        projection = projection.groupBy("plan").agg(expected_revenue)
        if step % _CHECKPOINT_INTERVAL == 0:
            projection = materialize(projection, "plan-values")
    return projection
