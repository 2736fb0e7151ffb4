"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from tidegauge.functions.dates import from_epoch_month, to_epoch_month
from tidegauge.operators import ledger
from tidegauge.operators.accounts import get_account_monthly_revenue
from tidegauge.operators.usage import with_account_id

# 2 ** 14 HLL registers give a standard error of 0.8%, so a 5% error is six standard deviations.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def estimate_customer_counts(subscriptions: DataFrame) -> DataFrame:
    """Estimate active, new and churned customers per plan tier and month.

    Accounts are pre-aggregated into HLL sketches by tier, start month and end month, so only
    sketches are shuffled and exploded across the months they cover.
    """
    first_month = subscriptions.agg(to_epoch_month(F.min("start_date"))).scalar()
    sketches = (
        ledger.build_subscription_spans(subscriptions)
        .groupBy("plan_tier", "start", "stop")
        .agg(_account_sketch())
        .withColumns(
            {"first": first_month, "last": ledger.last_month_subquery(subscriptions)}
        )
    )
    tiers = sketches.select("plan_tier", "first", "last").distinct()
    month_spine = tiers.selectExpr(
        "plan_tier", "explode(sequence(first, last)) AS period"
    )
    span_months_sql = """IF(start <= coalesce(stop, last), sequence(start, coalesce(stop, last)),
                       array(start, stop))"""
    exploded = sketches.selectExpr("*", f"explode({span_months_sql}) AS period").filter(
        "period >= first"
    )
    conditions = {
        "active_customers": "start <= period AND (stop IS NULL OR period < stop)",
        "new_customers": "period = start",
        "churned_customers": "period = stop",
    }
    return (
        exploded.unionByName(month_spine, allowMissingColumns=True)
        .groupBy("plan_tier", from_epoch_month("period").alias("month"))
        .agg(
            *(
                _estimate_distinct_count(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )


def estimate_revenue_quantiles(subscriptions: DataFrame) -> DataFrame:
    """Return the number of active accounts and their approximate revenue quantiles per month."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        expr("cents / 100"), list(percentiles.values()), QUANTILE_ACCURACY
    )
    return (
        get_account_monthly_revenue(subscriptions)
        .filter("is_active")
        .groupBy("period")
        .agg(count("*").alias("active_customers"), quantiles.alias("quantiles"))
        .select(
            from_epoch_month("period").alias("month"),
            "active_customers",
            *(
                col("quantiles")[index].alias(name)
                for index, name in enumerate(percentiles)
            ),
        )
    )


def estimate_feature_reach(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Estimate distinct accounts using each feature, per month and over the trailing 12 months."""
    monthly_usage = (
        usage.dropna(subset=["feature_name", "usage_date"])
        .select(
            "subscription_id",
            "feature_name",
            to_epoch_month("usage_date").alias("period"),
        )
        .distinct()
    )
    trailing_year = (
        Window.partitionBy("feature_name").orderBy("period").rangeBetween(-11, 0)
    )
    return (
        with_account_id(monthly_usage, subscriptions)
        .groupBy("feature_name", "period")
        .agg(_account_sketch())
        .select(
            "feature_name",
            from_epoch_month("period").alias("month"),
            hll_sketch_estimate("sketch").alias("month_accounts"),
            hll_sketch_estimate(hll_union_agg("sketch").over(trailing_year)).alias(
                "year_accounts"
            ),
        )
    )


def _account_sketch() -> Column:
    # HLL sketches skip empty strings as well as nulls. The prefix ensures an empty ID is counted.
    return hll_sketch_agg(expr("'#' || account_id"), SKETCH_BITS).alias("sketch")


def _estimate_distinct_count(condition: str) -> Column:
    return expr(
        f"hll_sketch_estimate(hll_union_agg(IF({condition}, sketch, NULL), true))"
    )
