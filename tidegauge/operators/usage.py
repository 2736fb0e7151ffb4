"""Product usage metrics: error spikes and feature adoption."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when, zeroifnull

from tidegauge.functions.dates import month_start, period_date, period_number
from tidegauge.operators.bands import BAND_COLUMNS, TIE_TOLERANCE, with_bands
from tidegauge.operators.timeline import Timeline, fill_gaps


def aggregate_daily_usage(deduplicated_usage: DataFrame) -> DataFrame:
    """Aggregate deduplicated usage events, batch or streaming, by day and feature."""
    return deduplicated_usage.groupBy("usage_date", "feature_name").agg(
        expr("count(*) AS event_count"),
        expr("count_if(is_beta_feature) AS beta_events"),
        _sum_nulls_as_zero("usage_count").alias("uses"),
        _sum_nulls_as_zero("usage_duration_secs").alias("duration_secs"),
        _sum_nulls_as_zero("error_count").alias("errors"),
    )


def compute_error_bands(usage: DataFrame) -> DataFrame:
    """Compute daily errors per feature with rolling 365-day bands, zero-filling missing days."""
    feature_timeline = Timeline(("feature_name",))
    daily_counts = (
        usage.filter("feature_name IS NOT NULL AND usage_date IS NOT NULL")
        .select("usage_id", "feature_name", "usage_date", "usage_count", "error_count")
        .distinct()
        .groupBy("feature_name", period_number("usage_date", "daily").alias("period"))
        .agg(
            _sum_nulls_as_zero("usage_count").alias("uses"),
            _sum_nulls_as_zero("error_count").alias("errors"),
        )
    )
    filled_counts = fill_gaps(
        daily_counts, feature_timeline, zero=["uses", "errors"]
    ).selectExpr("*", "errors AS value")
    return with_bands(
        filled_counts, feature_timeline, window=365, tolerance=TIE_TOLERANCE
    ).select(
        "feature_name",
        period_date("period", "daily").alias("usage_date"),
        "uses",
        "errors",
        expr("errors / nullif(uses, 0) AS error_rate"),
        *BAND_COLUMNS,
    )


def with_account_id(df: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Add ``account_id``, dropping rows without one. Pre-aggregate ``df`` to avoid join skew."""
    account_lookup = subscriptions.filter("account_id IS NOT NULL").select(
        "subscription_id", "account_id"
    )
    return df.join(account_lookup, "subscription_id")


def compute_beta_adoption(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Count active, new, cumulative and retained beta accounts per feature and month."""
    beta_month = when(col("is_beta_feature"), month_start("usage_date")).alias("month")
    date_range_aggs = expr("min(first_day) AS first_day"), expr(
        "max(last_day) AS last_day"
    )
    subscription_usage = (
        usage.dropna(subset=["feature_name", "usage_date", "is_beta_feature"])
        .selectExpr("*", "usage_date AS first_day", "usage_date AS last_day")
        .groupBy("subscription_id", "feature_name", beta_month)
        .agg(*date_range_aggs)
    )
    # Each feature and account has one row per beta month, plus a null-month row for non-beta usage.
    adoption_window = Window.partitionBy("feature_name", "account_id")
    return (
        with_account_id(subscription_usage, subscriptions)
        .groupBy("feature_name", "account_id", "month")
        .agg(*date_range_aggs)
        .withColumns(
            {
                "first_beta": expr("min(IF(month IS NULL, NULL, first_day))").over(
                    adoption_window
                ),
                "last_regular": expr("max(IF(month IS NULL, last_day, NULL))").over(
                    adoption_window
                ),
            }
        )
        .filter("month IS NOT NULL")
        .groupBy("feature_name", "month")
        .agg(
            expr("count(*) AS beta_accounts"),
            expr("count_if(first_day = first_beta) AS new_accounts"),
            expr(
                "count_if(first_day = first_beta AND last_regular > first_beta) AS kept"
            ),
        )
        .select(
            "feature_name",
            "month",
            "beta_accounts",
            "new_accounts",
            F.sum("new_accounts")
            .over(Timeline(("feature_name",), "month").so_far())
            .alias("total_accounts"),
            col("kept").alias("kept_accounts"),
        )
    )


def _sum_nulls_as_zero(column_name: str) -> Column:
    return F.sum(zeroifnull(column_name))
