"""Account-level history: active periods, revenue, upgrades and churn."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from tidegauge.catalog import SINGLE_METRIC_K
from tidegauge.functions.dates import from_epoch_month
from tidegauge.functions.numbers import from_cents
from tidegauge.functions.text import normalize_category
from tidegauge.operators import kpis, ledger
from tidegauge.operators.bands import BAND_COLUMNS, with_bands
from tidegauge.operators.ledger import ACCOUNT_TIMELINE
from tidegauge.operators.timeline import Timeline, fill_gaps

# Well below one cent, but well above the floating-point error of any monetary amount.
MONEY_TOLERANCE = 1e-6


def customer_levels(subscriptions: DataFrame) -> DataFrame:
    """Return balances of accounts with a non-null ID that are active or just became inactive."""
    valid_subscriptions = subscriptions.filter("account_id IS NOT NULL")
    return ledger.compute_account_balances(
        ledger.build_subscription_ledger(valid_subscriptions)
    ).filter("is_active OR was_active")


def get_account_monthly_revenue(subscriptions: DataFrame) -> DataFrame:
    """Return monthly ``cents`` and ``is_active`` per account, from its first active month on."""
    balances = customer_levels(subscriptions).select(
        "account_id", "period", "cents", "is_active"
    )
    return fill_gaps(
        balances, ACCOUNT_TIMELINE, until=ledger.last_month_subquery(subscriptions)
    )


def get_active_periods(subscriptions: DataFrame) -> DataFrame:
    """Return each account's contiguous active periods and the months of inactivity before each."""
    cumulative_window = ACCOUNT_TIMELINE.so_far()
    sessionized = customer_levels(subscriptions).withColumns(
        {
            "spell_no": expr("count_if(NOT was_active)")
            .over(cumulative_window)
            .cast("int"),
            "left_in": expr("max(IF(is_active, NULL, period))").over(cumulative_window),
        }
    )
    return sessionized.groupBy("account_id", "spell_no").agg(
        from_epoch_month(F.min("period")).alias("start_month"),
        from_epoch_month(expr("max(period) FILTER (WHERE NOT is_active)")).alias(
            "inactive_month"
        ),
        expr("sum(activated) AS subscription_count"),
        expr("max(period - left_in) FILTER (WHERE NOT was_active) AS months_away"),
    )


def compute_revenue_bands(
    subscriptions: DataFrame, k: float = SINGLE_METRIC_K
) -> DataFrame:
    """Return each account's monthly revenue with bands computed over its trailing year."""
    monthly_revenue = get_account_monthly_revenue(subscriptions).withColumn(
        "value", expr("cents / 100")
    )
    return with_bands(
        monthly_revenue, ACCOUNT_TIMELINE, k=k, tolerance=MONEY_TOLERANCE
    ).select(
        "account_id",
        from_epoch_month("period").alias("month"),
        from_cents("cents").alias("mrr"),
        *BAND_COLUMNS,
    )


def compute_upgrade_funnel(subscriptions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the Basic to Pro to Enterprise funnel per industry, with mean days between stages.

    Only distinct start dates are collected per account and tier, so the date range bounds the
    size of the arrays.
    """
    tier_start_dates = (
        subscriptions.withColumn("tier", normalize_category("plan_tier"))
        .groupBy("account_id")
        .agg(
            expr("min(start_date) FILTER (WHERE tier = 'basic') AS basic"),
            expr("collect_set(start_date) FILTER (WHERE tier = 'pro') AS pro_days"),
            expr(
                "collect_set(start_date) FILTER (WHERE tier = 'enterprise') AS top_days"
            ),
        )
        .withColumn("pro", expr("array_min(filter(pro_days, day -> day > basic))"))
        .withColumn("enterprise", expr("array_min(filter(top_days, day -> day > pro))"))
    )
    return (
        accounts.join(tier_start_dates, "account_id", "left")
        .groupBy("industry")
        .agg(
            expr("count(*) AS total_accounts"),
            expr("count(basic) AS reached_basic"),
            expr("count(pro) AS reached_pro"),
            expr("count(enterprise) AS reached_enterprise"),
            expr("avg(datediff(pro, basic)) AS days_to_pro"),
            expr("avg(datediff(enterprise, pro)) AS days_to_enterprise"),
        )
    )


def get_top_revenue_losses(account_ledger: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top accounts by churned revenue for each month with revenue churn above its band.

    Spark keeps only each task's ``top_n`` rows per month before the ranking shuffle.
    """
    totals = kpis.compute_period_totals(
        kpis.aggregate_period_flows(ledger.compute_account_balances(account_ledger))
    )
    breaches = (
        with_bands(totals.withColumn("value", col("revenue_churn_rate")), Timeline())
        .filter("signal = 'above_band'")
        .select("period", "churned_cents")
    )
    rank_window = Window.partitionBy("period").orderBy(
        desc("stopped_cents"), "account_id"
    )
    return (
        account_ledger.filter("account_id IS NOT NULL AND stopped > 0")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(breaches, "period")
        .select(
            from_epoch_month("period").alias("month"),
            "place",
            "account_id",
            from_cents("stopped_cents").alias("churned_mrr"),
            expr("stopped_cents / nullif(churned_cents, 0) AS share"),
        )
    )
