"""Account-level queries for revenue, retention and churn reasons."""

from pyspark.sql import DataFrame, SparkSession

from tidegauge.folders import materialize
from tidegauge.operators import accounts, drivers, estimates, retention
from tidegauge.operators.lifecycle import build_lifecycle_ledger
from tidegauge.sources.tables import Tables


def account_active_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's contiguous active periods, which reveal reactivations."""
    return accounts.get_active_periods(Tables(spark, data_dir).subscriptions())


def account_mrr_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MRR bands per account to detect unusual expansion or contraction."""
    return accounts.compute_revenue_bands(Tables(spark, data_dir).subscriptions())


def churn_drivers(
    spark: SparkSession, data_dir: str, look_back_days: int = drivers.LOOKBACK_DAYS
) -> DataFrame:
    """Break down monthly churn by recent plan changes, support issues, errors and inactivity."""
    tables = Tables(spark, data_dir)
    return drivers.churn_drivers(
        tables.subscriptions("upgrade_flag", "downgrade_flag"),
        tables.churn(),
        tables["support_tickets"],
        tables["feature_usage"],
        look_back_days,
    )


def trial_conversion(
    spark: SparkSession, data_dir: str, within_days: int = drivers.CONVERSION_DAYS
) -> DataFrame:
    """Compute trial-to-paid conversion and time to convert by month and referral channel."""
    tables = Tables(spark, data_dir)
    subscriptions = tables.subscriptions("is_trial")
    return drivers.compute_trial_conversion(
        subscriptions, tables["accounts"], within_days
    )


def mrr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly growth into new, reactivation, expansion, contraction and churned MRR."""
    return retention.compute_mrr_movements(Tables(spark, data_dir).subscriptions())


def net_revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year net revenue retention by industry."""
    tables = Tables(spark, data_dir)
    return retention.compute_net_revenue_retention(
        tables.subscriptions(), tables["accounts"]
    )


def revenue_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track accounts and revenue over time by monthly signup cohort and referral source."""
    tables = Tables(spark, data_dir)
    return retention.compute_revenue_cohorts(tables.subscriptions(), tables["accounts"])


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Basic to Pro to Enterprise funnel and time to upgrade by industry."""
    tables = Tables(spark, data_dir)
    return accounts.compute_upgrade_funnel(
        tables.subscriptions("plan_tier"), tables["accounts"]
    )


def churn_break_accounts(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top accounts by lost revenue in months when revenue churn breached its band."""
    tables = Tables(spark, data_dir)
    ledger = materialize(
        build_lifecycle_ledger(tables.subscriptions(), tables.churn()), "ledger"
    )
    return accounts.get_top_revenue_losses(ledger, places)


def churn_reason_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize churn reasons and refunds by month."""
    return retention.compute_churn_reason_mix(Tables(spark, data_dir)["churn_events"])


def subscription_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival by plan and billing frequency, right-censoring active subscriptions."""
    columns = ("plan_tier", "billing_frequency", "is_trial")
    return retention.compute_subscription_survival(
        Tables(spark, data_dir).subscriptions(*columns)
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active, new and churned customers per plan and month without shuffling accounts."""
    return estimates.estimate_customer_counts(
        Tables(spark, data_dir).subscriptions("plan_tier")
    )


def approx_account_mrr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of revenue per account to show the spread the average hides."""
    return estimates.estimate_revenue_quantiles(Tables(spark, data_dir).subscriptions())
