"""Data quality checks on source tables: keys, referential integrity and date order."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, expr, lit

from tidegauge.functions.numbers import MONEY_TYPE, parse_number

_ACCOUNT_RULES = {
    "missing_account": "account_id IS NULL",
    "unknown_account": "account_id IS NOT NULL AND is_known IS NULL",
}
_DUPLICATE_RULE = {"repeated": "copies > 1"}


def check_subscriptions(subscriptions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Validate subscriptions, listing violations in ``broken_rules``."""
    rules = _ACCOUNT_RULES | {
        "missing_start": "start_date IS NULL",
        "end_before_start": "end_date < start_date",
        "start_before_signup": "start_date < signup_date",
        "bad_amount": "amount IS NULL",
    }
    enriched_df = _with_signup(subscriptions, accounts).withColumn(
        "amount", parse_number("mrr_amount", MONEY_TYPE)
    )
    return enriched_df.select(*subscriptions.columns, _broken_rules_column(rules))


def check_churn_events(churn_events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Deduplicate and validate churn events, listing violations in ``broken_rules``."""
    rules = {
        "missing_date": "churn_date IS NULL",
        "churn_before_signup": "churn_date < signup_date",
    }
    enriched_df = _with_signup(_deduplicate_with_count(churn_events), accounts)
    return enriched_df.select(
        *churn_events.columns,
        _broken_rules_column(_ACCOUNT_RULES | _DUPLICATE_RULE | rules),
    )


def check_feature_usage(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Deduplicate and validate usage events, listing violations in ``broken_rules``."""
    subscription_lookup = subscriptions.selectExpr(
        "subscription_id", "true AS is_known"
    )
    enriched_df = _deduplicate_with_count(usage).join(
        subscription_lookup, "subscription_id", "left"
    )
    rules = _DUPLICATE_RULE | {"unknown_subscription": "is_known IS NULL"}
    return enriched_df.select(*usage.columns, _broken_rules_column(rules))


def check_support_tickets(tickets: DataFrame, accounts: DataFrame) -> DataFrame:
    """Deduplicate and validate support tickets, listing violations in ``broken_rules``."""
    rules = {
        "closed_before_submitted": "closed_at < submitted_at",
        "bad_score": "satisfaction_score NOT BETWEEN 1 AND 5",
    }
    enriched_df = _with_signup(_deduplicate_with_count(tickets), accounts)
    return enriched_df.select(
        *tickets.columns, _broken_rules_column(_ACCOUNT_RULES | _DUPLICATE_RULE | rules)
    )


def with_validation_status(checked_df: DataFrame) -> DataFrame:
    """Add ``verdict`` (clean or quarantine). Rows failing only the duplicate rule appear in both."""
    statuses_sql = """
        CASE WHEN size(broken_rules) = 0 THEN array('clean')
             WHEN broken_rules = array('repeated') THEN array('clean', 'quarantine')
             ELSE array('quarantine') END"""
    return checked_df.selectExpr("*", f"explode({statuses_sql}) AS verdict")


def get_rule_violations(table_name: str, validated_df: DataFrame) -> DataFrame:
    """Return one row per quarantined record and violated rule, with the first column as row ID."""
    return validated_df.filter("verdict = 'quarantine'").select(
        lit(table_name).alias("table_name"),
        col(validated_df.columns[0]).alias("row_id"),
        explode("broken_rules").alias("rule"),
    )


def _deduplicate_with_count(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def _with_signup(df: DataFrame, accounts: DataFrame) -> DataFrame:
    account_lookup = accounts.selectExpr(
        "account_id", "signup_date", "true AS is_known"
    )
    return df.join(account_lookup, "account_id", "left")


def _broken_rules_column(rules: Mapping[str, str]) -> Column:
    violations_sql = ", ".join(
        f"IF({condition}, '{rule}', NULL)" for rule, condition in rules.items()
    )
    return expr(
        f"array_except(array({violations_sql}), array(string(NULL))) AS broken_rules"
    )
