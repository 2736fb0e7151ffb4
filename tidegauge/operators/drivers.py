"""Churn driver and trial conversion analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from tidegauge.functions.columns import sum_columns, explode_variants
from tidegauge.functions.dates import from_epoch_month, to_epoch_month, month_start
from tidegauge.operators import ledger
from tidegauge.operators.ledger import ACCOUNT_TIMELINE
from tidegauge.operators.timeline import Timeline, fill_gaps

LOOKBACK_DAYS = 90
CONVERSION_DAYS = 90

_FACT_NAMES = (
    "upgrade",
    "downgrade",
    "escalation",
    "low_satisfaction",
    "errors",
    "usage",
)
_PLAN_CHANGE_CONDITIONS = {"upgrade": "upgrade_flag", "downgrade": "downgrade_flag"}
_SUPPORT_ISSUE_CONDITIONS = {
    "escalation": "escalation_flag",
    "low_satisfaction": "satisfaction_score IN (1, 2)",
}


def churn_drivers(
    subscriptions: DataFrame,
    churn: DataFrame,
    tickets: DataFrame,
    usage: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compare churn between exposed and unexposed starting customers, per month and factor.

    Each fact is exploded to the few months whose lookback window contains its date, then reduced
    to flags per account and month before the shuffle. Unflagged accounts need no row for a month:
    they are counted by subtraction from the month's customer base, which is a running sum.
    """

    def explode_facts(
        df: DataFrame, key_column: str, date_column: str, **flags: str
    ) -> DataFrame:
        months = sequence(
            to_epoch_month(date_column),
            to_epoch_month(date_add(date_column, lookback_days)),
        )
        exploded = df.filter(" OR ".join(flags.values())).withColumn(
            "period", explode(months)
        )
        exposures = exploded.filter(col("period") > to_epoch_month(date_column))
        return exposures.selectExpr(
            key_column,
            "period",
            *(f"{condition} AS {alias}" for alias, condition in flags.items()),
        )

    usage_flags = explode_facts(
        usage, "subscription_id", "usage_date", errors="error_count > 0", usage="true"
    )
    usage_flags = usage_flags.groupBy("subscription_id", "period").agg(
        *_bool_or_aggs(["errors", "usage"])
    )
    entries = ledger.build_span_entries(ledger.build_subscription_spans(subscriptions))
    events = entries.selectExpr("account_id", "period + 1 AS period", "active_change")
    for source in (
        usage_flags.join(
            subscriptions.select("subscription_id", "account_id"), "subscription_id"
        ),
        explode_facts(
            subscriptions, "account_id", "start_date", **_PLAN_CHANGE_CONDITIONS
        ),
        explode_facts(
            tickets, "account_id", "submitted_at", **_SUPPORT_ISSUE_CONDITIONS
        ),
        churn.withColumns(
            {"period": to_epoch_month("churn_date"), "churned": lit(True)}
        ),
    ):
        events = events.unionByName(source, allowMissingColumns=True)

    count_conditions = {"churned": "churned"}
    for name in _FACT_NAMES:
        count_conditions |= {
            f"{name}_accounts": name,
            f"{name}_churned": f"{name} AND churned",
        }
    monthly_counts = (
        events.dropna(subset=["account_id", "period"])
        .groupBy("account_id", "period")
        .agg(
            expr("sum(zeroifnull(active_change)) AS change"),
            *_bool_or_aggs([*_FACT_NAMES, "churned"]),
        )
        .withColumn("running", F.sum("change").over(ACCOUNT_TIMELINE.so_far()))
        .groupBy("period")
        .agg(
            expr("sum(int(running > 0) - int(running > change)) AS accounts"),
            *(
                expr(f"count_if(running > 0 AND {condition}) AS {alias}")
                for alias, condition in count_conditions.items()
            ),
        )
        .withColumn("accounts", F.sum("accounts").over(Timeline().so_far()))
    )
    monthly_counts = fill_gaps(
        monthly_counts,
        Timeline(),
        list(count_conditions),
        until=ledger.last_month_subquery(subscriptions),
    )
    return (
        monthly_counts.filter("accounts > 0")
        .select(
            from_epoch_month("period").alias("month"),
            explode_variants(map(_exposure_columns, _FACT_NAMES)),
        )
        .selectExpr(
            "*",
            """try_divide(try_divide(exposed_churned, exposed_accounts),
                          try_divide(other_churned, other_accounts)) AS relative_risk""",
        )
    )


def compute_trial_conversion(
    subscriptions: DataFrame, accounts: DataFrame, within_days: int = CONVERSION_DAYS
) -> DataFrame:
    """Compute the trial-to-paid rate and mean days to convert, per month and referral source.

    Subscriptions are first aggregated by account and start date. A window function then finds the
    next paid start date, which avoids joining trials to paid subscriptions.
    """
    timeline = Timeline(("account_id",), "start_date")
    next_paid_date = expr("min(IF(paid, start_date, NULL))").over(timeline.from_here())
    return (
        subscriptions.dropna(subset=["account_id", "start_date"])
        .groupBy("account_id", "start_date")
        .agg(
            expr("count_if(is_trial) AS trials"),
            expr("bool_or(is_trial IS NOT TRUE AND mrr > 0) AS paid"),
        )
        .withColumn("wait", datediff(next_paid_date, "start_date"))
        .filter("trials > 0")
        .withColumn(
            "converted", when(col("wait") <= within_days, col("trials")).otherwise(0)
        )
        .join(accounts.select("account_id", "referral_source"), "account_id", "left")
        .groupBy(month_start("start_date").alias("trial_month"), "referral_source")
        .agg(
            *sum_columns(["trials", "converted"]),
            expr("sum(converted) / sum(trials) AS conversion_rate"),
            expr("try_divide(sum(converted * wait), sum(converted)) AS mean_days"),
        )
    )


def _bool_or_aggs(names: list[str]) -> list[Column]:
    return [bool_or(name).alias(name) for name in names]


def _exposure_columns(fact: str) -> dict[str, object]:
    """Return exposed and unexposed count columns for a fact. For usage, exposure means no usage."""
    with_fact = [col(f"{fact}_accounts"), col(f"{fact}_churned")]
    without_fact = [col("accounts") - with_fact[0], col("churned") - with_fact[1]]
    values = (
        ["no_usage", *without_fact, *with_fact]
        if fact == "usage"
        else [fact, *with_fact, *without_fact]
    )
    names = (
        "factor",
        "exposed_accounts",
        "exposed_churned",
        "other_accounts",
        "other_churned",
    )
    return dict(zip(names, values))
