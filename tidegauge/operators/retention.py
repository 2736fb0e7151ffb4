"""Revenue movements, revenue retention and subscription survival.

These jobs process only the months in which an account changes, not every month it is active.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    lag,
    lit,
    nullif,
    product,
    when,
)

from tidegauge.functions.dates import from_epoch_month, to_epoch_month, month_start
from tidegauge.functions.numbers import MONEY_TYPE, from_cents
from tidegauge.functions.text import normalize_category
from tidegauge.operators import ledger
from tidegauge.operators.accounts import customer_levels
from tidegauge.operators.ledger import ACCOUNT_TIMELINE
from tidegauge.operators.timeline import Timeline, fill_gaps, compute_running_totals

# SQL for the portion of an account's MRR change attributed to each movement type.
_MOVEMENT_EXPRESSIONS = {
    "new_mrr": "IF(is_active AND NOT was_active AND NOT has_history, cents, 0)",
    "reactivated_mrr": "IF(is_active AND NOT was_active AND has_history, cents, 0)",
    "expansion_mrr": "IF(is_active AND was_active, greatest(cents_change, 0), 0)",
    "contraction_mrr": "IF(is_active AND was_active, greatest(-cents_change, 0), 0)",
    "lost_mrr": "IF(was_active AND NOT is_active, -cents_change, 0)",
}


def compute_mrr_movements(subscriptions: DataFrame) -> DataFrame:
    """Compute the monthly bridge from starting to closing MRR. Null account IDs contribute 0."""
    timeline = Timeline()
    measure_exprs = _MOVEMENT_EXPRESSIONS | {"change": "cents_change"}
    has_history = F.sum("activated").over(ACCOUNT_TIMELINE.so_far()) > col("activated")
    aggregations = (
        F.expr(f"sum(IF(account_id IS NULL, 0, {expr})) AS {name}")
        for name, expr in measure_exprs.items()
    )
    movements = (
        ledger.compute_account_balances(ledger.build_subscription_ledger(subscriptions))
        .withColumn("has_history", has_history)
        .groupBy("period")
        .agg(F.sum("started").alias("started"), *aggregations)
        .withColumns(
            {
                "ever_started": F.sum("started").over(timeline.so_far()),
                "mrr": F.sum("change").over(timeline.so_far()),
            }
        )
    )
    return (
        fill_gaps(movements, timeline, zero=list(measure_exprs))
        .filter("ever_started > 0")
        .withColumn("starting_mrr", F.expr("mrr - change"))
        .select(
            from_epoch_month("period").alias("month"),
            *(
                from_cents(name).alias(name)
                for name in ("starting_mrr", *_MOVEMENT_EXPRESSIONS, "mrr")
            ),
        )
    )


def compute_net_revenue_retention(
    subscriptions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute 12-month net and gross revenue retention per month and industry.

    Each account change is applied twice: to current MRR, and to base MRR 12 months later.
    """
    cumulative_window = ACCOUNT_TIMELINE.so_far()
    subscriptions_with_account = subscriptions.filter("account_id IS NOT NULL")
    changes = (
        ledger.build_subscription_ledger(subscriptions_with_account)
        .filter("period IS NOT NULL")
        .repartition("account_id")
        .selectExpr("*", "explode(array(0, 12)) AS delay")
        .groupBy("account_id", F.expr("period + delay AS period"))
        .agg(
            F.expr("sum(IF(delay = 0, cents_change, 0)) AS cents_now"),
            F.expr("sum(IF(delay > 0, cents_change, 0)) AS cents_then"),
            F.expr("sum(IF(delay > 0, active_change, 0)) AS active_then"),
        )
    )
    balances = changes.withColumns(
        {
            name: F.sum(name).over(cumulative_window)
            for name in ("cents_now", "cents_then", "active_then")
        }
    )
    measures = {
        "base_accounts": "int(active_then > 0)",
        "base": "cents_then",
        "current": "IF(active_then > 0, cents_now, 0)",
        "kept": "IF(active_then > 0, least(cents_now, cents_then), 0)",
    }
    account_window = ACCOUNT_TIMELINE.ordered()
    deltas = (
        balances.withColumns({name: F.expr(expr) for name, expr in measures.items()})
        .withColumns(
            {
                name: col(name) - lag(name, 1, 0).over(account_window)
                for name in measures
            }
        )
        .join(accounts.select("account_id", "industry"), "account_id", "left")
    )
    industry_timeline = Timeline(("industry",))
    totals = compute_running_totals(
        deltas,
        industry_timeline,
        list(measures),
        ledger.last_month_subquery(subscriptions),
    )
    return totals.filter("base_accounts > 0").select(
        from_epoch_month("period").alias("month"),
        "industry",
        "base_accounts",
        from_cents("base").alias("base_mrr"),
        from_cents("current").alias("current_mrr"),
        F.expr("current / nullif(base, 0) AS net_retention"),
        F.expr("kept / nullif(base, 0) AS gross_retention"),
    )


def compute_revenue_cohorts(subscriptions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute monthly active accounts, MRR and retention per signup cohort and referral source."""
    cohort_timeline = Timeline(("cohort", "referral_source"))
    account_cohorts = accounts.filter("signup_date IS NOT NULL").select(
        "account_id", to_epoch_month("signup_date").alias("cohort"), "referral_source"
    )
    signups = account_cohorts.selectExpr(
        *cohort_timeline.keys,
        "cohort AS period",
        "1 AS cohort_accounts",
        "0 AS active_accounts",
        "0L AS cents",
    )
    activity = (
        customer_levels(subscriptions)
        .join(account_cohorts, "account_id")
        .selectExpr(
            *cohort_timeline.keys,
            "greatest(period, cohort) AS period",
            "0 AS cohort_accounts",
            "int(is_active) - int(was_active) AS active_accounts",
            "cents_change AS cents",
        )
    )
    measures = ["cohort_accounts", "active_accounts", "cents"]
    last_month = ledger.last_month_subquery(subscriptions)
    return compute_running_totals(
        signups.unionByName(activity), cohort_timeline, measures, last_month
    ).select(
        from_epoch_month("cohort").alias("cohort_month"),
        "referral_source",
        F.expr("period - cohort AS months_since"),
        "cohort_accounts",
        "active_accounts",
        from_cents("cents").alias("mrr"),
        F.expr("active_accounts / cohort_accounts AS retention"),
    )


def compute_subscription_survival(subscriptions: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier survival by month of age, plan and billing frequency, excluding trials."""
    age_timeline = Timeline(("plan_tier", "billing_frequency"), "age")
    observed_until = coalesce(
        to_epoch_month("end_date"), ledger.last_month_subquery(subscriptions)
    )
    exits = F.expr("ended + still_running")
    prior_exits = F.sum(exits).over(age_timeline.so_far()) - exits
    return (
        subscriptions.filter("start_date <= coalesce(end_date, start_date)")
        .filter("NOT is_trial <=> true")
        .groupBy(
            *age_timeline.keys,
            (observed_until - to_epoch_month("start_date")).alias("age"),
        )
        .agg(
            F.expr("count(end_date) AS ended"),
            F.expr("count_if(end_date IS NULL) AS still_running"),
        )
        .withColumn("at_risk", F.sum(exits).over(age_timeline.whole()) - prior_exits)
        .withColumn(
            "survival",
            product(F.expr("1 - ended / at_risk")).over(age_timeline.so_far()),
        )
        .select(
            *age_timeline.keys, "age", "at_risk", "ended", "still_running", "survival"
        )
    )


def compute_churn_reason_mix(churn_events: DataFrame) -> DataFrame:
    """Compute monthly churn counts, refunds, share and month-over-month share change by reason."""
    columns = ("churn_event_id", "account_id", "is_reactivation", "refund_amount_usd")
    reason = coalesce(
        nullif(normalize_category("reason_code"), lit("")), lit("unknown")
    )
    events = (
        churn_events.filter("churn_date IS NOT NULL")
        .select(
            *columns, month_start("churn_date").alias("month"), reason.alias("reason")
        )
        .distinct()
    )
    reason_totals = events.groupBy("month", "reason").agg(
        F.expr("count(*) AS event_count"),
        F.expr("count(DISTINCT account_id) AS account_count"),
        F.expr("count_if(is_reactivation) AS reactivations"),
        F.expr(f"CAST(zeroifnull(sum(refund_amount_usd)) AS {MONEY_TYPE}) AS refunds"),
    )
    month_window = Timeline(period="month").ordered()
    reason_window = Timeline(("reason",), "month").ordered()
    previous_month = add_months("month", -1)
    monthly_totals = (
        events.groupBy("month")
        .agg(count("*").alias("month_events"))
        .withColumn(
            "has_month_before", lag("month").over(month_window) == previous_month
        )
    )
    previous_share = when(
        lag("month").over(reason_window) == previous_month,
        lag("share").over(reason_window),
    ).when(col("has_month_before"), 0.0)
    return (
        reason_totals.join(monthly_totals, "month")
        .withColumn("share", F.expr("event_count / month_events"))
        .select(
            *reason_totals.columns,
            "share",
            (col("share") - previous_share).alias("share_change"),
        )
    )
