"""Predict six-month churn for current customers with a logistic regression on account history.

Features are point-in-time correct: each snapshot uses only data known before its ``as_of`` date.
The model is trained on earlier snapshots whose six-month label window has ended by the cutoff, and
then scores the snapshot at the cutoff.
"""

import datetime as dt
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from tidegauge.errors import InputError
from tidegauge.folders import materialize
from tidegauge.functions.columns import sum_columns
from tidegauge.functions.text import normalize_category
from tidegauge.operators.timeline import Timeline

HORIZON_MONTHS = 6
TRAINING_SNAPSHOTS = 2

# Rates use additive smoothing to shrink accounts with little history towards a prior.
_FEATURES = {
    "tenure": "ln(tenure_days + 30)",
    "breadth": "ln(running)",
    "annual_share": "annual / running",
    "basic_share": "basic / running",
    "enterprise_share": "enterprise / running",
    "renewing_share": "(renewing + 1) / (subscriptions + 2)",
    "downgrade_share": "downgrades / (subscriptions + 2)",
    "earlier_churns": "ln(1 + zeroifnull(churn_days))",
    "ticket_rate": "ln((1 + zeroifnull(tickets)) / (tenure_days + 180))",
    "satisfaction": "zeroifnull((score_sum - 3.5 * scores) / (scores + 1))",
    "escalation_share": "zeroifnull(escalations / (tickets + 3))",
    "usage_rate": "ln((1 + zeroifnull(sessions)) / (tenure_days + 180))",
    "error_share": "(zeroifnull(failed_sessions) + 1) / (zeroifnull(sessions) + 8)",
}
_CATEGORIES = ("industry", "referral_source")
_CATEGORY_SLOTS = 256


class SourceTables(NamedTuple):
    """The source tables used to build features and labels."""

    accounts: DataFrame
    subscriptions: DataFrame
    churn_events: DataFrame
    support_tickets: DataFrame
    feature_usage: DataFrame


def account_snapshots(
    sources: SourceTables, cutoff: dt.date, earlier_days: int
) -> DataFrame:
    """Build features and the ``churned`` label per ``as_of`` date and subscribed account."""
    snapshot_dates = array(
        *(add_months(lit(cutoff), -HORIZON_MONTHS * n) for n in range(earlier_days + 1))
    )
    as_of = explode(snapshot_dates).alias("as_of")
    join_keys = ["account_id", "as_of"]
    is_signed_up = expr("signup_date IS NULL OR signup_date < as_of")
    return (
        _subscription_features(sources.subscriptions, as_of)
        .join(_churn_features(sources.churn_events, as_of), join_keys, "left")
        .join(_ticket_features(sources.support_tickets, as_of), join_keys, "left")
        .join(
            _usage_features(sources.feature_usage, sources.subscriptions, as_of),
            join_keys,
            "left",
        )
        .join(
            sources.accounts.select("account_id", "signup_date", *_CATEGORIES),
            "account_id",
        )
        .select(
            *join_keys,
            expr("churned <=> true AS churned"),
            *(
                expr(f"double({formula}) AS {name}")
                for name, formula in _FEATURES.items()
            ),
            *(
                when(is_signed_up, normalize_category(name)).alias(name)
                for name in _CATEGORIES
            ),
        )
    )


def predict_churn(
    sources: SourceTables,
    cutoff: dt.date,
    training_snapshots: int = TRAINING_SNAPSHOTS,
    work_dir: str | None = None,
) -> DataFrame:
    """Return ``churn_probability`` and the ``churned`` label for each customer at ``cutoff``.

    ``training_snapshots`` limits the training set to the customers on that many snapshot dates,
    spaced six months apart before the cutoff. Each snapshot's features use its full prior history.
    """
    if training_snapshots < 1:
        raise InputError("The model needs at least one training snapshot.")
    snapshots = account_snapshots(sources, cutoff, training_snapshots)
    snapshots = materialize(snapshots, "churn-snapshots", work_dir)
    hasher = FeatureHasher(
        inputCols=_CATEGORIES, outputCol="hashed", numFeatures=_CATEGORY_SLOTS
    )
    assembler = VectorAssembler(inputCols=[*_FEATURES, "hashed"], outputCol="features")
    dataset = assembler.transform(hasher.transform(snapshots)).selectExpr(
        "*", "double(churned) label"
    )
    training = dataset.filter(col("as_of") < cutoff)
    current = dataset.filter(col("as_of") == cutoff)
    n_examples, n_churned = training.agg(count("*"), count_if("churned")).first()
    if 0 < n_churned < n_examples:
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training)
        current = model.transform(current)
        probability = vector_to_array("probability")[1]
    else:
        probability = lit((n_churned + 1) / (n_examples + 2))
    return current.select(
        "account_id", probability.alias("churn_probability"), "churned"
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC, observed churn rate and mean predicted probability.

    Accounts are binned by probability, rounded to four decimals, to avoid sorting individual rows.
    The AUC is null unless both classes are present.
    """
    bins = predictions.groupBy(F.round("churn_probability", 4).alias("bin")).agg(
        expr("double(count_if(churned)) AS gone"),
        expr("double(count_if(NOT churned)) AS stayed"),
        expr("sum(churn_probability) AS expected"),
    )
    negatives_below = (
        F.sum("stayed").over(Timeline(period="bin").so_far()) - col("stayed") / 2
    )
    return bins.withColumn("stayed_below", negatives_below).agg(
        expr(
            "sum(gone * stayed_below) / nullif(sum(gone) * sum(stayed), 0) AS area_under_roc"
        ),
        expr("sum(gone) / sum(gone + stayed) AS churned_share"),
        expr("sum(expected) / sum(gone + stayed) AS mean_probability"),
    )


def _subscription_features(subscriptions: DataFrame, as_of: Column) -> DataFrame:
    return (
        subscriptions.select("*", normalize_category("plan_tier").alias("tier"), as_of)
        .filter("start_date < as_of")
        .selectExpr("*", "end_date IS NULL OR end_date >= as_of AS runs")
        .groupBy("account_id", "as_of")
        .agg(
            expr("count(*) AS subscriptions"),
            expr("count_if(runs) AS running"),
            expr("count_if(runs AND billing_frequency = 'annual') AS annual"),
            expr("count_if(runs AND tier = 'basic') AS basic"),
            expr("count_if(runs AND tier = 'enterprise') AS enterprise"),
            expr("count_if(auto_renew_flag) AS renewing"),
            expr("count_if(downgrade_flag) AS downgrades"),
            expr("max(datediff(as_of, start_date)) AS tenure_days"),
        )
        .filter("running > 0")
    )


def _churn_features(churn_events: DataFrame, as_of: Column) -> DataFrame:
    in_horizon = (
        f"churn_date >= as_of AND churn_date < add_months(as_of, {HORIZON_MONTHS})"
    )
    return (
        churn_events.select("account_id", "churn_date")
        .distinct()
        .select("*", as_of)
        .groupBy("account_id", "as_of")
        .agg(
            expr("count_if(churn_date < as_of) AS churn_days"),
            expr(f"bool_or({in_horizon}) AS churned"),
        )
    )


def _ticket_features(tickets: DataFrame, as_of: Column) -> DataFrame:
    """Aggregate ticket features. Scores and escalations are only known once a ticket is closed."""
    outcome_columns = ("closed_at", "satisfaction_score", "escalation_flag")
    score_filter = (
        "FILTER (WHERE date(closed_at) < as_of AND satisfaction_score BETWEEN 1 AND 5)"
    )
    return (
        tickets.select("ticket_id", "account_id", "submitted_at", *outcome_columns)
        .distinct()
        .select("*", as_of)
        .filter("date(submitted_at) < as_of")
        .groupBy("account_id", "as_of")
        .agg(
            expr("count(*) AS tickets"),
            expr(f"count(*) {score_filter} AS scores"),
            expr(f"sum(satisfaction_score) {score_filter} AS score_sum"),
            expr(
                "count_if(date(closed_at) < as_of AND escalation_flag) AS escalations"
            ),
        )
    )


def _usage_features(
    usage: DataFrame, subscriptions: DataFrame, as_of: Column
) -> DataFrame:
    subscription_accounts = subscriptions.select(
        "subscription_id", "account_id", "start_date"
    )
    return (
        usage.select("usage_id", "subscription_id", "usage_date", "error_count")
        .distinct()
        .select("*", as_of)
        .filter("usage_date < as_of")
        .groupBy("subscription_id", "as_of")
        .agg(
            expr("count(*) AS sessions"),
            expr("count_if(error_count > 0) AS failed_sessions"),
        )
        .join(subscription_accounts, "subscription_id")
        .filter("start_date < as_of")
        .groupBy("account_id", "as_of")
        .agg(*sum_columns(["sessions", "failed_sessions"]))
    )
