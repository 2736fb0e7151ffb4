"""Match churn events to subscriptions to determine when each subscription becomes inactive.

A subscription matches every churn row with the same join key, using null-safe equality, and counts
once per match. The churn date takes precedence over the subscription's end date, even if later.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from tidegauge.functions.dates import to_epoch_month, month_start
from tidegauge.functions.numbers import CENTS_TYPE
from tidegauge.operators import ledger
from tidegauge.operators.joins import null_safe_join


def churn_key(churn: DataFrame | None) -> str | None:
    """Return the join key between standardized churn and subscriptions, or None if absent."""
    columns = churn.columns if churn is not None else []
    return next(
        (key for key in ("subscription_id", "account_id") if key in columns), None
    )


def get_latest_churn(churn: DataFrame) -> DataFrame:
    """Deduplicate churn to the latest date per join key, so no subscription is counted twice."""
    join_key = churn_key(churn)
    return (
        churn.groupBy(join_key).agg(F.max("churn_date").alias("churn_date"))
        if join_key
        else churn
    )


def build_lifecycle_rows(subscriptions: DataFrame, churn: DataFrame) -> DataFrame:
    """Build one row per subscription-churn pair for auditing. Metrics do not need these rows.

    No aggregation follows the join, so adaptive query execution can split a skewed account's
    subscriptions across as many tasks as needed.
    """
    join_key = churn_key(churn)
    if join_key:
        pairs = null_safe_join(subscriptions, churn, [join_key], "left")
    else:
        pairs = subscriptions.unionByName(churn.limit(0), allowMissingColumns=True)
    return pairs.withColumns(
        {
            "start_month": month_start("start_date"),
            "end_month": month_start("end_date"),
            "churn_month": month_start("churn_date"),
            "inactive_month": month_start(coalesce("churn_date", "end_date")),
        }
    )


def build_lifecycle_ledger(
    subscriptions: DataFrame, churn: DataFrame | None = None
) -> DataFrame:
    """Build one company's monthly ledger, using whichever join key its churn export has."""
    join_key = churn_key(churn)
    return build_multi_company_ledger(
        subscriptions,
        by_subscription=churn if join_key == "subscription_id" else None,
        by_account=churn if join_key == "account_id" else None,
    )


def build_multi_company_ledger(
    subscriptions: DataFrame,
    by_subscription: DataFrame | None,
    by_account: DataFrame | None,
    keys: Sequence[str] = (),
    cents_type: str = CENTS_TYPE,
) -> DataFrame:
    """Build the monthly ledger for companies identified by ``keys``, each with one churn grain."""
    spans = ledger.build_subscription_spans(subscriptions, cents_type=cents_type)
    if by_subscription is not None:
        spans = _truncate_spans_at_cancellation(
            spans, by_subscription, [*keys, "subscription_id"]
        )
    entries = ledger.build_span_entries(spans, keys)
    if by_account is None:
        return ledger.aggregate_entries(entries, keys)
    entries = entries.unionByName(ledger.build_churn_entries(by_account, keys))
    return ledger.apply_account_churn(ledger.aggregate_entries(entries, keys), keys)


def _truncate_spans_at_cancellation(
    spans: DataFrame, churn: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return one span per subscription and churn month, pre-aggregating to limit join fan-out."""
    monthly_churn = churn.groupBy(
        *join_keys, to_epoch_month("churn_date").alias("_churn_month")
    ).agg(count("*").alias("_churns"))
    return null_safe_join(spans, monthly_churn, join_keys, "left").withColumns(
        {
            "stop": expr("coalesce(_churn_month, stop)"),
            "cents": expr("cents * coalesce(_churns, 1)"),
            "copies": expr("copies * coalesce(_churns, 1)"),
        }
    )
