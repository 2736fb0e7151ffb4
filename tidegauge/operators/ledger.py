"""The account ledger: subscription starts and stops per account and period.

All revenue and customer metrics derive from the ledger. A subscription produces a start entry
and a stop entry instead of one row per active period. Entries are additive, so they are partially
aggregated before the shuffle, and even a heavily skewed account ends up with at most one row per
period. Running sums then give the active totals.

The input is a *span*: ``account_id``, the period numbers ``start`` (null if unknown) and ``stop``
(null if open-ended), and ``cents``. A span represents ``copies`` subscriptions with a total amount
of ``cents``. It is active from ``start`` (inclusive) to ``stop`` (exclusive).

``keys`` are additional grouping columns that scope the accounts, such as their company.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tidegauge.functions.columns import quote_identifiers, sum_columns
from tidegauge.functions.dates import to_epoch_month, period_number
from tidegauge.functions.numbers import CENTS_TYPE, to_cents
from tidegauge.operators.timeline import Timeline

ACCOUNT_TIMELINE = Timeline(("account_id",))

# A span's contribution to each measure at its start (_edge = 1) and stop (_edge = -1). A span
# that is never active still counts as started and as stopped.
_MEASURE_EXPRESSIONS = {
    "started": "IF(_edge = 1, copies, 0)",
    "started_cents": "IF(_edge = 1, cents, 0)",
    "stopped": "IF(_edge = -1, copies, 0)",
    "stopped_cents": "IF(_edge = -1, cents, 0)",
    "activated": "IF(_edge = 1 AND _is_ever_active, copies, 0)",
    "active_change": "IF(_is_ever_active, _edge * copies, 0)",
    "cents_change": "IF(_is_ever_active, _edge * cents, 0)",
    "churn_events": "0L",
}
MEASURES = tuple(_MEASURE_EXPRESSIONS)


def build_subscription_spans(
    subscriptions: DataFrame, frequency: str = "monthly", cents_type: str = CENTS_TYPE
) -> DataFrame:
    """Convert standardized subscriptions to spans from their start date to their end date."""
    return subscriptions.withColumns(
        {
            "start": period_number("start_date", frequency),
            "stop": period_number("end_date", frequency),
            "cents": to_cents("mrr", cents_type),
            "copies": expr("1L"),
        }
    )


def last_month_subquery(subscriptions: DataFrame) -> Column:
    """Return the epoch month of the latest start or end date as a scalar subquery."""
    return subscriptions.agg(
        to_epoch_month(expr("max(greatest(start_date, end_date))"))
    ).scalar()


def build_span_entries(spans: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Explode spans into start and stop entries. An unknown start gets a null period."""
    return spans.selectExpr(
        "*",
        "start IS NOT NULL AND (stop IS NULL OR start < stop) AS _is_ever_active",
        "explode(IF(stop IS NULL, array(1), array(1, -1))) AS _edge",
    ).selectExpr(
        *quote_identifiers(keys),
        "account_id",
        "IF(_edge = 1, start, stop) AS period",
        *(
            f"{measure_sql} AS {name}"
            for name, measure_sql in _MEASURE_EXPRESSIONS.items()
        ),
    )


def build_churn_entries(churn: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Convert account-level churn events to ledger entries. Undated events get a null period."""
    return churn.withColumn("period", to_epoch_month("churn_date")).selectExpr(
        *quote_identifiers(keys),
        "account_id",
        "period",
        *(f"{int(name == 'churn_events')}L AS {name}" for name in MEASURES),
    )


def aggregate_entries(entries: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum entries into one ledger row per account and period, treating null IDs as one account."""
    return entries.groupBy(*keys, "account_id", "period").agg(*sum_columns(MEASURES))


def build_subscription_ledger(
    subscriptions: DataFrame, keys: Sequence[str] = (), frequency: str = "monthly"
) -> DataFrame:
    """Build the ledger from subscription start and end dates only."""
    return aggregate_entries(
        build_span_entries(build_subscription_spans(subscriptions, frequency), keys),
        keys,
    )


def apply_account_churn(ledger: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Restate the ledger as if each subscription were joined to all its account's churn events.

    A pair stops at its churn month, or at the subscription's own end if the churn is undated.
    Pairs are counted without materializing the join: a new subscription is active once per later
    churn event, and each event counts all the account's subscriptions as stopped and deactivates
    those that started before it.
    """
    timeline = ACCOUNT_TIMELINE.split_by(*keys)
    account_window = timeline.whole()
    cumulative_window = timeline.so_far()

    def sum_dated(col_name: str) -> Column:
        return expr(f"sum(IF(period IS NULL, 0, {col_name}))")

    account_totals = ledger.withColumns(
        {
            "all_churns": F.sum("churn_events").over(account_window),
            "dated_churns": sum_dated("churn_events").over(account_window),
            "churns_so_far": sum_dated("churn_events").over(cumulative_window),
            "all_started": F.sum("started").over(account_window),
            "all_cents": F.sum("started_cents").over(account_window),
            "started_so_far": sum_dated("started").over(cumulative_window),
            "cents_so_far": sum_dated("started_cents").over(cumulative_window),
        }
    ).selectExpr(
        "*",
        "greatest(all_churns, 1) AS pairs",
        "greatest(all_churns, 1) - dated_churns AS own_end_pairs",
        "dated_churns - churns_so_far AS later_churns",
    )
    restated = account_totals.selectExpr(
        *quote_identifiers(keys),
        "account_id",
        "period",
        "pairs * started AS started",
        "pairs * started_cents AS started_cents",
        "own_end_pairs * stopped + churn_events * all_started AS stopped",
        "own_end_pairs * stopped_cents + churn_events * all_cents AS stopped_cents",
        "own_end_pairs * activated + later_churns * started AS activated",
        """own_end_pairs * active_change + later_churns * started
           - churn_events * (started_so_far - started) AS active_change""",
        """own_end_pairs * cents_change + later_churns * started_cents
           - churn_events * (cents_so_far - started_cents) AS cents_change""",
        "0L AS churn_events",
    )
    return restated.filter("period IS NOT NULL AND (started > 0 OR stopped > 0)")


def compute_account_balances(ledger: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return dated ledger rows with running balances, each valid until the account's next row.

    ``cents`` is the account's revenue, ``running`` its active subscription count and ``is_active``
    whether that count is positive. ``was_active`` is the same flag for the previous period.
    """
    cumulative_window = ACCOUNT_TIMELINE.split_by(*keys).so_far()
    running_totals = {
        "running": F.sum("active_change").over(cumulative_window),
        "cents": F.sum("cents_change").over(cumulative_window),
    }
    return (
        ledger.withColumns(running_totals)
        .filter("period IS NOT NULL")
        .selectExpr(
            "*", "running > 0 AS is_active", "running > active_change AS was_active"
        )
    )
