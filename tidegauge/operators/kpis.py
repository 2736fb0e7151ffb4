"""Compute revenue, customer, churn and lifetime value metrics from the account ledger.

Customer counts are exact without a distinct count: an account contributes +1 when it becomes
active and -1 when it becomes inactive, and the running sum is the number of customers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lag, nullifzero, when

from tidegauge.catalog import GROSS_MARGIN
from tidegauge.functions.columns import quote_identifiers
from tidegauge.functions.dates import from_epoch_month
from tidegauge.functions.numbers import MONEY_TYPE, from_cents
from tidegauge.functions.verdicts import has_small_customer_base, has_small_revenue_base
from tidegauge.operators import ledger
from tidegauge.operators.lifecycle import build_lifecycle_ledger
from tidegauge.operators.timeline import Timeline, fill_gaps

KPI_TYPES = {
    "month": "date",
    "mrr": MONEY_TYPE,
    "arr": MONEY_TYPE,
    "active_customers": "bigint",
    "starting_customers": "bigint",
    "new_customers": "bigint",
    "net_customer_adds": "bigint",
    "arpu": "double",
    "customer_churn_rate": "double",
    "revenue_churn_rate": "double",
    "ltv_raw": "double",
    "churned_customers": "bigint",
    "starting_mrr": MONEY_TYPE,
    "churned_mrr": MONEY_TYPE,
}
METRIC_TYPES = KPI_TYPES | {
    "mrr_growth_rate": "double",
    "arpu_growth_rate": "double",
    "active_customer_growth_rate": "double",
    "customer_churn_caution": "boolean",
    "revenue_churn_caution": "boolean",
    "customer_churn_rate_smoothed_6p": "double",
    "ltv": "double",
    "ltv_caution": "boolean",
}

SMOOTHING_MONTHS = 6
MIN_SMOOTHING_MONTHS = 3

# Rows with a null account_id count toward revenue but not toward customer counts.
FLOW_AGGREGATIONS = {
    "started": "sum(started)",
    "stopped": "sum(stopped)",
    "cents_change": "sum(cents_change)",
    "churned_cents": "sum(stopped_cents)",
    "customer_change": "sum(IF(account_id IS NULL, 0, int(is_active) - int(was_active)))",
    "new_customers": "count_if(account_id IS NOT NULL AND started > 0)",
    "churned_customers": "count_if(account_id IS NOT NULL AND stopped > 0)",
}

ARPU_SQL = "double(cents) / nullif(100 * active_customers, 0) AS arpu"


def aggregate_period_flows(balances: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate account changes by period. Flows are additive across disjoint sets of accounts."""
    aggregations = (
        expr(f"{agg_sql} AS {name}") for name, agg_sql in FLOW_AGGREGATIONS.items()
    )
    return balances.groupBy(*keys, "period").agg(*aggregations)


def compute_period_totals(flows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute revenue, customers and churn per period, from the first start to the last change."""
    timeline = Timeline(keys)
    cumulative_window = timeline.so_far()
    running_totals = flows.withColumns(
        {
            "ever_started": F.sum("started").over(cumulative_window),
            "active_customers": F.sum("customer_change").over(cumulative_window),
            "cents": F.sum("cents_change").over(cumulative_window),
        }
    )
    return (
        fill_gaps(running_totals, timeline, zero=list(FLOW_AGGREGATIONS))
        .filter("ever_started > 0")
        .selectExpr(
            "*",
            "active_customers - customer_change AS starting_customers",
            "cents - cents_change AS starting_cents",
        )
        .selectExpr(
            "*",
            "new_customers - churned_customers AS net_customer_adds",
            ARPU_SQL,
            "churned_customers / nullif(starting_customers, 0) AS customer_churn_rate",
            "double(churned_cents) / nullif(starting_cents, 0) AS revenue_churn_rate",
            "double(cents) / nullif(starting_cents, 0) - 1 AS mrr_growth_rate",
            "active_customers / nullif(starting_customers, 0) - 1 AS active_customer_growth_rate",
        )
        .withColumns(
            {
                "mrr": from_cents("cents"),
                "starting_mrr": from_cents("starting_cents"),
                "churned_mrr": from_cents("churned_cents"),
            }
        )
    )


def compute_metrics_from_flows(
    flows: DataFrame, keys: Sequence[str] = (), gross_margin: float = GROSS_MARGIN
) -> DataFrame:
    """Compute the monthly metric table, with one row per ``keys`` and month."""
    timeline = Timeline(keys)
    smoothing_window = timeline.trailing(SMOOTHING_MONTHS)
    smoothed_col = "customer_churn_rate_smoothed_6p"
    has_min_months = (
        count("customer_churn_rate").over(smoothing_window) >= MIN_SMOOTHING_MONTHS
    )
    starting_mrr = col("starting_cents") / 100

    def lifetime_value(churn_rate_col: str) -> Column:
        return col("arpu") * gross_margin / nullifzero(churn_rate_col)

    return (
        compute_period_totals(flows, keys)
        .withColumns(
            {
                "previous_arpu": lag("arpu").over(timeline.ordered()),
                smoothed_col: when(
                    has_min_months, avg("customer_churn_rate").over(smoothing_window)
                ),
                "customer_churn_caution": has_small_customer_base("starting_customers"),
                "revenue_churn_caution": has_small_revenue_base(
                    starting_mrr, "revenue_churn_rate"
                ),
            }
        )
        .withColumns(
            {
                "month": from_epoch_month("period"),
                "arr": from_cents(expr("12 * cents")),
                "arpu_growth_rate": expr("arpu / nullif(previous_arpu, 0) - 1"),
                "ltv_raw": lifetime_value("customer_churn_rate"),
                "ltv": lifetime_value(smoothed_col),
                "ltv_caution": expr(
                    f"customer_churn_caution OR {smoothed_col} IS NULL"
                ),
            }
        )
        .selectExpr(*quote_identifiers(keys), *METRIC_TYPES)
    )


def monthly_metrics(
    subscriptions: DataFrame,
    churn: DataFrame | None = None,
    gross_margin: float = GROSS_MARGIN,
) -> DataFrame:
    """Compute one company's monthly metric table from standardized subscriptions and churn."""
    balances = ledger.compute_account_balances(
        build_lifecycle_ledger(subscriptions, churn)
    )
    return compute_metrics_from_flows(
        aggregate_period_flows(balances), gross_margin=gross_margin
    )


def compute_monthly_kpis(
    subscriptions: DataFrame,
    churn: DataFrame | None = None,
    gross_margin: float = GROSS_MARGIN,
) -> DataFrame:
    """Return only the single-month KPI columns of ``monthly_metrics``."""
    return monthly_metrics(subscriptions, churn, gross_margin).selectExpr(*KPI_TYPES)


def compute_segment_metrics(
    subscriptions: DataFrame,
    churn: DataFrame | None,
    accounts: DataFrame,
    segment_by: Sequence[str],
    gross_margin: float = GROSS_MARGIN,
) -> DataFrame:
    """Compute metrics per segment of ``accounts``. Unmatched accounts get null segment columns.

    Accounts are joined to the ledger rather than to the subscriptions, because the ledger is
    already partitioned by account and has no hot keys.
    """
    balances = ledger.compute_account_balances(
        build_lifecycle_ledger(subscriptions, churn)
    )
    segmented = balances.join(
        accounts.select("account_id", *segment_by), "account_id", "left"
    )
    return compute_metrics_from_flows(
        aggregate_period_flows(segmented, segment_by), segment_by, gross_margin
    )
