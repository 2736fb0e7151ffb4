"""Board constants: metrics, sensitivity scenarios and period options."""

from typing import NamedTuple

GROSS_MARGIN = 0.8

# The five metrics tracked on every company board. Higher is better for growth, lower for churn.
GROWTH_METRICS = ("mrr_growth_rate", "arpu_growth_rate", "active_customer_growth_rate")
CHURN_METRICS = ("customer_churn_rate", "revenue_churn_rate")
MAIN_METRICS = GROWTH_METRICS + CHURN_METRICS

# Display names of the metric table's columns.
METRIC_NAMES = {
    "mrr": "MRR",
    "arr": "ARR",
    "active_customers": "Active Customers",
    "new_customers": "New Customers",
    "net_customer_adds": "Net Customer Adds",
    "arpu": "ARPU",
    "customer_churn_rate": "Customer Churn",
    "revenue_churn_rate": "Revenue Churn",
    "churned_customers": "Churned Customers",
    "churned_mrr": "Churned MRR",
    "mrr_growth_rate": "MRR Growth",
    "arpu_growth_rate": "ARPU Growth",
    "active_customer_growth_rate": "Customer Growth",
    "ltv": "LTV",
}


class Scenario(NamedTuple):
    """A sensitivity setting that places the bands ``k`` standard deviations from the center."""

    name: str
    label: str
    k: float


# Preset sensitivity scenarios and default band multipliers.
STANDARD_SCENARIOS = (
    Scenario("early_signal", "Early Signal", 0.75),
    Scenario("normal", "Normal", 1.25),
    Scenario("flexible", "Flexible", 1.5),
)
BOARD_K = 1.25
SINGLE_METRIC_K = 2.0

# Periods per year by frequency, used as both the band window size and the seasonal lag.
PERIODS_PER_YEAR = {"daily": 365, "weekly": 52, "monthly": 12, "quarterly": 4}
DEFAULT_WINDOW = PERIODS_PER_YEAR["monthly"]

# Number of most recent periods shown for each option; None means no fixed limit.
PERIOD_CHOICES = {"all": None, "last_12": 12, "custom": None}
DEFAULT_CUSTOM_PERIODS = 18
