"""Predictive queries for lifetime value, churn risk, support load and series seasonality."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from tidegauge.catalog import GROSS_MARGIN
from tidegauge.models import churn_risk, lifetime_value, seasonality, workload
from tidegauge.operators.points import SERIES_TIMELINE
from tidegauge.plans.inputs import BoardTables
from tidegauge.sinks.outputs import OutputDirectory
from tidegauge.sources.tables import Tables

log = logging.getLogger(__name__)


def plan_lifetime_value(
    spark: SparkSession, data_dir: str, gross_margin: float = GROSS_MARGIN
) -> DataFrame:
    """Estimate five-year lifetime value per plan, accounting for plan changes."""
    subscriptions = Tables(spark, data_dir).subscriptions("plan_tier")
    return lifetime_value.lifetime_value(subscriptions, gross_margin)


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: dt.date = dt.date(2025, 7, 1),
    training_snapshots: int = churn_risk.TRAINING_SNAPSHOTS,
) -> DataFrame:
    """Write each customer's churn risk within six months of the cutoff, plus evaluation metrics."""
    tables = Tables(spark, data_dir)
    output = OutputDirectory(spark, output_dir)
    sources = churn_risk.SourceTables(
        *(tables[name] for name in churn_risk.SourceTables._fields)
    )
    predictions = churn_risk.predict_churn(
        sources, cutoff, training_snapshots, output_dir
    )
    predictions = output.publish("churn_prediction", predictions)
    _publish_and_log_metrics(
        output, "churn_prediction_quality", churn_risk.evaluate_predictions(predictions)
    )
    return predictions


def support_workload_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: dt.date = dt.date(2025, 10, 1),
) -> DataFrame:
    """Write a four-week daily ticket forecast per priority, with actuals and forecast error."""
    tickets = Tables(spark, data_dir)["support_tickets"]
    output = OutputDirectory(spark, output_dir)
    forecasts = output.publish(
        "support_forecast", workload.forecast_tickets(tickets, first_day)
    )
    _publish_and_log_metrics(
        output, "support_forecast_error", workload.forecast_error(forecasts)
    )
    return forecasts


def seasonal_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point with its fitted value from the series' trend and yearly seasonality."""
    observed = (
        BoardTables(spark, data_dir).figures_by_series().filter("value IS NOT NULL")
    )
    fitted = seasonality.with_seasonal_fit(observed, SERIES_TIMELINE)
    return fitted.select("series_id", "period_start", "value", "expected_value")


def _publish_and_log_metrics(
    output: OutputDirectory, name: str, metrics_df: DataFrame
) -> None:
    log.info("%s: %s", name, output.publish(name, metrics_df, "json").first().asDict())
