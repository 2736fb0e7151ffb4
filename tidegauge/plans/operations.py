"""Operational queries for source data quality, product usage and support."""

from pyspark.sql import DataFrame, SparkSession

from tidegauge.jobs.source_audit import audit_sources
from tidegauge.operators import estimates, support, usage
from tidegauge.sources.tables import Tables


def source_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and quarantined source rows, and return each row's rule violations."""
    return audit_sources(Tables(spark, data_dir), output_dir)


def feature_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bands for each feature's daily error count to detect incidents."""
    return usage.compute_error_bands(Tables(spark, data_dir)["feature_usage"])


def beta_feature_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts that adopt each feature during beta and those that use it afterwards."""
    tables = Tables(spark, data_dir)
    return usage.compute_beta_adoption(tables["feature_usage"], tables["subscriptions"])


def approx_feature_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's active accounts per month and over the trailing year."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_feature_reach(
        tables["feature_usage"], tables["subscriptions"]
    )


def support_workload_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bands for weekly ticket counts per industry to detect unusual support load."""
    tables = Tables(spark, data_dir)
    return support.compute_workload_bands(tables["support_tickets"], tables["accounts"])


def support_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response and resolution times by plan and seat count as of ticket creation."""
    tables = Tables(spark, data_dir)
    return support.compute_latency_by_plan(
        tables["support_tickets"], tables["subscriptions"]
    )
