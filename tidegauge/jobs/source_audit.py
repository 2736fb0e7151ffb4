"""Validate a company's source tables and quarantine invalid rows."""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from tidegauge.operators import validation
from tidegauge.sinks.outputs import OutputDirectory
from tidegauge.sources.tables import Tables


def audit_sources(tables: Tables, output_dir: str | None = None) -> DataFrame:
    """Write ``<table>/verdict=clean`` and ``<table>/verdict=quarantine``; return rule violations.

    Each table is validated and written in a single pass, and the five passes run concurrently.
    Quarantined rows retain all their columns, along with the rules they violated.
    """
    accounts = tables["accounts"]
    subscriptions = tables["subscriptions"]
    validated_tables = {
        "accounts": accounts.withColumn("broken_rules", array().cast("array<string>")),
        "subscriptions": validation.check_subscriptions(subscriptions, accounts),
        "churn_events": validation.check_churn_events(tables["churn_events"], accounts),
        "feature_usage": validation.check_feature_usage(
            tables["feature_usage"], subscriptions
        ),
        "support_tickets": validation.check_support_tickets(
            tables["support_tickets"], accounts
        ),
    }
    output = OutputDirectory(tables.spark, output_dir)

    def audit_table(name: str) -> DataFrame:
        status_df = validation.with_validation_status(validated_tables[name])
        return validation.get_rule_violations(
            name, output.publish(name, status_df, partition_by=["verdict"])
        )

    with ThreadPoolExecutor(len(validated_tables)) as pool:
        violations = pool.map(
            inheritable_thread_target(tables.spark)(audit_table), validated_tables
        )
        return reduce(DataFrame.unionByName, violations)
