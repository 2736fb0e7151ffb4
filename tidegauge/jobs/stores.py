"""Incrementally maintained tables. Each load recomputes and writes only the affected data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tidegauge.catalog import GROSS_MARGIN
from tidegauge.errors import InputError
from tidegauge.folders import Folder
from tidegauge.functions.columns import sum_columns
from tidegauge.operators import kpis, ledger
from tidegauge.operators.lifecycle import churn_key
from tidegauge.operators.points import get_latest_readings
from tidegauge.sinks.stored_table import VersionedTable
from tidegauge.sources.roles import SUBSCRIPTION_SCHEMA


class PointStore:
    """Stores the reading with the highest id per series and period, regardless of load order."""

    def __init__(self, folder: Folder):
        self.table = VersionedTable(
            folder,
            "series_id bigint, period_start date, reading_id bigint, value double,"
            " starting_base bigint",
            keys=["series_id", "period_start"],
            sequence="reading_id",
            bucket_by=["series_id"],
        )

    def apply_load(self, readings: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert readings, which may be replayed or out of order, and return this load's points."""
        if version is None:
            version = self.table.last_version() + 1
        return self.table.upsert(version, get_latest_readings(readings))

    def read(self, series: DataFrame | None = None) -> DataFrame:
        """Return current points, optionally filtered to the ``series_id`` values in ``series``."""
        return self.table.read(scope=series)


class LedgerStore:
    """Stores the account ledger and its monthly flows as per-load deltas."""

    def __init__(self, folder: Folder):
        self.ledger = VersionedTable(
            folder / "ledger",
            f"account_id string, period int, {_bigint_schema(ledger.MEASURES)}",
            bucket_by=["account_id"],
        )
        self.flows = VersionedTable(
            folder / "flows", f"period int, {_bigint_schema(kpis.FLOW_AGGREGATIONS)}"
        )

    def add(self, version: int, entries: DataFrame) -> DataFrame:
        """Add ledger entries and return the monthly flows summed over all loads so far.

        Only the affected accounts are recomputed, both before (side -1) and after (side 1) the
        load. The resulting delta can restate any month, no matter how far back.
        """
        side_cols = ["side"]
        new_entries = self.ledger.upsert(version, ledger.aggregate_entries(entries))
        previous_entries = self.ledger.read(
            version - 1, scope=new_entries.select("account_id")
        )
        before_and_after = previous_entries.selectExpr(
            "*", "explode(array(-1, 1)) AS side"
        ).unionByName(new_entries.selectExpr("*", "1 AS side"))
        ledgers = ledger.aggregate_entries(
            before_and_after.repartition("account_id"), side_cols
        )
        balances = ledger.compute_account_balances(
            ledger.apply_account_churn(ledgers, side_cols), side_cols
        )
        flows = kpis.aggregate_period_flows(balances, side_cols)
        delta_exprs = (
            expr(f"sum(side * {name}) AS {name}") for name in kpis.FLOW_AGGREGATIONS
        )
        self.flows.upsert(version, flows.groupBy("period").agg(*delta_exprs))
        # There is only one row per month and load, so coalesce to avoid a shuffle.
        totals = (
            self.flows.read(version)
            .coalesce(1)
            .groupBy("period")
            .agg(*sum_columns(kpis.FLOW_AGGREGATIONS))
        )
        return totals.filter("started > 0 OR stopped > 0")


class MetricStore:
    """Maintains a company's monthly metrics from incremental subscription and churn loads.

    A load is committed once its version of the metric table, which is written last, is complete.
    Every step reads only earlier loads, so an interrupted load is safe to retry.
    """

    def __init__(self, folder: Folder, gross_margin: float = GROSS_MARGIN):
        self.gross_margin = gross_margin
        key_cols = ["subscription_id"]
        self.subscriptions = VersionedTable(
            folder / "subscriptions",
            SUBSCRIPTION_SCHEMA,
            keys=key_cols,
            bucket_by=key_cols,
        )
        self.churn = VersionedTable(
            folder / "churn_events", "account_id string, churn_date date"
        )
        self.ledger = LedgerStore(folder)
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in kpis.METRIC_TYPES.items()
        )
        self.metrics = VersionedTable(
            folder / "monthly_metrics", schema, keys=["month"]
        )

    def applied_loads(self) -> list[int]:
        """Return the ids of all committed loads."""
        return self.metrics.versions()

    def apply_load(
        self, load_id: int, subscriptions: DataFrame, churn: DataFrame
    ) -> None:
        """Idempotently apply new or changed standardised subscriptions and new account-level churn.

        Load ids must be increasing. A load that is already committed is skipped.
        """
        if churn_key(churn) != "account_id":
            raise InputError("Loads take churn that is keyed by account.")
        last_committed = self.metrics.last_version(load_id)
        last_started = self.subscriptions.last_version()
        if 0 <= last_committed == load_id:
            return
        if last_started > load_id:
            raise InputError(
                f"Load {load_id} comes too late: load {last_started} is already stored."
            )
        if last_committed < last_started < load_id:
            raise InputError(
                f"Load {last_started} stopped midway; apply it again before load {load_id}."
            )

        upserted = self.subscriptions.upsert(load_id, subscriptions)
        superseded = self.subscriptions.read(
            load_id - 1, scope=upserted.select("subscription_id")
        )
        reversals = ledger.build_subscription_spans(superseded).withColumns(
            {"cents": -col("cents"), "copies": -col("copies")}
        )
        spans = ledger.build_subscription_spans(upserted).unionByName(reversals)
        churn_entries = ledger.build_churn_entries(self.churn.upsert(load_id, churn))
        flows = self.ledger.add(
            load_id, ledger.build_span_entries(spans).unionByName(churn_entries)
        )
        metrics = kpis.compute_metrics_from_flows(flows, gross_margin=self.gross_margin)
        self.metrics.replace(load_id, metrics)

    def read(self) -> DataFrame:
        """Return the monthly metrics as of the latest committed load."""
        return self.metrics.read()


def _bigint_schema(column_names: Iterable[str]) -> str:
    return ", ".join(f"{name} bigint" for name in column_names)
