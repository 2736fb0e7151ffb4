"""Incrementally update revenue metrics from subscription, churn and cancellation streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from tidegauge.folders import materialize
from tidegauge.functions.columns import sum_columns
from tidegauge.functions.dates import from_epoch_month, month_start
from tidegauge.functions.numbers import MONEY_TYPE, from_cents
from tidegauge.jobs.stores import LedgerStore
from tidegauge.operators import kpis, ledger
from tidegauge.sinks.stored_table import VersionedTable
from tidegauge.sources.roles import SUBSCRIPTION_SCHEMA, normalize_subscriptions
from tidegauge.streaming.job import StreamJob
from tidegauge.streaming.repeats import deduplicate_stream


class MonthlyRevenueJob(StreamJob):
    """Maintain monthly revenue, exact customer counts and growth from new subscriptions."""

    def __init__(self, spark: SparkSession, state_dir: str | None = None):
        super().__init__(spark, state_dir)
        self.ledger = LedgerStore(self.folder)
        self.months = VersionedTable(
            self.folder / "months",
            f"month date, mrr {MONEY_TYPE}, active_customers bigint, mrr_growth_rate double",
            keys=["month"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return ledger.build_span_entries(
            ledger.build_subscription_spans(normalize_subscriptions(stream_df))
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.months.replace(
            batch_id,
            kpis.compute_metrics_from_flows(self.ledger.add(batch_id, batch_df)),
        )

    def read(self) -> DataFrame:
        return self.months.read()


class ChurnedRevenueJob(StreamJob):
    """Maintain monthly totals of churn events, churned accounts, refunds and pre-churn MRR.

    Events are deduplicated in Spark's state store. The ``hits`` table tracks the accounts already
    counted in each month, so an account and its MRR count once per month even with multiple events.
    """

    _TOTALS = f"event_count bigint, churned_accounts bigint, refunds {MONEY_TYPE}, exposed_mrr {MONEY_TYPE}"

    def __init__(self, subscriptions: DataFrame, state_dir: str | None = None):
        super().__init__(subscriptions.sparkSession, state_dir)
        mrr_changes_df = ledger.build_subscription_ledger(subscriptions).filter(
            "cents_change != 0"
        )
        self.revenue = VersionedTable(
            self.folder / "revenue",
            "account_id string, since date, cents_change bigint",
            bucket_by=["account_id"],
        )
        self.revenue.upsert(
            0, mrr_changes_df.withColumn("since", from_epoch_month("period"))
        )
        self.hits = VersionedTable(
            self.folder / "hits",
            f"account_id string, month date, {self._TOTALS}",
            bucket_by=["account_id"],
        )
        self.months = VersionedTable(
            self.folder / "months", f"month date, {self._TOTALS}", ["month"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        month = month_start("churn_date").alias("month")
        events_df = stream_df.dropna(subset=["account_id", "churn_date"])
        events_df = events_df.select(
            "churn_event_id", "account_id", month, "refund_amount_usd"
        )
        return deduplicate_stream(events_df, "churn_event_id")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy("account_id", "month").agg(
            expr("count(*) AS event_count"),
            expr("sum(zeroifnull(refund_amount_usd)) AS refunds"),
        )
        counts_df = materialize(counts_df, "churn-batch", self.folder.path)
        join_keys = ["account_id", "month"]
        affected_accounts_df = counts_df.select("account_id")
        prior_churn_df = self.hits.read(batch_id - 1, affected_accounts_df).filter(
            "churned_accounts = 1"
        )
        revenue_df = self.revenue.read(scope=affected_accounts_df).withColumnRenamed(
            "account_id", "owner"
        )
        is_pre_churn_revenue = expr(
            "owner = account_id AND since < month AND churned_accounts = 1"
        )
        account_churn_df = (
            counts_df.join(
                prior_churn_df.selectExpr(*join_keys, "0L AS churned_accounts"),
                join_keys,
                "left",
            )
            .fillna({"churned_accounts": 1})
            .join(revenue_df, is_pre_churn_revenue, "left")
            .groupBy(*join_keys, "event_count", "churned_accounts", "refunds")
            .agg(from_cents(expr("sum(zeroifnull(cents_change))")).alias("exposed_mrr"))
        )
        increments_df = self.hits.upsert(batch_id, account_churn_df).drop("account_id")
        prior_totals_df = self.months.read(
            batch_id - 1, scope=increments_df.select("month")
        )
        totals_df = (
            increments_df.unionByName(prior_totals_df)
            .groupBy("month")
            .agg(*sum_columns(self.months.columns[1:]))
        )
        self.months.upsert(batch_id, totals_df)

    def read(self) -> DataFrame:
        return self.months.read()


class CancellationMatchJob(StreamJob):
    """Join cancellations to subscriptions, writing each match once regardless of arrival order.

    The two can arrive arbitrarily far apart, so neither side can be evicted. Both are stored in
    tables rather than in stream-stream join state, which cannot split a skewed key (a subscription
    with many cancellations) across tasks.
    """

    def __init__(self, spark: SparkSession, state_dir: str | None = None):
        super().__init__(spark, state_dir)
        self.subscriptions = VersionedTable(
            self.folder / "subscriptions",
            SUBSCRIPTION_SCHEMA,
            bucket_by=["subscription_id"],
        )
        self.cancellations = VersionedTable(
            self.folder / "cancellations",
            "cancellation_id bigint, subscription_id string, churn_date date",
            bucket_by=["subscription_id"],
        )
        self.matches = VersionedTable(
            self.folder / "matches",
            f"""cancellation_id bigint, subscription_id string, account_id string, mrr {MONEY_TYPE},
                start_month date, inactive_month date, ever_active boolean""",
        )

    @staticmethod
    def arrivals(subscriptions: DataFrame, cancellations: DataFrame) -> DataFrame:
        """Union the subscription and cancellation streams into the job's input stream."""
        keyed_cancellations_df = cancellations.filter("sub_id IS NOT NULL").selectExpr(
            "cancellation_id",
            "sub_id AS subscription_id",
            "date(cancelled_at) AS churn_date",
        )
        return normalize_subscriptions(subscriptions).unionByName(
            keyed_cancellations_df, allowMissingColumns=True
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        prior_cancellations_df = self.cancellations.read(
            batch_id - 1, scope=batch_df.select("subscription_id")
        )
        is_cancellation = col("cancellation_id").isNotNull()
        incoming_df = (
            batch_df.filter(is_cancellation)
            .select(*prior_cancellations_df.columns)
            .distinct()
        )
        deduplicated_df = incoming_df.join(
            prior_cancellations_df.select("cancellation_id"),
            "cancellation_id",
            "left_anti",
        )
        new_cancellations_df = self.cancellations.upsert(batch_id, deduplicated_df)
        new_subscriptions_df = self.subscriptions.upsert(
            batch_id, batch_df.filter(~is_cancellation)
        )
        cancelled_subscriptions_df = self.subscriptions.read(
            batch_id, new_cancellations_df.select("subscription_id")
        )
        matches_df = new_cancellations_df.join(
            cancelled_subscriptions_df, "subscription_id"
        )
        matches_df = matches_df.unionByName(
            prior_cancellations_df.join(new_subscriptions_df, "subscription_id")
        )
        month_cols = {
            "start_month": month_start("start_date"),
            "inactive_month": month_start(coalesce("churn_date", "end_date")),
        }
        ever_active_sql = (
            "start_month IS NOT NULL AND coalesce(inactive_month > start_month, true)"
        )
        self.matches.upsert(
            batch_id,
            matches_df.withColumns(month_cols).withColumn(
                "ever_active", expr(ever_active_sql)
            ),
        )

    def read(self) -> DataFrame:
        return self.matches.read()
