"""Tests for monthly metrics on small datasets with hand-calculated expected values."""

from decimal import Decimal

import pytest

from tests.support import day, create_df
from tidegauge.operators import kpis, lifecycle
from tidegauge.sources.roles import SUBSCRIPTION_SCHEMA


def _create_subscriptions_df(spark, *rows):
    typed_rows = [
        (f"s{n}", account, day(start), day(end), Decimal(mrr))
        for n, (account, start, end, mrr) in enumerate(rows)
    ]
    return create_df(spark, SUBSCRIPTION_SCHEMA, typed_rows)


def _create_churn_df(spark, key_column, *rows):
    return create_df(
        spark,
        f"{key_column} string, churn_date date",
        [(k, day(date)) for k, date in rows],
    )


def _collect_metrics(subscriptions_df, churn_df=None, **options):
    metrics_df = kpis.monthly_metrics(subscriptions_df, churn_df, **options)
    return metrics_df.orderBy("month").toArrow().to_pydict()


def test_counts_distinct_accounts_and_fills_missing_months(spark):
    metrics = _collect_metrics(
        _create_subscriptions_df(
            spark,
            ("a", "2024-01-31", "2024-03-01", 10),
            ("a", "2024-02-10", "2024-04-30", 5),
            (None, "2024-02-01", "2024-03-15", 100),
            ("b", "2024-06-02", None, 7),
        )
    )
    assert metrics["month"] == [day(f"2024-0{n}") for n in range(1, 7)]
    assert metrics["mrr"] == [10, 115, 5, 0, 0, 7]
    assert metrics["active_customers"] == [1, 1, 1, 0, 0, 1]
    assert metrics["starting_customers"] == [0, 1, 1, 1, 0, 0]
    assert metrics["new_customers"] == [1, 1, 0, 0, 0, 1]
    assert metrics["churned_mrr"] == [0, 0, 110, 5, 0, 0]
    assert metrics["arpu"] == [10, 115, 5, None, None, 7]
    assert metrics["mrr_growth_rate"][3:] == [-1, None, None]
    assert metrics["arpu_growth_rate"][3:] == [None, None, None]


def test_account_churn_joins_subscriptions_many_to_many(spark):
    subscriptions_df = _create_subscriptions_df(
        spark, ("a", "2024-01", "2024-02", 10), ("a", "2024-04", None, 1)
    )
    churn_df = _create_churn_df(
        spark, "account_id", ("a", "2024-03"), ("a", "2024-05"), ("b", "2025-01")
    )
    metrics = _collect_metrics(subscriptions_df, churn_df)
    assert metrics["mrr"] == [20, 20, 10, 11, 0]
    assert metrics["churned_mrr"] == [0, 0, 11, 0, 11]
    assert _collect_metrics(subscriptions_df, lifecycle.get_latest_churn(churn_df))[
        "mrr"
    ] == [10, 10, 10, 11, 0]


def test_null_churn_date_falls_back_to_end_date_and_join_is_null_safe(spark):
    subscriptions_df = _create_subscriptions_df(spark, (None, "2024-01", "2024-02", 10))
    metrics = _collect_metrics(
        subscriptions_df,
        _create_churn_df(spark, "account_id", (None, None), (None, "2024-03")),
    )
    assert metrics["mrr"] == [20, 10, 0]
    assert metrics["churned_customers"] == [0, 0, 0]


def test_subscription_churn_leaves_other_subscriptions_active(spark):
    subscriptions_df = _create_subscriptions_df(
        spark, ("a", "2024-01", None, 10), ("a", "2024-01", None, 1)
    )
    metrics = _collect_metrics(
        subscriptions_df,
        _create_churn_df(spark, "subscription_id", *[("s0", "2024-02")] * 2),
    )
    assert metrics["mrr"] == [21, 1]
    assert metrics["customer_churn_rate"] == [None, 1]


def test_churn_without_join_key_is_ignored(spark):
    subscriptions_df = _create_subscriptions_df(spark, ("a", "2024-01", "2024-02", 10))
    churn_df = _create_churn_df(spark, "reason", ("price", "2024-09"))
    assert _collect_metrics(subscriptions_df, churn_df)["mrr"] == [10, 0]
    (row,) = lifecycle.build_lifecycle_rows(subscriptions_df, churn_df).collect()
    assert (row.churn_month, row.inactive_month) == (None, day("2024-02"))


def test_lifetime_value_and_caution_flags(spark):
    retained = [(f"a{n}", "2024-01", None, 500) for n in range(18)]
    churned = [("x", "2024-01", "2024-02", 500), ("y", "2024-01", "2024-04", 500)]
    metrics = _collect_metrics(
        _create_subscriptions_df(spark, *retained, *churned), gross_margin=0.5
    )
    smoothed_rate = (1 / 20 + 0 + 1 / 19) / 3
    assert metrics["ltv_raw"] == pytest.approx([None, 250 * 20, None, 250 * 19])
    assert metrics["customer_churn_rate_smoothed_6p"] == pytest.approx(
        [None, None, None, smoothed_rate]
    )
    assert metrics["ltv"] == pytest.approx([None, None, None, 250 / smoothed_rate])
    assert metrics["customer_churn_caution"] == [True, False, True, True]
    assert metrics["revenue_churn_caution"] == [True, False, True, True]
    assert metrics["ltv_caution"] == [True] * 4
