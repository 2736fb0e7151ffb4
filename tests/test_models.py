"""Tests for approximate aggregates against exact results, and for models against holdout data."""

import datetime as dt
import json
import math
import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.support import assert_same_table, create_df, month, run_sql
from tidegauge.models import churn_risk, lifetime_value, seasonality, workload
from tidegauge.operators.points import SERIES_TIMELINE
from tidegauge.plans import boards, company, customers, operations, predictions, sql
from tidegauge.sources.roles import SUBSCRIPTION_SCHEMA
from tidegauge.sources.tables import SCHEMAS, Tables


@pytest.fixture(params=["awkward", "large"])
def data_dir(request, awkward_dir, sample_data):
    return awkward_dir if request.param == "awkward" else str(sample_data / "sf0.1")


def _read_report(folder: Path) -> dict:
    (part_file,) = folder.glob("*.json")
    return json.loads(part_file.read_text())


@pytest.mark.parametrize(
    ("query", "exact"),
    [
        (customers.approx_active_customers, "exact_plan_customers"),
        (operations.approx_feature_reach, "exact_feature_reach"),
    ],
)
def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, query, exact):
    estimates = {row[:2]: row[2:] for row in query(spark, data_dir).collect()}
    exact_rows = [
        tuple(row.values())
        for row in run_sql(data_dir, sql.load_definition(exact)).to_pylist()
    ]
    assert len(estimates) == len(exact_rows)
    for row in exact_rows:
        for estimate, exact_count in zip(estimates[row[:2]], row[2:]):
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
            assert (estimate == 0) == (exact_count == 0)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact_pdf = run_sql(data_dir, sql.load_definition("account_revenue")).to_pandas()
    revenue_by_month = {
        key: group.revenue.astype(float) for key, group in exact_pdf.groupby("month")
    }
    rows = customers.approx_account_mrr_quantiles(spark, data_dir).collect()
    assert {row.month: row.active_customers for row in rows} == {
        key: len(values) for key, values in revenue_by_month.items()
    }
    for row in rows:
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (revenue_by_month[row.month] <= estimate).mean() >= quantile - 0.005
            assert (revenue_by_month[row.month] < estimate).mean() <= quantile + 0.005


def _least_squares(series):
    start_date = series.period_start.min()
    years = np.array([(day - start_date).days for day in series.period_start]) / 365.25
    design_matrix = np.c_[
        years**0, years, np.sin(2 * np.pi * years), np.cos(2 * np.pi * years)
    ]
    return design_matrix @ np.linalg.lstsq(design_matrix, series.value, rcond=1e-10)[0]


def test_seasonal_fit_equals_least_squares(spark):
    rng = random.Random(11)
    offsets = {
        "weekly": range(0, 900, 7),
        "bunched": [*range(11), 365],
        "leap years only": range(0, 14 * 1461, 1461),
        "eleven points": range(0, 1100, 100),
        "under a year": range(365),
    }
    rows = [
        (
            name,
            dt.date(1980, 3, 1) + dt.timedelta(offset),
            1e5 + rng.gauss(offset / 50, 3),
        )
        for name, days in offsets.items()
        for offset in days
    ]
    points_df = create_df(
        spark, "series_id string, period_start date, value double", rows
    )
    fitted_pdf = (
        seasonality.with_seasonal_fit(points_df, SERIES_TIMELINE)
        .orderBy("period_start")
        .toPandas()
    )
    assert set(fitted_pdf.series_id) == {"weekly", "bunched", "leap years only"}
    for _, series in fitted_pdf.groupby("series_id"):
        assert list(series.expected_value) == pytest.approx(
            _least_squares(series), abs=1e-6
        )


def test_fits_all_series_with_sufficient_history(spark, awkward_dir):
    points_pdf = run_sql(
        awkward_dir, sql.load_definition("current_readings")
    ).to_pandas()
    expected = {}
    for series_id, series in points_pdf.dropna(subset="value").groupby("series_id"):
        days = series.period_start
        if len(series) >= 12 and (days.max() - days.min()).days >= 365:
            expected |= {
                (series_id, day): fit for day, fit in zip(days, _least_squares(series))
            }
    rows = predictions.seasonal_trend_fit(spark, awkward_dir).collect()
    fitted = {row[:2]: row.expected_value for row in rows}
    assert fitted == pytest.approx(expected, rel=1e-9, abs=1e-9)


def test_lifetime_value_matches_closed_form_markov_chain(spark):
    # Basic: MRR 10, monthly upgrade probability 1/2. Pro: MRR 50, monthly churn probability 1/40.
    subscriptions_df = create_df(
        spark,
        f"{SUBSCRIPTION_SCHEMA}, plan_tier string",
        [
            ("s1", "a", month(0), month(2), 10, "Basic"),
            ("s2", "a", month(2), month(42), 50, "Pro"),
        ],
    )
    basic_months, pro_months = (
        (1 - retention**60) / (1 - retention) for retention in (1 / 2, 39 / 40)
    )
    upgraded_months = (1 / 2) * (pro_months - basic_months) / (39 / 40 - 1 / 2)
    ltv_by_plan = dict(
        lifetime_value.lifetime_value(subscriptions_df).select("plan", "ltv").collect()
    )
    assert ltv_by_plan == pytest.approx(
        {
            "basic": 0.8 * (10 * basic_months + 50 * upgraded_months),
            "pro": 0.8 * 50 * pro_months,
        }
    )


def test_training_snapshot_count_is_configurable(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    sources = churn_risk.SourceTables(
        *(tables[name] for name in churn_risk.SourceTables._fields)
    )
    snapshots_df = churn_risk.account_snapshots(
        sources, dt.date(2025, 7, 1), earlier_days=3
    )
    assert snapshots_df.select("as_of").distinct().count() == 4


def test_churn_prediction_ranks_held_out_churners_higher(spark, sample_data, tmp_path):
    data_dir = str(sample_data / "sf0.1")
    scored_pdf = predictions.churn_prediction(spark, data_dir, str(tmp_path)).toPandas()
    n_churned = scored_pdf.churned.sum()
    n_retained = (~scored_pdf.churned).sum()
    ranks = scored_pdf.churn_probability.rank()[scored_pdf.churned]
    auc = (ranks.sum() - n_churned * (n_churned + 1) / 2) / (n_churned * n_retained)
    assert min(n_churned, n_retained) >= 500 and auc >= 0.62
    assert 0.6 <= scored_pdf.churn_probability.mean() / scored_pdf.churned.mean() <= 1.5
    reported_auc = _read_report(tmp_path / "churn_prediction_quality")["area_under_roc"]
    assert reported_auc == pytest.approx(auc, abs=1e-3)


def test_churn_prediction_has_no_future_data_leakage(spark, awkward_dir):
    cutoff = dt.date(2025, 7, 1)
    tables = Tables(spark, awkward_dir)
    sources = churn_risk.SourceTables(
        *(tables[name] for name in churn_risk.SourceTables._fields)
    )

    def mask_future_values(date_column, *columns):
        return {name: when(col(date_column) < cutoff, col(name)) for name in columns}

    outcome_columns = (
        "closed_at",
        "satisfaction_score",
        "escalation_flag",
        "resolution_time_hours",
    )
    pre_cutoff_sources = churn_risk.SourceTables(
        sources.accounts.drop("is_trial", "churn_flag"),
        sources.subscriptions.where(col("start_date") < cutoff)
        .withColumns(mask_future_values("end_date", "end_date"))
        .drop("churn_flag"),
        sources.churn_events.where(col("churn_date") < cutoff),
        sources.support_tickets.where(col("submitted_at") < cutoff).withColumns(
            mask_future_values("closed_at", *outcome_columns)
        ),
        sources.feature_usage.where(col("usage_date") < cutoff),
    )
    scored_df = churn_risk.predict_churn(sources, cutoff)
    pre_cutoff_scored_df = churn_risk.predict_churn(pre_cutoff_sources, cutoff)
    assert_same_table(scored_df.drop("churned"), pre_cutoff_scored_df.drop("churned"))
    assert all(0 < row.churn_probability < 1 for row in scored_df.collect())
    customers_at_cutoff_sql = """
        SELECT DISTINCT account_id, EXISTS (
            SELECT 1 FROM churn_events c
            WHERE c.account_id = a.account_id AND churn_date BETWEEN '2025-07-01' AND '2025-12-31'
        ) AS churned
        FROM accounts a JOIN subscriptions USING (account_id)
        WHERE start_date < '2025-07-01' AND coalesce(end_date >= '2025-07-01', true)"""
    assert_same_table(
        scored_df.drop("churn_probability"),
        run_sql(awkward_dir, customers_at_cutoff_sql),
    )


def test_ticket_forecast_error_is_near_noise_floor(spark, sample_data, tmp_path):
    data_dir = str(sample_data / "sf0.1")
    forecast_pdf = predictions.support_workload_forecast(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    ticket_count_sql = """
        SELECT count(DISTINCT ticket_id) FROM support_tickets
        WHERE submitted_at::DATE BETWEEN '2025-10-01' AND '2025-10-28'
          AND lower(trim(priority)) IN ('low', 'medium', 'high', 'urgent')"""
    total = forecast_pdf.actual.sum()
    abs_error = (forecast_pdf.forecast - forecast_pdf.actual).abs().sum()
    assert (len(forecast_pdf), total) == (
        112,
        run_sql(data_dir, ticket_count_sql)[0][0].as_py(),
    )
    assert abs_error <= 0.08 * total + 9 * math.sqrt(total)
    assert _read_report(tmp_path / "support_forecast_error")[
        "absolute_error"
    ] == pytest.approx(abs_error)


def test_ticket_forecast_ignores_outliers_and_future_data(spark):
    forecast_start = dt.date(2025, 10, 1)
    daily_counts = {
        offset: 0 if offset % 7 == 0 else 10 for offset in range(-140, 0)
    } | {-3: 500}
    start_timestamp = dt.datetime.combine(forecast_start, dt.time())
    rows = [
        {
            "ticket_id": f"{offset}/{n}",
            "submitted_at": start_timestamp + dt.timedelta(offset),
            "priority": " LOW",
        }
        for offset, count in daily_counts.items()
        for n in range(count)
    ]
    rows += [
        {"ticket_id": "later", "submitted_at": start_timestamp, "priority": "urgent"}
    ] * 2
    tickets_df = create_df(spark, SCHEMAS["support_tickets"], rows)
    for row in workload.forecast_tickets(tickets_df, forecast_start).collect():
        expects_tickets = (
            row.priority == "low" and (row.day - forecast_start).days % 7 != 0
        )
        assert row.forecast == (pytest.approx(10, rel=0.35) if expects_tickets else 0)
        assert row.actual == (row.priority == "urgent" and row.day == forecast_start)


def test_ticket_forecast_downweights_older_tickets(spark):
    forecast_start = dt.datetime(2025, 10, 1)
    rows = [
        {
            "ticket_id": str(age),
            "submitted_at": forecast_start - dt.timedelta(age),
            "priority": "high" if age > 480 else "low",
        }
        for age in range(1, 961)
    ]
    tickets_df = create_df(spark, SCHEMAS["support_tickets"], rows)
    forecast_df = workload.forecast_tickets(
        tickets_df, forecast_start.date(), horizon=1
    )
    # The two halves of the history are four half-lives apart, giving a 16:1 weight ratio.
    expected = {"low": 16 / 17, "medium": 0, "high": 1 / 17, "urgent": 0}
    assert dict(forecast_df.select("priority", "forecast").collect()) == pytest.approx(
        expected
    )
