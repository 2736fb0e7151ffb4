"""Query tests on small datasets with hand-calculated expected results."""

import pytest
from pytest import approx

from tests.support import day, month, write_tables
from tidegauge.plans import boards, company, customers, events, series


def _collect_sorted_rows(df, *columns):
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write a subscription dataset with three accounts.

    Account a starts on a trial and upgrades through each tier, b churns and reactivates,
    and c starts late and contracts.

    MRR by month        0    1    2    3    4    5..11  12
    a                  10   10   30   30   90    90     90
    b                  20    .    .    5    5     5      5
    c                   .    8    8    2    2     2      .
    """
    subscription_spans = [
        ("a", 0, 2, "Basic", 10),
        ("a", 2, 4, "Pro", 30),
        ("a", 4, None, "Enterprise", 90),
        ("b", 0, 1, "Basic", 20),
        ("b", 3, None, "Basic", 5),
        ("c", 1, 3, "Basic", 6),
        ("c", 1, 12, "Pro", 2),
    ]
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        accounts=[
            {"account_id": account_id, "industry": industry, "signup_date": month(0)}
            for account_id, industry in {
                "a": "Retail",
                "b": "Retail",
                "c": "Media",
            }.items()
        ],
        subscriptions=[
            (
                f"s{n}",
                account_id,
                month(start),
                end and month(end),
                plan,
                1,
                str(mrr),
                None,
            )
            + (n == 0, plan == "Pro")
            for n, (account_id, start, end, plan, mrr) in enumerate(subscription_spans)
        ],
        churn_events=[("e1", "b", month(1))],
    )


def test_mrr_movements(spark, shop):
    rows = sorted(map(tuple, customers.mrr_movements(spark, shop).collect()))
    assert [row[1:] for row in [*rows[:5], rows[12]]] == [
        (0, 30, 0, 0, 0, 0, 30),
        (30, 8, 0, 0, 0, 20, 18),
        (18, 0, 0, 20, 0, 0, 38),
        (38, 0, 5, 0, 6, 0, 37),
        (37, 0, 0, 60, 0, 0, 97),
        (97, 0, 0, 0, 0, 2, 95),
    ]


def test_net_revenue_retention(spark, shop):
    (row,) = customers.net_revenue_retention(spark, shop).collect()
    assert tuple(row) == (
        month(12),
        "Retail",
        2,
        30,
        95,
        approx(95 / 30),
        approx(15 / 30),
    )


def test_revenue_cohorts(spark, shop):
    rows = _collect_sorted_rows(
        customers.revenue_cohorts(spark, shop), "months_since", "active_accounts", "mrr"
    )
    assert [*rows[:4], *rows[12:]] == [
        (0, 2, 30),
        (1, 2, 18),
        (2, 2, 38),
        (3, 3, 37),
        (12, 2, 95),
    ]


def test_subscription_survival(spark, shop):
    basic_df = customers.subscription_survival(spark, shop).filter(
        "plan_tier = 'Basic'"
    )
    assert _collect_sorted_rows(
        basic_df, "age", "at_risk", "ended", "still_running", "survival"
    ) == [
        (1, 3, 1, 0, approx(2 / 3)),
        (2, 2, 1, 0, approx(1 / 3)),
        (9, 1, 0, 1, approx(1 / 3)),
    ]


def test_upgrade_funnel(spark, shop):
    assert sorted(map(tuple, customers.upgrade_funnel(spark, shop).collect())) == [
        ("Media", 1, 1, 0, 0, None, None),
        ("Retail", 2, 2, 1, 1, 31 + 28, 31 + 30),
    ]


def test_segment_boards(spark, shop):
    churn_df = company.segment_boards(spark, shop).filter(
        "metric = 'revenue_churn_rate'"
    )
    media_row = _collect_sorted_rows(
        churn_df,
        "industry",
        "month",
        "value",
        "range_tone",
        "previous_change",
        "streak",
    )[0]
    assert media_row == ("Media", month(12), 1, "risk", 1, 1)


def test_trial_conversion(spark, shop):
    (row,) = customers.trial_conversion(spark, shop).collect()
    assert tuple(row) == (month(0), None, 1, 1, 1, 31 + 28)
    assert (
        customers.trial_conversion(spark, shop, within_days=58).first().converted == 0
    )


def test_churn_drivers(spark, shop):
    counts = {
        row[:2]: row[2:6] for row in customers.churn_drivers(spark, shop).collect()
    }
    assert counts[month(1), "no_usage"] == (2, 1, 0, 0)
    # The 1 February upgrade is 89 days before 1 May; the 1 March upgrade is 92 days before 1 June.
    assert [counts[month(n), "upgrade"][0] for n in range(1, 6)] == [0, 1, 2, 2, 0]


@pytest.fixture(scope="module")
def quarterly(tmp_path_factory):
    """Write a lower-is-better series with a four-period window and a missing third quarter.

    The three values after warm-up are 1, 3 / sqrt(20 / 3) = 1.162 and
    5.25 / sqrt(155 / 12) = 1.461 standard deviations above their rolling means.
    """
    values = {0: 1.0, 3: 2.0, 9: 3.0, 12: 4.0, 15: 10.0}
    scenarios = [{"label": "Tight", "k": "1.1"}, {"label": "Loose", "k": "1.5"}]
    return write_tables(
        tmp_path_factory.mktemp("quarterly"),
        boards=[(7, "Board", "quarterly", "all", None, 2, scenarios)],
        metric_series=[
            {"series_id": 1, "board_id": 7, "metric": "cost", "direction": "lower"}
        ],
        metric_readings=[(n, 1, month(n), value) for n, value in values.items()],
        known_events=[(5, 7, day("2022-01-20"), "New supplier")],
    )


def test_known_event_impact(spark, quarterly):
    (row,) = events.known_event_impact(spark, quarterly).collect()
    assert tuple(row) == (5, 1, 3, 2, 2, 7, 5, "risk")


def test_sensitivity_calibration(spark, quarterly):
    (row,) = series.sensitivity_calibration(spark, quarterly).collect()
    assert tuple(row) == (1, 3, 1.5, 0)


def test_scenario_reads(spark, quarterly):
    result_df = boards.scenario_reads(spark, quarterly)
    assert _collect_sorted_rows(result_df, "k", "signal", "range_tone", "streak") == [
        (1.1, "above_band", "risk", 2),
        (1.5, "normal", "normal", 0),
    ]


def test_series_gaps(spark, quarterly):
    (row,) = series.series_gaps(spark, quarterly).collect()
    assert tuple(row) == (1, month(6), "quarterly", month(6), 1)
