"""Scalability tests covering join explosion on hot keys, shuffle skew and column pruning."""

import re

import pytest
from pyspark.sql.functions import col, desc, md5

from tests.support import collect_column, create_df
from tidegauge.operators import kpis, lifecycle, support, validation
from tidegauge.operators.events import with_series_event
from tidegauge.operators.points import get_series_settings
from tidegauge.operators.ranking import get_top_n_with_total, with_rank
from tidegauge.plans import boards, company, customers, events, series

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode=mode)
        return capsys.readouterr().out

    return capture_plan


def _generate_subscriptions(spark, n_rows, account="'reseller'"):
    return spark.range(n_rows).selectExpr(
        "lpad(id, 9, '0') AS subscription_id",
        f"{account} AS account_id",
        "DATE '2021-01-01' + int(id % 1000) AS start_date",
        "DATE '2021-01-02' + int(id % 1000 + id DIV 1000) AS end_date",
        "CAST(1 AS decimal(18,2)) AS mrr",
        "'1' AS mrr_amount",
    )


def test_monthly_kpis_avoid_join_explosion_on_hot_key(spark):
    churn_df = spark.range(100_000).selectExpr(
        "'reseller' account_id", "DATE '2025-01-01' churn_date"
    )
    kpis_df = kpis.compute_monthly_kpis(
        _generate_subscriptions(spark, 200_000), churn_df
    )
    assert collect_column(kpis_df, "mrr", "month")[-2:] == [200_000 * 100_000, 0]


def test_hot_account_has_one_effective_subscription_per_day(spark):
    subscriptions_df = _generate_subscriptions(spark, 200_000).withColumn(
        "terms", col("subscription_id")
    )
    days_df = spark.range(-1, 1300).selectExpr(
        "'reseller' AS account_id", "DATE '2021-01-01' + int(id) AS day"
    )
    expected = [
        f"{199_000 + min(n, 999):09d}" if 0 <= n < 1199 else None
        for n in range(-1, 1300)
    ]
    assert (
        collect_column(
            support.get_effective_terms(days_df, subscriptions_df), "terms", "day"
        )
        == expected
    )


def test_top_n_is_exact_for_skewed_group(spark):
    df = spark.range(60_000).selectExpr(
        "id", "IF(id < 3, NULL, 'hot') board", "id % 7 risk"
    )
    top_df = get_top_n_with_total(df, ["board"], [desc("risk")], "id", places=4)
    assert [
        (row.id, row.place, row.total)
        for row in top_df.orderBy("board", "place").collect()
    ] == [
        *[(2, 1, 3), (1, 2, 3), (0, 3, 3)],
        *[(6 + 7 * n, n + 1, 59_997) for n in range(4)],
    ]


def test_ranks_tie_only_within_tolerance(spark):
    scores = [3.0, 1.2e-9, 0.6e-9, 0.0, -0.0, -2.0]
    df = create_df(
        spark, "band string, score double", [("a", score) for score in scores * 2]
    )
    ranked_rows = with_rank(df, ["band"], 1e-9).orderBy(desc("score")).collect()
    assert [(row.place, row.peers) for row in ranked_rows[::2]] == [
        (n, 12) for n in (1, 3, 3, 5, 5, 11)
    ]


def test_lookup_joins_split_skewed_partitions(spark, settings, plan):
    settings(
        NO_BROADCASTS
        | {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    subscriptions_df = _generate_subscriptions(
        spark, 90_000, account="string(IF(id % 3 = 0, 0, id))"
    )
    accounts_df = spark.range(500).selectExpr(
        "string(id) account_id", "DATE '2022-01-01' signup_date"
    )
    churn_df = accounts_df.toDF("account_id", "churn_date")
    skewed_keys_df = subscriptions_df.select(md5("subscription_id"), "account_id")
    usage_df = skewed_keys_df.toDF("usage_id", "subscription_id")
    series_df = skewed_keys_df.toDF("series_id", "board_id")
    board_settings_df = accounts_df.selectExpr(
        "account_id board_id",
        "'weekly' frequency",
        "'all' period_choice",
        "1 custom_periods",
    )
    known_events_df = accounts_df.selectExpr(
        "1 event_id",
        "account_id board_id",
        "signup_date event_month",
        "'' label",
        "true is_rebase",
    )
    points_df = series_df.selectExpr("series_id", "DATE '2023-01-01' AS period_start")
    for df in (
        validation.check_feature_usage(
            usage_df, accounts_df.selectExpr("account_id subscription_id")
        ),
        get_series_settings(series_df, board_settings_df),
        with_series_event(points_df, series_df, known_events_df),
        lifecycle.build_lifecycle_rows(subscriptions_df, churn_df),
        validation.check_subscriptions(subscriptions_df, accounts_df),
    ):
        assert len(df.toArrow()) == 90_000
        assert "skew=true" in plan(df)


@pytest.mark.parametrize(
    ("query", "key", "shuffles"),
    [
        (company.monthly_kpis, "account_id", 2),
        (company.kpis_by_frequency, "account_id", 2),
        (company.plan_kpi_totals, "account_id", 2),
        (company.segment_bands, "account_id", 3),
        (customers.net_revenue_retention, "account_id", 3),
        (series.signal_counts, "series_id", 3),
        (series.restated_signals, "series_id", 3),
        (events.explained_breaks, "series_id", 3),
        (boards.board_narratives, "series_id", 5),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_large_tables_are_shuffled_twice_and_each_lookup_once(
    spark, awkward_dir, settings, plan, query, key, shuffles
):
    settings(NO_BROADCASTS)
    plan_text = plan(query(spark, awkward_dir))
    assert (
        len(re.findall(rf"Exchange hashpartitioning\(.*{key}", plan_text)) == shuffles
    )
    assert not re.search("Cartesian|NestedLoop|Python|Broadcast", plan_text)


def test_scans_prune_unused_columns(spark, awkward_dir, plan):
    plan_text = plan(company.monthly_kpis(spark, awkward_dir), "formatted")
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan_text)) == {
        "account_id:string,start_date:date,end_date:date,mrr_amount:string",
        "account_id:string,churn_date:date",
    }


def test_momentum_query_prunes_unused_windows(spark, awkward_dir, plan):
    assert plan(boards.momentum_reads(spark, awkward_dir)).count("Window [") == 1
