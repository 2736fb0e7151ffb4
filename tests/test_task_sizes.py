"""Tests that task count scales with input size, keeping task size bounded and results unchanged."""

import math
import re
from unittest import mock

import pytest

from tests.support import assert_same_table, run_sql
from tidegauge.errors import InputError
from tidegauge.plans import get_all_queries, sql
from tidegauge.sinks.outputs import OutputDirectory
from tidegauge.sources.tables import Tables
from tidegauge.streaming.readings import BandAlerts

ROWS_PER_TASK_KEY = "spark.tidegauge.rowsPerTask"


@pytest.fixture
def tasks(spark, awkward_dir, settings) -> int:
    """Lower rows per task to force more tasks than Spark would choose; return the task count."""
    num_readings = Tables(spark, awkward_dir)["metric_readings"].count()
    settings(
        {
            ROWS_PER_TASK_KEY: num_readings // 10,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    return math.ceil(num_readings / (num_readings // 10))


@pytest.mark.parametrize(
    "name",
    [
        "restated_signals",
        "board_detail",
        "explained_breaks",
        "latest_known_event",
        "warning_backtest",
        "automatic_rebase_points",
        "seasonal_trend_fit",
        "persistence_reads",
        "range_reads",
        "board_narratives",
        "board_summary",
        "scenario_reads",
        "formatted_points",
        "board_risk_watchlist",
        "sensitivity_calibration",
        "scenario_bands",
        "series_bands",
        "break_episodes",
        "signal_counts",
        "rebased_bands",
        "calendar_seasonal_momentum",
        "baseline_area",
    ],
)
def test_window_shuffle_partitions_scale_with_row_count(
    spark, awkward_dir, tasks, monkeypatch, capsys, name
):
    monkeypatch.setattr(OutputDirectory, "publish", lambda self, table, df: df)
    get_all_queries()[name](spark, awkward_dir).explain()
    window_exchange_pattern = (
        r"windowspecdefinition\(series_id(?s:.*?)Exchange \w+\(.*, (\d+)\)"
    )
    assert set(re.findall(window_exchange_pattern, capsys.readouterr().out)) == {
        str(tasks)
    }


@pytest.mark.parametrize(
    "name",
    [
        "restated_signals",
        "board_detail",
        "warning_backtest",
        "board_summary",
        "rebased_bands",
    ],
)
def test_results_match_sql_definition_with_small_partitions(
    spark, awkward_dir, tasks, name
):
    expected = run_sql(awkward_dir, sql.load_definition(name))
    assert_same_table(get_all_queries()[name](spark, awkward_dir), expected)


def test_rejects_zero_rows_per_task(spark, awkward_dir, settings):
    settings({ROWS_PER_TASK_KEY: 0})
    with pytest.raises(InputError, match="at least 1"):
        get_all_queries()["restated_signals"](spark, awkward_dir)


def test_large_micro_batch_respects_rows_per_task(spark, awkward_dir, tasks):
    patcher = mock.patch.object(
        BandAlerts, "evaluate", autospec=True, side_effect=BandAlerts.evaluate
    )
    with patcher as evaluate_spy:
        alerts_df = get_all_queries()["stream_band_alerts"](spark, awkward_dir)
    _, points_df = evaluate_spy.call_args.args
    assert points_df.count() / points_df.rdd.getNumPartitions() <= int(
        spark.conf.get(ROWS_PER_TASK_KEY)
    )
    assert_same_table(
        alerts_df, run_sql(awkward_dir, sql.load_definition("stream_band_alerts"))
    )
