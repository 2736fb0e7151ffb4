"""Tests that streams match batch results across arrival orders, batch boundaries and restarts."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_same_table, create_df, month, run_sql, fail_on_write
from tidegauge.operators.points import get_series_settings
from tidegauge.plans import sql, streams
from tidegauge.sources.tables import SCHEMAS, Tables
from tidegauge.streaming.readings import BandAlerts, BaselineMonitorJob
from tidegauge.streaming.repeats import deduplicate_within_batches
from tidegauge.streaming.usage import DailyUsageJob

NUM_BATCHES = 3

# (streaming query, input tables, last table written by each micro-batch)
CASES = [
    (streams.stream_band_alerts, ["metric_readings"], "alerts"),
    (streams.stream_baseline_monitor, ["metric_readings"], "monitor"),
    (streams.stream_known_event_edits, ["known_event_edits"], "events"),
    (streams.stream_export_ingest, ["export_files"], "records"),
    (streams.stream_monthly_mrr, ["subscriptions"], "months"),
    (streams.stream_churned_revenue, ["churn_events"], "months"),
    (streams.stream_cancellation_match, ["subscriptions", "cancellations"], "matches"),
    (streams.stream_daily_feature_usage, ["feature_usage"], "days"),
]


def _landing(source_dir: str, landing_dir: Path, tables):
    """Copy all data except ``tables``; return a function that writes one shuffled batch of each."""
    ignore_streamed = shutil.ignore_patterns(*(f"{name}.parquet" for name in tables))
    shutil.copytree(source_dir, landing_dir, ignore=ignore_streamed)

    def write_batch(batch_index):
        for name in tables:
            arrow_table = pq.read_table(Path(source_dir, f"{name}.parquet"))
            permutation = random.Random(0).sample(
                range(len(arrow_table)), len(arrow_table)
            )
            table_dir = landing_dir / f"{name}.parquet"
            table_dir.mkdir(exist_ok=True)
            pq.write_table(
                arrow_table.take(permutation[batch_index::NUM_BATCHES]),
                table_dir / "_landing",
            )
            (table_dir / "_landing").rename(table_dir / f"{batch_index}.parquet")

    return write_batch


@pytest.mark.parametrize(
    ("query", "tables", "last_write"),
    CASES,
    ids=[query.__name__ for query, *_ in CASES],
)
def test_stream_recovers_from_mid_batch_failure(
    spark, awkward_dir, tmp_path, query, tables, last_write
):
    write_batch = _landing(awkward_dir, tmp_path / "data", tables)
    stream_dirs = str(tmp_path / "data"), str(tmp_path / "state")
    write_batch(0)
    query(spark, *stream_dirs)
    write_batch(1)
    with fail_on_write(last_write), pytest.raises(StreamingQueryException):
        query(spark, *stream_dirs)
    write_batch(2)
    assert_same_table(
        query(spark, *stream_dirs),
        run_sql(awkward_dir, sql.load_definition(query.__name__)),
    )


def test_batch_replay_after_post_write_failure_is_idempotent(
    spark, awkward_dir, tmp_path
):
    write_batch = _landing(awkward_dir, tmp_path / "data", ["churn_events"])
    stream_dirs = str(tmp_path / "data"), str(tmp_path / "state")
    write_batch(0)
    streams.stream_churned_revenue(spark, *stream_dirs)
    write_batch(1)
    write_batch(2)
    with fail_on_write("months", after_writing=True), pytest.raises(
        StreamingQueryException
    ):
        streams.stream_churned_revenue(spark, *stream_dirs)
    expected = run_sql(awkward_dir, sql.load_definition("stream_churned_revenue"))
    assert_same_table(streams.stream_churned_revenue(spark, *stream_dirs), expected)


def test_running_stream_processes_new_files(spark, awkward_dir, tmp_path):
    write_batch = _landing(awkward_dir, tmp_path / "data", ["feature_usage"])
    write_batch(0)
    job = DailyUsageJob(spark, str(tmp_path / "state"))
    query = job.start(Tables(spark, str(tmp_path / "data")).stream("feature_usage", 1))
    try:
        write_batch(1)
        write_batch(2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.days.versions() == [0, 1, 2]
    expected = run_sql(awkward_dir, sql.load_definition("stream_daily_feature_usage"))
    assert_same_table(job.read(), expected)


def test_local_stream_sets_state_partitions_without_changing_session_conf(
    spark, awkward_dir, settings
):
    partitions_key = "spark.sql.shuffle.partitions"
    settings({partitions_key: None})
    job = DailyUsageJob(spark)
    job.catch_up(Tables(spark, awkward_dir).stream("feature_usage"))
    state_store_dirs = list(Path(job.folder.path).glob("checkpoint/state/0/[0-9]*"))
    assert len(state_store_dirs) == spark.sparkContext.defaultParallelism
    assert spark.conf.get(partitions_key, None) is None


def _create_readings_df(spark, *rows):
    readings = [
        (reading_id, 1, month(period), value) for reading_id, period, value in rows
    ]
    return create_df(spark, SCHEMAS["metric_readings"], readings)


def test_correcting_earlier_period_retracts_later_alert(spark):
    empty_dfs = (
        create_df(spark, SCHEMAS[name], []) for name in ("metric_series", "boards")
    )
    job = BandAlerts(get_series_settings(*empty_dfs))
    job.apply_batch(
        _create_readings_df(spark, *((n, n, 1.0) for n in range(6)), (6, 6, 2.0)), 0
    )
    assert [row.period_start for row in job.read().collect()] == [month(6)]
    job.apply_batch(_create_readings_df(spark, (7, 0, 9.0)), 1)
    assert job.read().count() == 0


def test_monitor_drops_series_when_only_value_is_corrected_to_nan(spark):
    job = BaselineMonitorJob(spark)
    job.apply_batch(_create_readings_df(spark, (1, 0, 1.0)), 0)
    assert job.read().count() == 1
    job.apply_batch(_create_readings_df(spark, (2, 0, float("nan"))), 1)
    assert job.read().count() == 0


def test_hot_keys_are_deduplicated_before_shuffle(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key"
    deduplicated_df = deduplicate_within_batches(
        spark.range(0, 9000, 1, 4).selectExpr("id", key_expr), "key"
    )
    counts = dict(deduplicated_df.groupBy("key").count().collect())
    assert counts == {"hot": 4, None: 4} | {str(n): 1 for n in range(1, 9000, 3)}
