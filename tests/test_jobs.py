"""End-to-end job tests covering outputs, input validation and failure recovery."""

import csv
import json
from decimal import Decimal

import pytest

from tests.support import (
    SimulatedFailure,
    assert_same_table,
    day,
    create_df,
    month,
    fail_on_write,
)
from tidegauge import cli
from tidegauge.errors import InputError
from tidegauge.folders import Folder
from tidegauge.jobs.stores import MetricStore, PointStore
from tidegauge.jobs.upload_run import publish_folder_metrics
from tidegauge.operators import kpis
from tidegauge.operators.points import get_latest_readings
from tidegauge.plans import company, operations
from tidegauge.sinks.outputs import OutputDirectory
from tidegauge.sources.roles import SUBSCRIPTION_SCHEMA
from tidegauge.sources.tables import SCHEMAS, Tables

SUBSCRIPTIONS = "id,account,start_date,price\n" + "".join(
    f"s{n},a{n},{month(n)},{5000 if n == 19 else 100}\n" for n in range(20)
)
CHURN = "account,date\na1,2021-09-15\n"


@pytest.fixture
def exports(tmp_path):
    folder = tmp_path / "companies" / "north"
    folder.mkdir(parents=True)
    (folder / "subscriptions.csv").write_text(SUBSCRIPTIONS)
    (folder / "churn.csv").write_text(CHURN)
    return folder


@pytest.fixture
def run(spark, tmp_path):
    return lambda *args: cli.main(
        [*map(str, args), "--output-dir", str(tmp_path / "out")]
    )


def _read_csv_rows(folder):
    (part_file,) = folder.glob("*.csv")
    return list(csv.DictReader(part_file.read_text().splitlines()))


def _read_json_rows(folder):
    lines = (
        line
        for part_file in folder.glob("*.json")
        for line in part_file.read_text().splitlines()
    )
    return list(map(json.loads, lines))


def test_report_writes_signal_bands_and_prints_counts(run, exports, tmp_path, capsys):
    assert run("report", "--input-dir", exports, "--metric", "arr", "--window", 8) == 0
    rows = _read_csv_rows(tmp_path / "out" / "arr_signal_bands")
    assert [row["month"] for row in rows] == [str(month(n)) for n in range(20)]
    assert (rows[-1]["arr"], rows[-1]["arr_signal"]) == ("81600.00", "above_band")
    assert (
        "arr above_band: 1\narr normal: 16\narr warming_up: 3\n"
        in capsys.readouterr().out
    )


def test_dashboard_writes_scenario_partitions_and_board(run, exports, tmp_path):
    scenarios = ["--scenario", "Very tight=0.5", "--scenario", "Loose=3"]
    (exports / "known_events.csv").write_text(
        "Month,Label,Is rebase\n2022-06,Campaign,\n2022-06-20, Big deal ,yes\nsoon,Ignored,\n"
    )
    assert run("dashboard", "--input-dir", exports, "--periods", 1, *scenarios) == 0
    output_dir = tmp_path / "out"
    assert list(_read_csv_rows(output_dir / "monthly_metrics")[0]) == list(
        kpis.METRIC_TYPES
    )
    tight_rows = _read_csv_rows(
        output_dir / "monthly_metrics_with_bands" / "scenario=very_tight"
    )
    assert (len(tight_rows), tight_rows[-1]["mrr_growth_rate_signal"]) == (
        20,
        "above_band",
    )
    chart_dir = (
        output_dir
        / "charts"
        / "scenario=loose"
        / "period_choice=last_12"
        / "metric=mrr_growth_rate"
    )
    assert [row["month"] for row in _read_csv_rows(chart_dir)] == [
        str(month(n)) for n in range(8, 20)
    ]
    first_row = _read_json_rows(output_dir / "metric_records")[0]
    assert (first_row["month"], first_row["ltv"], first_row["span_end"]) == (
        "2021-01-01",
        None,
        "Aug 2022",
    )
    assert len(_read_json_rows(output_dir / "board")) == 5
    (growth_row,) = (
        r
        for r in _read_json_rows(output_dir / "board_detail")
        if r["metric"] == "mrr_growth_rate"
    )
    assert (growth_row["event_label"], growth_row["explained"]) == ("Big deal", True)
    rebased_rows = [
        row
        for row in _read_json_rows(output_dir / "rebased_bands")
        if row["epoch_start"]
    ]
    assert len(rebased_rows) == 15 and {row["signal"] for row in rebased_rows} == {
        "warming_up"
    }


@pytest.mark.parametrize(
    ("churn_text", "options", "message"),
    [
        (None, [], "No CSV file with 'churn' in its name"),
        ("", [], "is empty"),
        ("account,when\na1,2021-09-15\n", [], "tried churn_date, cancelled_at"),
        ("account,date\nnobody,soon\n", [], "Unreadable date 'soon' in column date"),
        ("reason,date\nprice,soon\n", [], "Unreadable date 'soon' in column date"),
        (CHURN, ["--metric", "luck"], "Unknown metric 'luck'"),
        (CHURN, ["--window", 2], "at least 3 periods"),
    ],
)
def test_invalid_input_exits_with_error_message(
    run, tmp_path, capsys, churn_text, options, message
):
    (tmp_path / "subscriptions.csv").write_text(SUBSCRIPTIONS)
    if churn_text is not None:
        (tmp_path / "churn.csv").write_text(churn_text)
    assert run("report", "--input-dir", tmp_path, *options) == 2
    assert message in capsys.readouterr().err
    assert not (tmp_path / "out" / "mrr_signal_bands").exists()


def test_uploads_and_query_commands(spark, run, exports, awkward_dir, tmp_path, capsys):
    assert run("uploads", "--input-dir", exports.parent) == 0
    assert spark.read.parquet(str(tmp_path / "out" / "folder_boards")).count() == 5
    assert run("query", "scenario_settings", "--data-dir", awkward_dir) == 0
    assert spark.read.parquet(str(tmp_path / "out" / "scenario_settings")).count() > 16
    assert cli.main(["list"]) == 0 and "company_board: " in capsys.readouterr().out


def test_upload_run_overwrites_only_uploaded_folders(spark, tmp_path):
    def publish(**csv_by_folder):
        files = [
            (folder, "subscriptions.csv", text)
            for folder, text in csv_by_folder.items()
        ]
        files += [(folder, "churn.csv", CHURN) for folder in csv_by_folder]
        uploads_df = create_df(
            spark, SCHEMAS["export_files"], [(n, *f) for n, f in enumerate(files)]
        )
        metrics_df = publish_folder_metrics(
            uploads_df, OutputDirectory(spark, str(tmp_path))
        )
        quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
            "folder", "status"
        )
        return dict(metrics_df.groupBy("folder").count().collect()), dict(
            quarantine_df.collect()
        )

    one_row_csv = "id,account,start_date,price\ns,a,2024-01-01,1\n"
    bad_date_csv = one_row_csv.replace("2024-01-01", "soon")
    first_run = publish(
        kept=SUBSCRIPTIONS,
        shrunk=SUBSCRIPTIONS,
        spoiled=one_row_csv,
        mended=bad_date_csv,
    )
    assert first_run == (
        {"kept": 20, "shrunk": 20, "spoiled": 1},
        {"mended": "bad_date"},
    )
    second_run = publish(shrunk=one_row_csv, spoiled="", mended=one_row_csv)
    assert second_run == (
        {"kept": 20, "shrunk": 1, "mended": 1},
        {"spoiled": "missing_column"},
    )


def test_amount_overflow_does_not_drop_folder_or_affect_others(spark, tmp_path):
    # The large amounts are synthetic test values.
    header = "id,account,start_date,price\n"
    companies = {
        "stray": ("s,a,2024-01-01,49\nt,a,,4111111111111111\n", "account,date\n"),
        "fanned": (
            "s,a,2024-01-01,500000000000000\n",
            "account,date\n" + "a,2024-02-01\n" * 2,
        ),
        "absurd": (
            "s,a,2024-01-01,9999999999999999\n" * 9,
            "sub_id,date\n" + "s,2024-02-01\n" * 9,
        ),
    }
    files = [
        (name, "subscriptions.csv", header + contents[0])
        for name, contents in companies.items()
    ]
    files += [(name, "churn.csv", contents[1]) for name, contents in companies.items()]
    uploads_df = create_df(
        spark, SCHEMAS["export_files"], [(n, *f) for n, f in enumerate(files)]
    )
    metrics_df = publish_folder_metrics(
        uploads_df, OutputDirectory(spark, str(tmp_path))
    )
    revenue_df = metrics_df.orderBy("folder", "month").select(
        "folder", "mrr", "arr", "revenue_churn_rate"
    )
    assert list(map(tuple, revenue_df.collect())) == [
        ("absurd", None, None, None),
        ("absurd", 0, 0, 1),
        ("fanned", 10**15, None, None),
        ("fanned", 0, 0, 1),
        ("stray", 49, 588, None),
    ]
    assert spark.read.parquet(str(tmp_path / "quarantine")).isEmpty()


def test_views_use_selected_scenarios_and_periods(run, exports, tmp_path):
    scenarios = ["--scenario", "Tight=0.1", "--scenario", "Loose=9"]
    assert run("views", "--input-dir", exports, "--periods", 1, *scenarios) == 0
    rows = _read_json_rows(tmp_path / "out" / "board_views")
    growth_by_view = {
        (row["scenario"], row["frequency"], row["period_choice"]): row
        for row in rows
        if row["metric"] == "mrr_growth_rate"
    }
    assert len(rows) == 2 * 4 * 3 * 5
    assert growth_by_view["tight", "monthly", "all"]["signal"] == "above_band"
    assert growth_by_view["loose", "monthly", "all"]["signal"] == "normal"
    assert growth_by_view["tight", "weekly", "all"]["signal"] == "warming_up"
    single_month = growth_by_view["tight", "monthly", "custom"]
    assert (single_month["streak"], single_month["previous_change"]) == (1, None)
    assert (
        single_month["baseline_code"] == "higher"
        and "doing more" in single_month["baseline_text"]
    )


def test_segment_by_accepts_any_account_column(spark, awkward_dir):
    segments_df = company.segment_monthly_metrics(
        spark, awkward_dir, segment_by=["referral_source"]
    )
    assert segments_df.columns == ["referral_source", *kpis.METRIC_TYPES]
    overall_df = company.monthly_kpis(spark, awkward_dir)
    assert_same_table(
        segments_df.groupBy().sum("new_customers"),
        overall_df.groupBy().sum("new_customers"),
    )


def test_source_validation_deduplicates_otherwise_valid_rows(
    spark, awkward_dir, tmp_path
):
    violations_df = operations.source_validation(spark, awkward_dir, str(tmp_path))
    for name in ("subscriptions", "churn_events"):
        source_df = Tables(spark, awkward_dir)[name].distinct()
        flagged_df = violations_df.filter(f"table_name = '{name}'")
        join_condition = source_df[source_df.columns[0]] == flagged_df.row_id
        expected = {
            "clean": source_df.join(
                flagged_df.filter("rule != 'repeated'"), join_condition, "left_anti"
            ),
            "quarantine": source_df.join(flagged_df, join_condition, "left_semi"),
        }
        for verdict, expected_df in expected.items():
            actual_df = spark.read.parquet(str(tmp_path / name / f"verdict={verdict}"))
            assert_same_table(actual_df.drop("broken_rules"), expected_df)


def test_point_loads_are_idempotent_and_order_independent(spark, awkward_dir, tmp_path):
    readings_df = Tables(spark, awkward_dir)["metric_readings"]
    for year in (2025, 2023, 2025, 2024):
        store = PointStore(Folder(spark, str(tmp_path)))
        store.apply_load(readings_df.filter(f"year(received_at) = {year}"))
    assert_same_table(store.read(), get_latest_readings(readings_df))


def test_metric_loads_restate_earlier_months_and_recover_from_failure(spark, tmp_path):
    def create_subscriptions_df(*rows):
        typed_rows = [
            (s, a, day(start), day(end), Decimal(mrr)) for s, a, start, end, mrr in rows
        ]
        return create_df(spark, SUBSCRIPTION_SCHEMA, typed_rows)

    def create_churn_df(*rows):
        return create_df(
            spark, "account_id string, churn_date date", [(a, day(d)) for a, d in rows]
        )

    unchanged = ("s2", "b", "2024-02", None, 7), ("s3", None, "2024-03", None, 1)
    corrected = ("s1", "c", "2024-03", "2024-05", 12)
    original = ("s1", "a", "2023-06", "2025-01", 10)
    first_load = create_subscriptions_df(original, *unchanged), create_churn_df(
        ("b", "2024-06")
    )
    second_load = create_subscriptions_df(corrected), create_churn_df(
        ("b", "2024-06"), (None, "2024-04")
    )

    store = MetricStore(Folder(spark, str(tmp_path)))
    store.apply_load(1, *first_load)
    with fail_on_write("monthly_metrics"), pytest.raises(SimulatedFailure):
        store.apply_load(5, *second_load)
    assert store.applied_loads() == [1]
    assert_same_table(store.read(), kpis.monthly_metrics(*first_load))
    with pytest.raises(InputError, match="stopped midway"):
        store.apply_load(6, *second_load)

    for _ in range(2):
        store.apply_load(5, *second_load)
    assert store.applied_loads() == [1, 5]
    expected_df = kpis.monthly_metrics(
        create_subscriptions_df(corrected, *unchanged),
        first_load[1].union(second_load[1]),
    )
    assert_same_table(store.read(), expected_df)
    with pytest.raises(InputError, match="too late"):
        store.apply_load(3, *second_load)
