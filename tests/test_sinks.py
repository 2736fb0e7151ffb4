"""Tests for output publishing, versioned tables and the shared work directory."""

from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.errors import PySparkException

from tests.support import SimulatedFailure, create_df
from tidegauge.errors import InputError
from tidegauge.folders import Folder, unique_work_path
from tidegauge.sinks.outputs import OutputDirectory
from tidegauge.sinks.stored_table import VersionedTable

SCHEMA = "owner string, item int, amount int"


def _collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, SCHEMA, values)


@pytest.fixture
def stored(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    return lambda **options: VersionedTable(
        folder, SCHEMA, **{"keys": ["owner", "item"], **options}
    )


def test_republish_archives_previous_table_and_preserves_other_files(
    spark, tmp_path, rows
):
    (tmp_path / "notes.txt").write_text("keep me")
    output = OutputDirectory(spark, str(tmp_path))
    output.publish("t", rows(("a", 1, 1)), "csv", ["owner"])
    assert _collect_sorted_rows(
        output.publish("t", rows(("b", 2, 2)), "csv", ["owner"])
    ) == [("b", 2, 2)]
    assert (tmp_path / "notes.txt").exists()
    assert len(list(tmp_path.glob("_previous/t.*/owner=a"))) == 1


def test_failed_publish_preserves_existing_table(spark, tmp_path, rows):
    output = OutputDirectory(spark, str(tmp_path))
    output.publish("t", rows(("a", 1, 1)))
    with pytest.raises(PySparkException):
        output.publish(
            "t", spark.range(1).selectExpr("string(raise_error('stop')) AS owner")
        )
    assert _collect_sorted_rows(spark.read.parquet(str(tmp_path / "t"))) == [
        ("a", 1, 1)
    ]


@pytest.fixture
def publish_part(spark, tmp_path, rows):
    def publish(*values, owners=None):
        scope_df = rows(*(owners or values)).select("owner")
        return OutputDirectory(spark, str(tmp_path)).publish_part(
            "t", rows(*values), scope_df
        )

    return publish


def _fail_mid_swap():
    original_move_to = Folder.move_to

    def fail_unless_archiving(folder, target):
        if "_previous" not in target.path:
            raise SimulatedFailure
        original_move_to(folder, target)

    return mock.patch.object(Folder, "move_to", fail_unless_archiving)


def test_mid_swap_failure_preserves_out_of_scope_rows(spark, tmp_path, publish_part):
    schema = publish_part(("a", 1, 1), ("b", 1, 1)).schema
    with _fail_mid_swap(), pytest.raises(SimulatedFailure):
        publish_part(("b", 2, 2))
    assert _collect_sorted_rows(
        OutputDirectory(spark, str(tmp_path)).read("t", schema)
    ) == [("a", 1, 1), ("b", 2, 2)]
    assert _collect_sorted_rows(publish_part(("b", 3, 3))) == [("b", 3, 3)]
    assert _collect_sorted_rows(
        OutputDirectory(spark, str(tmp_path)).read("t", schema)
    ) == [("a", 1, 1), ("b", 3, 3)]


def test_full_table_is_readable_after_mid_swap_failure(spark, tmp_path, rows):
    output = OutputDirectory(spark, str(tmp_path))
    schema = output.publish("t", rows(("a", 1, 1))).schema
    with _fail_mid_swap(), pytest.raises(SimulatedFailure):
        output.publish("t", rows(("b", 2, 2)))
    assert _collect_sorted_rows(output.read("t", schema)) == [("b", 2, 2)]


def test_partial_publish_rewrites_only_affected_bucket(spark, tmp_path, publish_part):
    def list_data_files():
        return set((tmp_path / "t").glob("*/*.parquet"))

    schema = publish_part(*((f"o{n}", 1, 1) for n in range(60))).schema
    files_before = list_data_files()
    assert _collect_sorted_rows(publish_part(("o7", 2, 2))) == [("o7", 2, 2)]
    assert (
        len({path.parent for path in files_before ^ list_data_files()})
        == 1
        < len(files_before)
    )
    publish_part(owners=[(f"o{n}", 0, 0) for n in range(60) if n != 7])
    assert _collect_sorted_rows(
        OutputDirectory(spark, str(tmp_path)).read("t", schema)
    ) == [("o7", 2, 2)]


def test_scoped_read_prunes_other_buckets(stored, rows):
    table = stored(bucket_by=["owner"])
    table.upsert(0, rows((None, 1, 1), *((f"o{n}", 1, 1) for n in range(60))))
    for owner in ("o7", None):
        scoped_df = table.read(scope=rows((owner, 0, 0)).select("owner"))
        assert _collect_sorted_rows(scoped_df) == [(owner, 1, 1)]
        assert len(scoped_df.inputFiles()) == 1 < len(table.read().inputFiles())


def test_compaction_skips_other_buckets_and_preserves_deletes(stored, rows):
    table = stored(bucket_by=["owner"], merge_every=2)
    table.upsert(0, rows(*((f"o{n}", 1, 1) for n in range(60))))
    files_before = set(table.read().inputFiles())
    for version, change in enumerate([(2, 1), (3, 1), (4, 1), (1, 0), (2, 5)], start=1):
        table.upsert(
            version, rows(("o7", *change)).selectExpr("*", "amount = 0 AS _deleted")
        )
    files_after = set(table.read().inputFiles())
    assert (len(files_before - files_after), len(files_after - files_before)) == (1, 2)
    assert _collect_sorted_rows(table.read().filter("owner = 'o7'")) == [
        ("o7", 2, 5),
        ("o7", 3, 1),
        ("o7", 4, 1),
    ]
    assert table.read(2).count() == 62


def test_upserts_deletes_and_time_travel(stored, rows):
    table = stored()
    assert _collect_sorted_rows(table.read()) == []
    table.upsert(0, rows(("a", 1, 1), (None, 1, 2), ("b", 1, 3)))
    table.upsert(
        1, rows((None, 1, 9), ("b", 1, 0)).selectExpr("*", "amount = 0 AS _deleted")
    )
    assert _collect_sorted_rows(table.read()) == [("a", 1, 1), (None, 1, 9)]
    assert _collect_sorted_rows(
        table.read(0, scope=rows((None, 0, 0)).select("owner"))
    ) == [(None, 1, 2)]


def test_replace_writes_only_changed_rows_within_scope(stored, rows):
    table = stored()
    table.replace(0, rows(("a", 1, 1), ("a", 2, None), ("a", 3, 3), ("b", 1, 1)))
    replacement_df = rows(("a", 2, None), ("a", 3, 4))
    assert _collect_sorted_rows(
        table.replace(1, replacement_df, scope=replacement_df.select("owner"))
    ) == [("a", 3, 4)]
    assert _collect_sorted_rows(table.read()) == [
        ("a", 2, None),
        ("a", 3, 4),
        ("b", 1, 1),
    ]


def test_uncommitted_writes_are_ignored_and_retries_are_idempotent(
    stored, rows, tmp_path
):
    table = stored(keys=())
    table.upsert(0, rows(("a", 1, 1)))
    with mock.patch.object(
        Folder, "move_to", side_effect=SimulatedFailure
    ), pytest.raises(SimulatedFailure):
        table.upsert(1, rows(("lost", 1, 1)))
    uncommitted_dir = tmp_path / "ffff" / "bucket=0"
    uncommitted_dir.mkdir(parents=True)
    # Simulate an interrupted write with a deliberately corrupt Parquet file.
    (uncommitted_dir / "part-0.parquet").write_bytes(b"PAR1")
    assert table.versions() == [0]
    for _ in range(2):
        table.upsert(1, rows(("a", 1, 1)))
    assert _collect_sorted_rows(table.read()) == [("a", 1, 1)] * 2


def test_accepts_timestamp_as_version(stored, rows):
    table = stored()
    table.upsert(9, rows(("a", 1, 1)))
    table.upsert(20251101093000123, rows(("a", 1, 2)))
    assert table.versions() == [9, 20251101093000123]
    assert _collect_sorted_rows(table.read()) == [("a", 1, 2)]


def test_tombstone_survives_compaction_and_suppresses_late_updates(stored, rows):
    table = stored(sequence="amount", merge_every=3)
    table.upsert(0, rows(("a", 1, 5)).selectExpr("*", "true AS _deleted"))
    table.upsert(1, rows(("b", 1, 7)))
    table.upsert(2, rows(("b", 1, 6)))
    table.upsert(3, rows(("a", 1, 4)))
    assert _collect_sorted_rows(table.read()) == [("b", 1, 7)]
    assert len({path.split("/")[-3] for path in table.read().inputFiles()}) == 2


def test_work_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = unique_work_path(spark, "x")
    second_path = unique_work_path(spark, "x")
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_shared_work_dir():
    def make_stub_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert unique_work_path(make_stub_session("local[2]"), "x")
    assert unique_work_path(make_stub_session("yarn"), "x", "hdfs:///out").startswith(
        "hdfs:///out/work/x-"
    )
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        unique_work_path(make_stub_session("yarn"), "x")
