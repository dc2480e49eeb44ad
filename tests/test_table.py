"""Tests for table reads, atomic writes, compaction, scratch storage and materialised summaries."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from factorsieve.folders import new_scratch_path, materialise, staging_scope
from factorsieve.session import run_concurrently, create_local_df
from factorsieve.sources.summary import MaterialisedSummary
from factorsieve.sources.table import Table
from tests.support import collect_by_key, list_files, rows

TABLE_SCHEMA = "k string, v int"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), StructType.fromDDL(TABLE_SCHEMA), ["k"])


@pytest.fixture
def frame(spark):
    return lambda **values: create_local_df(spark, values.items(), TABLE_SCHEMA)


def test_missing_table_reads_empty_with_schema_and_raises_without(spark, table):
    assert not table.exists()
    assert rows(table.read()) == []
    with pytest.raises(FileNotFoundError):
        Table(spark, table.path).read()


def test_append_absent_skips_existing_keys_and_upsert_overwrites_them(table, frame):
    table.replace(frame(a=1, b=2))
    assert rows(table.append_absent(frame(b=20, c=3))) == [("c", 3)]
    table.upsert(frame(a=10, d=4))
    table.upsert(frame(a=None))
    assert collect_by_key(table.read(), "k", "v") == {"a": None, "b": 2, "c": 3, "d": 4}
    assert rows(table.read(matching=frame(d=0).select("k"))) == [("d", 4)]


def test_small_append_pushes_down_key_filter(table, frame, monkeypatch):
    table.replace(frame(a=1, b=2))
    monkeypatch.setattr(table, "append", lambda df: df)
    assert (
        "EqualTo(k,c)"
        in table.append_absent(frame(c=3))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.parametrize("write", [Table.replace, Table.append, Table.upsert])
def test_failed_write_leaves_table_unchanged(spark, table, frame, write):
    table.replace(frame(a=1))
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "string(id) AS k", "if(id = 3, raise_error('stopped'), 1) AS v"
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        write(table, failing_df)
    assert rows(table.read()) == [("a", 1)]
    table.append(frame(b=2))
    assert collect_by_key(table.read(), "k", "v") == {"a": 1, "b": 2}


def test_files_without_success_marker_are_ignored(table, frame):
    table.replace(frame(a=1))
    no_marker_writer = frame(a=2).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    no_marker_writer.parquet(f"{table.path}/00000002-snapshot")
    assert rows(table.read()) == [("a", 1)]


def test_existing_reader_keeps_snapshot_after_replace(table, frame):
    table.replace(frame(a=1))
    original_df = table.read()
    table.replace(original_df.withColumn("v", col("v") + 1))
    assert (rows(original_df), rows(table.read())) == ([("a", 1)], [("a", 2)])


def test_labelled_write_is_idempotent_after_compaction(table, frame):
    table.append(frame(a=1), "batch-1")
    table.append(frame(b=2), "batch-2")
    table.compact()
    table.append(frame(b=2), "batch-2")
    assert collect_by_key(table.read(), "k", "v") == {"a": 1, "b": 2}
    assert len(table.superseded_folders()) == 2


def test_table_auto_compacts_when_max_writes_is_exceeded(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path), key=["k"], max_writes=2)
    for value in range(3):
        table.upsert(frame(a=value))
    assert rows(table.read()) == [("a", 2)]
    assert all("-snapshot/" in path for path in table.read().inputFiles())


def test_replace_if_changed_skips_write_for_identical_rows(table, frame):
    table.replace_if_changed(frame(a=1, b=None))
    initial_files = list_files(table.path)
    table.replace_if_changed(frame(b=None, a=1))
    assert list_files(table.path) == initial_files
    assert table.replace_if_changed(frame(a=1, b=None).union(frame(a=1))).count() == 3


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or new_scratch_path(spark, "probe").rpartition("/")[0]
    )
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")
    assert all(
        root.removeprefix("file:") in path
        for path in materialise(spark.range(3)).inputFiles()
    )


def test_local_session_falls_back_to_temp_dir_without_setting_checkpoint_dir(
    spark, monkeypatch
):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda self, key, default=None: default
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", pytest.fail)
    root = Path(urlparse(new_scratch_path(spark, "probe")).path).parent
    df = materialise(spark.range(3))
    assert root.name.startswith("factorsieve-") and all(
        str(root) in path for path in df.inputFiles()
    )
    assert sorted(rows(Table(spark, new_scratch_path(spark, "table")).replace(df))) == [
        (0,),
        (1,),
        (2,),
    ]


def test_staging_scope_deletes_only_files_staged_within_it(spark):
    def stage_file() -> Path:
        return Path(urlparse(materialise(spark.range(3)).inputFiles()[0]).path)

    unscoped_file = stage_file()
    with staging_scope():
        (scoped_file,) = run_concurrently(spark, stage_file)
        assert scoped_file.exists()
    assert unscoped_file.exists()
    assert not scoped_file.parent.exists()


def test_appends_are_compacted_without_rewriting_snapshot(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path), max_writes=3)
    snapshot_files = set(table.replace(frame(a=0)).inputFiles())
    for value in range(1, 7):
        table.append(frame(a=value))
    assert sorted(rows(table.read(), "v")) == [(value,) for value in range(7)]
    current_files = set(table.read().inputFiles())
    assert (
        snapshot_files < current_files
        and len({path.rpartition("/")[0] for path in current_files}) <= 3
    )


def test_summary_reads_incrementally_until_source_is_replaced(spark, table, frame):
    summary = MaterialisedSummary(
        table,
        Table(spark, f"{table.path}/top"),
        lambda df: df.agg(F.max("v").alias("v")),
    )
    initial_files = set(table.replace(frame(a=5)).inputFiles())
    summary.refresh()
    table.append(frame(b=3))
    assert rows(summary.read()) == [(5,)] and initial_files.isdisjoint(
        summary.read().inputFiles()
    )
    table.replace(frame(a=1))
    assert rows(summary.refresh()) == [(1,)]
