"""Test versioned tables, batch outputs and scratch storage."""

from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from wickline.functions.times import DAY
from wickline.operators.candles import last_write
from wickline.storage.folders import SharedDirectory
from wickline.storage.outputs import publish, get_latest_run_path
from wickline.storage.scratch import materialize, shared_root
from wickline.storage.table import VersionedTable

SCHEMA = "id bigint, value int"


def rows(spark, id_range, value):
    return spark.range(*id_range, numPartitions=1).selectExpr(
        "id", f"int({value}) AS value"
    )


def keyed(spark, path):
    return VersionedTable(
        spark, path, SCHEMA, f"id * {DAY}", partial(last_write, key=["id"])
    )


def test_last_upsert_wins_including_nulls_and_reads_are_snapshot_isolated(
    spark, tmp_path
):
    table = keyed(spark, tmp_path)
    assert table.read().count() == 0
    table.add(rows(spark, (0, 2), 5))
    snapshot_df = table.read()
    keyed(spark, tmp_path).add(rows(spark, (1, 3), "NULL"))
    assert dict(table.read().collect()) == {0: 5, 1: None, 2: None}
    assert dict(snapshot_df.collect()) == {0: 5, 1: 5}


def test_add_new_appends_each_key_once_to_date_partitioned_parquet(spark, tmp_path):
    for id_range, value in [((0, 1), 0), ((0, 2), 3), ((0, 2), 4)]:
        VersionedTable(spark, tmp_path, SCHEMA, f"id * {DAY}", hourly=True).add_new(
            rows(spark, id_range, value), ["id"]
        )
    parquet_df = spark.read.parquet(str(tmp_path)).selectExpr(
        "value", "string(date)", "hour"
    )
    assert sorted(parquet_df.collect()) == [(0, "1970-01-01", 0), (3, "1970-01-02", 0)]


def test_uncommitted_writes_are_not_visible(spark, tmp_path):
    table = keyed(spark, tmp_path)
    table.add(rows(spark, (0, 2), 1))
    with pytest.raises(PySparkException, match="stopped on purpose"):
        table.add(
            rows(spark, (0, 9), "if(id < 8, 2, raise_error('stopped on purpose'))")
        )
    # Simulate a writer that moved its files into place but crashed before removing its pending marker.
    table.add(rows(spark, (0, 2), 3))
    (
        tmp_path / "_pending" / str(table.writes().groupBy().max("version").first()[0])
    ).mkdir()
    assert dict(keyed(spark, tmp_path).read().collect()) == {0: 1, 1: 1}
    keyed(spark, tmp_path).add(rows(spark, (1, 2), 4))
    assert dict(table.read().collect()) == {0: 1, 1: 4}


def test_file_system_calls_per_read_do_not_grow_with_write_count(
    spark, tmp_path, monkeypatch
):
    table = keyed(spark, tmp_path)
    original_entry = SharedDirectory._entry
    calls = []
    call_counts = []
    monkeypatch.setattr(
        SharedDirectory,
        "_entry",
        lambda *args: calls.append(1) or original_entry(*args),
    )
    for index in range(6):
        table.add(rows(spark, (index, index + 2), index))
        calls.clear()
        latest_df = table.read()
        call_counts.append(len(calls))
    assert len(set(call_counts)) == 1
    assert dict(latest_df.collect()) == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5}
    assert len(table.read(near=rows(spark, (3, 4), 0)).inputFiles()) == 2


def test_latest_run_path_points_to_last_successful_run(spark, tmp_path):
    assert get_latest_run_path(spark, tmp_path) is None
    for value in (1, 2):
        publish(rows(spark, (0, 1), value), tmp_path)
    with pytest.raises(PySparkException, match="stopped on purpose"):
        publish(rows(spark, (0, 1), "raise_error('stopped on purpose')"), tmp_path)
    assert spark.read.parquet(get_latest_run_path(spark, tmp_path)).collect() == [
        (0, 2)
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(rows(spark, (0, 3), 1), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(cluster_session)
