"""Tests for candle store scans, compaction and concurrent writes."""

import time
from pathlib import Path

import pytest

from tests.builders import make_candle, feed, make_df, make_zigzag_series
from wickline import settings
from wickline.jobs.upkeep import load_store
from wickline.operators.candles import get_latest_rows
from wickline.storage.candle_store import (
    CandleStore,
    ConcurrentWriteError,
    to_candle_only_writes,
)
from wickline.streaming.runner import AVAILABLE_NOW_TRIGGER


def get_scan_metrics(df) -> tuple[int, int]:
    """Return the number of files and rows Spark scans to compute a DataFrame."""
    with settings.applied(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        replanned_df = df.select("*")
        replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = (leaves.apply(i).metrics() for i in range(leaves.size()))
    scans = [
        leaf_metrics for leaf_metrics in metrics if leaf_metrics.contains("numFiles")
    ]
    return tuple(
        sum(scan.apply(name).value() for scan in scans)
        for name in ("numFiles", "numOutputRows")
    )


def make_loaded_store(spark, store_dir, candles) -> CandleStore:
    store = CandleStore(spark, store_dir)
    load_store(store, make_df(spark, candles))
    return store


def test_compaction_keeps_series_added_during_maintenance(spark, tmp_path):
    store = make_loaded_store(
        spark, tmp_path, make_zigzag_series(3) + make_zigzag_series(3, symbol="NEW")
    )
    store.compact(
        make_df(spark, [make_candle(3)]).selectExpr(
            "symbol", "kline_level", "start_time AS first_kept"
        )
    )
    assert dict(store.read().groupBy("symbol").count().collect()) == {
        "AAA": 1,
        "NEW": 3,
    }


def test_concurrent_write_from_stale_snapshot_is_rejected(spark, tmp_path, monkeypatch):
    slow_writer = make_loaded_store(spark, tmp_path, make_zigzag_series(2))
    fast_writer = CandleStore(spark, tmp_path)
    stale_snapshot = slow_writer.snapshot()
    fast_writer.add(to_candle_only_writes(make_df(spark, [make_candle(3)])))
    monkeypatch.setattr(slow_writer, "snapshot", lambda: stale_snapshot)
    with pytest.raises(ConcurrentWriteError):
        slow_writer.add(to_candle_only_writes(make_df(spark, [make_candle(4)])))
    assert sorted(row.seq for row in fast_writer.read().collect()) == [1, 2, 3]
