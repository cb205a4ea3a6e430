"""Tests for shuffle counts, write volume and task size. All symbols, prices and messages are synthetic."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tests.builders import make_arrow_table, feed, make_df, make_zigzag_series
from tests.shuffles import (
    get_parquet_codecs,
    get_query_plan,
    count_column_shuffles,
    written_plans,
)
from wickline import settings
from wickline.jobs import migration, upkeep
from wickline.models import shapes
from wickline.operators import cells, messages
from wickline.operators.candles import get_latest_rows
from wickline.operators.indicators import indicator_table
from wickline.sources.replay import FileStreamInbox
from wickline.storage import scratch, snapshot
from wickline.storage.candle_store import CandleStore, to_candle_only_writes
from wickline.streaming.packs import deserialize_packs, serialize_pack


def test_cell_export_splits_long_series_across_tasks_and_preserves_history(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cells, "CANDLES_PER_TASK", 150, raising=False)
    candles = make_zigzag_series(2_100)
    exported_df = migration.export_cells(
        make_df(spark, feed(candles), "kline_messages"), tmp_path
    )
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("cells/*/part-*")
    ]
    assert max(row_counts) < sum(row_counts) / 2
    lagged_closes = (
        exported_df.filter("qualifier = 'closed-25'")
        .select("start_time", "cell_value")
        .collect()
    )
    assert sorted(lagged_closes) == [
        (row["start_time"], str(lagged_row["close"]))
        for lagged_row, row in zip(candles, candles[25:])
    ]


def test_inbox_sorts_and_deduplicates_messages_in_one_shuffle(spark, tmp_path):
    with written_plans() as plans:
        FileStreamInbox(spark, tmp_path).append(
            make_df(spark, feed(make_zigzag_series()) * 2, "kline_messages")
        )
    assert (
        count_column_shuffles("value", plans),
        count_column_shuffles("pack", plans),
        get_parquet_codecs(tmp_path),
    ) == (0, 1, {"ZSTD"})
    assert [
        row.seq
        for row in spark.read.parquet(f"{tmp_path}/ready/*").orderBy("place").collect()
    ] == [*range(1, 41)]


@pytest.mark.usefixtures("spark")
def test_pack_serialization_compresses_and_round_trips():
    table = make_arrow_table("candle_archive", make_zigzag_series(1_000, volume=None))
    assert len(serialize_pack(table)) < table.nbytes / 4
    assert (
        deserialize_packs(
            [
                serialize_pack(table[:1]),
                serialize_pack(table[:0]),
                serialize_pack(table[1:]),
            ]
        )
        == table
    )


def test_reading_long_series_from_repair_points_does_not_shuffle_candles(
    spark, splitting_spark, tmp_path
):
    upkeep.load_store(
        CandleStore(spark, tmp_path),
        make_df(spark, make_zigzag_series(200) + make_zigzag_series(5, symbol="BBB")),
    )
    repair_points_df = make_df(splitting_spark, make_zigzag_series(1)).selectExpr(
        "symbol", "kline_level", "start_time AS point"
    )
    with settings.applied(splitting_spark, {"spark.sql.autoBroadcastJoinThreshold": 1}):
        df = (
            CandleStore(splitting_spark, tmp_path)
            .snapshot()
            .since(repair_points_df, 14)
        )
        assert (count_column_shuffles("close", [get_query_plan(df)]), df.count()) == (
            0,
            200,
        )


def test_refresh_reads_compacted_partitions_in_place(spark, tmp_path):
    store = CandleStore(spark, tmp_path / "candles")
    candles = make_zigzag_series(60)
    upkeep.load_store(store, make_df(spark, candles[:-1]))
    with patch.object(scratch, "shared_root", return_value=f"{tmp_path}/scratch"):
        [row] = upkeep.refresh_indicators(store, make_df(spark, candles[-1:])).collect()
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("scratch/**/part-*")
        )
        == 15
    )
    assert (
        row.macd
        == indicator_table(make_df(spark, candles)).filter("n = 60").first().macd
    )


def test_repair_shuffles_candles_only_to_sort_and_write(spark, tmp_path):
    store = CandleStore(spark, tmp_path)
    candles_df = make_df(spark, make_zigzag_series())
    store.add(to_candle_only_writes(candles_df))
    with written_plans() as plans:
        repaired_df = upkeep.repair_late_indicators(store).select(
            "start_time", "rsi", "macd"
        )
    assert count_column_shuffles("quote_volume", plans) == 2
    assert sorted(repaired_df.collect()) == sorted(
        indicator_table(candles_df).select(repaired_df.columns).collect()
    )


def test_clustering_limits_cached_shapes_per_partition(spark, monkeypatch):
    monkeypatch.setattr(shapes, "SHAPES_PER_TASK", 100, raising=False)
    shapes_df = spark.range(760, numPartitions=1).selectExpr(
        "array(double(id % 2), 1D) AS shape"
    )
    with patch.object(
        shapes.KMeans, "fit", autospec=True, side_effect=shapes.KMeans.fit
    ) as fit_spy:
        model = shapes.ShapeModel.fit(shapes_df, clusters=2)
    partition_sizes = [
        size
        for _, size in fit_spy.call_args.args[1]
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (sum(partition_sizes), model.sizes.tolist()) == (760, [380, 380])
    assert max(partition_sizes) <= 100


def test_inbox_joins_payloads_only_when_new_records_interleave_with_existing(
    spark, tmp_path
):
    inbox = FileStreamInbox(spark, tmp_path)
    records = feed(make_zigzag_series())
    shuffle_counts = []
    with settings.applied(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for batch in (records[:10:2], records[10:20], records[10:30], records):
            with written_plans() as plans:
                inbox.append(make_df(spark, batch, "kline_messages"))
            shuffle_counts.append(count_column_shuffles("value", plans))
    assert shuffle_counts == [0, 0, 0, 1]
    assert sorted(
        row.seq for row in spark.read.parquet(f"{tmp_path}/ready/*").collect()
    ) == [*range(1, 41)]
