"""Test batch job outputs and rerun behavior. Malformed inputs are synthetic."""

import json
from pathlib import Path

import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    MINUTE,
    START_MS,
    to_decimal,
    make_candle,
    feed,
    make_df,
    make_zigzag_series,
)
from tests.comparing import assert_same_rows, run_reference_query_pandas
from wickline.jobs import backfill, migration, upkeep
from wickline.operators.indicators import indicator_table
from wickline.plans.feed import signal_backfill
from wickline.plans.signals import signal_payload
from wickline.schemas import CANDLE_KEY, CANDLE_VALUE_COLUMNS
from wickline.storage.candle_store import CandleStore, to_candle_only_writes
from wickline.storage.outputs import get_latest_run_path


def get_published_folder(spark, path) -> Path:
    return Path(get_latest_run_path(spark, path))


def read_published_rows(spark, path) -> list[dict]:
    return ds.dataset(get_published_folder(spark, path)).to_table().to_pylist()


def test_indicator_backfill_is_idempotent_and_writes_history_and_quarantine(
    spark, tmp_path
):
    records_df = make_df(
        spark, feed([*make_zigzag_series(30), "{"]) * 2, "kline_messages"
    )
    first_run, second_run = (
        backfill.backfill_indicators(records_df, tmp_path).orderBy("n").collect()
        for _ in range(2)
    )
    assert first_run == second_run
    assert len(read_published_rows(spark, tmp_path / "indicators")) == 30
    assert [slot.close for slot in second_run[-1].history] == [
        row["close"] for row in make_zigzag_series(30)[:3:-1]
    ]
    assert [
        (row["seq"], row["value"])
        for row in read_published_rows(spark, tmp_path / "quarantine")
    ] == [(31, "{")]


def test_signal_backfill_rerun_replaces_previous_json_lines(spark, tmp_path):
    for length in (40, 36):
        backfill.backfill_signals(
            make_df(spark, feed(make_zigzag_series(length)), "kline_messages"), tmp_path
        )
    files = get_published_folder(spark, tmp_path / "payloads").glob("part-*")
    [signal] = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert (signal["key"], signal["close"]) == ("AAA;2024-01-01 00:35:00 UTC", 119)


def test_payloads_deserialize_to_unrounded_signals(spark, odd_dir):
    cases = [
        (
            signal_backfill,
            run_reference_query_pandas("indicator_backfill", odd_dir).query(
                "n >= 36 and prev_closed"
            ),
        ),
        (signal_payload, run_reference_query_pandas("signal_filter", odd_dir)),
    ]
    for query, signals in cases:
        assert signals.rsi.isna().any()
        fields = signals.astype({"close": float}).set_index(CANDLE_KEY)[
            ["key", "close", "rsi", "macd"]
        ]
        expected = fields.astype(object).where(fields.notna(), None).to_dict("index")
        assert {
            row[:3]: json.loads(row.payload) for row in query(spark, odd_dir).collect()
        } == expected


def test_merge_candles_is_idempotent(spark, tmp_path):
    store = CandleStore(spark, tmp_path)
    store.add(
        to_candle_only_writes(
            make_df(
                spark,
                [make_candle(1), make_candle(2, seq=99, high=None), make_candle(3)],
            )
        )
    )
    incoming_df = make_df(spark, [make_candle(2), make_candle(3), make_candle(4)])
    actions = [
        dict(upkeep.merge_candles(store, incoming_df).select("seq", "action").collect())
        for _ in range(2)
    ]
    assert actions == [
        {2: "updated", 3: "unchanged", 4: "inserted"},
        dict.fromkeys([2, 3, 4], "unchanged"),
    ]
    assert_same_rows(
        store.candles().toArrow(),
        make_df(spark, [make_candle(n) for n in range(1, 5)]).toArrow(),
    )


def test_key_lookup_prunes_date_partitions_and_pushes_down_series_filter(
    spark, tmp_path, capsys
):
    store = CandleStore(spark, tmp_path)
    previous_day_candle = make_candle(1, start_time=START_MS - MINUTE)
    store.add(
        to_candle_only_writes(
            make_df(
                spark,
                [previous_day_candle, make_candle(1), make_candle(1, symbol="BBB")],
            )
        )
    )
    changes_df = make_df(spark, [make_candle(1), make_candle(2)])
    matched_df = store.snapshot().at_keys(changes_df).read()
    assert matched_df.select("symbol", "start_time").collect() == [("AAA", START_MS)]
    assert all("date=2024-01-01" in file for file in matched_df.inputFiles())
    matched_df.explain("formatted")
    assert "EqualTo(symbol,AAA)" in capsys.readouterr().out


def test_incremental_refresh_rewrites_from_first_change_and_exactly_matches_full_build(
    spark, tmp_path
):
    store = CandleStore(spark, tmp_path)
    candles = make_zigzag_series(80)
    upkeep.load_store(store, make_df(spark, candles[:19] + candles[20:60]))
    candles[69] |= {"close": to_decimal(3)}
    batches = [candles[55:], candles[19:20]]
    rewritten_counts = [
        upkeep.refresh_indicators(store, make_df(spark, batch)).count()
        for batch in batches
    ]
    assert rewritten_counts == [20, 61]
    expected_df = indicator_table(make_df(spark, candles))
    assert_same_rows(
        store.read().select(expected_df.columns).toArrow(),
        expected_df.toArrow(),
        relative=0,
        absolute=0,
    )


def test_exported_cells_are_sorted_strings_and_round_trip_through_import(
    spark, tmp_path
):
    candles = make_zigzag_series() + [
        make_candle(1, 0, "0.00000001", kline_level="5m", closed=False)
    ]
    cells_df = migration.export_cells(
        make_df(spark, feed(candles), "kline_messages"), tmp_path / "export"
    )
    for file in get_published_folder(spark, tmp_path / "export" / "cells").glob(
        "part-*"
    ):
        cell_keys = pq.read_table(file, columns=["row_key", "family", "qualifier"])
        assert cell_keys == cell_keys.sort_by(
            [(name, "ascending") for name in cell_keys.column_names]
        )
    assert (
        cells_df.where("qualifier = 'macd'").orderBy("start_time").first().cell_value
        == "-0.25303827"
    )

    dump_df = cells_df.selectExpr(
        "xxhash64(kline_level) AS put_seq",
        "row_key",
        "family",
        "qualifier",
        "cell_value",
    )
    invalid_cell = {
        "put_seq": 1,
        "row_key": "BBB",
        "family": "kline_30m",
        "qualifier": "open",
        "cell_value": "1.5",
    }
    imported_df = migration.import_cells(
        dump_df.union(make_df(spark, [invalid_cell], "store_cells")),
        tmp_path / "import",
    )
    columns = [*CANDLE_KEY, *CANDLE_VALUE_COLUMNS]
    assert_same_rows(
        imported_df.select(columns).toArrow(),
        make_df(spark, candles).select(columns).toArrow(),
    )
    assert read_published_rows(spark, tmp_path / "import" / "quarantine") == [
        {
            "row_key": "BBB",
            "put_seq": 1,
            "lacks": "kline_level,start_time,end_time,close",
        }
    ]
