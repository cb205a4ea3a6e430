"""In-process tests for the command-line interface."""

import json

import pytest
from tests.builders import (
    to_decimal,
    feed,
    make_feed_record,
    write_tables,
    make_zigzag_series,
)
from wickline import cli
from wickline.sources.tables import get_table_path
from wickline.storage.candle_store import CandleStore


@pytest.fixture
def run(spark):
    def run_command(command):
        args = cli.build_parser().parse_args(command.split())
        args.run(spark, args)

    return run_command


@pytest.fixture
def paths(spark, tmp_path):
    """Paths to an archive of 30 candles and a feed with ten more, a correction and a record on another topic."""
    candles = make_zigzag_series(41)
    records = feed([*candles[30:40], candles[37] | {"close": to_decimal(99)}]) + [
        make_feed_record(99, candles[40], topic="other")
    ]
    input_dir = write_tables(
        tmp_path / "data", candle_archive=candles[:30], kline_messages=records
    )
    return get_table_path(input_dir, "candle_archive"), get_table_path(
        input_dir, "kline_messages"
    )


def test_live_defaults_to_200ms_trigger_and_requires_destination():
    argv = [
        "live",
        "--folder",
        "job",
        "--brokers",
        "broker.example:9092",
        "--topics",
        "a",
        "b",
    ]
    assert cli.build_parser().parse_args([*argv, "--dry-run"]).trigger == {
        "processingTime": "200 milliseconds"
    }
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(argv)


def test_load_merge_compact_and_expire_table(spark, run, paths, tmp_path, capsys):
    archive_path, records_path = paths
    run(f"load --archive {archive_path} --store {tmp_path}/store --periods 3,5,2")
    run(
        f"merge --records {records_path} --store {tmp_path}/store --output {tmp_path}/merge --periods 3,5,2"
    )
    run(f"compact --store {tmp_path}/store")
    assert (
        CandleStore(spark, f"{tmp_path}/store")
        .read()
        .filter("macd IS NOT NULL")
        .count()
        == 41 - 6
    )
    obsolete_paths = tuple(capsys.readouterr().out.split())
    active_files = [
        file
        for file in map(str, tmp_path.glob("store/hot/**/*.parquet"))
        if not file.startswith(obsolete_paths)
    ]
    assert spark.read.parquet(*active_files).count() == 41
    run(f"expire --store {tmp_path}/store --days 0")
    assert CandleStore(spark, f"{tmp_path}/store").cold().count() == 41 - 26


def test_live_table_supports_key_lookups_and_latest_reads(
    spark, run, paths, tmp_path, capsys
):
    def run_and_read_report(command):
        run(f"{command} --store {tmp_path}/job/candles --output {tmp_path}/report")
        return spark.read.parquet(capsys.readouterr().out.strip())

    archive_path, records_path = paths
    run(
        f"live --folder {tmp_path}/job --replay {records_path} --warm-start {archive_path} --dry-run --drain"
    )
    requests = [
        {
            "request_id": 1,
            "candle_key": "AAA;2024-01-01 00:37:00 UTC",
            "kline_level": "1m",
        },
        {"request_id": 2},
    ]
    requests_path = get_table_path(
        write_tables(tmp_path / "asked", lookup_requests=requests), "lookup_requests"
    )
    assert run_and_read_report(f"lookup --requests {requests_path}").select(
        "request_id", "close"
    ).collect() == [(1, 99)]
    assert sorted(
        row.n for row in run_and_read_report("read newest --symbol AAA").collect()
    ) == list(range(17, 42))
    assert sorted(
        row.n for row in run_and_read_report("read macd-lines").collect()
    ) == list(range(33, 42))
    assert run_and_read_report("read all --symbol AA").count() == 0


def test_kafka_options_are_passed_to_broker_source(run, tmp_path, monkeypatch):
    def fake_read_broker(spark, *args):
        raise LookupError(*args)

    monkeypatch.setattr(cli, "read_broker", fake_read_broker)
    with pytest.raises(LookupError) as exc_info:
        run(
            f"live --folder {tmp_path} --brokers b:1 --topics a --kafka-option kafka.group.id=x=y --keyed --dry-run"
        )
    assert exc_info.value.args == ("b:1", ["a"], {"kafka.group.id": "x=y"})


@pytest.mark.parametrize(
    ("lines", "written"),
    [
        (
            ["land --folder {out} --subscriptions {data}/subscriptions.parquet {feed}"],
            "records",
        ),
        (["watch sessions --folder {out} {feed}"], "sessions"),
        (
            [
                "candles closed --folder {out}/c {feed}",
                "check-levels --folder {out} --closed {out}/c --drain",
            ],
            "pairs",
        ),
        (
            [
                "train --archive {archive} --model {out}/m",
                "score --folder {out} --model {out}/m {feed}",
            ],
            "scores",
        ),
        (
            ["backfill cells --records {data}/kline_messages.parquet --output {out}"],
            "cells",
        ),
        (["import-cells --cells {data}/store_cells.parquet --output {out}"], "candles"),
        (
            [
                "redeliver --attempts {attempts} --archive {archive} --output {out} --dry-run"
            ],
            "deliveries",
        ),
    ],
)
def test_commands_write_output_tables(spark, run, odd_dir, tmp_path, lines, written):
    input_paths = {
        "archive": get_table_path(odd_dir, "candle_archive"),
        "attempts": get_table_path(odd_dir, "delivery_attempts"),
    }
    source_args = f"--replay {get_table_path(odd_dir, 'kline_messages')} --drain"
    for line in lines:
        run(line.format(out=tmp_path, data=odd_dir, feed=source_args, **input_paths))
    assert spark.read.parquet(f"{tmp_path}/{written}").count() > 0


def test_query_command_prints_results(run, paths, tmp_path, capsys):
    run(f"query warmup_phase --data {tmp_path}/data")
    assert "collecting" in capsys.readouterr().out
