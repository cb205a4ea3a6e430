"""Run the live jobs, the batch jobs and the ready-made queries."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline import schemas, settings
from wickline.functions.smoothing import DEFAULT_PERIODS, Periods
from wickline.jobs import backfill, migration, reads, redelivery, retention, upkeep
from wickline.jobs.recording import Recording
from wickline.models import direction
from wickline.operators.candles import last_write
from wickline.plans.catalog import QUERIES
from wickline.session import build_session
from wickline.sinks.delivery import PostingLimits
from wickline.sinks.senders import HttpSender, discard
from wickline.sources.broker import (
    read_kafka_stream,
    read_kafka_batch,
    read_broker,
    collect_enabled_topics,
)
from wickline.sources.replay import FileStreamInbox, replay
from wickline.sources.tables import read_records
from wickline.storage.candle_store import CandleStore
from wickline.storage.outputs import publish, get_latest_run_path
from wickline.streaming import runner
from wickline.streaming.alerts import CrossoverAlerts, DirectionScoringJob
from wickline.streaming.candle_events import (
    CandleRollup,
    ClosedCandles,
    LevelConsistencyJob,
)
from wickline.streaming.live import Compaction, LiveJob
from wickline.streaming.monitors import FeedHealth, FeedSessions, RawLandingJob

Arguments = argparse.Namespace

_CANDLE_STREAMS = {"closed": ClosedCandles, "rollup": CandleRollup}
_MONITOR_STREAMS = {
    "alerts": CrossoverAlerts,
    "health": FeedHealth,
    "sessions": FeedSessions,
}
_READ_QUERIES = {
    "all": reads.all_candles,
    "newest": reads.newest_candles,
    "macd-lines": reads.newest_macd_lines,
}
_BACKFILLS = {
    "indicators": backfill.backfill_indicators,
    "signals": backfill.backfill_signals,
    "cells": migration.export_cells,
}
_PATH_HELP = {
    "archive": "Parquet log of candle writes",
    "attempts": "Parquet log of posts to the receiver, such as a live job's deliveries",
    "brokers": "Kafka bootstrap servers",
    "cells": "Parquet dump of the wide-column store",
    "closed": "folder of a job started with 'candles closed'",
    "data": "folder that holds the input tables",
    "folder": "folder for the job's checkpoint and tables",
    "model": "folder of the direction model",
    "output": "folder to write to",
    "recording": "folder of a recording: the output of record, or the folder feed of a live job",
    "records": "Parquet feed records",
    "requests": "Parquet lookup requests",
    "store": "folder of the candle table, such as a live job's candles",
    "subscriptions": "Parquet list of topics and whether each is enabled",
}


def _read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.CANDLE_SCHEMA).parquet(path)


def _read_feed(spark: SparkSession, arguments: Arguments) -> DataFrame:
    if arguments.brokers:
        return read_broker(
            spark, arguments.brokers, arguments.topics, dict(arguments.kafka_option)
        )
    if arguments.inbox:
        records = FileStreamInbox(spark, arguments.inbox).stream()
    else:
        records = replay(spark, arguments.replay, f"{arguments.folder}/inbox")
    return (
        records.filter(F.col("topic").isin(arguments.topics))
        if arguments.topics
        else records
    )


def _partitions(arguments: Arguments) -> dict[str, int] | None:
    return (
        dict.fromkeys(arguments.topics, arguments.partitions)
        if arguments.partitions
        else None
    )


def _run_ordered_stream(
    spark: SparkSession, arguments: Arguments, start: Callable
) -> None:
    """Run a job that needs each series in order. A broker's partitions are merged on the way, unless it is keyed."""
    if not arguments.brokers or arguments.keyed:
        start(_read_feed(spark, arguments), arguments.trigger).awaitTermination()
        return
    batch_records = (
        spark.sparkContext.defaultParallelism * settings.get_replay_file_records(spark)
    )
    options = {
        "maxOffsetsPerTrigger": str(batch_records),
        **dict(arguments.kafka_option),
    }
    consumed = read_kafka_stream(spark, arguments.brokers, arguments.topics, options)
    recording = Recording(spark, f"{arguments.folder}/feed")
    inbox = FileStreamInbox(spark, f"{arguments.folder}/inbox")
    # Spark rounds each partition's share of a limited batch, which so may fall somewhat short of the limit.
    full_batch = int(options["maxOffsetsPerTrigger"]) // 2
    recording.feed(
        start, consumed, inbox, arguments.trigger, _partitions(arguments), full_batch
    ).awaitTermination()


def _get_posting_limits(arguments: Arguments) -> PostingLimits:
    return PostingLimits(arguments.connections, arguments.posts_per_second)


def _live(spark: SparkSession, arguments: Arguments) -> None:
    """Store candles and indicators from the feed, and post every signal."""
    compaction = Compaction(
        arguments.compact_after,
        keep_days=arguments.keep_days,
        journal_seconds=arguments.journal_seconds,
    )
    job = LiveJob(
        spark,
        arguments.folder,
        arguments.receiver,
        arguments.periods,
        _get_posting_limits(arguments),
        compaction,
    )
    if arguments.warm_start and not job.has_run():
        job.warm_start(last_write(_read_archive(spark, arguments.warm_start)))
    _run_ordered_stream(spark, arguments, job.start)


def _land(spark: SparkSession, arguments: Arguments) -> None:
    """Land the raw records of the enabled topics in dated folders."""
    subscriptions = spark.read.schema(schemas.SUBSCRIPTION_SCHEMA).parquet(
        arguments.subscriptions
    )
    if arguments.brokers and not arguments.topics:
        arguments.topics = collect_enabled_topics(subscriptions)
    job = RawLandingJob(spark, arguments.folder, subscriptions)
    job.start(_read_feed(spark, arguments), arguments.trigger).awaitTermination()


def _record(spark: SparkSession, arguments: Arguments) -> None:
    """Add what is new on the broker's topics to one recording to replay."""
    recording = Recording(spark, arguments.output)
    options = dict(arguments.kafka_option)
    if partitions := _partitions(arguments):
        options["startingOffsets"] = recording.starting_offsets(partitions)
    recording.extend(
        read_kafka_batch(spark, arguments.brokers, arguments.topics, options)
    )
    print(recording.folder / "recording")


def _fold(spark: SparkSession, arguments: Arguments) -> None:
    """Rewrite a recording's latest additions as one, and list the folders that may be removed."""
    recording = Recording(spark, arguments.recording)
    recording.fold()
    print(*recording.free_space(), sep="\n")


def _candles(spark: SparkSession, arguments: Arguments) -> None:
    """Follow the feed for each candle's first close, or for 30-minute roll-ups."""
    _run_ordered_stream(
        spark, arguments, _CANDLE_STREAMS[arguments.what](spark, arguments.folder).start
    )


def _watch(spark: SparkSession, arguments: Arguments) -> None:
    """Follow the feed for crossover alerts, feed health or sessions."""
    job = _MONITOR_STREAMS[arguments.what](spark, arguments.folder)
    if isinstance(job, CrossoverAlerts):
        _run_ordered_stream(spark, arguments, job.start)
    else:
        job.start(_read_feed(spark, arguments), arguments.trigger).awaitTermination()


def _check_levels(spark: SparkSession, arguments: Arguments) -> None:
    """Follow the closed candles and flag minutes outside the range of their five-minute candle."""
    closed = ClosedCandles(spark, arguments.closed).table.follow()
    LevelConsistencyJob(spark, arguments.folder).start(
        closed, arguments.trigger
    ).awaitTermination()


def _train(spark: SparkSession, arguments: Arguments) -> None:
    """Learn the direction model from an archive and save it."""
    train, _ = direction.split_by_time(
        direction.build_labelled_examples(
            last_write(_read_archive(spark, arguments.archive))
        )
    )
    direction.DirectionModel.fit(train).save(spark, arguments.model)


def _score(spark: SparkSession, arguments: Arguments) -> None:
    """Score live signals with a saved direction model."""
    _run_ordered_stream(
        spark,
        arguments,
        DirectionScoringJob(spark, arguments.folder, arguments.model).start,
    )


def _backfill(spark: SparkSession, arguments: Arguments) -> None:
    """Replay recorded records as a batch into indicators, signals or wide-column cells."""
    _BACKFILLS[arguments.what](
        read_records(spark, arguments.records), arguments.output, arguments.periods
    )


def _import_cells(spark: SparkSession, arguments: Arguments) -> None:
    """Turn a dump of wide-column cells into a typed candle table."""
    migration.import_cells(
        spark.read.schema(schemas.CELL_SCHEMA).parquet(arguments.cells),
        arguments.output,
    )


def _load(spark: SparkSession, arguments: Arguments) -> None:
    """Fill a candle table from an archive, indicators included."""
    candles = last_write(_read_archive(spark, arguments.archive))
    upkeep.load_store(CandleStore(spark, arguments.store), candles, arguments.periods)


def _merge(spark: SparkSession, arguments: Arguments) -> None:
    """Merge recorded records into a candle table and redo the indicators that they affect."""
    store = CandleStore(spark, arguments.store)
    incoming = backfill.validated_candles(
        read_records(spark, arguments.records), arguments.output
    )
    if arguments.candles_only:
        upkeep.merge_candles(store, incoming)
    else:
        upkeep.refresh_indicators(store, incoming, arguments.periods)


def _repair(spark: SparkSession, arguments: Arguments) -> None:
    """Redo the indicators that late messages left wrong in the table of a stopped live job."""
    _output_result(
        upkeep.repair_late_indicators(
            LiveJob(spark, arguments.folder).candles, arguments.periods
        ),
        arguments.output,
    )


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    """Store each candle of a table once, and list the folders that may be removed."""
    store = CandleStore(spark, arguments.store)
    store.compact()
    print(*store.free_space(), sep="\n")


def _expire(spark: SparkSession, arguments: Arguments) -> None:
    """Compact a candle table, move its old candles to its cold table, and list the folders that may be removed."""
    print(
        *retention.expire(CandleStore(spark, arguments.store), arguments.days), sep="\n"
    )


def _read(spark: SparkSession, arguments: Arguments) -> None:
    """Read all candles of a table, or each series' newest candles or MACD lines."""
    _output_result(
        _READ_QUERIES[arguments.what](
            CandleStore(spark, arguments.store), symbol=arguments.symbol
        ),
        arguments.output,
    )


def _lookup(spark: SparkSession, arguments: Arguments) -> None:
    """Fetch the candles of a table that requests name by key."""
    requests = spark.read.schema(schemas.REQUEST_SCHEMA).parquet(arguments.requests)
    _output_result(
        reads.by_key(CandleStore(spark, arguments.store), requests), arguments.output
    )


def _redeliver(spark: SparkSession, arguments: Arguments) -> None:
    """Recompute and post the signals that never reached the receiver."""
    attempts = spark.read.schema(schemas.ATTEMPT_SCHEMA).parquet(arguments.attempts)
    candles = (
        CandleStore(spark, arguments.store)
        if arguments.store
        else _read_archive(spark, arguments.archive)
    )
    redelivery.redeliver(
        attempts,
        candles,
        arguments.receiver,
        arguments.output,
        arguments.periods,
        _get_posting_limits(arguments),
    )


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a ready-made query."""
    _output_result(QUERIES[arguments.name](spark, arguments.data), arguments.output)


def _output_result(rows: DataFrame, output: str | None) -> None:
    if output is None:
        rows.show(truncate=False)
        return
    publish(rows, output)
    print(get_latest_run_path(rows.sparkSession, output))


def _add_trigger(parser: argparse.ArgumentParser) -> None:
    def every(interval: str) -> runner.Trigger:
        return {"processingTime": interval}

    pace = parser.add_mutually_exclusive_group()
    pace.add_argument(
        "--every",
        dest="trigger",
        type=every,
        help="batch interval (default: 200 milliseconds)",
    )
    pace.add_argument(
        "--drain",
        dest="trigger",
        action="store_const",
        const=runner.AVAILABLE_NOW_TRIGGER,
        help="stop when the input is used up",
    )
    parser.set_defaults(trigger=runner.PROCESSING_TIME_TRIGGER)


def _add_topics(parser: argparse.ArgumentParser) -> None:
    def option(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        "--topics", nargs="+", default=[], help="topics to read; files default to all"
    )
    parser.add_argument(
        "--partitions",
        type=int,
        help="how many each topic has, so that even silent ones are known",
    )
    parser.add_argument(
        "--kafka-option",
        type=option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of Spark's Kafka source, such as groupIdPrefix=candles; may be repeated",
    )


def _add_feed(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", help=_PATH_HELP["brokers"])
    source.add_argument("--replay", help="Parquet feed records to replay")
    source.add_argument(
        "--inbox", help="inbox folder that record files are appended to"
    )
    parser.add_argument(
        "--keyed",
        action="store_true",
        help="each series stays in one partition; skip their merge",
    )
    _add_topics(parser)
    _add_trigger(parser)


def _add_receiver(parser: argparse.ArgumentParser) -> None:
    target = parser.add_mutually_exclusive_group(required=True)
    target.add_argument(
        "--receiver", type=HttpSender, metavar="URL", help="where to post signals"
    )
    target.add_argument(
        "--dry-run",
        dest="receiver",
        action="store_const",
        const=discard,
        help="post nothing",
    )
    parser.add_argument(
        "--connections",
        type=int,
        help="most posts under way at once (default: 8 per core)",
    )
    parser.add_argument(
        "--posts-per-second",
        type=float,
        help="most posts per second (default: no limit)",
    )


def _add_periods(parser: argparse.ArgumentParser) -> None:
    def periods(text: str) -> Periods:
        return Periods(*map(int, text.split(",")))

    parser.add_argument(
        "--periods",
        type=periods,
        default=DEFAULT_PERIODS,
        help="MACD periods (default: 12,26,9)",
    )


def _add_report(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="folder to write the result to; without it the first rows are shown",
    )


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands; each sets ``run`` to the function that carries it out."""
    parser = argparse.ArgumentParser(prog="wickline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, paths: str, *options: Callable
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        subparser.set_defaults(run=run)
        for path in paths.split():
            subparser.add_argument(f"--{path}", required=True, help=_PATH_HELP[path])
        for add_options in options:
            add_options(subparser)
        return subparser

    live = command(_live, "folder", _add_feed, _add_receiver, _add_periods)
    live.add_argument(
        "--warm-start",
        metavar="ARCHIVE",
        help="on the first run, go on from these candles",
    )
    live.add_argument(
        "--compact-after",
        type=int,
        default=Compaction.batches,
        help="batches between compactions",
    )
    live.add_argument(
        "--keep-days",
        type=int,
        help="UTC days before candles move to the cold table (default: never)",
    )
    live.add_argument(
        "--journal-seconds",
        type=int,
        help="how long the journal lists a batch (default: for ever)",
    )
    command(_land, "folder subscriptions", _add_feed)
    command(_record, "brokers output", _add_topics)
    command(_fold, "recording")
    command(_candles, "folder", _add_feed).add_argument("what", choices=_CANDLE_STREAMS)
    command(_watch, "folder", _add_feed).add_argument("what", choices=_MONITOR_STREAMS)
    command(_check_levels, "folder closed", _add_trigger)
    command(_train, "archive model")
    command(_score, "folder model", _add_feed)
    command(_backfill, "records output", _add_periods).add_argument(
        "what", choices=_BACKFILLS
    )
    command(_import_cells, "cells output")
    command(_load, "archive store", _add_periods)
    merge = command(_merge, "records store output", _add_periods)
    merge.add_argument(
        "--candles-only", action="store_true", help="leave the stored indicators alone"
    )
    command(_repair, "folder", _add_periods, _add_report)
    command(_compact, "store")
    expire = command(_expire, "store")
    expire.add_argument(
        "--days", type=int, default=1, help="UTC days to keep (default: 1)"
    )
    read = command(_read, "store", _add_report)
    read.add_argument("what", choices=_READ_QUERIES)
    read.add_argument("--symbol", help="read only this symbol")
    command(_lookup, "store requests", _add_report)
    redeliver = command(_redeliver, "attempts output", _add_receiver, _add_periods)
    candles = redeliver.add_mutually_exclusive_group(required=True)
    candles.add_argument(
        "--store", help="the table of the live job that made the attempts"
    )
    candles.add_argument(
        "--archive", help="a Parquet log with every write of the candles"
    )

    query = command(_query, "data", _add_report)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name:27}{function.__doc__}" for name, function in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Carry out one command."""
    arguments = build_parser().parse_args(argv)
    arguments.run(build_session(), arguments)
