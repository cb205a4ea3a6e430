"""Test the candle event, alert and monitoring streams across restarts and with very late messages."""

import pytest

from tests.builders import (
    MINUTE,
    START_MS,
    to_decimal,
    make_candle,
    feed,
    make_df,
    to_timestamp,
    make_feed_record,
    make_zigzag_series,
)
from tests.restarts import delete_last_commit
from wickline.plans.shared import run_until_drained
from wickline.sources.replay import FileStreamInbox
from wickline.streaming.alerts import CrossoverAlerts
from wickline.streaming.candle_events import (
    CandleRollup,
    ClosedCandles,
    LevelConsistencyJob,
    join_candle_levels,
)
from wickline.streaming.monitors import FeedHealth, FeedSessions, RawLandingJob

YEAR = 365 * 24 * 60 * MINUTE


def run_with_restarts(spark, base_dir, make_job, *batches):
    """Restart the job in the same directory for each batch, forcing it to replay the previous micro-batch."""
    inbox = FileStreamInbox(spark, f"{base_dir}/inbox")
    for batch in batches:
        inbox.append(make_df(spark, batch, "kline_messages"))
        job = make_job(spark, f"{base_dir}/job")
        run_until_drained(job.start, inbox.stream())
        delete_last_commit(base_dir / "job")
    return job


def test_candle_is_emitted_only_on_first_close(spark, tmp_path):
    next_year_candle = make_candle(9, start_time=START_MS + YEAR)
    first_batch = feed(
        [
            make_candle(1, close=1),
            make_candle(1, close=2),
            make_candle(2, closed=False),
            make_candle(3, closed=False),
            next_year_candle,
        ]
    )
    second_batch = first_batch[:1] + feed(
        [make_candle(1, close=3), make_candle(2, close=4)], first_seq=6
    )
    job = run_with_restarts(spark, tmp_path, ClosedCandles, first_batch, second_batch)
    assert sorted(job.table.read().select("seq", "close").collect()) == [
        (1, 1),
        (5, 101),
        (7, 4),
    ]


def test_revised_1m_candle_replaces_its_contribution_to_30m_rollup(spark, tmp_path):
    first_batch = feed(
        [
            make_candle(1, close=900, closed=False),
            *(make_candle(n) for n in range(2, 32)),
        ]
    )
    second_batch = first_batch[:1] + feed(
        [make_candle(1, 99, volume=to_decimal(1))], first_seq=50
    )
    job = run_with_restarts(spark, tmp_path, CandleRollup, first_batch, second_batch)
    rollup_df = (
        job.table.read()
        .orderBy("start_time")
        .select("open", "high", "volume", "minutes", "closed")
    )
    assert rollup_df.collect() == [(99, 101, 291, 30, True), (100, 101, 10, 1, False)]


@pytest.mark.parametrize(
    ("job_type", "rows_each"), [(ClosedCandles, 1), (CandleRollup, 1), (FeedHealth, 2)]
)
def test_message_one_year_late_is_processed_without_state_store(
    spark, tmp_path, job_type, rows_each
):
    start_times = [START_MS + YEAR, START_MS + YEAR + 30 * MINUTE, START_MS]
    batches = [
        [
            make_feed_record(
                seq, make_candle(1, start_time=start), received_at=to_timestamp(start)
            )
        ]
        for seq, start in enumerate(start_times)
    ]
    assert (
        run_with_restarts(spark, tmp_path, job_type, *batches).table.read().count()
        == 3 * rows_each
    )
    assert not list(tmp_path.rglob("state"))


def test_1m_candle_joins_5m_candle_arriving_after_restart(spark, tmp_path):
    for batch in (
        feed([make_candle(2, close=102)]),
        feed([make_candle(1, kline_level="5m"), make_candle(3)], first_seq=2),
    ):
        closed_candle_job = run_with_restarts(spark, tmp_path, ClosedCandles, batch)
        consistency_job = LevelConsistencyJob(spark, f"{tmp_path}/check")
        run_until_drained(consistency_job.start, closed_candle_job.table.follow())
    assert [
        row.out_of_range
        for row in consistency_job.table.read().orderBy("start_time").collect()
    ] == [True, False]
    assert not list(tmp_path.rglob("state"))


def test_resent_candle_does_not_duplicate_alert_after_restart(spark, tmp_path):
    price_drop_candle = make_candle(41, 115, 90)
    records = feed(
        [
            *make_zigzag_series(),
            price_drop_candle | {"closed": False},
            price_drop_candle,
            price_drop_candle,
            price_drop_candle,
            make_candle(42, 90, 200),
        ]
    )
    job = run_with_restarts(
        spark, tmp_path, CrossoverAlerts, records[:43], records[43:]
    )
    assert sorted(
        job.table.read().filter("seq > 40").select("seq", "direction").collect()
    ) == [(42, "down"), (45, "up")]


def test_feed_health_counts_late_and_duplicate_records_once(spark, tmp_path):
    first_batch = [
        make_feed_record(1, make_candle(1)),
        make_feed_record(2, None, received_at=to_timestamp(START_MS + YEAR)),
    ]
    job = run_with_restarts(
        spark,
        tmp_path,
        FeedHealth,
        first_batch,
        [
            first_batch[0],
            make_feed_record(3, "é"),
            make_feed_record(4, "", received_at=None),
        ],
    )
    counts_df = (
        job.table.read()
        .orderBy("window_start")
        .select("records", "valid", "bad_json", "value_bytes")
    )
    assert (
        counts_df.collect()
        == [(2, 1, 1, len(first_batch[0]["value"]) + 2)] * 2 + [(1, 0, 1, 0)] * 2
    )


def test_late_message_merges_two_sessions_at_exact_gap_duration(spark, tmp_path):
    def make_record_at(seq, offset_ms):
        return make_feed_record(
            seq, make_candle(1), received_at=to_timestamp(START_MS + offset_ms)
        )

    first_batch = [
        make_record_at(1, 0),
        make_record_at(2, 180_000),
        make_record_at(3, 270_001),
    ]
    job = run_with_restarts(
        spark,
        tmp_path,
        FeedSessions,
        first_batch,
        [first_batch[0], make_record_at(4, 90_000)],
    )
    assert [
        row.messages for row in job.table.read().orderBy("first_received").collect()
    ] == [3, 1]


def test_raw_landing_resumes_without_duplicates_and_partitions_by_utc_date(
    spark, tmp_path
):
    def make_landing_job(spark, job_dir):
        return RawLandingJob(
            spark,
            job_dir,
            make_df(spark, [{"topic": "feed", "enabled": True}] * 2, "subscriptions"),
        )

    first_batch = [
        make_feed_record(1, ""),
        make_feed_record(2, None, received_at=None),
        make_feed_record(3, "x", topic="Feed"),
    ]
    job = run_with_restarts(
        spark,
        tmp_path,
        make_landing_job,
        first_batch,
        [
            first_batch[0],
            make_feed_record(4, "a\nΩ", received_at=to_timestamp(START_MS - 1)),
        ],
    )
    assert sorted(job.read().select("seq", "value").collect()) == [
        (1, ""),
        (2, None),
        (4, "a\nΩ"),
    ]
    partitions = {
        path.name for path in (tmp_path / "job" / "records").glob("received_date=2*")
    }
    assert partitions == {"received_date=2023-12-31", "received_date=2024-01-01"}


def test_1m_candle_joins_all_enclosing_5m_candles_including_unaligned(spark):
    offsets = [MINUTE, MINUTE + 1, 5 * MINUTE, 6 * MINUTE, 6 * MINUTE + 1]
    closed_candles = [
        make_candle(7, close=102),
        *(
            make_candle(0, kline_level="5m", start_time=START_MS + offset)
            for offset in offsets
        ),
    ]
    pairs = join_candle_levels(
        make_df(spark, closed_candles).selectExpr(
            "*", "timestamp_millis(0) AS received_at"
        )
    ).collect()
    assert sorted(pair.coarse_start - START_MS for pair in pairs) == offsets[1:4]
    assert all(pair.out_of_range for pair in pairs)
