"""Test that recording compaction and inbox cleanup limit storage without data loss. Malformed input is synthetic."""

from pathlib import Path

import pytest

from tests.brokers import split_into_batches
from tests.builders import feed, make_df, make_zigzag_series
from wickline.operators import messages, revisions
from wickline.schemas import INDICATOR_COLUMNS
from wickline.sources.replay import FileStreamInbox, replay
from wickline.storage.outputs import list_active_runs
from wickline.streaming import runner

TABLES = ["quarantine", "progress", "waiting", "recording"]
COMPARED_COLUMNS = ["start_time", "close", "late", "n", *INDICATOR_COLUMNS, "is_signal"]


def count_run_folders(recording):
    return [
        sum(name.startswith("run=") for name in recording.folder.names(table))
        for table in TABLES
    ]


def read_records_and_rejects(recording):
    return (
        sorted(recording.read().collect(), key=lambda row: row.seq),
        recording.rejects().collect(),
    )


def make_collecting_starter(collected_rows, checkpoint_dir):
    def start_query(records, trigger):
        return runner.start_foreach_batch(
            records,
            lambda batch_df, _: collected_rows.extend(batch_df.collect()),
            str(checkpoint_dir),
            trigger,
        )

    return start_query


@pytest.mark.parametrize(
    ("folds", "parts"),
    [
        (["3-1-a", "4-1-b"], ["run=6", "run=5", "folded=4-1-b"]),
        (["3-1-a", "4-1-b", "5-4-c"], ["run=6", "folded=5-4-c", "folded=3-1-a"]),
        (["4-1-a", "4-1-b", "6-5-c"], ["folded=6-5-c", "folded=4-1-b"]),
    ],
)
def test_active_runs_cover_each_run_once_when_compactions_overlap(
    spark, tmp_path, folds, parts
):
    for name in [
        *(f"run={run_id}" for run_id in range(1, 7)),
        *(f"folded={compaction}" for compaction in folds),
    ]:
        (tmp_path / name).mkdir()
        (tmp_path / name / "_SUCCESS").touch()
    assert list_active_runs(spark, tmp_path) == parts


def test_inbox_retains_batches_until_slowest_consumer_commits(spark, tmp_path):
    inbox = FileStreamInbox(spark, tmp_path / "inbox")
    fast_rows = []
    slow_rows = []
    starters = [
        make_collecting_starter(fast_rows, tmp_path / "fast"),
        make_collecting_starter(slow_rows, tmp_path / "slow"),
    ]
    job = inbox.hand_to(
        lambda *args: runner.Streams([start_query(*args) for start_query in starters]),
        runner.PROCESSING_TIME_TRIGGER,
    )
    records = feed(make_zigzag_series())
    retained_counts = []
    try:
        for batch_id, batch in enumerate(split_into_batches(records, 6)):
            if batch_id == 3:
                job.queries[1].stop()
            inbox.ship(make_df(spark, batch, "kline_messages"), str(batch_id))
            job.processAllAvailable()
            retained_counts.append(len(inbox.folder.names("ready")))
    finally:
        job.stop()
    assert retained_counts == [1, 2, 2, 2, 3, 4]
    starters[1](inbox.stream(), runner.AVAILABLE_NOW_TRIGGER).awaitTermination()
    for collected_rows in (fast_rows, slow_rows):
        assert sorted(row.seq for row in collected_rows) == [
            record["seq"] for record in records
        ]
