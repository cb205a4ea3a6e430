"""Batch job outputs. Each run writes its own directory, and readers use the latest committed run.

For incremental outputs, readers use all committed runs, and small runs can be compacted into one directory.
"""

import math
import time
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from wickline.storage.folders import ZSTD_WRITE_OPTIONS, SharedDirectory

SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def generate_run_name(previous_run: str | None = None) -> str:
    """Generate a run name that sorts after ``previous_run``, even with clock skew between machines."""
    now_ns = time.time_ns()
    previous_ns = int(previous_run.rsplit("=")[-1]) if previous_run else 0
    return f"run={now_ns if now_ns > previous_ns else previous_ns + 1 + now_ns % 10**9}"


def publish(
    df: DataFrame,
    path: str,
    order_by: Sequence[str] = (),
    file_format: str = "parquet",
    run_name: str | None = None,
) -> DataFrame:
    """Write ``df`` as a new run at ``path``, superseding earlier runs, and read it back."""
    run_path = SharedDirectory(df.sparkSession, path) / (
        run_name or generate_run_name()
    )
    writer = (df.sortWithinPartitions(*order_by) if order_by else df).write.format(
        file_format
    )
    writer.options(
        **SUCCESS_MARKER_OPTIONS,
        **(ZSTD_WRITE_OPTIONS if file_format == "parquet" else {}),
    ).save(run_path)
    return df.sparkSession.read.schema(df.schema).format(file_format).load(run_path)


def list_committed_runs(
    spark: SparkSession, path: str, min_age_seconds: float = 0
) -> Iterator[str]:
    """Yield the names of the runs at ``path`` committed at least ``min_age_seconds`` ago, newest first."""
    directory = SharedDirectory(spark, path)
    for name in reversed(directory.names()):
        marker = f"{name}/_SUCCESS"
        if directory.has(marker) and (
            not min_age_seconds or directory.age_seconds(marker) >= min_age_seconds
        ):
            yield name


def _parse_run_range(name: str) -> tuple[int, int]:
    """Parse the first and last run IDs from a directory name."""
    last_id, *rest = name.split("=")[1].split("-")
    return int(rest[0] if rest else last_id), int(last_id)


def is_run(name: str) -> bool:
    """Return whether a directory name denotes a single, uncompacted run."""
    return name.startswith("run=")


def generate_compacted_run_name(runs: Sequence[str]) -> str:
    """Name the directory that supersedes ``runs`` once committed. Pass every run since the last compaction."""
    run_ids = [last_id for _, last_id in map(_parse_run_range, runs)]
    return f"folded={max(run_ids)}-{min(run_ids)}-{uuid.uuid4().hex}"


def list_superseded_runs(
    spark: SparkSession, path: str, min_age_seconds: float = 0
) -> list[str]:
    """List the runs at ``path`` superseded by a compaction at least ``min_age_seconds`` ago, oldest first."""
    compacted_runs = (
        name
        for name in list_committed_runs(spark, path, min_age_seconds)
        if not is_run(name)
    )
    _, last_compacted_id = next(map(_parse_run_range, compacted_runs), (-1, -1))
    return [
        name
        for name in SharedDirectory(spark, path).names()
        if is_run(name) and _parse_run_range(name)[1] <= last_compacted_id
    ]


def list_active_runs(spark: SparkSession, path: str) -> list[str]:
    """List the committed compactions and later runs that cover an incremental output without duplicates.

    If concurrent compactions overlap, only one of them is included.
    """
    active_runs, min_covered_id = [], math.inf
    for name in sorted(
        list_committed_runs(spark, path),
        key=lambda name: (-_parse_run_range(name)[1], is_run(name)),
    ):
        first_id, last_id = _parse_run_range(name)
        if last_id < min_covered_id:
            active_runs.append(name)
            min_covered_id = first_id
    return active_runs


def get_latest_run_path(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the latest committed run at ``path``, or ``None`` if there is none."""
    return next(
        (
            SharedDirectory(spark, path) / name
            for name in list_committed_runs(spark, path)
        ),
        None,
    )
