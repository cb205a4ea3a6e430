"""Helpers that force a streaming query to reprocess its last micro-batch on restart."""

from pathlib import Path


def _delete_last_log_entry(log_dir: Path) -> None:
    last_batch_id = max(int(entry.name) for entry in log_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (log_dir / name).unlink(missing_ok=True)


def delete_last_commit(root_dir: Path) -> None:
    """Simulate a crash between writing a batch and committing it, for every checkpoint under ``root_dir``."""
    commit_dirs = list(root_dir.rglob("commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        _delete_last_log_entry(commit_dir)


def interrupt_last_batch(checkpoint_dir: Path, sink_dir: Path) -> None:
    """Simulate a stream stopping during its last batch: the offsets are logged, but no output is committed."""
    delete_last_commit(checkpoint_dir)
    _delete_last_log_entry(sink_dir / "_spark_metadata")
