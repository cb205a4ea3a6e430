"""Helpers for counting shuffles in query plans and inspecting Parquet compression."""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the query plan of every DataFrame written as Parquet within a ``with`` block."""
    plans = []

    def capture_plan(write):
        def wrapper(writer, *args, **kwargs):
            plans.append(get_query_plan(writer._df))
            return write(writer, *args, **kwargs)

        return wrapper

    with patch.multiple(
        DataFrameWriter,
        parquet=capture_plan(DataFrameWriter.parquet),
        save=capture_plan(DataFrameWriter.save),
    ):
        yield plans


def count_column_shuffles(column: str, plans: list[str]) -> int:
    """Count the shuffles that include a column, either directly or in a ``max_by`` aggregation buffer."""
    direct_pattern = rf"\) Exchange\nInput .*\b{column}#"
    max_by_pattern = rf"partial_max_by\({column}#.*\n.*\n.*\n\n\(\d+\) Exchange"
    return len(re.findall(f"{direct_pattern}|{max_by_pattern}", "".join(plans)))


def get_parquet_codecs(root_dir: Path) -> set[str]:
    """Return the compression codecs of the non-empty Parquet files under ``root_dir``."""
    footers = map(pq.read_metadata, root_dir.rglob("part-*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }
