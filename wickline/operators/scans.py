"""Stateful scans over the blocks of a series, using Arrow batches.

Spark handles the shuffle and sort. Each task then processes a few batches at a time and carries a small state
forward, so memory usage is independent of block size. The input must come from ``Blocks.spread`` with no
shuffle or filter in between.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.schemas import SERIES_KEY

# Takes the state (None at the start of a block) and one array per input; returns the new state and results.
StepFunction = Callable[..., tuple[Any, Any]]

# Number of Arrow batches concatenated per chunk, because averages are only vectorized over long arrays.
_BATCHES_PER_CHUNK = 16


def block_window() -> WindowSpec:
    """Return a window partitioned by series and block, ordered by start time."""
    return Window.partitionBy(*SERIES_KEY, "block").orderBy("start_time")


def _prepare_scan_input(
    df: DataFrame, passthrough_columns: Sequence[str], inputs: Sequence[Column]
) -> DataFrame:
    """Sort each block and select the passthrough columns, a block-start flag and the inputs."""
    aliased_inputs = [
        column.alias(f"_input{index}") for index, column in enumerate(inputs)
    ]
    # Spark eliminates this sort if the ordering from the row-numbering window still holds.
    sorted_df = df.sortWithinPartitions(*SERIES_KEY, "block", "start_time")
    return sorted_df.select(
        *passthrough_columns, F.col("opens").alias("_opens"), *aliased_inputs
    )


def _scan_batches(
    batches: Iterator[pa.RecordBatch],
    step: StepFunction,
    num_passthrough: int,
    batches_per_chunk: int,
) -> Iterator[tuple[pa.RecordBatch, list[int], list[Any]]]:
    """Yield the passthrough columns, segment offsets and per-segment results for each chunk of batches.

    A segment is the part of a block that falls within one chunk.
    """
    state = None
    for batch in map(
        pa.concat_batches, batched(filter(len, batches), batches_per_chunk)
    ):
        is_block_start, *inputs = (
            column.to_numpy(zero_copy_only=False)
            for column in batch.columns[num_passthrough:]
        )
        offsets = np.union1d([0], np.flatnonzero(is_block_start)).tolist()
        results = []
        for start, end in pairwise([*offsets, len(batch)]):
            state, result = step(
                None if is_block_start[start] else state,
                *(values[start:end] for values in inputs),
            )
            results.append(result)
        yield batch.select(range(num_passthrough)), offsets, results


def scan(
    df: DataFrame, step: StepFunction, inputs: Sequence[Column], output_ddl: str
) -> DataFrame:
    """Append the columns declared in ``output_ddl``. For each of them, ``step`` must return one value per row.

    The ``carry`` column, if present, is input-only and is dropped from the result.
    """
    passthrough_schema = df.drop("carry").schema
    schema = StructType(
        passthrough_schema.fields + StructType.fromDDL(output_ddl).fields
    )
    num_passthrough = len(passthrough_schema)
    column_names = schema.names

    def append_outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, results in _scan_batches(
            batches, step, num_passthrough, _BATCHES_PER_CHUNK
        ):
            output_arrays = [
                pa.array(np.concatenate(segments)) for segments in zip(*results)
            ]
            yield pa.RecordBatch.from_arrays(
                batch.columns + output_arrays, column_names
            )

    return _prepare_scan_input(df, passthrough_schema.names, inputs).mapInArrow(
        append_outputs, schema
    )


def collect_segment_results(
    df: DataFrame,
    step: StepFunction,
    inputs: Sequence[Column],
    *extra_columns: str,
    width: int,
) -> DataFrame:
    """Return one row per block segment: the series key, ``extra_columns`` and the ``step`` vector as ``result``.

    ``width`` is the number of values ``step`` holds in memory per row; a larger width gives shorter segments.
    """
    column_names = [*SERIES_KEY, *extra_columns]
    batches_per_chunk = max(_BATCHES_PER_CHUNK // width, 1)

    def summarize_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets, results in _scan_batches(
            batches, step, len(column_names), batches_per_chunk
        ):
            yield batch.take(offsets).append_column("result", pa.array(results))

    schema = f"{df.select(*column_names).schema.toDDL()}, result array<double>"
    return _prepare_scan_input(df, column_names, inputs).mapInArrow(
        summarize_segments, schema
    )


def score_candidates(
    df: DataFrame, step: StepFunction, inputs: Sequence[Column], num_candidates: int
) -> DataFrame:
    """Sum the ``step`` vectors element-wise per series, returning rows of ``candidate`` (the index) and ``total``."""
    return (
        collect_segment_results(df, step, inputs, width=num_candidates)
        .select(*SERIES_KEY, F.posexplode("result").alias("candidate", "total"))
        .groupBy(*SERIES_KEY, "candidate")
        .agg(F.sum("total").alias("total"))
    )
