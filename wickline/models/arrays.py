"""Between Arrow batches and numpy, for the models that do linear algebra inside their tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """A column of equally long arrays as one row per array."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def sparse_to_dense(entries: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Arrays of ``(column, value)`` structs as a matrix of values, and one that is 1 where a value is given."""
    rows = np.repeat(np.arange(len(entries)), entries.value_lengths().to_numpy())
    columns, values = (field.to_numpy() for field in entries.flatten().flatten())
    filled = np.zeros((2, len(entries), width))
    filled[0, rows, columns] = values
    filled[1, rows, columns] = 1
    return filled[0], filled[1]


def sum_over_batches(
    rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Add up, across the cluster, the ``size`` numbers that ``measure`` makes of each batch of ``rows``."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (measure(batch).ravel() for batch in filter(len, batches)), np.zeros(size)
        )
        nonzero = np.flatnonzero(sums)
        yield pa.record_batch({"index": nonzero, "value": sums[nonzero]})

    totals = (
        rows.mapInArrow(total, "index bigint, value double")
        .groupBy("index")
        .agg(F.sum("value"))
        .toArrow()
    )
    result = np.zeros(size)
    result[totals[0].to_numpy()] = totals[1].to_numpy()
    return result
