"""K-means assignment and update steps over a column of equal-length arrays. The centres must fit in memory."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wickline.models.arrays import to_matrix, sum_over_batches

_POINTS_PER_BLOCK = 512


def iter_distance_scores(
    points: np.ndarray, centres: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield one score matrix per block of points, ranking the centres by distance from each point."""
    squared_norms = (centres * centres).sum(axis=1)
    for start in range(0, len(points), _POINTS_PER_BLOCK):
        yield squared_norms - 2 * points[start : start + _POINTS_PER_BLOCK] @ centres.T


def _assign_clusters(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    labels = np.concatenate(
        [scores.argmin(axis=1) for scores in iter_distance_scores(points, centres)]
    )
    return labels, np.linalg.norm(points - centres[labels], axis=1)


def _batch_cluster_stats(centres: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    points = to_matrix(batch.column(0))
    labels, distances = _assign_clusters(points, centres)
    point_stats = [np.ones(len(points)), distances**2, *points.T]
    return np.column_stack(
        [np.bincount(labels, stat, len(centres)) for stat in point_stats]
    )


def compute_cluster_stats(
    df: DataFrame, column: str, centres: np.ndarray
) -> tuple[np.ndarray, float, np.ndarray]:
    """Compute the cluster sizes, the sum of squared distances and the means of non-empty clusters in one pass."""
    sums = sum_over_batches(
        df.select(column),
        partial(_batch_cluster_stats, centres),
        centres.size + 2 * len(centres),
    )
    sums = sums.reshape(len(centres), -1)
    non_empty = sums[sums[:, 0] > 0]
    return sums[:, 0].astype(int), sums[:, 1].sum(), non_empty[:, 2:] / non_empty[:, :1]


def with_nearest_centre(df: DataFrame, column: str, centres: np.ndarray) -> DataFrame:
    """Add the index of each row's nearest centre as ``cluster``, and the ``distance`` to it."""

    def append_assignments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            labels, distances = _assign_clusters(to_matrix(batch[column]), centres)
            batch = batch.append_column("cluster", pa.array(labels, pa.int32()))
            yield batch.append_column("distance", pa.array(distances))

    return df.mapInArrow(
        append_assignments, f"{df.schema.toDDL()}, cluster int, distance double"
    )
