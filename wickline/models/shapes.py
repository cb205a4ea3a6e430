"""K-means clustering of shapes: 26-candle gain patterns normalized to unit length."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.models.centres import compute_cluster_stats, with_nearest_centre
from wickline.models.patterns import extract_gain_patterns
from wickline.storage.scratch import materialize

# Distances between shapes below this threshold are treated as floating-point error.
SHAPE_TOLERANCE = 1e-7

# MLlib caches each partition as objects, at several times its on-disk size, and scans it on every iteration.
SHAPES_PER_TASK = 200_000


def materialize_unit_shapes(candles: DataFrame) -> DataFrame:
    """L2-normalize each nonzero pattern into ``shape`` and materialize the result for repeated passes."""
    norm = F.expr(
        "sqrt(aggregate(pattern, 0D, (total, ticks) -> total + ticks * ticks))"
    )
    nonzero_patterns = extract_gain_patterns(candles).filter(
        "exists(pattern, ticks -> ticks != 0)"
    )
    normalized = nonzero_patterns.withColumn(
        "length", F.explode(F.array(norm))
    ).selectExpr(
        "symbol", "start_time", "transform(pattern, ticks -> ticks / length) AS shape"
    )
    return materialize(normalized, "shapes")


def _fit_initial_centres(shapes: DataFrame, clusters: int) -> np.ndarray:
    """Fit MLlib k-means on all shapes and return its centres with near-duplicates removed."""
    features = shapes.select(array_to_vector("shape").alias("features"))
    partition_sizes = shapes.groupBy(F.spark_partition_id()).count()
    total_rows, max_partition_rows = partition_sizes.agg(
        F.sum("count"), F.max("count")
    ).first()
    if max_partition_rows > SHAPES_PER_TASK:
        parallelism = shapes.sparkSession.sparkContext.defaultParallelism
        features = features.repartition(
            max(math.ceil(total_rows / SHAPES_PER_TASK), parallelism)
        )
    centres = np.array(
        KMeans(k=max(clusters, 2), maxIter=10, seed=0).fit(features).clusterCenters()
    )
    is_duplicate = np.tril(
        np.linalg.norm(centres[:, None] - centres, axis=2) <= SHAPE_TOLERANCE, -1
    ).any(axis=1)
    return centres[~is_duplicate][:clusters]


@dataclass(frozen=True)
class ShapeModel:
    """K-means model holding the cluster centres (one per row) and the number of shapes in each cluster."""

    centres: np.ndarray
    sizes: np.ndarray

    @classmethod
    def fit(
        cls, shapes: DataFrame, clusters: int = 8, tolerance: float = 0.003
    ) -> "ShapeModel":
        """Run k-means until another iteration would reduce the squared error by at most ``tolerance`` (relative).

        Each centre is the mean of all shapes assigned to it. No cluster is empty, and fewer than ``clusters``
        are returned only if there are not enough distinct shapes.
        """
        if shapes.isEmpty():
            return cls(np.zeros((0, 0)), np.zeros(0, int))
        *_, centres = compute_cluster_stats(
            shapes, "shape", _fit_initial_centres(shapes, clusters)
        )
        last_model, last_cost = None, 0.0
        while True:
            sizes, cost, means = compute_cluster_stats(shapes, "shape", centres)
            if (
                last_model is not None
                and last_cost - cost <= tolerance * last_cost + SHAPE_TOLERANCE**2
            ):
                return last_model
            last_model = cls(centres[sizes > 0], sizes[sizes > 0])
            last_cost = cost
            if len(means) < clusters:
                farthest = (
                    with_nearest_centre(shapes, "shape", last_model.centres)
                    .orderBy(F.desc("distance"))
                    .first()
                )
                if farthest.distance > SHAPE_TOLERANCE:
                    *_, means = compute_cluster_stats(
                        shapes, "shape", np.vstack([last_model.centres, farthest.shape])
                    )
                    last_model = None
            centres = means

    def label(self, shapes: DataFrame) -> DataFrame:
        """Replace each ``shape`` with its nearest ``cluster`` and the ``distance`` to that centre."""
        return with_nearest_centre(shapes, "shape", self.centres).drop("shape")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per cluster with its size and centre."""
        columns = {
            "cluster": np.arange(len(self.sizes)),
            "size": self.sizes,
            "centre": self.centres.tolist(),
        }
        return spark.createDataFrame(
            pa.table(columns), "cluster int, size bigint, centre array<double>"
        ).coalesce(1)
