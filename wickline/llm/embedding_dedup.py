"""Exact near-duplicate detection for embeddings, using tiles ordered along the principal axes.

1. Identical vectors with the same label are deduplicated into one node that records its number of copies.
2. The principal axes are computed from the second-moment matrix of all nodes, aggregated across tasks.
3. Each label's nodes are sorted by grid cell on the leading axes and split into tiles of bounded size. A tile is
   compared only with tiles in neighbouring cells whose bounding boxes are close enough.
4. Each comparison accumulates dot products over the leading dimensions first and prunes pairs that can no longer
   reach the threshold (``cosine_tiles``). It emits a count and one spanning edge per node, never a row per pair.

There are no false negatives. Pruning depends on the data: the more variance the leading axes explain, the fewer
tiles are compared. For isotropic vectors the cost is quadratic in the number of vectors per label.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.columns import batch_udf, map_slices, with_struct_fields
from wickline.llm.cosine_tiles import (
    ROUNDING_TOLERANCE,
    compare_tiles,
    normalize_vectors,
)
from wickline.llm.groups import salted_join, stored, with_group_aggregates
from wickline.llm.words import to_list_array
from wickline.operators.blocks import Blocks
from wickline.operators.components import connected_components

# To bound the data exchanged between tasks, axes are fitted on the first ``MAX_ROTATED_DIMENSIONS`` dimensions and only
# the top ``MAX_AXES`` are kept. All other directions count towards the suffix norms, so neither affects the result.
MAX_ROTATED_DIMENSIONS = 1_024
MAX_AXES = 256

_BOUNDING_BOX_AXES = 8


def _with_fingerprints(embeddings: DataFrame, label: str) -> DataFrame:
    """Drop null ids and add a ``pool`` blocking key and a ``fingerprint``, both null for an invalid vector or label."""
    element_type = (
        "float" if dict(embeddings.dtypes)["embedding"] == "array<float>" else "double"
    )
    vector = F.col("embedding").cast(f"array<{element_type}>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists(vector, lambda value: value != 0)
    blocking_key = F.when(
        is_valid,
        F.concat(
            F.size(vector).cast("string"), F.lit(" "), F.col(label).cast("string")
        ),
    )
    keyed = embeddings.select(
        F.col("vec_id").cast("long"), vector.alias("vector"), blocking_key.alias("pool")
    )
    hashes = (
        F.xxhash64(F.lit(half), "pool", "vector").alias(half)
        for half in ("high", "low")
    )
    return keyed.filter("vec_id IS NOT NULL").withColumn(
        "fingerprint", F.when(F.isnotnull("pool"), F.struct(*hashes))
    )


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the uncentred principal axes of the normalized ``vector``s as matrix columns, by descending eigenvalue."""
    width = min(
        vectors.agg(F.max(F.size("vector"))).first()[0] or 1, MAX_ROTATED_DIMENSIONS
    )

    def compute_moments(batch: pa.Array) -> dict:
        unit_vectors = normalize_vectors(batch, width)
        return {
            "cell": np.arange(width**2),
            "moment": (unit_vectors.T @ unit_vectors).ravel(),
        }

    partial_moments = map_slices(
        vectors.select("vector"),
        compute_moments,
        "cell long, moment double",
        budget=2**21,
    )
    flat_indices, totals = (
        partial_moments.groupBy("cell").sum("moment").toArrow().columns
    )
    moment_matrix = np.zeros(width**2)
    moment_matrix[flat_indices.to_numpy()] = totals.to_numpy()
    return np.ascontiguousarray(
        np.linalg.eigh(moment_matrix.reshape(width, width))[1][:, ::-1][:, :MAX_AXES]
    )


def _assign_tiles(
    nodes: DataFrame, axes: Broadcast, reach: float, tile_values: int
) -> DataFrame:
    """Return each node's leading coordinates (``lead``) and ``tile``. A pool's tiles are ordered by first-axis cell."""

    def project(vectors: pa.Array) -> dict:
        leading_coords = (
            normalize_vectors(vectors, len(axes.value))
            @ axes.value[:, :_BOUNDING_BOX_AXES]
        )
        leading_coords = np.pad(
            leading_coords, [(0, 0), (0, _BOUNDING_BOX_AXES - leading_coords.shape[1])]
        ).astype(np.float32)
        return {
            "lead": to_list_array(
                leading_coords.ravel(), np.full(len(leading_coords), _BOUNDING_BOX_AXES)
            )
        }

    projected = with_struct_fields(
        nodes, batch_udf(project, "lead array<float>")("vector")
    ).selectExpr(
        "node",
        "pool",
        "lead",
        f"greatest({tile_values} div (size(vector) + {_BOUNDING_BOX_AXES}), 1) AS tile_nodes",
        f"struct(floor(lead[0] / {reach}D) AS cell, floor(lead[1] / {reach}D) AS row, lead[2] AS at, node) AS spot",
    )
    projected = stored(projected, "located")
    numbered = (
        Blocks.plan(projected, ["pool"], "spot").spread(projected).filter("owned")
    )
    return stored(
        numbered.selectExpr(
            "node", "pool", "lead", "spot.cell", "(n - 1) div tile_nodes AS tile"
        ),
        "places",
    )


def tile_pairs(places: DataFrame, reach: float) -> DataFrame:
    """Pair each ``tile`` with every earlier tile (``other``) in its pool whose bounding box is within ``reach``."""
    bound_functions = {"low": F.min, "high": F.max}
    bounds = [
        F.array(
            *(agg_func(F.col("lead")[axis]) for axis in range(_BOUNDING_BOX_AXES))
        ).alias(name)
        for name, agg_func in bound_functions.items()
    ]
    boxes = stored(
        places.groupBy("pool", "tile").agg(
            F.collect_set("cell").alias("cells"), *bounds
        ),
        "boxes",
    )
    # Cells are ``reach`` wide, so a tile's candidates start at the first tile in the cell preceding its lowest cell.
    lookup_cells = F.explode(
        F.flatten(F.transform("cells", lambda cell: F.array(cell, cell + 1)))
    )
    first_tiles = (
        boxes.withColumn("cell", lookup_cells)
        .groupBy("pool", "cell")
        .agg(F.min("tile").alias("opener"))
    )
    candidates = (
        boxes.withColumn("cell", F.array_min("cells"))
        .join(first_tiles, ["pool", "cell"])
        .filter("opener < tile")
    )
    candidates = candidates.repartition("pool", "tile").withColumn(
        "other", F.expr("explode(sequence(opener, tile - 1))")
    )
    other_boxes = boxes.selectExpr("pool", "tile AS other", "struct(low, high) AS far")
    squared_gaps = (
        f"pow(greatest(low[{axis}] - far.high[{axis}], far.low[{axis}] - high[{axis}], 0), 2)"
        for axis in range(_BOUNDING_BOX_AXES)
    )
    nearby_pairs = candidates.join(other_boxes, ["pool", "other"]).filter(
        f"sqrt({' + '.join(squared_gaps)}) <= {reach}D"
    )
    return nearby_pairs.select("pool", "tile", "other")


def _links(nodes: DataFrame, threshold: float, tile_values: int) -> DataFrame:
    """Return a row per node and tile it links to, with its neighbour count there (``partners``) and a local ``root``."""
    axes = nodes.sparkSession.sparkContext.broadcast(principal_axes(nodes))
    max_distance = math.sqrt(2 - 2 * threshold) + ROUNDING_TOLERANCE
    tile_assignments = _assign_tiles(nodes, axes, max_distance, tile_values)
    members = F.collect_list(F.struct("node", "copies", "vector")).alias("members")
    tiled_nodes = nodes.join(
        tile_assignments.select("node", "tile").hint("shuffle_hash"), "node"
    ).repartition("pool", "tile")
    tiles = stored(tiled_nodes.groupBy("pool", "tile").agg(members), "tiles")
    pairs = tile_pairs(tile_assignments, max_distance).join(
        tiles.hint("merge"), ["pool", "tile"]
    )
    pairs = pairs.join(
        tiles.toDF("pool", "other", "others").hint("merge"), ["pool", "other"]
    )
    comparisons = pairs.select("members", "others").unionByName(
        tiles.select("members"), allowMissingColumns=True
    )

    def compare_batch(left_tiles: pa.ListArray, right_tiles: pa.ListArray) -> dict:
        results = [
            compare_tiles(left.values, right.values, axes.value, threshold)
            for left, right in zip(left_tiles, right_tiles)
        ]
        return dict(
            zip(["node", "partners", "root"], np.ascontiguousarray(np.hstack(results)))
        )

    return stored(
        map_slices(comparisons, compare_batch, "node long, partners long, root long"),
        "links",
    )


def find_cosine_components(
    embeddings: DataFrame,
    threshold: float = 0.93,
    label: str = "label",
    tile_values: int = 2**20,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per vector.

    Two ``embedding``s are linked if they have the same ``label`` and dimension and a double-precision cosine similarity
    of at least ``threshold``; identical ones always qualify. ``n_links`` is the number of other vectors a vector is
    linked to. ``component_id`` is the smallest id in its connected component, and that vector is marked ``kept``.

    A vector has no links if it or its label is null, if it is empty or all zeros, or if it contains a null or
    non-finite value. Rows are deduplicated by id, keeping the valid vector with the highest hash. Rows with a null id
    and all other columns are dropped, and empty input returns no rows. ``tile_values`` is the approximate number of
    values per tile and does not affect the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    fingerprinted = _with_fingerprints(embeddings, label)
    vectors = stored(
        fingerprinted.groupBy("vec_id").agg(F.max("fingerprint").alias("fingerprint")),
        "vectors",
    )
    duplicate_aggregates = [F.min("vec_id").alias("node"), F.count("*").alias("copies")]
    members = stored(
        with_group_aggregates(
            vectors.dropna(), ["fingerprint"], "vec_id", *duplicate_aggregates
        ),
        "members",
    )
    representatives = members.filter("vec_id = node")
    nodes = fingerprinted.join(
        representatives.hint("shuffle_hash"), ["vec_id", "fingerprint"]
    ).dropDuplicates(["vec_id", "fingerprint"])

    links = _links(
        stored(nodes.select("node", "pool", "copies", "vector"), "nodes"),
        threshold,
        tile_values,
    )
    degrees = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    components = connected_components(
        links.filter("node != root").select("node", "root").distinct()
    )
    node_stats = representatives.selectExpr("node", "copies AS group_rows").join(
        degrees, "node", "left"
    )
    valid_vectors = salted_join(
        members, node_stats.join(components, "node", "left"), ["node"], "vec_id"
    ).selectExpr(
        "vec_id",
        "copies - 1 + nvl(partners, 0) AS n_links",
        "nvl(component, node) AS component_id",
    )
    invalid_vectors = vectors.filter("fingerprint IS NULL").selectExpr(
        "vec_id", "0L", "vec_id"
    )
    return valid_vectors.union(invalid_vectors).withColumn(
        "kept", F.expr("vec_id = component_id")
    )
