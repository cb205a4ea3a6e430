"""Exact verification of set similarity join candidates, tile by tile, without materializing pairs of sets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.columns import map_slices
from wickline.llm.forest import UnionFind
from wickline.llm.groups import (
    salted_join,
    stored,
    aggregate_by_keys,
    with_group_aggregates,
)
from wickline.llm.words import lengths_to_run_ids
from wickline.operators.components import connected_components

TILE_SETS = 1_024
SHINGLES_PER_TILE = 2**18

_MAX_MATRIX_CELLS = 2**21
# Target number of probe-side tiles per signature to pair in one task (one salt bucket, or ``lane``).
_LANE_TILES = 64


def _count_shared_shingles(
    shingles: np.ndarray, sizes: np.ndarray, rows: slice, columns: slice
) -> np.ndarray:
    """Count the shingles that each set in ``rows`` shares with each set in ``columns``. Not valid for self-pairs."""
    _, shingle_ids, set_counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = set_counts[shingle_ids] > 1
    set_ids = lengths_to_run_ids(sizes)[is_shared]
    shingle_ids = (np.cumsum(set_counts > 1) - 1)[shingle_ids[is_shared]]
    overlaps = np.zeros((len(sizes[rows]), len(sizes[columns])), np.int64)
    num_shared = np.count_nonzero(set_counts > 1)
    block_width = _MAX_MATRIX_CELLS // len(sizes)
    for start in range(0, num_shared, block_width):
        in_block = (shingle_ids >= start) & (shingle_ids < start + block_width)
        incidence = np.zeros(
            (len(sizes), min(block_width, num_shared - start)), np.float32
        )
        incidence[set_ids[in_block], shingle_ids[in_block] - start] = 1
        overlaps += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    return overlaps


def _compare_tiles(
    tile: pa.StructArray, other: pa.StructArray | None, percent: int
) -> np.ndarray:
    """Compare ``tile`` with ``other`` (itself if None); return each linked set's node, neighbour weight and root."""
    members = tile if other is None else pa.concat_arrays([tile, other])
    nodes, weights, sets = members.flatten()
    nodes = nodes.to_numpy()
    weights = weights.to_numpy()
    sizes = np.asarray(pc.list_value_length(sets), np.int64)
    rows = slice(0, len(tile))
    columns = slice(0 if other is None else len(tile), len(members))
    overlaps = _count_shared_shingles(sets.flatten().to_numpy(), sizes, rows, columns)
    is_linked = 100 * overlaps >= percent * (
        sizes[rows, None] + sizes[columns] - overlaps
    )
    left, right = np.nonzero(np.triu(is_linked, 1) if other is None else is_linked)
    right += columns.start
    neighbour_weights = np.zeros(len(nodes), np.int64)
    np.add.at(neighbour_weights, left, weights[right])
    np.add.at(neighbour_weights, right, weights[left])
    union_find = UnionFind(nodes)
    union_find.link(left, right)
    return np.stack([nodes, neighbour_weights, union_find.roots()])[
        :, neighbour_weights > 0
    ]


def _required_tile_count() -> Column:
    """Return an aggregate for the number of tiles a group needs, by shingle count or, for small sets, set count."""
    return (
        F.sum(F.greatest("n_shingles", F.lit(SHINGLES_PER_TILE // TILE_SETS)))
        / SHINGLES_PER_TILE
    )


def _place(anchors: DataFrame) -> DataFrame:
    """Assign each node a ``tile``, hashing nodes with the same ``anchor`` into the fewest ``tiles`` that fit them."""
    with_tile_counts = with_group_aggregates(
        anchors, ["anchor"], "node", F.ceil(_required_tile_count()).alias("tiles")
    )
    return stored(
        with_tile_counts.withColumn(
            "tile", F.xxhash64("anchor", F.pmod(F.hash("node"), "tiles"))
        ),
        "places",
    )


def _build_candidate_tile_pairs(
    signature_matches: DataFrame, places: DataFrame
) -> DataFrame:
    """Return pairs of tiles from different groups (``camp``) where one probes for a signature that the other has.

    Groups are paired before their tiles, so pairs within a group are never generated. Skewed signatures are salted.
    """
    postings = (
        signature_matches.join(places, "node")
        .groupBy("signature", "camp", "tile")
        .agg(F.bool_or("seeks").alias("seeks"))
    )
    signature_window = Window.partitionBy("signature")
    num_salts = F.ceil(F.count("*").over(signature_window) / _LANE_TILES)
    has_multiple_groups = F.min("camp").over(signature_window) < F.max("camp").over(
        signature_window
    )
    postings = stored(
        postings.withColumns({"lanes": num_salts, "mixed": has_multiple_groups}).filter(
            "mixed"
        ),
        "lists",
    )
    probe_side = postings.filter("seeks").select(
        "signature", "camp", "tile", F.pmod("tile", "lanes").alias("lane")
    )
    index_side = postings.selectExpr(
        "signature",
        "camp AS rival",
        "tile AS other",
        "explode(sequence(0, lanes - 1)) AS lane",
    )
    candidate_groups = probe_side.join(
        index_side.drop("other").distinct(), ["signature", "lane"]
    ).filter("camp != rival")
    candidate_pairs = candidate_groups.join(index_side, ["signature", "lane", "rival"])
    return candidate_pairs.selectExpr(
        "least(tile, other) tile", "greatest(tile, other) other"
    ).distinct()


def _links(
    sets: DataFrame, places: DataFrame, pairs: DataFrame, percent: int
) -> DataFrame:
    """Find the links within each tile and between the given ``pairs`` of tiles."""
    members = F.collect_list(
        F.struct(F.col("node").cast("long"), "weight", "shingles")
    ).alias("members")
    tiled_sets = sets.join(places.select("node", "tile"), "node")
    tiles = stored(tiled_sets.repartition("tile").groupBy("tile").agg(members), "tiles")
    pairs = pairs.join(tiles, "tile").join(tiles.toDF("other", "others"), "other")
    comparisons = pairs.select("members", "others").unionByName(
        tiles.select("members"), allowMissingColumns=True
    )

    def compare_batch(left_tiles: pa.ListArray, right_tiles: pa.ListArray) -> dict:
        results = [
            _compare_tiles(tile.values, other.values, percent)
            for tile, other in zip(left_tiles, right_tiles)
        ]
        return dict(
            zip(["node", "partners", "root"], np.ascontiguousarray(np.hstack(results)))
        )

    return stored(
        map_slices(comparisons, compare_batch, "node long, partners long, root long"),
        "links",
    )


def _match_signatures_and_assign_tiles(
    sets: DataFrame, signatures: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the signature matches and each matched set's tile assignment, keyed by its smallest matching node."""
    signature_stats = aggregate_by_keys(
        signatures,
        ["signature"],
        F.min("node").alias("first"),
        F.bool_or("seeks").alias("sought"),
    )
    matches = salted_join(
        signatures,
        signature_stats.filter("group_rows > 1 AND sought"),
        ["signature"],
        "node",
    )
    matches = stored(matches.drop("sought"), "meetings")
    anchors = matches.groupBy("node").agg(F.min("first").alias("anchor"))
    return matches, _place(
        stored(anchors.join(sets.select("node", "n_shingles"), "node"), "anchors")
    )


def tile_links(sets: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """Find every link between two sets where one probes for a signature that the other has.

    ``sets`` has ``node``, ``weight``, ``n_shingles`` and ``shingles``; ``signatures`` has ``node``, ``signature``
    and the probe flag ``seeks``. The result has one row per node and tile it links to. ``partners`` is the total weight
    of its neighbours in that tile, and ``root`` is a node in its component. Node-to-root edges span every component.
    """
    matches, places = _match_signatures_and_assign_tiles(sets, signatures)
    return _links(
        sets,
        places,
        _build_candidate_tile_pairs(matches, places.withColumn("camp", F.col("tile"))),
        percent,
    )


def spanning_tile_links(
    sets: DataFrame, signatures: DataFrame, percent: int
) -> DataFrame:
    """Find the same components as ``tile_links`` with fewer comparisons; ``partners`` is not a meaningful count.

    When an anchor has more than two tiles, they are first compared with a single hub tile. Components that then fill
    a tile get their own group of tiles (``camp``), which are compared with all other candidates but not with each
    other. The number of comparisons for a cluster of near duplicates is therefore linear in its size.
    """
    matches, places = _match_signatures_and_assign_tiles(sets, signatures)
    skewed_nodes = places.filter("tiles > 2")
    if skewed_nodes.isEmpty():
        return _links(
            sets,
            places,
            _build_candidate_tile_pairs(
                matches, places.withColumn("camp", F.col("tile"))
            ),
            percent,
        )
    anchor_tiles = skewed_nodes.select("anchor", "tile").distinct()
    hub_pairs = anchor_tiles.select(
        "tile", F.min("tile").over(Window.partitionBy("anchor")).alias("other")
    ).filter("tile != other")
    initial_links = _links(sets, skewed_nodes, hub_pairs, percent)

    components = connected_components(
        initial_links.filter("node != root").select("node", "root").distinct()
    )
    with_sizes = with_group_aggregates(
        skewed_nodes.join(components, "node"),
        ["component"],
        "node",
        _required_tile_count().alias("filled"),
    )
    node_groups = with_sizes.filter("filled >= 1").select(
        "node", F.xxhash64("component").alias("camp")
    )
    anchors = places.join(node_groups, "node", "left").selectExpr(
        "node", "n_shingles", "camp", "nvl(camp, anchor) AS anchor"
    )
    places = _place(stored(anchors, "anchors")).withColumn(
        "camp", F.nvl("camp", "tile")
    )
    return initial_links.union(
        _links(sets, places, _build_candidate_tile_pairs(matches, places), percent)
    )
