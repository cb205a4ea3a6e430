"""All-pairs cosine similarity search between two tiles of vectors, with early pruning of partial dot products."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wickline.llm.forest import UnionFind
from wickline.llm.words import (
    lengths_to_offsets,
    lengths_to_run_ids,
    lengths_to_run_positions,
    sum_runs,
)

BLOCK_VECTORS = 256

# Bounds are computed in single precision, so a pair is pruned only if it misses the threshold by more than this.
ROUNDING_TOLERANCE = 1e-3


def normalize_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """L2-normalize finite, non-zero vectors, then truncate or zero-pad them to ``width`` dimensions."""
    sizes = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    row_ids = lengths_to_run_ids(sizes)
    positions = lengths_to_run_positions(sizes)
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    values = np.ldexp(
        values,
        -np.frexp(np.maximum.reduceat(np.abs(values), lengths_to_offsets(sizes)[:-1]))[
            1
        ][row_ids],
    )
    values /= np.sqrt(sum_runs(values**2, sizes))[row_ids]
    normalized = np.zeros((len(sizes), width))
    in_bounds = positions < width
    normalized[row_ids[in_bounds], positions[in_bounds]] = values[in_bounds]
    return normalized


@dataclass(frozen=True)
class Block:
    """Unit vectors, their principal-axis projections split into ``stages``, and the suffix norm after each stage."""

    first: int
    units: np.ndarray
    stages: list[np.ndarray]
    suffix_norms: np.ndarray

    @classmethod
    def of(cls, offset: int, vectors: pa.Array, axes: np.ndarray) -> "Block":
        """Build a block of equal-length vectors starting at ``offset``. Each stage doubles the dimensions covered."""
        units = normalize_vectors(vectors, max(len(vectors[0]), len(axes)))
        projected = units[:, : len(axes)] @ axes
        stage_ends = sorted({min(2**power, axes.shape[1]) for power in range(4, 16)})
        squared_suffix_norms = np.maximum(
            1 - np.cumsum(projected**2, axis=1)[:, np.array(stage_ends) - 1], 0
        )
        stages = [
            projected[:, start:end].astype(np.float32)
            for start, end in pairwise([0, *stage_ends])
        ]
        return cls(
            offset, units, stages, np.sqrt(squared_suffix_norms).T.astype(np.float32)
        )


def find_candidate_rows(
    left: Block, right: Block, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of each block that belong to a pair whose cosine similarity may reach the threshold.

    Dot products are accumulated stage by stage. By the Cauchy-Schwarz inequality the remaining dimensions add at
    most the product of the suffix norms, so a row is pruned once that upper bound is too low for all of its pairs.
    """
    rows = np.arange(len(left.units))
    columns = np.arange(len(right.units))
    dot_products = np.zeros((len(rows), len(columns)), np.float32)
    if left is right:
        dot_products[np.tril_indices(len(rows))] = -np.inf
    for left_stage, right_stage, left_norms, right_norms in zip(
        left.stages, right.stages, left.suffix_norms, right.suffix_norms
    ):
        dot_products += left_stage[rows] @ right_stage[columns].T
        is_candidate = (
            dot_products + np.outer(left_norms[rows], right_norms[columns])
            >= threshold - ROUNDING_TOLERANCE
        )
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        dot_products = dot_products[row_mask][:, column_mask]
        if not len(rows):
            break
    return rows, columns


def _split_into_blocks(offset: int, vectors: pa.Array, axes: np.ndarray) -> list[Block]:
    starts = range(0, len(vectors), BLOCK_VECTORS)
    return [
        Block.of(offset + start, vectors.slice(start, BLOCK_VECTORS), axes)
        for start in starts
    ]


def compare_tiles(
    tile: pa.StructArray,
    other_tile: pa.StructArray | None,
    axes: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Compare two tiles and return the node id, neighbour count and union-find root of each linked vector.

    If ``other_tile`` is None, ``tile`` is compared with itself. Each tile entry holds a node id, its number of copies
    and its vector; neighbour counts include those copies. Pairs that survive pruning are verified in double
    precision. They are counted and merged block by block, so the full list of pairs is never materialized.
    """
    nodes, copies, vectors = (
        tile if other_tile is None else pa.concat_arrays([tile, other_tile])
    ).flatten()
    nodes = nodes.to_numpy()
    copies = copies.to_numpy()
    left_blocks = _split_into_blocks(0, vectors[: len(tile)], axes)
    right_blocks = _split_into_blocks(len(tile), vectors[len(tile) :], axes)
    neighbour_counts = np.zeros(len(nodes), np.int64)
    union_find = UnionFind(nodes)
    for block_index, left in enumerate(left_blocks):
        for right in left_blocks[block_index:] if other_tile is None else right_blocks:
            rows, columns = find_candidate_rows(left, right, threshold)
            is_linked = left.units[rows] @ right.units[columns].T >= threshold
            rows = rows + left.first
            columns = columns + right.first
            is_linked &= rows[:, None] < columns
            if is_linked.any():
                neighbour_counts[rows] += is_linked @ copies[columns]
                neighbour_counts[columns] += copies[rows] @ is_linked
                linked_rows, linked_columns = np.nonzero(is_linked)
                union_find.link(rows[linked_rows], columns[linked_columns])
    return np.stack([nodes, neighbour_counts, union_find.roots()])[
        :, neighbour_counts > 0
    ]
