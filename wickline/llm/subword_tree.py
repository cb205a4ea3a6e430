"""Hierarchical softmax over the subword vocabulary (Morin and Bengio, 2005).

Each subword is a leaf whose probability is the product of the branch probabilities on its path from the root. The
tree is a Huffman tree, so frequent subwords need only one or two decisions.
"""

import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from wickline.llm.small_matrices import (
    exponentiate_in_place,
    view_as_column_blocks,
    put_rows,
    matmul_hstack,
    sum_matrix_runs,
)
from wickline.llm.words import lengths_to_offsets, lengths_to_run_positions

BRANCHING_FACTOR = 16

# Decisions at the same internal node are batched into matrix multiplications of this size.
_DECISIONS_PER_BLOCK = 32
_MASKED_LOGIT = -60.0
_MIN_PROBABILITY = np.finfo(np.float32).tiny


@dataclass(frozen=True)
class SubwordTree:
    """A Huffman tree stored as parent and branch indices: leaves first, then internal nodes, with the root last.

    ``log_shares`` holds the log of each branch's share of the token count at each internal node.
    """

    parents: np.ndarray
    branches: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, opens_word: np.ndarray) -> "SubwordTree":
        """Build the tree by repeatedly merging the rarest subtrees. Word-initial subwords get half the root's branches."""
        weights = (counts + 0.05).tolist()
        internal_nodes = []
        root_children = []
        for subword_ids in (np.flatnonzero(opens_word), np.flatnonzero(~opens_word)):
            heap = sorted(
                (weights[subword_id], subword_id) for subword_id in subword_ids.tolist()
            )
            while (excess := len(heap) - BRANCHING_FACTOR // 2) > 0:
                internal_nodes.append(
                    [
                        heapq.heappop(heap)[1]
                        for _ in range((excess - 1) % (BRANCHING_FACTOR - 1) + 2)
                    ]
                )
                weights.append(sum(weights[child] for child in internal_nodes[-1]))
                heapq.heappush(heap, (weights[-1], len(weights) - 1))
            root_children += [node for _, node in heap]
        internal_nodes.append(root_children)

        sizes = np.array([*map(len, internal_nodes)])
        children = np.concatenate(internal_nodes)
        parents, branches = np.zeros(
            (2, len(weights)),
            np.min_scalar_type(len(internal_nodes) + BRANCHING_FACTOR),
        )
        parents[children], branches[children] = np.repeat(
            np.arange(len(internal_nodes)), sizes
        ), lengths_to_run_positions(sizes)
        log_shares = np.full(
            (len(internal_nodes), BRANCHING_FACTOR), _MASKED_LOGIT, np.float32
        )
        log_shares[parents, branches] = np.log(
            weights / np.bincount(parents, weights)[parents]
        )
        return cls(parents, branches, log_shares)

    @property
    def forks(self) -> int:
        """The number of internal nodes."""
        return len(self.log_shares)

    @property
    def subwords(self) -> int:
        """The number of leaves."""
        return len(self.parents) - self.forks + 1

    @cached_property
    def paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each subword's root branch, then the offsets, nodes and branches of the flattened paths below the root."""
        ancestors = np.arange(self.subwords)
        subword_ids = []
        nodes = []
        while not subword_ids or len(subword_ids[-1]):
            subword_ids.append(
                np.flatnonzero(self.parents[ancestors] != self.forks - 1)
            )
            nodes.append(ancestors[subword_ids[-1]])
            ancestors[subword_ids[-1]] = (
                self.parents[nodes[-1]].astype(np.intp) + self.subwords
            )
        subword_ids = np.concatenate(subword_ids)
        nodes = np.concatenate(nodes)
        nodes = nodes[subword_ids.argsort(kind="stable")]
        offsets = lengths_to_offsets(np.bincount(subword_ids, minlength=self.subwords))
        return (
            self.branches[ancestors],
            offsets.astype(np.int32),
            self.parents[nodes],
            self.branches[nodes],
        )


class TreePaths:
    """The branch decisions for a batch of target subwords, grouped by internal node. Targets of -1 are ignored.

    ``real`` masks the valid tokens. Each has one entry in ``root_branches`` and ``depths`` entries in ``branches``.
    ``forks`` lists the visited nodes below the root, ``blocks`` the number of consecutive blocks for each of them,
    and ``cells`` the slot of each decision within those blocks.
    """

    def __init__(self, tree: SubwordTree, targets: np.ndarray) -> None:
        root_branches, offsets, nodes, branches = tree.paths
        targets = targets.astype(np.intp)
        starts = offsets.take(targets)
        self.real = targets >= 0
        self.root_branches = root_branches.take(targets).astype(np.intp)
        self.depths = (offsets[1:].take(targets) - starts).astype(np.intp)
        self.tokens, self.firsts = (
            np.arange(len(targets)).repeat(self.depths),
            self.depths.cumsum() - self.depths,
        )
        path_indices = (starts - self.firsts).take(self.tokens) + np.arange(
            len(self.tokens)
        )
        nodes = nodes.take(path_indices)
        self.branches = branches.take(path_indices).astype(np.intp)

        visit_counts = np.bincount(nodes)
        self.forks = np.flatnonzero(visit_counts > 0)
        visit_counts = visit_counts.take(self.forks)
        self.blocks = -(-visit_counts // _DECISIONS_PER_BLOCK)
        padding = self.blocks * _DECISIONS_PER_BLOCK - visit_counts
        self.cells = np.empty(len(path_indices), np.intp)
        self.cells[nodes.argsort(kind="stable")] = np.arange(len(path_indices)) + (
            padding.cumsum() - padding
        ).repeat(visit_counts)

    def token_sums(self, blocks: np.ndarray) -> np.ndarray:
        """Sum the per-decision rows of ``blocks`` by token."""
        per_cell = blocks.reshape(-1, blocks.shape[-1])
        sums = np.zeros((len(self.real), per_cell.shape[1]), per_cell.dtype)
        for step in range(self.depths.max()):
            tokens = np.flatnonzero(self.depths > step)
            rows = per_cell.take(
                self.cells.take(self.firsts.take(tokens) + step), axis=0
            )
            put_rows(sums, tokens, rows + sums.take(tokens, axis=0) if step else rows)
        return sums


class HierarchicalSoftmaxPass:
    """A forward and backward pass of the hierarchical softmax, with one row of ``hidden`` per target.

    ``output`` holds a weight matrix per internal node with the bias in its last row, so the last column of ``hidden``
    must be 1. Each decision has a column of unnormalized probabilities in ``at_root`` or ``below``. Padding cells
    also have a column, which is ignored.
    """

    def __init__(
        self,
        tree: SubwordTree,
        output: np.ndarray,
        hidden: np.ndarray,
        targets: np.ndarray,
    ) -> None:
        self.choices = paths = TreePaths(tree, targets)
        self.root = tree.forks - 1
        self.root_output = output[-1]
        self.hidden = hidden
        self.at_root = self.root_output.T @ hidden.T
        self.sums_at_root = exponentiate_in_place(self.at_root)
        self.taken_at_root = paths.root_branches * len(hidden) + np.arange(len(hidden))

        self.outputs = output.take(paths.forks.repeat(paths.blocks), axis=0)
        self.owners = token_indices = np.full(
            len(self.outputs) * _DECISIONS_PER_BLOCK, -1
        )
        token_indices[paths.cells] = paths.tokens
        self.blocked = hidden.take(
            token_indices.reshape(-1, _DECISIONS_PER_BLOCK), axis=0
        )
        self.below = matmul_hstack(self.outputs.mT, self.blocked.mT)
        self.sums_below = exponentiate_in_place(self.below)
        self.taken_below = paths.branches * len(token_indices) + paths.cells

    def log_chances(self) -> np.ndarray:
        """Return the natural log probability of each valid target."""
        at_root = self.at_root.take(self.taken_at_root) / self.sums_at_root
        below_root = self.below.take(self.taken_below) / self.sums_below.take(
            self.choices.cells
        )
        at_root, below_root = (
            np.log(np.maximum(probs, _MIN_PROBABILITY))
            for probs in (at_root, below_root)
        )
        return (at_root + np.bincount(self.choices.tokens, below_root, len(at_root)))[
            self.choices.real
        ]

    def gradients(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the visited nodes, their weight gradients, and the gradient of ``hidden`` without its bias column.

        Overwrites the forward buffers, so the pass cannot be reused afterwards.
        """
        paths = self.choices
        logit_grads = view_as_column_blocks(self.below, _DECISIONS_PER_BLOCK).mT
        self.at_root *= paths.real / self.sums_at_root
        self.below *= (self.owners >= 0) / self.sums_below
        self.at_root.ravel()[self.taken_at_root] -= paths.real
        self.below.ravel()[self.taken_below] -= 1

        block_grads = np.empty(
            (len(logit_grads) + 1, *self.root_output.shape), logit_grads.dtype
        )
        np.matmul(self.blocked.mT, logit_grads, out=block_grads[:-1])
        block_grads[-1] = (self.at_root @ self.hidden).T
        node_grads = sum_matrix_runs(block_grads, np.append(paths.blocks, 1))

        hidden_grad = paths.token_sums(logit_grads @ self.outputs[:, :-1].mT)
        hidden_grad += self.at_root.T @ self.root_output[:-1].T.copy()
        return np.append(paths.forks, self.root), node_grads, hidden_grad
