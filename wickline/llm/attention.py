"""A single causal self-attention layer in NumPy, small enough to train on every token of a corpus.

Each text is split into windows of ``2 * STRIDE`` tokens with 50% overlap. The second half of a window is predicted
and the first half is context only, so each token is scored once with at least ``STRIDE`` tokens of context.
Each subword has its own embedding, and the layer's output feeds a hierarchical softmax over the next subword.

The window length, embedding dimension and tree branching factor are equal. All weights can therefore be stored as
rows of a single table, and a training step updates only the rows it used.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from wickline.llm.small_matrices import (
    exponentiate_in_place,
    view_as_column_blocks,
    put_rows,
    sum_rows_by_key,
)
from wickline.llm.subword_tree import (
    BRANCHING_FACTOR,
    SubwordTree,
    HierarchicalSoftmaxPass,
)
from wickline.llm.words import lengths_to_offsets, lengths_to_run_positions, sum_runs

WIDTH = WINDOW = BRANCHING_FACTOR
STRIDE = WINDOW // 2

# Distance from each key position (rows) to each query position in the second half (columns); negative for future keys.
_DISTANCE = np.arange(STRIDE, WINDOW) - np.arange(WINDOW)[:, None]
_CAUSAL_MASK = _DISTANCE >= 0
_MASK_VALUE = -1e30

_WINDOWS_PER_STEP = 384
_LEARNING_RATE = 0.4
# Parameters shared by all tokens use a lower learning rate.
_SHARED_LEARNING_RATE = 0.07


@dataclass(frozen=True)
class Windows:
    """Input subword ids per window, and next-token targets for its second half (-1 past the end of the text)."""

    inputs: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, lengths: np.ndarray, start_id: int) -> "Windows":
        """Build windows from the concatenated ids of several texts, left-padding each text with ``start_id``."""
        window_counts = -(-lengths // STRIDE)
        window_positions = lengths_to_run_positions(window_counts)
        token_mask = (
            np.arange(STRIDE)
            < (np.repeat(lengths, window_counts) - STRIDE * window_positions)[:, None]
        )
        prev_ids = np.full(token_mask.shape, start_id, np.min_scalar_type(start_id))
        targets = np.full(token_mask.shape, -1, np.int32)
        prev_ids[token_mask], targets[token_mask] = np.roll(ids, 1), ids
        prev_ids[window_positions == 0, 0] = start_id
        context = np.roll(prev_ids, 1, axis=0)
        context[window_positions == 0] = start_id
        return cls(np.hstack([context, prev_ids]), targets)

    def steps(self, order: np.ndarray) -> Iterator["Windows"]:
        """Yield the windows in the given order, in mini-batches that fit in the CPU cache."""
        for offset in range(0, len(order), _WINDOWS_PER_STEP):
            indices = order[offset : offset + _WINDOWS_PER_STEP]
            yield Windows(
                self.inputs.take(indices, axis=0), self.targets.take(indices, axis=0)
            )


@dataclass(frozen=True)
class Network:
    """A subword tree and the table of all weights. The last subword is the document separator."""

    tree: SubwordTree
    table: np.ndarray

    @classmethod
    def initial(cls, tree: SubwordTree, seed: int = 0) -> "Network":
        """Initialize weights to approximate the unigram distribution and attend mostly to nearby tokens."""
        shape = sum(_param_row_counts(tree).values()), WIDTH
        network = cls(
            tree, np.random.default_rng(seed).standard_normal(shape, np.float32) / 10
        )
        model = split_params(tree, network.table)
        model["query"] /= 5
        model["value"] /= 2
        model["output"][:, -1], model["distance_bias"][:] = tree.log_shares, -np.log1p(
            np.arange(WINDOW)
        )
        return network

    def windows(self, ids: np.ndarray, lengths: np.ndarray) -> Windows:
        """Split tokenized texts into input windows."""
        return Windows.of(ids, lengths, self.tree.subwords - 1)

    def log_chances(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each text."""
        model = split_params(self.tree, self.table)
        windows = self.windows(ids, lengths)
        batches = windows.steps(np.arange(len(windows.inputs)))
        token_log_probs = [
            ForwardPass(self.tree, model, batch).log_chances() for batch in batches
        ]
        return sum_runs(
            np.concatenate([np.zeros(0, np.float32), *token_log_probs]), lengths
        )


def _param_row_counts(tree: SubwordTree) -> dict[str, int]:
    sparse_row_counts = {"embedding": tree.subwords, "output": tree.forks * (WIDTH + 1)}
    return sparse_row_counts | {"query": WIDTH, "value": WIDTH, "distance_bias": 1}


def split_params(tree: SubwordTree, table: np.ndarray) -> dict[str, np.ndarray]:
    """Split a weight table into named views. ``output`` holds a matrix and a bias row per internal tree node."""
    row_counts = _param_row_counts(tree)
    views = dict(
        zip(
            row_counts,
            np.split(table, lengths_to_offsets([*row_counts.values()])[1:-1]),
        )
    )
    output = views["output"].reshape(tree.forks, WIDTH + 1, BRANCHING_FACTOR)
    return views | {"output": output, "distance_bias": views["distance_bias"][0]}


def _reshape_by_window(rows: np.ndarray) -> np.ndarray:
    return rows.reshape(-1, STRIDE, WIDTH)


def _reshape_by_token(windows: np.ndarray) -> np.ndarray:
    return windows.reshape(-1, WIDTH)


class ForwardPass:
    """Activations for a mini-batch of windows. With a single head, the key matrix is folded into the query matrix.

    ``attention`` has one column per predicted token; ``current`` and ``context`` have one row per predicted token.
    """

    def __init__(
        self, tree: SubwordTree, model: dict[str, np.ndarray], windows: Windows
    ) -> None:
        self.model, self.windows = model, windows
        self.embedded = model["embedding"].take(windows.inputs, axis=0)
        self.current = _reshape_by_token(self.embedded[:, STRIDE:])
        scores = self._against_window(self.current, model["query"])
        bias = np.tile(
            np.where(_CAUSAL_MASK, model["distance_bias"][_DISTANCE], _MASK_VALUE),
            math.gcd(len(self.embedded), 32),
        )
        scores.reshape(WINDOW, -1, bias.shape[1])[:] += bias[:, None]
        scores *= 1 / exponentiate_in_place(scores)
        self.attention, self.context = scores, self._weighted_sums(scores)
        hidden = np.empty((len(self.current), WIDTH + 1), scores.dtype)
        hidden[:, :-1], hidden[:, -1] = self.context @ model["value"] + self.current, 1
        self.prediction = HierarchicalSoftmaxPass(
            tree, model["output"], hidden, windows.targets.ravel()
        )

    def _against_window(self, rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Dot each token's row of ``rows @ matrix`` with the embeddings in its window, giving one column per token."""
        # Pad each row, since a power-of-two stride would cause cache conflict misses.
        projected, dot_products = (
            np.empty((WINDOW, len(rows) + WIDTH), rows.dtype)[:, :-WIDTH]
            for _ in range(2)
        )
        np.matmul(matrix.T, rows.T, out=projected)
        np.matmul(
            self.embedded,
            view_as_column_blocks(projected, STRIDE),
            out=view_as_column_blocks(dot_products, STRIDE),
        )
        return dot_products

    def _weighted_sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the embeddings in each token's window, weighted by that token's column of ``weights``."""
        return _reshape_by_token(
            view_as_column_blocks(weights, STRIDE).mT @ self.embedded
        )

    def log_chances(self) -> np.ndarray:
        """Return the natural log probability of each token, in sequence order."""
        return self.prediction.log_chances()

    def gradients(self) -> dict[str, tuple[np.ndarray | slice, np.ndarray]]:
        """Return each parameter's used rows and negative log-likelihood gradient. The pass cannot be reused after."""
        query = self.model["query"]
        value_transposed = self.model["value"].T.copy()
        node_ids, output_grad, hidden_grad = self.prediction.gradients()
        scores_grad = self._against_window(hidden_grad, value_transposed)
        scores_grad -= np.einsum("kt,kt->t", scores_grad, self.attention)
        scores_grad *= self.attention
        queries_grad = self._weighted_sums(scores_grad)
        embedded_grad = view_as_column_blocks(
            self.attention, STRIDE
        ) @ _reshape_by_window(hidden_grad @ value_transposed)
        embedded_grad += view_as_column_blocks(
            scores_grad, STRIDE
        ) @ _reshape_by_window(self.current @ query)
        current_grad = queries_grad @ query.T.copy()
        current_grad += hidden_grad
        embedded_grad[:, STRIDE:] += _reshape_by_window(current_grad)

        position_grad = np.ones(
            len(embedded_grad), scores_grad.dtype
        ) @ scores_grad.reshape(WINDOW, -1, STRIDE)
        return {
            "embedding": sum_rows_by_key(
                self.windows.inputs.ravel(), _reshape_by_token(embedded_grad)
            ),
            "output": (node_ids, output_grad),
            "query": (slice(None), self.current.T @ queries_grad),
            "value": (slice(None), self.context.T @ hidden_grad),
            "distance_bias": (
                slice(None),
                np.bincount(_DISTANCE[_CAUSAL_MASK], position_grad[_CAUSAL_MASK]),
            ),
        }


def _adagrad_step(
    weights: np.ndarray,
    accumulator: np.ndarray,
    rows: np.ndarray | slice,
    gradient: np.ndarray,
) -> None:
    """Apply an in-place Adagrad update to the given rows of a parameter. May overwrite ``gradient``."""
    if isinstance(rows, slice):
        accumulator += gradient * gradient
        weights -= _SHARED_LEARNING_RATE * gradient / np.sqrt(accumulator)
        return
    squared_sums = accumulator.take(rows, axis=0)
    squared_sums += gradient * gradient
    put_rows(accumulator, rows, squared_sums)
    gradient /= np.sqrt(squared_sums, out=squared_sums)
    gradient *= -_LEARNING_RATE
    gradient += weights.take(rows, axis=0)
    put_rows(weights, rows, gradient)


class Trainer:
    """Trains a private copy of a network with Adagrad. ``squares`` holds each weight's accumulated squared gradients."""

    def __init__(self, network: Network, squares: np.ndarray) -> None:
        self.network = Network(network.tree, network.table.copy())
        self.squares = squares.copy()

    def learn(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Train for one epoch on the given texts, shuffling their windows deterministically."""
        tree = self.network.tree
        windows = self.network.windows(ids, lengths)
        model = split_params(tree, self.network.table)
        accumulators = split_params(tree, self.squares)
        for batch in windows.steps(
            np.random.default_rng(0).permutation(len(windows.inputs))
        ):
            for name, (rows, gradient) in (
                ForwardPass(tree, model, batch).gradients().items()
            ):
                _adagrad_step(model[name], accumulators[name], rows, gradient)
