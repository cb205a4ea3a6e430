"""Batched operations on small matrices, laid out so that NumPy's inner loops run over long rows."""

import numpy as np

_SAFE_EXPONENT = 30


def exponentiate_in_place(scores: np.ndarray) -> np.ndarray:
    """Convert scores to unnormalized softmax weights in place and return the column sums. Row 0 must not be masked."""
    if (
        scores.max(initial=0) > _SAFE_EXPONENT
        or scores[0].min(initial=0) < -_SAFE_EXPONENT
    ):
        scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    return np.ones(len(scores), scores.dtype) @ scores


def view_as_column_blocks(matrix: np.ndarray, block_width: int) -> np.ndarray:
    """Return a view of ``matrix`` as a stack of matrices with ``block_width`` columns each."""
    return matrix.reshape(len(matrix), -1, block_width).swapaxes(0, 1)


def matmul_hstack(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two stacks of matrices and concatenate the products horizontally."""
    num_blocks, _, block_width = right.shape
    products = np.empty((left.shape[1], num_blocks * block_width), left.dtype)
    np.matmul(left, right, out=view_as_column_blocks(products, block_width))
    return products


def put_rows(target: np.ndarray, row_indices: np.ndarray, values: np.ndarray) -> None:
    """Assign ``target[row_indices] = values``, copying whole rows. The arrays must be contiguous and share a dtype."""
    row_dtype = f"V{target.strides[0]}"
    target.reshape(-1).view(row_dtype).put(
        row_indices, values.reshape(-1).view(row_dtype)
    )


def sum_rows_by_key(
    keys: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the sum of each key's rows. A complex view sums two columns at a time."""
    order = keys.argsort(kind="stable")
    keys = keys.take(order)
    complex_rows = rows.take(order, axis=0).view(np.result_type(rows, np.complex64))
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys.take(group_starts).astype(np.intp), np.add.reduceat(
        complex_rows, group_starts
    ).view(rows.dtype)


def sum_matrix_runs(matrices: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each run of consecutive matrices in a stack. Optimized for inputs where most runs have length 1."""
    starts = lengths.cumsum() - lengths
    sums = matrices.take(starts, axis=0)
    long_runs = np.flatnonzero(lengths > 1)
    for run, start, length in zip(
        long_runs.tolist(), starts[long_runs].tolist(), lengths[long_runs].tolist()
    ):
        np.add.reduce(matrices[start : start + length], out=sums[run])
    return sums
