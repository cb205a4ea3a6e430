"""The market factor of one-minute gains, computed as the leading singular vector of the minute-by-symbol matrix."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.models.arrays import sparse_to_dense, sum_over_batches
from wickline.models.correlation import materialize_minute_gains
from wickline.operators.blocks import Blocks
from wickline.storage.scratch import materialize

# Up to this many symbols, the Gram matrix (8 MB) is aggregated in one pass and decomposed directly.
MAX_DIRECT_SYMBOLS = 1_024

# With a 1% gap between singular values, this residual keeps the vector's error within 0.0005.
RESIDUAL_TOLERANCE = 1e-5


def _batch_gram_matrix(width: int, batch: pa.RecordBatch) -> np.ndarray:
    values, _ = sparse_to_dense(batch["entries"], width)
    return values.T @ values


def _solve_eigenpair_direct(
    gains: DataFrame, symbols: pa.Table
) -> tuple[float, DataFrame]:
    """Compute the leading eigenvalue and eigenvector directly. The Gram matrix must fit in memory."""
    spark, width = gains.sparkSession, len(symbols)
    symbol_lookup = spark.createDataFrame(
        symbols.append_column("column", pa.array(np.arange(width)))
    )
    minute_vectors = (
        gains.join(F.broadcast(symbol_lookup), "symbol")
        .groupBy("start_time")
        .agg(F.expr("collect_list(struct(column, ticks / length)) AS entries"))
    )
    gram = sum_over_batches(
        minute_vectors, partial(_batch_gram_matrix, width), width * width
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram.reshape(width, width))
    loadings = (
        eigenvectors[:, -1] if eigenvectors[:, -1].sum() >= 0 else -eigenvectors[:, -1]
    )
    return float(eigenvalues[-1]), spark.createDataFrame(
        symbols.append_column("loading", pa.array(loadings))
    )


def _rayleigh_ritz(
    vectors: DataFrame, basis_columns: list[str]
) -> tuple[float, np.ndarray]:
    """Return the maximum Rayleigh quotient in the span of ``basis_columns``, and its unit vector's coefficients."""
    dot_products = [
        f"sum({a} * {b}{suffix})"
        for suffix in ("", "_image")
        for a in basis_columns
        for b in basis_columns
    ]
    gram, projected = np.array(vectors.selectExpr(*dot_products).first()).reshape(
        2, len(basis_columns), len(basis_columns)
    )
    scale = 1 / np.sqrt(np.maximum(gram.diagonal(), np.finfo(float).tiny))
    gram_eigenvalues, gram_eigenvectors = np.linalg.eigh(gram * scale * scale[:, None])
    is_independent = gram_eigenvalues > 1e-12
    basis = (
        scale[:, None]
        * gram_eigenvectors[:, is_independent]
        / np.sqrt(gram_eigenvalues[is_independent])
    )
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ projected @ basis)
    return float(eigenvalues[-1]), basis @ eigenvectors[:, -1]


def _solve_eigenpair_iterative(
    gains: DataFrame, symbols: DataFrame
) -> tuple[float, DataFrame]:
    """Compute the leading eigenvalue and eigenvector iteratively, for any number of symbols.

    The gains stay partitioned by symbol and by minute, so each iteration shuffles only vectors.
    """
    symbol_blocks = Blocks.plan(gains, ["symbol"], "start_time")
    minute_blocks = Blocks.plan(gains, ["start_time"], "symbol")
    with symbol_blocks.joins_to(gains) as join_on_symbol, minute_blocks.joins_to(
        gains
    ) as join_on_minute:

        def with_matvec(vectors: DataFrame, column: str) -> DataFrame:
            weighted_gains = join_on_symbol(
                vectors.selectExpr("symbol", f"{column} / length AS weight")
            )
            factor = weighted_gains.groupBy("start_time").agg(
                F.expr("sum(ticks * weight) AS factor")
            )
            product = (
                join_on_minute(factor)
                .groupBy("symbol")
                .agg(F.expr("sum(ticks * factor) AS image"))
            )
            joined = vectors.join(product, "symbol").withColumn(
                f"{column}_image", F.expr("image / length")
            )
            return materialize(joined.drop("image"), "factor")

        return _run_lobpcg(symbols, with_matvec)


def _run_lobpcg(symbols: DataFrame, with_matvec: Callable) -> tuple[float, DataFrame]:
    """Run LOBPCG on vectors stored as DataFrame columns. ``with_matvec`` adds a column's matrix-vector product."""
    # Use a pseudo-random initial vector so that symmetry cannot make it orthogonal to the solution.
    vectors = with_matvec(
        symbols.withColumn("loading", F.expr("1 + xxhash64(symbol) / power(2, 63)")),
        "loading",
    )
    basis_columns = ["loading"]
    # The loop terminates because the Rayleigh quotient is bounded and grows by about the squared residual each iteration.
    while True:
        eigenvalue, coefficients = _rayleigh_ritz(vectors, basis_columns)
        updates = {}
        for suffix in ("", "_image"):
            terms = [
                f"{coefficient!r}D * {column}{suffix}"
                for coefficient, column in zip(coefficients.tolist(), basis_columns)
            ]
            updates[f"loading{suffix}"] = F.expr(" + ".join(terms))
            updates[f"step{suffix}"] = F.expr(" + ".join(["0D", *terms[1:]]))
        vectors = vectors.withColumns(updates).withColumn(
            "residual", F.col("loading_image") - eigenvalue * F.col("loading")
        )
        residual_norm, loading_sum = vectors.selectExpr(
            "sqrt(sum(residual * residual))", "sum(loading)"
        ).first()
        if residual_norm <= RESIDUAL_TOLERANCE * eigenvalue:
            return eigenvalue, vectors.withColumn(
                "loading", F.col("loading") * (1 if loading_sum >= 0 else -1)
            )
        vectors, basis_columns = with_matvec(vectors, "residual"), [
            "loading",
            "residual",
            "step",
        ]


def compute_market_factor(
    candles: DataFrame, min_candles: int = 30, direct_symbols: int = MAX_DIRECT_SYMBOLS
) -> DataFrame:
    """Compute each symbol's ``loading`` on the market factor and the fraction of total variation ``explained``.

    Each symbol's gains are scaled to unit norm without centring, and missing minutes count as zero gain.
    With more than ``direct_symbols`` symbols, an iterative solver runs until convergence. If the two leading
    factors are tied, the result may be any linear combination of them.
    """
    gains = materialize_minute_gains(candles)
    symbols = (
        gains.groupBy("symbol")
        .agg(
            F.count("*").alias("candles"), F.expr("sqrt(sum(ticks * ticks)) AS length")
        )
        .filter(f"candles >= {min_candles} AND length > 0")
    )
    num_symbols = symbols.count()
    if num_symbols == 0:
        return symbols.selectExpr(
            "symbol", "candles", "0D AS explained", "0D AS loading"
        )
    eigenvalue, loadings = (
        _solve_eigenpair_direct(gains, symbols.toArrow())
        if num_symbols <= direct_symbols
        else _solve_eigenpair_iterative(gains, symbols)
    )
    return loadings.select(
        "symbol",
        "candles",
        F.lit(eigenvalue / num_symbols).alias("explained"),
        "loading",
    )
