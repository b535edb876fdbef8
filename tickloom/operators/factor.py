"""The market factor, computed as the first principal component of all symbols' returns.

The matrix of standardized returns stays distributed, one row per symbol, and no symbols-by-symbols matrix is built.
The eigensolver works in the time dimension instead: each iteration sends the tasks a few vectors with one value
per slot and sums the partial products in Spark. Vector size depends only on the number of slots and is validated.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import round_for_comparison
from tickloom.operators.ranking import top_ranked
from tickloom.operators.returns import FLAT_DEVIATION, return_histories, return_matrix
from tickloom.workspace import materialize

# Maximum number of values sent to the tasks per iteration. Covers 38 years of continuous five-minute slots.
MAX_TRANSFERRED_VALUES = 4_000_000

_VECTORS_PER_PASS = 16
_MAX_PASSES = 500
_TOLERANCE = 1e-11


def market_factor_loadings(ticks: DataFrame, min_slots: int = 50) -> DataFrame:
    """Compute each symbol's factor ``loading`` and the factor's explained variance ratio, ``explained_share``.

    The loadings form a unit vector whose largest-magnitude entry is positive. Missing returns are mean-imputed.
    """
    is_eligible = (F.col("slot_count") >= min_slots) & (
        F.col("deviation") > FLAT_DEVIATION
    )
    histories = materialize(return_histories(ticks).filter(is_eligible))
    slot_counts = (
        histories.select(F.explode("slots").alias("slot"))
        .groupBy("slot")
        .count()
        .toArrow()
    )
    slots = np.sort(slot_counts["slot"].to_numpy())
    if len(slots) == 0:
        return histories.select(
            "symbol", F.lit(0.0).alias("loading"), F.lit(0.0).alias("explained_share")
        )
    if len(slots) > MAX_TRANSFERRED_VALUES:
        raise ValueError(
            f"the ticks span {len(slots)} slots, and at most {MAX_TRANSFERRED_VALUES} are supported"
        )

    eigenvalue, factor = _top_eigenpair(
        lambda vectors: _gram_product(histories, slots, vectors), len(slots)
    )

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for symbols, z_scores in _iter_z_scores(batches, slots):
            yield pa.record_batch(
                {"symbol": symbols, "loading": z_scores @ factor / np.sqrt(eigenvalue)}
            )

    loadings = histories.mapInArrow(compute_loadings, "symbol string, loading double")
    sign = loadings.agg(
        F.signum(
            top_ranked(round_for_comparison(F.abs("loading")), "loading")["loading"]
        )
    ).scalar()
    # A symbol's standardized returns have a mean square of one, so the trace is the number of returns.
    explained_share = float(eigenvalue / slot_counts["count"].to_numpy().sum())
    return loadings.withColumns(
        {"loading": sign * F.col("loading"), "explained_share": F.lit(explained_share)}
    )


def _iter_z_scores(
    batches: Iterator[pa.RecordBatch], slots: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield symbols and their standardized returns in chunks of bounded size."""
    chunk_size = MAX_TRANSFERRED_VALUES // len(slots)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            mean, stddev = (
                chunk[name].to_numpy()[:, None] for name in ("mean", "deviation")
            )
            yield chunk["symbol"], np.nan_to_num(
                (return_matrix(chunk, slots) - mean) / stddev
            )


def _gram_product(
    histories: DataFrame, slots: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Compute ``Z Z' vectors``, where Z is the slots-by-symbols matrix of standardized returns."""
    vector_cols = [f"vector_{index}" for index in range(vectors.shape[1])]

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(vectors)
        for _, z_scores in _iter_z_scores(batches, slots):
            product += z_scores.T @ (z_scores @ vectors)
        yield pa.record_batch(
            [slots, *np.ascontiguousarray(product.T)], ["slot", *vector_cols]
        )

    schema = ", ".join(["slot bigint", *(f"{name} double" for name in vector_cols)])
    totals = (
        histories.mapInArrow(multiply_partition, schema)
        .groupBy("slot")
        .sum(*vector_cols)
        .toArrow()
        .sort_by("slot")
    )
    return np.column_stack(totals.columns[1:])


def _top_eigenpair(
    matmul: Callable[[np.ndarray], np.ndarray], size: int
) -> tuple[float, np.ndarray]:
    """Return the largest eigenvalue and its unit eigenvector for the symmetric matrix applied by ``matmul``.

    The subspace is expanded with the residuals of its top Ritz vectors, taking far fewer passes than power iteration.
    """
    block_size = min(_VECTORS_PER_PASS, size, MAX_TRANSFERRED_VALUES // size)
    basis = products = np.empty((size, 0))
    directions = np.random.default_rng(0).standard_normal((size, block_size))
    for _ in range(_MAX_PASSES):
        new_vectors = np.linalg.qr(np.hstack([basis, directions])).Q[
            :, basis.shape[1] :
        ]
        basis = np.hstack([basis, new_vectors])
        products = np.hstack([products, matmul(new_vectors)])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ products)
        eigenvalues = eigenvalues[::-1]
        top_vectors = eigenvectors[:, ::-1][:, : 4 * block_size]
        basis = basis @ top_vectors
        products = products @ top_vectors
        directions = (
            products[:, :block_size] - basis[:, :block_size] * eigenvalues[:block_size]
        )
        if np.linalg.norm(directions[:, 0]) <= _TOLERANCE * eigenvalues[0]:
            return eigenvalues[0], basis[:, 0]
    raise ArithmeticError(f"the factor did not converge in {_MAX_PASSES} passes")
