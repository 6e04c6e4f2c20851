"""PCA whitening of embeddings using Golub-Kahan-Lanczos bidiagonalisation.

For the centred matrix X, the method alternates between u = Xv and v = X^T u, orthogonalising each new vector
against all earlier ones on the same side, to build XV = UB with a small bidiagonal B. The SVD of B gives
the components and their standard deviations. No covariance matrix is formed.

Each iteration is a full scan, so it processes a block of vectors (Golub, Luk and Overton, 1981) and computes
both products at once. Since u has one entry per row, it is stored implicitly as the short w with u = Xw.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import ColumnOrName
from millwright.llm.batches import to_list_array, map_slices, to_padded_matrix
from millwright.llm.staging import scratch

# X is implicitly augmented with this multiple of the identity as extra rows. This leaves the singular
# vectors unchanged but keeps w bounded when X is rank-deficient.
_DAMPING = 1e-3
# A component has converged when its residual is at most this fraction of its singular value.
_CONVERGENCE_TOLERANCE = 1e-14
# Variances below this fraction of the total are treated as rounding error.
_VARIANCE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Whitening:
    """A fitted model: row count, mean, total variance, and unit ``components`` with their standard deviations."""

    rows: int
    mean: np.ndarray
    variance: float
    components: np.ndarray
    deviations: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return np.square(self.deviations) / self.variance


def is_finite_vector(vector: ColumnOrName) -> Column:
    """Check that a vector is not null and contains no null, NaN or infinite values."""
    return F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )


def fit_whitening(
    vectors: DataFrame, components: int = 8, block: int | None = None
) -> Whitening:
    """Fit the top principal components of the ``vector`` column, in descending order of population variance.

    Null and non-finite vectors are skipped, short ones are zero-padded, duplicate rows are all counted,
    and other columns are ignored. Zero-variance directions are dropped, so empty or constant input has
    no components. Each component's largest-magnitude entry is positive, and components with equal
    variance form an arbitrary orthogonal basis of their subspace.

    ``block`` is the number of vectors per iteration and defaults to ``components``. A smaller block needs
    more but cheaper iterations, and may miss components whose variance has a multiplicity above ``block``.
    """
    if min(components, components if block is None else block) < 1:
        raise ValueError("components and block must be positive")
    with scratch(vectors.sparkSession) as store:
        valid_df = store(vectors.filter(is_finite_vector("vector")).select("vector"))
        count, dim = valid_df.agg(
            F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))
        ).first()
        if not dim:
            return Whitening(count, np.zeros(0), 0.0, np.zeros((0, 0)), np.zeros(0))
        mean = _sum_over_batches(valid_df, dim, lambda x: x.sum(axis=0)) / count
        # A second pass corrects rounding error in the mean, so that identical rows have zero variance.
        residual, sum_sq = _sum_over_batches(
            valid_df, dim, lambda x: np.sum([x - mean, np.square(x - mean)], axis=1)
        )
        mean, scatter = (
            mean + residual / count,
            (sum_sq - np.square(residual) / count).sum(),
        )
        if scatter <= _VARIANCE_TOLERANCE * sum_sq.sum():
            return Whitening(count, mean, 0.0, np.zeros((0, dim)), np.zeros(0))

        def compute_products(w: np.ndarray) -> list[np.ndarray]:
            def compute_batch_products(x: np.ndarray) -> np.ndarray:
                centred = (x - mean) / np.sqrt(scatter)
                u = centred @ w
                return np.vstack([centred.T @ u, u.T @ u])

            return np.split(
                _sum_over_batches(valid_df, dim, compute_batch_products), [dim]
            )

        variance_ratios, axes = _lanczos_svd(
            compute_products, dim, components, block or components
        )
    axes = axes[variance_ratios > _VARIANCE_TOLERANCE]
    variance_ratios = variance_ratios[variance_ratios > _VARIANCE_TOLERANCE]
    axes *= np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1)
    )
    return Whitening(
        count, mean, scatter / count, axes, np.sqrt(variance_ratios * scatter / count)
    )


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Return ``vec_id``, ``vector`` and its ``whitened`` coordinates for every row with a finite vector.

    Vectors are zero-padded to the model's dimension, and extra entries are ignored. Duplicates and rows
    with a null id are kept, other columns are ignored, and empty input returns no rows.
    """
    valid_df = vectors.filter(is_finite_vector("vector")).select(
        F.col("vec_id").cast("long"), "vector"
    )

    def project_batch(batch: pa.RecordBatch) -> tuple:
        centred = to_padded_matrix(batch["vector"], len(model.mean)) - model.mean
        coordinates = centred @ model.components.T / model.deviations
        sizes = np.full(batch.num_rows, len(model.deviations))
        return *batch.columns, to_list_array(coordinates.ravel(), sizes)

    vector_type = valid_df.schema["vector"].dataType.simpleString()
    return map_slices(
        valid_df,
        project_batch,
        f"vec_id long, vector {vector_type}, whitened array<double>",
    )


def identity_error(whitened: DataFrame) -> float:
    """Return the max absolute difference between the covariance of ``whitened`` and the identity, or 0 if empty."""
    df = whitened.select("whitened")
    count, dim = df.agg(F.count("*"), F.max(F.size("whitened"))).first()
    if not dim:
        return 0.0
    mean = _sum_over_batches(df, dim, lambda y: y.sum(axis=0)) / count
    covariance = _sum_over_batches(df, dim, lambda y: (y - mean).T @ (y - mean)) / count
    return float(np.abs(covariance - np.eye(dim)).max())


def _sum_over_batches(
    df: DataFrame, dim: int, batch_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``batch_fn`` over all Arrow batches of a vector column, pre-aggregating within each partition."""
    zero = batch_fn(np.zeros((0, dim)))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (
                batch_fn(to_padded_matrix(batch[0], dim).astype(np.float64))
                for batch in batches
            ),
            zero,
        )
        yield pa.record_batch({"entry": np.arange(total.size), "part": total.ravel()})

    sums = (
        df.mapInArrow(sum_partition, "entry long, part double")
        .groupBy("entry")
        .sum("part")
        .toArrow()
    )
    return sums.sort_by("entry")[1].to_numpy().reshape(zero.shape)


def _lanczos_svd(
    compute_products: Callable[[np.ndarray], list[np.ndarray]],
    dim: int,
    k: int,
    block: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` squared singular values and right singular vectors of a unit-norm matrix X.

    ``compute_products(w)`` must return X^T u and u^T u for u = Xw.
    """
    rng = np.random.default_rng(0)
    right = left = left_images = np.zeros((dim, 0))
    bidiagonal = np.zeros((0, 0))
    v = _extend_orthonormal_basis(rng.normal(size=(dim, block)), right, rng)
    superdiagonal = np.zeros((0, v.shape[1]))
    while True:
        w = v - left @ superdiagonal
        image, gram = compute_products(w)
        image, gram = image + _DAMPING**2 * w, gram + _DAMPING**2 * w.T @ w
        overlap = left.T @ image
        w, image, gram = (
            w - left @ overlap,
            image - left_images @ overlap,
            gram - overlap.T @ overlap,
        )
        diagonal = np.linalg.cholesky(gram, upper=True)
        w, image = (np.linalg.solve(diagonal.T, rhs.T).T for rhs in (w, image))

        right, left, left_images = map(
            np.hstack, ([right, v], [left, w], [left_images, image])
        )
        bidiagonal = np.block(
            [
                [bidiagonal, superdiagonal + overlap],
                [np.zeros(superdiagonal.T.shape), diagonal],
            ]
        )
        left_rotation, values, right_rotation = np.linalg.svd(bidiagonal)
        remainder = image - right @ (right.T @ image)
        residuals = np.linalg.norm(
            remainder @ left_rotation[-len(diagonal) :, :k], axis=0
        )
        if (
            len(values) == dim
            or len(values) >= k
            and all(residuals <= _CONVERGENCE_TOLERANCE * values[:k])
        ):
            return np.square(values[:k]) - _DAMPING**2, right_rotation[:k] @ right.T

        v = _extend_orthonormal_basis(remainder, right, rng)
        superdiagonal = np.zeros((len(values), v.shape[1]))
        superdiagonal[-len(diagonal) :] = image.T @ v


def _extend_orthonormal_basis(
    columns: np.ndarray, basis: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return unit vectors that extend ``basis`` to span ``columns``, replacing dependent columns with random ones."""
    dim, initial_size = basis.shape
    target_size = min(dim, initial_size + columns.shape[1])
    candidates = list(columns.T)
    while basis.shape[1] < target_size:
        column = candidates.pop(0) if candidates else rng.normal(size=dim)
        first_pass = column - basis @ (basis.T @ column)
        second_pass = first_pass - basis @ (basis.T @ first_pass)
        if np.linalg.norm(second_pass) > np.linalg.norm(first_pass) / 2:
            basis = np.column_stack([basis, second_pass / np.linalg.norm(second_pass)])
    return basis[:, initial_size:]
