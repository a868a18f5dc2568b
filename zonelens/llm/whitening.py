"""Whitens vectors: turns them so that their components are uncorrelated, and scales each to variance one.

The components come from Golub-Kahan-Lanczos bidiagonalisation. With X the centred vectors as
rows, it builds two sets of orthonormal vectors: short ones v, and long ones u with one number for each
row. Xv gives the next u and Xᵀu the next v, and in these bases X is a small bidiagonal
matrix, whose singular values and vectors yield the deviations and the components. Each u is X times some short
vector w, so only w is kept; a task recomputes its part of u from its own rows. One scan
of the rows therefore serves both products and the dot products with all earlier u.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelens.session import materialize

# Directions with less than this part of the largest deviation count as constant.
CONSTANT = 1e-10
# Part of the largest singular value below which a residual is rounding error.
ROUNDING = 1e-14
ROWS_IN_BLOCK = 4096


@dataclass
class Whitening:
    """``mean`` of the vectors; unit ``components`` as rows, by falling ``deviations``; ``explained``, their shares of the whole variance; ``count`` of vectors."""

    mean: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    count: int

    def of(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ (self.components / self.deviations[:, None]).T


def usable(vector: str) -> Column:
    """Whether a vector is neither null nor empty and holds neither nulls nor non-finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def _matrix(arrays: pa.Array) -> np.ndarray:
    return arrays.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(arrays), -1)


def _blocks(vectors: DataFrame, vector: str) -> DataFrame:
    """The vectors as stored matrices of up to ``ROWS_IN_BLOCK`` rows."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS_IN_BLOCK):
                yield pa.record_batch({"rows": pa.array([_matrix(batch.column(0).slice(at, ROWS_IN_BLOCK)).tobytes()], pa.binary())})

    return materialize(vectors.select(vector).mapInArrow(packed, "rows binary"), "blocks")


def _summed(blocks: DataFrame, width: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of ``of(rows)``, which gives equally many numbers for each block."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                own = of(np.frombuffer(block.as_buffer()).reshape(-1, width))
                total = own if total is None else total + own
        if total is not None:
            yield pa.record_batch({"at": np.arange(len(total)), "total": total})

    sums = blocks.mapInArrow(partial, "at long, total double").groupBy("at").agg(F.sum("total")).collect()
    return np.array([total for _, total in sorted(sums)])


def fit_whitening(vectors: DataFrame, components: int, vector: str = "embedding") -> tuple[Whitening, DataFrame]:
    """The first ``components`` components of all ``vectors``, and the vectors as stored blocks, for ``identity_error``.

    All vectors must be ``usable`` and of one length. Directions in which they do not vary
    give no component, so there may be fewer. The driver handles some short vectors only.
    """
    width = (vectors.select(F.size(vector)).first() or [0])[0]
    blocks = _blocks(vectors, vector)
    first = _summed(blocks, width, lambda x: np.append(x.sum(axis=0), len(x)))
    if not len(first):
        return Whitening(np.zeros(width), np.zeros((0, width)), np.zeros(0), np.zeros(0), 0), blocks
    count = int(first[-1])
    mean = first[:-1] / count
    whole = _summed(blocks, width, lambda x: np.array([((x - mean) ** 2).sum()]))[0]
    turned, singular = _bidiagonalised(blocks, width, mean, components, np.sqrt(whole))
    kept = singular > CONSTANT * max(singular.max(initial=0), np.finfo(float).tiny)
    kept &= np.arange(len(kept)) < components
    singular = singular[kept]
    return Whitening(mean, turned[kept], singular / np.sqrt(count), singular ** 2 / whole if whole else singular, count), blocks


def _bidiagonalised(blocks: DataFrame, width: int, mean: np.ndarray, components: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors (as rows) and singular values of the centred rows, the largest first and exact to rounding."""
    rng = np.random.default_rng(0)
    v, w, back = np.zeros((0, width)), np.zeros((0, width)), np.zeros((0, width))  # back: Xᵀu of each u
    diagonal, above = [], []

    def orthogonal(new: np.ndarray) -> np.ndarray:
        for _ in range(2):
            new = new - v.T @ (v @ new)
        return new

    def times(new: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
        """X ``new`` made orthogonal to all u so far: what is left of ``new``, and the length and Xᵀ of its product."""

        def products(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            u = centred @ new
            return np.concatenate([[u @ u], centred.T @ u, (centred @ w.T).T @ u])

        while True:
            found = _summed(blocks, width, products)
            square, returned, shared = found[0], found[1:width + 1], found[width + 1:]
            left = square - shared @ shared
            new, returned = new - shared @ w, returned - shared @ back
            # After much cancellation the rest is not yet orthogonal.
            if left > 0.5 * square or square <= (ROUNDING * scale) ** 2:
                return new, np.sqrt(max(left, 0.0)), returned

    direction = rng.normal(size=width)
    direction /= np.linalg.norm(direction)
    while True:
        v = np.vstack([v, direction])
        new = direction - above[-1] * w[-1] if above else direction
        new, length, returned = times(new)
        if length <= ROUNDING * scale:
            # The rows lie in fewer dimensions: this direction adds no further u.
            new, length, returned = np.zeros(width), 0.0, np.zeros(width)
        else:
            new, returned = new / length, returned / length
        w, back = np.vstack([w, new]), np.vstack([back, returned])
        diagonal.append(length)

        rest = orthogonal(returned)
        step = np.linalg.norm(rest)
        left, singular, right = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1))
        settled = step * np.abs(left[-1, :components]).max() <= ROUNDING * scale and len(v) > components and step > ROUNDING * scale
        if len(v) == width or settled:
            return right @ v, singular
        if step <= ROUNDING * scale:
            # Equal deviations split the space; go on in a part not seen yet.
            rest, step = orthogonal(rng.normal(size=width)), 0.0
        above.append(step)
        direction = orthogonal(rest / np.linalg.norm(rest))
        direction /= np.linalg.norm(direction)


def whitened_column(vector: str, fitted: Whitening) -> Column:
    """The whitened components of each vector; null for a null vector."""

    @F.arrow_udf("array<double>")
    def whitened(vectors: pa.Array) -> pa.Array:
        out = np.full((len(vectors), len(fitted.deviations)), np.nan)
        there = vectors.is_valid().to_numpy(zero_copy_only=False)
        if there.any():
            out[there] = fitted.of(_matrix(vectors.drop_null()))
        return pa.array([row if ok else None for row, ok in zip(out, there)], pa.list_(pa.float64()))

    return whitened(vector)


def identity_error(blocks: DataFrame, fitted: Whitening) -> float:
    """The largest entry by which the covariance of the whitened vectors differs from the identity."""
    width, k = len(fitted.mean), len(fitted.deviations)
    if not k:
        return 0.0

    def moments(rows: np.ndarray) -> np.ndarray:
        own = fitted.of(rows)
        return np.append((own.T @ own).ravel(), own.sum(axis=0))

    found = _summed(blocks, width, moments) / fitted.count
    return float(np.abs(found[:k * k].reshape(k, k) - np.outer(found[k * k:], found[k * k:]) - np.eye(k)).max())
