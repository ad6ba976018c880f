"""Whitening of embeddings: components without correlation, each of variance one.

Tasks add up the vectors' centred scatter, a matrix as wide as one vector. Cholesky's method
with pivoting writes it as the product of a triangular factor and its transpose. One-sided
Jacobi rotations then make the factor's columns orthogonal. Their lengths give the eigenvalues, and
the columns themselves, at length one, the components. The scatter isn't diagonalised itself, so
small eigenvalues keep their precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyback.sources.store import stored

COMPONENTS = 32
#: Rows whose products are added up at once.
PIECE_ROWS = 8_192
#: Columns count as orthogonal from this cosine on.
ORTHOGONAL = 1e-15
MOST_SWEEPS = 60


def triangular(scatter: np.ndarray) -> np.ndarray:
    """A factor L of a symmetric matrix without negative eigenvalues: scatter = L @ L.T.

    Each step takes the row with the most left on the diagonal, so L is triangular once its rows are
    put in that order. It has a column for each step until nothing is left but rounding.
    """
    rest, factor = scatter.astype(float), []
    least = np.finfo(float).eps * len(scatter) * max(np.diag(rest).max(initial=0), 0)
    for _ in range(len(rest)):
        at = int(np.diag(rest).argmax())
        if rest[at, at] <= least:
            break
        column = rest[:, at] / np.sqrt(rest[at, at])
        factor.append(column)
        rest = rest - np.outer(column, column)
        rest[at, :] = rest[:, at] = 0
    return np.array(factor).reshape(len(factor), len(scatter)).T


def orthogonal(factor: np.ndarray) -> np.ndarray:
    """The factor with its columns rotated, two at a time, until each is orthogonal to all others.

    In each round every column has another partner, so a round's pairs turn together.
    """
    columns = factor.copy()
    count = columns.shape[1]
    seats = list(range(count + count % 2))  # a seat too many stands for no partner
    for _ in range(MOST_SWEEPS):
        turned = False
        for _ in range(len(seats) - 1):
            pairs = [sorted(p) for p in zip(seats[: len(seats) // 2], reversed(seats[len(seats) // 2 :]), strict=True) if max(p) < count]
            seats = [seats[0], seats[-1], *seats[1:-1]]
            if not pairs:
                continue
            one, two = np.array(pairs).T
            a, b = columns[:, one], columns[:, two]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            skew = np.abs(ab) > ORTHOGONAL * np.sqrt(aa * bb)
            if not skew.any():
                continue
            turned = True
            half = (bb - aa) / np.where(skew, 2 * ab, 1)
            tangent = np.where(skew, np.where(half < 0, -1, 1) / (np.abs(half) + np.hypot(1, half)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, one], columns[:, two] = cosine * (a - tangent * b), cosine * (b + tangent * a)
        if not turned:
            break
    return columns


def eigen(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero, falling, and their unit eigenvectors as columns."""
    columns = orthogonal(triangular(scatter))
    values = (columns * columns).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    order = order[values[order] > 0]
    return values[order], columns[:, order] / np.sqrt(values[order])


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width).astype(float)


def pieces(batches: Iterable[pa.RecordBatch], rows: int = PIECE_ROWS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def products(batches: Iterable[pa.RecordBatch], mean: np.ndarray, axes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Over a task's vectors, less the mean and turned to the axes: sums, and sums of products of each two."""
    width = axes.shape[1]
    sums, scatter = np.zeros(width), np.zeros((width, width))
    for piece in pieces(batches):
        centred = (matrix(piece["vector"], len(mean)) - mean) @ axes
        sums += centred.sum(axis=0)
        scatter += centred.T @ centred
    low, high = np.triu_indices(width)
    places = np.concatenate([np.full(width, -1), low]), np.concatenate([np.arange(width), high])
    yield pa.RecordBatch.from_arrays([*map(pa.array, places), pa.array(np.concatenate([sums, scatter[low, high]]))], ["low", "high", "total"])


def covariance(vectors: DataFrame, count: int, mean: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The covariance (divisor: count) of the vectors turned to the axes."""
    parts = vectors.select("vector").mapInArrow(partial(products, mean=mean, axes=axes), "low long, high long, total double")
    found = parts.groupBy("low", "high").agg(F.sum("total").alias("total")).toArrow()  # a number for each two axes
    low, high, total = (found[c].to_numpy() for c in ("low", "high", "total"))
    width = axes.shape[1]
    sums, scatter = np.zeros(width), np.zeros((width, width))
    sums[high[low < 0]] = total[low < 0]
    scatter[low[low >= 0], high[low >= 0]] = scatter[high[low >= 0], low[low >= 0]] = total[low >= 0]
    return (scatter - np.outer(sums, sums) / count) / count


@dataclass(frozen=True)
class Whitening:
    """How to whiten: subtract the mean, then multiply by the weights, a column for each component.

    count is the number of vectors it was fitted on, and sums their sum. explained is each component's share of the whole
    variance, and identity_error how far the whitened vectors' covariance is from the identity, at most.
    """

    count: int
    sums: np.ndarray
    weights: np.ndarray
    explained: np.ndarray
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.weights


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on all rows of vectors, whose `vector` holds numbers only, equally many in each row.

    There are as many components as asked for, or fewer if the vectors vary in fewer directions:
    none for equal vectors or an empty table.
    """
    each = vectors.select(F.posexplode("vector").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("sum"), F.count("*").alias("n"))
    rows = each.orderBy("at").collect()  # a row for each dimension
    if len({r.n for r in rows}) > 1:
        raise ValueError("vectors differ in length")
    count, sums = (rows[0].n if rows else 0), np.array([r["sum"] for r in rows])
    mean = sums / max(count, 1)
    whole = covariance(vectors, count, mean, np.eye(len(mean))) if count else np.zeros((0, 0))
    values, axes = eigen(whole)
    values, axes = values[:components], axes[:, :components]
    weights = axes / np.sqrt(values)
    error = np.abs(covariance(vectors, count, mean, weights) - np.eye(len(values))).max() if len(values) else 0.0
    return Whitening(count, sums, weights, values / np.trace(whole) if count else values, float(error))


def usable(vector: Column) -> Column:
    """Whether a vector has entries, and all are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def whitened_rows(batches: Iterable[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    """Each vector's place along every component, and its distance from the mean.

    The distance is the sum of squares of count * vector - sums, which whole numbers keep exact. It is null
    where it doesn't fit a long.
    """
    width = model.weights.shape[1]
    sums = np.array([int(s) for s in model.sums], np.int64)
    for piece in pieces(batches):
        vectors = matrix(piece["vector"], len(sums))
        rough = ((model.count * vectors - model.sums) ** 2).sum(axis=1)
        exact = ((model.count * vectors.astype(np.int64) - sums) ** 2).sum(axis=1)
        distance = pa.array(exact, mask=rough > 2.0**62)
        rows = np.repeat(np.arange(len(vectors)), width)
        columns = [piece["vec_id"].take(pa.array(rows)), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(vectors))), distance.take(pa.array(rows))]
        columns += [pa.array(model.whitened(vectors).reshape(-1)), pa.array(np.tile(model.explained, len(vectors)))]
        yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "deviation", "whitened", "explained"])


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All usable embeddings, in steps of 1/64 for exact sums, along their COMPONENTS strongest components."""
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet").where(usable(F.col("embedding")))
    edge = float(1 << 52)  # steps beyond this can't be told apart
    steps = F.transform("embedding", lambda c: (F.floor(F.greatest(F.least(c.cast("double") * 64, F.lit(edge)), F.lit(-edge))) + 1_000_000).cast("long"))
    vectors = stored(embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), steps.alias("vector")))
    model = fit_whitening(vectors)
    rows = vectors.mapInArrow(partial(whitened_rows, model=model), "vec_id long, component int, deviation long, whitened double, explained double")
    return rows.select(
        "vec_id", "component", F.lit(model.count).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(model.identity_error).alias("identity_error")
    )
