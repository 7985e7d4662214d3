"""Whiten embedding vectors: project them on their main directions, each scaled to variance one.

The directions are eigenvectors of the covariance, found by subspace iteration. The
covariance matrix itself is never built. The vectors are stored once as blocks of exact
integers, and each pass over them multiplies the covariance with a narrow basis.

1. A few Lanczos passes tell where the spectrum begins.
2. A Chebyshev polynomial of the covariance, evaluated by its recurrence with one pass for
   each degree, damps everything between there and the basis' smallest eigenvalue.
3. QR and a Rayleigh-Ritz step give the best eigenpairs inside the basis.

Steps 2 and 3 repeat until the residual of every wanted pair certifies its direction.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasescope.session import stored

BLOCKS = "ids array<long>, vectors binary"
BLOCK_BYTES = 4 << 20
#: Directions iterated beside the wanted ones; they widen the gap to the damped part.
SPARE = 24
LANCZOS_STEPS = 10
#: Highest degree of one filter, and how much more than the weakest wanted direction it may raise the strongest.
DEGREE, MAX_SPREAD = 10, 1e8
#: Accepted angle between a direction and the true one, and the residual that rounding leaves (times the top eigenvalue).
ANGLE, ROUNDING = 1e-12, 1e-14
MAX_ROUNDS = 200


@dataclass
class Whitening:
    """Eigenpairs of the covariance, strongest first, and what centring needs: the vectors' number and exact sums."""

    n: int
    sums: np.ndarray
    trace: float
    values: np.ndarray
    vectors: np.ndarray

    def centred(self, data: bytes) -> np.ndarray:
        """n times the distance of each vector from the mean, exact."""
        return self.n * np.frombuffer(data, dtype="<i8").reshape(-1, len(self.sums)) - self.sums

    def project(self, centred: np.ndarray) -> np.ndarray:
        return centred / self.n @ (self.vectors / np.sqrt(self.values))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column("vector")
        width = len(vectors[0]) if len(batch) else 1
        step = max(1, BLOCK_BYTES // (8 * width))
        for start in range(0, len(batch), step):
            part = vectors.slice(start, step)
            ids = batch.column("vec_id").slice(start, step)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), pa.concat_arrays([ids])),
                 pa.array([part.flatten().to_numpy().astype("<i8").tobytes()])], names=["ids", "vectors"])


def _summed(blocks: DataFrame, width: int, partial: Callable[[bytes], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of a matrix with ``width`` columns. Tasks add up their own blocks first."""
    names = [f"c{j}" for j in range(width)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for data in batch.column("vectors"):
                own = partial(data.as_py())
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *(pa.array(c) for c in total.T.copy())],
                                             names=["row", *names])

    kind = "long" if partial(b"").dtype.kind == "i" else "double"
    rows = blocks.select("vectors").mapInArrow(add, ", ".join(["row long", *(f"{name} {kind}" for name in names)]))
    rows = rows.groupBy("row").agg(*(F.sum(name).alias(name) for name in names)).toPandas().sort_values("row")
    return rows[names].to_numpy()


def _covariance_times(blocks: DataFrame, n: int, sums: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that multiplies the covariance with a matrix in one pass over the blocks."""
    frame = Whitening(n, sums, 0.0, np.empty(0), np.empty(0))

    def times(basis: np.ndarray) -> np.ndarray:
        def partial(data: bytes) -> np.ndarray:
            centred = frame.centred(data) / n
            return centred.T @ (centred @ basis) / n

        return _summed(blocks, basis.shape[1], partial)

    return times


def lower_end(times: Callable[[np.ndarray], np.ndarray], start: np.ndarray) -> float:
    """A value at or just below the smallest eigenvalue, from a few Lanczos steps."""
    basis, diagonal, beside = [start / np.linalg.norm(start)], [], []
    for _ in range(min(len(start), LANCZOS_STEPS)):
        image = times(basis[-1][:, None])[:, 0]
        diagonal.append(float(image @ basis[-1]))
        for _ in range(2):
            image -= np.array(basis).T @ (np.array(basis) @ image)
        beside.append(float(np.linalg.norm(image)))
        if beside[-1] <= 1e-10 * max(diagonal):
            break
        basis.append(image / beside[-1])
    ritz, inside = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, float(ritz[0] - beside[-1] * abs(inside[-1, 0])))


def damped(times: Callable[[np.ndarray], np.ndarray], basis: np.ndarray, image: np.ndarray, low: float, high: float,
           degree: int) -> np.ndarray:
    """A Chebyshev polynomial of the covariance, applied to the basis; small between low and high, steep above.

    image is the covariance times the basis."""
    centre, half = (low + high) / 2, (high - low) / 2
    before, now = basis, (image - centre * basis) / half
    for _ in range(degree - 1):
        before, now = now, 2 * (times(now) - centre * now) / half - before
    return now


def eigenpairs(times: Callable[[np.ndarray], np.ndarray], dims: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues with their unit eigenvectors, certified by their residuals."""
    draw = np.random.default_rng(1)
    low = lower_end(times, draw.standard_normal(dims)) if dims > count + SPARE else 0.0
    basis = draw.standard_normal((dims, min(dims, count + SPARE)))
    for _ in range(MAX_ROUNDS):
        basis = np.linalg.qr(basis)[0]
        image = times(basis)
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residual = np.linalg.norm(image - basis * values, axis=0)[:count]
        gap = np.full(len(values) + 1, np.inf)
        gap[1:-1] = values[:-1] - values[1:]
        gap = np.minimum(gap[:-1], gap[1:])[:count]
        if np.all(residual <= np.maximum(ANGLE * gap, ROUNDING * np.sqrt(dims) * values[0])):
            return values[:count], basis[:, :count]
        high = max(values[-1], low + 1e-6 * values[0])
        steep = np.arccosh(np.maximum(1, (2 * values[[0, count - 1]] - low - high) / (high - low)))
        degree = int(np.clip(np.log(MAX_SPREAD) / max(steep[0] - steep[1], 1e-9), 2, DEGREE))
        basis = damped(times, basis, image, low, high, degree)
    raise ArithmeticError(f"no certified directions after {MAX_ROUNDS} rounds")


def fit(blocks: DataFrame, components: int) -> Whitening | None:
    """Learn the whitening from stored blocks; None without vectors. Only sums as long as a vector reach the driver."""
    n = blocks.agg(F.sum(F.size("ids"))).first()[0]
    if not n:
        return None
    dims = int(blocks.select(F.length("vectors") / 8 / F.size("ids")).first()[0])
    sums = _summed(blocks, 1, lambda data: np.frombuffer(data, dtype="<i8").reshape(-1, dims).sum(axis=0)[:, None])[:, 0]
    frame = Whitening(n, sums, 0.0, np.empty(0), np.empty(0))
    trace = float(_summed(blocks, 1, lambda data: ((frame.centred(data) / n) ** 2).sum(axis=0)[:, None] / n).sum())
    if not trace:
        return Whitening(n, sums, trace, np.empty(0), np.empty((dims, 0)))
    values, vectors = eigenpairs(_covariance_times(blocks, n, sums), dims, min(components, dims))
    real = values > 1e-12 * values[0]
    return Whitening(n, sums, trace, values[real], vectors[:, real])


def _squares(centred: np.ndarray) -> list[Decimal]:
    """Exact sums of squares; those that could pass 64 bits are added up as Python integers."""
    large = (centred.astype(float) ** 2).sum(axis=1) > 2.0 ** 62
    with np.errstate(over="ignore"):
        out = [Decimal(v) for v in (centred * centred).sum(axis=1).tolist()]
    for i in np.flatnonzero(large).tolist():
        out[i] = Decimal(sum(v * v for v in centred[i].tolist()))
    return out


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """One row for each vector: vec_id, n, deviation, whitened, explained, identity_error.

    ``vectors`` has vec_id and vector, an array of whole numbers. n is the number of vectors; deviation is n² times the
    squared distance from the mean, exact; whitened has up to ``components`` coordinates, strongest direction first, and
    explained the share of the total variance that each direction holds. Directions without variance are left out, so
    equal vectors have none. identity_error is the largest entry by which the covariance of all whitened vectors differs
    from the identity matrix.

    Null vectors, vectors that hold nulls and empty ones are left out. Vectors must have one length: those of another
    length than most are left out as well (ties: the longer stay). Repeated rows and null ids stay."""
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).where(
        (F.size("vector") > 0) & ~F.exists("vector", F.isnull))
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    blocks = stored(usable.where(F.size("vector") == (sizes["size"] if sizes else 0)).mapInArrow(_pack, BLOCKS), "vector-blocks")
    model = fit(blocks, components)
    error = 0.0
    if model and len(model.values):
        gram = _summed(blocks, len(model.values), lambda data: (lambda w: w.T @ w)(model.project(model.centred(data))))
        error = float(np.abs(gram / model.n - np.eye(len(gram))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data in zip(batch.column("ids"), batch.column("vectors")):
                centred = model.centred(data.as_py())
                white = model.project(centred)
                ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(_squares(centred), pa.decimal128(38, 0)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(white.reshape(-1)))],
                    names=["vec_id", "deviation", "whitened"])

    shares = (model.values / model.trace).tolist() if model and model.trace else []
    return blocks.mapInArrow(project, "vec_id long, deviation decimal(38,0), whitened array<double>").select(
        "vec_id", F.lit(model.n if model else 0).cast("long").alias("n"), "deviation", "whitened",
        F.lit(shares).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def fixed_point(embedding: str, steps: int = 1024, offset: int = 100_000):
    """The entries of an array column in whole steps; null for an array that is null or holds null, NaN or infinity."""
    usable = F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.when(usable, F.transform(embedding, lambda c: F.floor(steps * c.cast("double")) + offset))


def whitened_embeddings(spark, folder: str) -> DataFrame:
    """Whiten every stored embedding: one row for each vector and direction; see whiten.

    A deviation that passes 64 bits is null."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    white = whiten(vectors.select("vec_id", fixed_point("embedding").alias("vector")))
    rows = white.select("*", F.posexplode("whitened").alias("at", "value"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", F.expr("try_cast(deviation AS BIGINT)").alias("deviation"),
        F.col("value").alias("whitened"), F.get("explained", "at").alias("explained"), "identity_error")
