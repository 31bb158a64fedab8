"""Whiten embeddings with the leading principal components, found by a Jacobi-Davidson method.

The covariance matrix is never formed. Spark applies it to a few vectors at a time: each
task centres its rows and multiplies them twice, and the small products are added up.
The driver holds only such products, ``dimension`` by a few dozen numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.groups import stored

# Entries become whole numbers on this grid, which makes sums over rows exact.
GRID, SHIFT = 64, 1_000_000
BLOCK_ROWS = 4096
INNER_STEPS = 8
WHITENED = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
            "identity_error double")


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, x) of the usable rows: floor(64 c) + 1,000,000 for each entry c."""
    entries = F.col("embedding").cast("array<double>")
    usable = vectors.select("vec_id", entries.alias("entries")).where(
        F.col("entries").isNotNull() & F.forall("entries", lambda c: c.isNotNull() & (F.abs(c) < 2.0 ** 46)))
    width = usable.agg(F.mode(F.size("entries"))).first()[0] or 0
    return usable.where(F.size("entries") == width).select("vec_id", F.transform(
        "entries", lambda c: F.floor(c * GRID).cast("long") + SHIFT).alias("x"))


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), BLOCK_ROWS):
            part = batch.slice(first, BLOCK_ROWS)
            yield pa.RecordBatch.from_arrays([
                pa.array([part["vec_id"]], pa.list_(pa.int64())),
                pa.array([part["x"].flatten().to_numpy().tobytes()], pa.binary())], ["vec_ids", "x"])


def add_up(blocks: DataFrame, function: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum over all blocks of what ``function`` makes of a block's rows; flat, of type ``kind``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for ids, x in zip(batch["vec_ids"], batch["x"]):
                found = function(np.frombuffer(x.as_py(), np.int64).reshape(len(ids), -1)).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    sums = blocks.mapInArrow(run, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return sums.toPandas().sort_values("cell")["value"].to_numpy()


def _orthonormal(new: np.ndarray, *bases: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the ``bases``."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), 1e-300)
    for _ in range(2):  # once more, against rounding
        for basis in bases:
            new = new - basis @ (basis.T @ new)
        left, size, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, size > 1e-10]
    return new


def minres(apply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one per column of ``right``, by MINRES in step."""
    tiny = 1e-300
    size = np.linalg.norm(right, axis=0)
    before, now = np.zeros_like(right), right / np.maximum(size, tiny)
    solution, way_before, way = (np.zeros_like(right) for _ in range(3))
    rest, beta = size.copy(), np.zeros_like(size)
    cos_before = cos = np.ones_like(size)
    sin_before = sin = np.zeros_like(size)
    for _ in range(steps):
        image = apply(now)
        alpha = (now * image).sum(axis=0)
        image = image - alpha * now - beta * before
        following = np.linalg.norm(image, axis=0)
        turned = cos * alpha - cos_before * sin * beta
        length = np.maximum(np.hypot(turned, following), tiny)
        step = (now - sin_before * beta * way_before - (sin * alpha + cos_before * cos * beta) * way) / length
        way_before, way = way, step
        cos_before, cos, sin_before, sin = cos, turned / length, sin, following / length
        solution = solution + cos * rest * step
        rest = -sin * rest
        # A column whose Krylov space is used up stays as it is.
        before, now, beta = now, np.where(following > 1e-14 * np.abs(alpha), image / np.maximum(following, tiny), 0), following
    return solution


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], dimension: int, count: int,
                       max_rounds: int = 200, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric positive matrix and their unit vectors.

    ``product`` applies the matrix to the columns of its argument. Each round takes
    the best approximations within the search space (Rayleigh-Ritz), locks the leading
    ones whose residuals are down to rounding errors, and widens the space by
    approximate solutions of the others' correction equations.
    """
    count = min(count, dimension)
    locked, values = np.zeros((dimension, 0)), np.zeros(0)
    space = _orthonormal(np.random.default_rng(seed).standard_normal((dimension, min(dimension, count + 8))))
    image = product(space)
    for _ in range(max_rounds):
        inner = space.T @ image
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        wanted = count - len(values)
        residual = image[:, :wanted] - space[:, :wanted] * ritz[:wanted]
        residual -= locked @ (locked.T @ residual)
        scale = max(ritz[0], *values, 0.0)
        rough = np.linalg.norm(residual, axis=0) > 100 * np.finfo(float).eps * np.sqrt(dimension) * scale
        done = int(np.argmax(rough)) if rough.any() else wanted
        locked, values = np.hstack([locked, space[:, :done]]), np.append(values, ritz[:done])
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        space, image, ritz, wanted = space[:, done:], image[:, done:], ritz[done:], wanted - done
        known = np.hstack([locked, space[:, :wanted]])

        def corrected(columns: np.ndarray) -> np.ndarray:
            columns = product(columns) - columns * ritz[:wanted]
            return columns - known @ (known.T @ columns)

        right = residual[:, done:] - known @ (known.T @ residual[:, done:])
        if space.shape[1] > 3 * count:
            space, image = space[:, :count + 8], image[:, :count + 8]
        new = _orthonormal(minres(corrected, -right, INNER_STEPS), locked, space)
        if not new.shape[1]:  # only rounding errors are left to correct
            new = _orthonormal(np.random.default_rng(len(values)).standard_normal((dimension, count)), locked, space)
        if new.shape[1]:
            space, image = np.hstack([space, new]), np.hstack([image, product(new)])
        else:
            image = product(space)
    raise RuntimeError(f"{len(values)} of {count} components after {max_rounds} rounds")


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Whitened coordinates of ``vectors`` (vec_id, embedding) on the leading principal components.

    One row per vector and component (from 1, by falling variance): ``whitened``, the
    centred vector's coordinate over the component's standard deviation; ``n``, the
    number of vectors; ``deviation``, the exact sum over dimensions of (n x - sum)**2;
    ``explained``, the component's part of all variance; ``identity_error``, how far
    the covariance of all whitened rows is from the identity matrix at most. Rows are
    left out whose vector is null, holds null or non-finite entries (or some beyond
    2**46), or differs in length from the usual. Components without variance are
    left out too, as for a single vector. Repeated rows count each.
    """
    blocks = stored(whole_vectors(vectors).mapInArrow(_to_blocks, "vec_ids array<long>, x binary"), "blocks")
    spark = vectors.sparkSession
    n = blocks.agg(F.sum(F.size("vec_ids"))).first()[0]
    if not n:
        return spark.createDataFrame([], WHITENED)
    sums = add_up(blocks, lambda x: x.sum(axis=0), "long")
    mean, dimension = sums / n, len(sums)
    if not dimension:
        return spark.createDataFrame([], WHITENED)

    def product(columns: np.ndarray) -> np.ndarray:
        def multiplied(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ columns)
        return add_up(blocks, multiplied).reshape(columns.shape) / n

    trace = add_up(blocks, lambda x: np.square(x - mean).sum(keepdims=True))[0] / n
    if not trace:
        return spark.createDataFrame([], WHITENED)
    variance, axes = leading_eigenpairs(product, dimension, components)
    some = variance > 1e-12 * variance[0]
    variance, axes = variance[some], axes[:, some] / np.sqrt(variance[some])
    k = len(variance)

    def moments(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ axes
        return np.vstack([white.T @ white, white.sum(axis=0)])

    found = add_up(blocks, moments).reshape(k + 1, k) / n
    identity_error = float(np.abs(found[:k] - np.outer(found[k], found[k]) - np.eye(k)).max())
    explained = variance / trace

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in zip(batch["vec_ids"], batch["x"]):
                x = np.frombuffer(x.as_py(), np.int64).reshape(len(ids), -1)
                rows = len(x)
                off = x * n - sums
                if float(np.abs(off).max()) ** 2 * dimension >= 2.0 ** 63:
                    off = off.astype(object)  # whole numbers of any size
                deviation = pa.array(np.square(off).sum(axis=1).tolist(), pa.decimal128(38, 0))
                each = np.repeat(np.arange(rows), k)
                yield pa.RecordBatch.from_arrays([
                    ids.values.take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * k, n)), deviation.take(pa.array(each)),
                    pa.array(((x - mean) @ axes).ravel()), pa.array(np.tile(explained, rows)),
                    pa.array(np.full(rows * k, identity_error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return blocks.mapInArrow(project, WHITENED)
