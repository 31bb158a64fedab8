"""Nearest neighbours by cosine from randomly rotated one-bit codes.

A unit vector is rotated at random and kept as the signs of its components,
one bit each, with one correction scalar: the inner product of the vector and
its own code. The code estimates inner products with any query, within an
error that shrinks with the square root of the code's length. All vectors are
encoded once, and the search over all pairs reads only codes. Full vectors are
fetched for those pairs alone whose estimate plus error can still enter a
query's best k.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from storeledger.llm.groups import stored
from storeledger.session import new_run_dir

CODE_BITS = 256
PAIRS = "own long, vec_id long, estimate float"
# Bit i of every byte value in row i, as 1 for set and -1 for not.
_BYTE_SIGNS = 2 * np.unpackbits(np.arange(256, dtype=np.uint8)[None], axis=0).astype(np.float32) - 1


@cache
def rotation(dimension: int, seed: int = 7) -> np.ndarray:
    """A random rotation into the space of the codes, which has ``CODE_BITS`` dimensions or more."""
    bits = max(CODE_BITS, -(-dimension // 8) * 8)
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, dimension)))
    return (q * np.sign(np.diag(r))).astype(np.float32).T


def units(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    """Vectors of length 1 in double precision, however large or small their components are."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)
    # Powers of two change no digit, and keep squares from overflowing.
    _, exponent = np.frexp(np.abs(values).max(axis=1, keepdims=True))
    values = np.ldexp(values, -exponent)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def encode(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits of each rotated unit vector, and its inner product with its code."""
    turned = unit.astype(np.float32) @ rotation(unit.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.float32(np.sqrt(turned.shape[1]))


def estimate(codes: np.ndarray, own: np.ndarray, turned: np.ndarray) -> np.ndarray:
    """Estimated inner products, a row per rotated query and a column per code.

    Codes stay packed: a query has a table of 256 sums for each byte of a code.
    """
    sums = turned.reshape(len(turned), -1, 8) @ _BYTE_SIGNS
    total = np.zeros((len(turned), len(codes)), np.float32)
    for at in range(codes.shape[1]):
        total += np.take(sums[:, at], codes[:, at], axis=1)
    return total / (np.float32(np.sqrt(turned.shape[1])) * own)


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            codes, own = encode(units(batch["embedding"], len(batch)))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(own)],
                ["vec_id", "code", "overlap"])


def _search(guesses: int, error_bounds: float):
    """Search one block of codes for one block of queries.

    Queries without a ``least`` cosine get their best ``guesses`` by estimate. The
    others get every code whose estimate plus error reaches it.
    """
    def run(held: pa.Table, asked: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))]
        if len(held) and len(asked):
            ids, overlap = held["vec_id"].to_numpy(), held["overlap"].to_numpy()
            codes = np.frombuffer(b"".join(held["code"].to_pylist()), np.uint8).reshape(len(held), -1)
            # Standard deviation of an estimate, by the share of the vector that its code misses.
            error = np.sqrt(np.maximum(1 - overlap ** 2, 0) / overlap ** 2 / (8 * codes.shape[1] - 1))
            unit = units(asked["embedding"], len(asked))
            turned = unit.astype(np.float32) @ rotation(unit.shape[1])
            own, least = asked["own"].to_numpy(), asked["least"].to_numpy()
            for first in range(0, len(asked), 16):
                guessed = estimate(codes, overlap, turned[first:first + 16])
                some = own[first:first + 16]
                guessed[some[:, None] == ids] = -np.inf
                if np.isnan(least[first]):
                    at = np.argpartition(-guessed, min(guesses, len(ids)) - 1, axis=1)[:, :guesses]
                    query, at = np.repeat(np.arange(len(some)), at.shape[1]), at.ravel()
                else:
                    query, at = np.nonzero(guessed + error_bounds * error >= least[first:first + 16, None] - 1e-6)
                real = guessed[query, at] > -np.inf
                query, at = query[real], at[real]
                found.append((some[query], ids[at], guessed[query, at]))
        return pa.table([np.concatenate(column) for column in zip(*found)], ["own", "vec_id", "estimate"])
    return run


def _cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            score = (units(batch["embedding"], len(batch)) * units(batch["asked"], len(batch))).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch["own"], batch["vec_id"], pa.array(score)],
                                             ["own", "vec_id", "score"])


def _usable(vectors: DataFrame, is_query: Column) -> DataFrame:
    """Rows that take part, all of the usual length."""
    single = vectors.schema["embedding"].dataType == ArrayType(FloatType(), True)
    usable = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), is_query.alias("is_query"),
        F.col("embedding").cast("array<float>" if single else "array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0))
    usual = usable.agg(F.mode(F.size("embedding"), True)).first()[0]
    return usable.where(F.size("embedding") == (usual or 0))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, error_bounds: float = 2.5,
                       block_rows: int = 262_144, query_rows: int = 16_384, least_blocks: int = 16) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (vec_id, embedding) for those where ``is_query`` holds.

    Returns query_id, rank (from 1), vec_id and score, the cosine of the
    original vectors in double precision; ties go to the smaller vec_id.
    Vectors that are null, zero, or hold null or non-finite components take no
    part, nor do rows without a vec_id or of a length that differs from the
    usual one. A vec_id that occurs more than once is listed once, with its best
    score.

    Equal vectors have one code, and of them only the ``k + 1`` smallest
    vec_ids can be among the nearest. Codes and queries are dealt into blocks of
    at most about ``block_rows`` and ``query_rows`` rows, and each pair of blocks
    is searched twice: for the best estimates, whose exact cosines set a limit
    for each query, and for all codes that may reach this limit. A true neighbour
    is missed only if its estimate is off by more than ``error_bounds`` standard
    deviations.
    """
    folder = new_run_dir(vectors.sparkSession, "llm")
    # The best of more guesses set a higher limit, which spares many full vectors.
    guesses = 8 * k
    usable = _usable(vectors, is_query)
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = stored(usable.select("vec_id", "embedding").withColumn("copy", F.dense_rank().over(copies)).where(
        F.col("copy") <= k + 1).groupBy("embedding").agg(
        F.min("vec_id").alias("first"), F.collect_set("vec_id").alias("copies")).select(
        # A repeated vec_id may come first in several groups, so groups have a number of their own.
        F.monotonically_increasing_id().alias("vec_id"), "first", "copies", "embedding"), "vectors", folder)
    asked = stored(usable.where("is_query").select(F.col("vec_id").alias("query_id"), "embedding").join(
        distinct.select(F.col("vec_id").alias("own"), "embedding"), "embedding").select("query_id", "own"),
        "asked", folder)
    queries = stored(distinct.join(asked.select(F.col("own").alias("vec_id")), "vec_id", "left_semi").select(
        F.col("vec_id").alias("own"), "embedding"), "queries", folder)
    codes = stored(distinct.select("vec_id", "embedding").mapInArrow(
        _codes, "vec_id long, code binary, overlap float"), "codes", folder)
    blocks = max(least_blocks, codes.count() // block_rows + 1)
    query_blocks = queries.count() // query_rows + 1

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def block(key: str, count: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(count)).cast("int")

    def search(limited: DataFrame) -> DataFrame:
        held = codes.select("*", block("vec_id", blocks).alias("block"), every(query_blocks).alias("query_block"))
        asks = limited.select("*", every(blocks).alias("block"), block("own", query_blocks).alias("query_block"))
        return held.groupBy("block", "query_block").cogroup(
            asks.groupBy("block", "query_block")).applyInArrow(_search(guesses, error_bounds), PAIRS)

    def exact(pairs: DataFrame) -> DataFrame:
        return pairs.select("own", "vec_id").join(distinct.select("vec_id", "embedding"), "vec_id").join(
            queries.withColumnRenamed("embedding", "asked"), "own").mapInArrow(
            _cosines, "own long, vec_id long, score double")

    guess = Window.partitionBy("own").orderBy(F.desc("estimate"), "vec_id")
    best = search(queries.withColumn("least", F.lit(float("nan")))).withColumn(
        "place", F.row_number().over(guess)).where(F.col("place") <= guesses)
    # With fewer than k other vectors, all of them are near enough.
    limits = exact(best).groupBy("own").agg(
        F.coalesce(F.get(F.sort_array(F.collect_list("score"), False), F.lit(k - 1)), F.lit(-2.0)).alias("least"))
    limited = stored(queries.join(limits, "own"), "limits", folder)
    itself = queries.select("own", F.col("own").alias("vec_id"))
    scored = exact(search(limited).select("own", "vec_id").union(itself)).join(
        distinct.select("vec_id", "first"), "vec_id")
    near = Window.partitionBy("own").orderBy(F.desc("score"), "first", "vec_id")
    nearest = scored.withColumn("place", F.row_number().over(near)).where(F.col("place") <= k + 1).join(
        distinct.select("vec_id", "copies"), "vec_id").select("own", "score", F.explode("copies").alias("vec_id"))
    found = asked.join(nearest, "own").where("vec_id != query_id").groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
