"""Near-duplicate texts by MinHash signatures, confirmed on their full sets of shingles.

Every text is posted under coordinate-value pairs of its signature. Two sets
that are 80 % alike agree in at least ``MIN_MATCHES`` of ``COORDINATES``
coordinates, but for one pair in a million, so they also share one of the
coordinates left when each text skips its ``MIN_MATCHES - 1`` longest lists.
Long lists of unrelated texts with a common phrase are thus hardly ever read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.groups import components, large_groups, map_groups, split_groups, stored
from storeledger.llm.words import GRAM_BASE, WordSlice, mix, range_hashes, word_slices

COORDINATES = 32
MIN_MATCHES = 14
LINKS = "a long, b long"
_SEEDS = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64)).reshape(2, -1) | np.uint64(1)


def shingle_sets(words: WordSlice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text of a slice, one after another, and their bounds.

    A text with fewer than ``size`` words has its whole sequence as one shingle.
    """
    grams, _, bounds = words.grams(size)
    owner = np.repeat(np.arange(len(words)), np.diff(bounds))
    counts = np.diff(words.bounds)
    short = np.flatnonzero((counts > 0) & (counts < size))
    grams = np.concatenate((grams, range_hashes(
        words.hashes, words.bounds[short], words.bounds[short + 1], GRAM_BASE)))
    owner = np.concatenate((owner, short))
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(len(words) + 1))


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch["text"], lower_ascii=True):
                sets, bounds = shingle_sets(words, size)
                filled = np.flatnonzero(np.diff(bounds))
                signature = np.zeros((len(words), COORDINATES), np.int32)
                if len(filled):
                    for j in range(COORDINATES):
                        least = np.minimum.reduceat((sets ^ _SEEDS[0, j]) * _SEEDS[1, j], bounds[filled])
                        signature[filled, j] = mix(least).astype(np.uint32).view(np.int32)
                keys = range_hashes(sets, bounds[:-1], bounds[1:], GRAM_BASE).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(words.first, len(words)), pa.array(np.diff(bounds)), pa.array(keys),
                    pa.ListArray.from_arrays(np.arange(0, signature.size + 1, COORDINATES, dtype=np.int32),
                                             signature.ravel())],
                    ["doc_id", "n_shingles", "set_key", "signature"])
    return run


def _stars(linked, ids: np.ndarray) -> pa.Table:
    """Links from each component's smallest id to its other members.

    ``linked(i, rest)`` tells which rows of ``rest`` row i is linked with. Rows
    already reached are not compared again.
    """
    order = np.argsort(ids, kind="stable")
    left, roots, members = order, [], []
    while len(left):
        root, left, open_rows = left[0], left[1:], [left[0]]
        while open_rows and len(left):
            near = linked(open_rows.pop(), left)
            if near.any():
                found = left[near]
                open_rows += found.tolist()
                members.append(ids[found])
                roots.append(np.full(len(found), ids[root]))
                left = left[~near]
    empty = np.zeros(0, np.int64)
    return pa.table({"a": np.concatenate(roots or [empty]), "b": np.concatenate(members or [empty])})


def _possible_links(group: pa.Table) -> pa.Table:
    """Links between signatures of one list that match in enough coordinates."""
    signatures = group["signature"].combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
    return _stars(lambda i, rest: (signatures[rest] == signatures[i]).sum(axis=1) >= MIN_MATCHES,
                  group["doc_id"].to_numpy())


def _confirmed_links(percent: int):
    def links(group: pa.Table) -> pa.Table:
        held = group["shingles"].combine_chunks()
        bounds = held.offsets.to_numpy() - held.offsets[0].as_py()
        _, shingles = np.unique(held.flatten().to_numpy(), return_inverse=True)
        sizes, marked = np.diff(bounds), np.zeros(len(shingles) + 1, bool)
        packed = {"rest": None}

        def linked(i: int, rest: np.ndarray) -> np.ndarray:
            if packed["rest"] is not rest:
                starts = np.cumsum(sizes[rest]) - sizes[rest]
                at = np.arange(sizes[rest].sum()) + np.repeat(bounds[rest] - starts, sizes[rest])
                packed.update(rest=rest, shingles=shingles[at], starts=starts)
            own = shingles[bounds[i]:bounds[i + 1]]
            marked[own] = True
            shared = np.add.reduceat(marked[packed["shingles"]], packed["starts"], dtype=np.int64)
            marked[own] = False
            return 100 * shared >= percent * (sizes[i] + sizes[rest] - shared)

        return _stars(linked, group["doc_id"].to_numpy())
    return links


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    group_rows: int = 8192) -> DataFrame:
    """Groups of texts whose sets of shingles overlap by ``percent`` or more of their union.

    ``docs`` has doc_id and text. Words are lower-cased in A-Z. Returns doc_id,
    n_shingles, component_id (the smallest doc_id reachable over links) and
    kept, which is true for that smallest one. Texts that are null or without
    words have no shingles and no links. Rows without a doc_id are left out.
    Rows that share a doc_id count as linked.

    Texts with equal sets are one node. The others become links only after a
    comparison of whole sets. Large groups are compared in pairs of blocks of
    at most ``group_rows`` rows, and only links that join something are kept.
    """
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    every = stored(docs.mapInArrow(_signatures(shingle_words), "doc_id long, n_shingles long, "
                                   "set_key long, signature array<int>"), "signatures")
    nodes = every.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.first("signature").alias("signature"))

    posts = nodes.select("node", F.posexplode("signature").alias("at", "value")).select(
        "node", F.xxhash64("at", "value").alias("list"))
    lengths = posts.groupBy("list").count().where("count > 1")
    read = COORDINATES - MIN_MATCHES + 1
    shared = posts.join(lengths, "list").groupBy("node").agg(
        F.array_sort(F.collect_list(F.struct("count", "list"))).alias("lists"))
    # The coordinates that no other text shares count among the shortest lists.
    short = shared.withColumn("lists", F.slice(
        "lists", F.lit(1), F.greatest(F.lit(0), F.size("lists") - (COORDINATES - read))))
    listed = short.where(F.size("lists") > 0).join(nodes, "node").select(
        F.col("node").alias("doc_id"), "signature", F.explode("lists.list").alias("list"))
    possible = components(map_groups(
        split_groups(listed, "list", "doc_id", large_groups(listed, "list", group_rows)),
        ["list", "part"], _possible_links, LINKS))

    groups = possible.union(possible.select("component", "component").distinct()).toDF("doc_id", "group")
    sets = "doc_id long, group long, shingles array<long>"

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch["text"], lower_ascii=True):
                found, bounds = shingle_sets(words, shingle_words)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(words.first, len(words)),
                    batch["group"].slice(words.first, len(words)),
                    pa.ListArray.from_arrays(bounds.astype(np.int32), found.view(np.int64))],
                    ["doc_id", "group", "shingles"])

    members = docs.join(groups, "doc_id").select("doc_id", "group", "text").mapInArrow(whole_sets, sets)
    large = stored(large_groups(groups, "group", group_rows), "large_groups")
    links = map_groups(split_groups(members, "group", "doc_id", large), ["group", "part"],
                       _confirmed_links(percent), LINKS)
    found = components(links)
    named = nodes.select("set_key", "node").join(found, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component_id"))
    return every.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component_id")),
                                           F.col("doc_id")).alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
