"""The documents that match each item best by weighted common terms: exact search in ball trees.

A term is a run of ASCII letters and digits and of any characters beyond ASCII; only
A to Z are lower-cased. Terms are told apart by 64-bit hashes. All scores are whole
numbers, so that no order of sums changes a rank.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.llm.ball_tree import BallTree, SparseRows
from storeledger.llm.groups import stored
from storeledger.llm.words import word_slices

TREE_ROWS = 4096
# Distinct terms of the items searched at once; each node of a tree has a number for each.
MOST_TERMS = 200_000
_BETWEEN = np.array([byte < 0x80 and not chr(byte).isalnum() for byte in range(256)])


def _item_terms(items: DataFrame) -> DataFrame:
    """(item_id, term) for every term of every item, once each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch["text"], True, _BETWEEN):
                owner = np.repeat(np.arange(len(words)) + words.first, np.diff(words.bounds))
                yield pa.RecordBatch.from_arrays(
                    [batch["item_id"].take(pa.array(owner)), pa.array(words.hashes.view(np.int64))], ["item_id", "term"])

    return items.where("item_id is not null").select(F.col("item_id").cast("long"), "text").mapInArrow(
        run, "item_id long, term long").distinct()


def _in_groups(terms: DataFrame, most_terms: int) -> list[DataFrame]:
    """The items in as few groups as keep each group's distinct terms below ``most_terms``, if one item does."""
    items, groups = terms.select("item_id").distinct().count(), 1
    while True:
        group = F.pmod(F.xxhash64("item_id"), F.lit(groups))
        sizes = terms.groupBy(group.alias("number")).agg(F.count_distinct("term").alias("terms")).collect()
        if groups >= items or max(row.terms for row in sizes) <= most_terms:
            return [terms.where(group == row.number) for row in sizes]
        groups *= 2


def _count_terms(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """Per document its number of terms ``n`` and how often it has each of the ``known`` terms it has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch["text"], True, _BETWEEN):
                hashes = words.hashes.view(np.int64)
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                found = known[at] == hashes
                owner = np.repeat(np.arange(len(words)), np.diff(words.bounds))
                pairs, counts = np.unique(owner[found] * len(known) + at[found], return_counts=True)
                lists = pa.array(np.searchsorted(pairs, np.arange(len(words) + 1) * len(known)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(words.first, len(words)), pa.array(np.diff(words.bounds)),
                    pa.ListArray.from_arrays(lists, pa.array((pairs % len(known)).astype(np.int32))),
                    pa.ListArray.from_arrays(lists, pa.array(counts.astype(np.int32)))], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n long, terms array<int>, counts array<int>")


def _documents_with(counted: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each term occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch["terms"].flatten().to_numpy(), minlength=terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["term", "df"])

    found = counted.select("terms").mapInArrow(run, "term long, df long").groupBy("term").agg(
        F.sum("df").alias("df")).toPandas()
    df = np.zeros(terms, np.int64)
    df[found.term] = found.df
    return df


def _search_group(docs: DataFrame, terms: DataFrame, top: int) -> DataFrame:
    """(item_id, doc_id, score) of each task's ``top`` documents per item."""
    pairs = terms.toPandas()
    known, columns = np.unique(pairs.term.to_numpy(), return_inverse=True)
    counted = stored(_count_terms(docs, known), "term_counts")
    sizes = counted.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()
    frequency = _documents_with(counted, len(known))
    log = {df: math.log((2 * sizes.documents + 2) / (2 * df + 1)) for df in set(frequency.tolist())}
    weights = np.array([math.floor(1000 * log[df]) for df in frequency.tolist()], np.int64)
    order = np.argsort(pairs.item_id.to_numpy(), kind="stable")
    item_ids, first = np.unique(pairs.item_id.to_numpy()[order], return_index=True)
    items = list(zip(item_ids.tolist(), np.split(columns[order], first[1:])))

    def rows_of(batch: pa.RecordBatch) -> SparseRows:
        pairs_each = np.diff(batch["terms"].offsets.to_numpy())
        n, tf = np.repeat(batch["n"].to_numpy(), pairs_each), batch["counts"].flatten().to_numpy().astype(np.int64)
        m = 10 + 90 * n * sizes.documents // max(sizes.terms, 1)
        some = pairs_each > 0
        return SparseRows(batch["doc_id"].to_numpy()[some], (np.cumsum(pairs_each) - pairs_each)[some],
                          batch["terms"].flatten().to_numpy(), 1_000_000_000 * tf // (1000 * tf + 8 * m))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item, _ in items}
        query = np.zeros(len(known), np.int64)
        for batch in batches:
            for at in range(0, len(batch), TREE_ROWS):
                rows = rows_of(batch.slice(at, TREE_ROWS))
                if not len(rows):
                    continue
                tree = BallTree(rows, weights.astype(np.float64))
                for item, held in items:
                    query[held] = weights[held]
                    ids, scores = best[item]
                    for bound, leaf in tree.best_first(held):
                        least = scores[-1] if len(scores) == top else 1
                        if bound < least:
                            break
                        found = leaf.dot(query)
                        good = found >= least
                        if good.any():
                            ids, scores = np.append(ids, leaf.ids[good]), np.append(scores, found[good])
                            keep = np.lexsort((ids, -scores))[:top]
                            ids, scores = ids[keep], scores[keep]
                    best[item] = ids, scores
                    query[held] = 0
        for item, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    return counted.where("doc_id is not null").mapInArrow(run, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = 10, most_terms: int = MOST_TERMS) -> DataFrame:
    """The ``top`` documents (doc_id, text) for each of ``items`` (item_id, text), as item_id, rank, doc_id, score.

    A document's score sums, over the item's distinct terms, the term's weight (high
    for rare terms) times a part that grows with its occurrences in the document and falls
    with the document's length. Equal scores go to the smaller doc_id. Documents without
    a common term are not listed, so an item may have fewer rows or none. Null texts
    have no terms. Documents without a doc_id are counted but not listed, items
    without an item_id are left out, and rows that share an item_id are one item.

    Each task puts its documents into ball trees of bounded size and searches them for all
    items, best subtrees first, until no other can hold a better document. Only each
    task's best documents are shuffled. Items with very many different terms in all
    are searched in groups.
    """
    terms = stored(_item_terms(items), "item_terms")
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for group in _in_groups(terms, most_terms):
        found = found.union(_search_group(docs, group, top))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "item_id", "rank", "doc_id", "score")
