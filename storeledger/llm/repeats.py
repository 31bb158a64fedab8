"""Removal of passages that occur more than once in a corpus.

A window is ``WINDOW`` words in a row. Equal windows have the same anchor: the
run of ``ANCHOR_WORDS`` words with the smallest hash. Neighbouring windows with
one anchor make a stretch. Stretches whose anchor occurs elsewhere are dealt
to shards by that anchor, equal stretches once. Each shard has an FM-index over
its stretches, and a backward search of every window tells how much of it
occurs twice. Symbols of the index are blocks of ``BLOCK`` words, so that a
window takes seven steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from storeledger.llm.fm_index import FMIndex
from storeledger.llm.groups import large_groups, map_groups, split_groups, stored
from storeledger.llm.words import GRAM_BASE, WordSlice, mix, range_hashes, word_slices

WINDOW, ANCHOR_WORDS, BLOCK = 35, 8, 5
ANCHORS = WINDOW - ANCHOR_WORDS + 1
STRETCH = "doc_id long, anchor long, stretch long, start int, windows int"
SHARD_STRETCHES = 20_000
_PLACE = np.uint64((1 << 24) - 1)


def _stretches(words: WordSlice) -> tuple[np.ndarray, ...]:
    """Text, anchor hash, hash of all words, first word and number of windows of each stretch."""
    grams, _, bounds = words.grams(ANCHOR_WORDS)
    counts = np.maximum(np.diff(words.bounds) - WINDOW + 1, 0)
    owner = np.repeat(np.arange(len(words)), counts)
    if not len(owner):
        return (np.zeros(0, np.int64),) * 5
    start = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    # The low bits hold the place, counted down, so that the last of equal hashes is the smallest.
    least = (grams & ~_PLACE) | (_PLACE - (np.arange(len(grams), dtype=np.uint64) & _PLACE))
    span = 1
    while 2 * span <= ANCHORS:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    at = bounds[owner] + start
    least = np.minimum(least[at], least[at + ANCHORS - span])
    chosen = at + ((_PLACE - (least & _PLACE)).astype(np.int64) - at & int(_PLACE))
    new = np.ones(len(owner), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    windows = np.diff(np.append(first, len(owner)))
    begin = words.bounds[owner[first]] + start[first]
    content = range_hashes(words.hashes, begin, begin + windows + WINDOW - 1, GRAM_BASE)
    place = (chosen[first] - at[first]).astype(np.uint64)
    return owner[first], grams[chosen[first]], mix(content + place), start[first], windows


def _list_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in word_slices(batch["text"]):
            owner, anchor, content, start, windows = _stretches(words)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(pa.array(owner + words.first)), pa.array(anchor.view(np.int64)),
                pa.array(content.view(np.int64)), pa.array(start.astype(np.int32)),
                pa.array(windows.astype(np.int32))], [field.split(" ")[0] for field in STRETCH.split(", ")])


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whole numbers of all ranges, one range after another."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def _add_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each listed stretch, as the upper 32 bits of their hashes."""
    for batch in batches:
        for words in word_slices(batch["text"]):
            lists = batch["stretches"].slice(words.first, len(words))
            owner = np.repeat(np.arange(len(words)), lists.value_lengths().to_numpy())
            fields = lists.flatten()
            sizes = fields.field("windows").to_numpy() + WINDOW - 1
            at = _ranges(words.bounds[owner] + fields.field("start").to_numpy(), sizes)
            short = (words.hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)
            offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [fields.field("anchor"), fields.field("stretch"),
                 pa.ListArray.from_arrays(offsets, short[at])], ["anchor", "stretch", "words"])


def _search_shard(shard: pa.Table) -> pa.Table:
    """Bit i of ``repeated`` is set where window i of a stretch occurs twice or more in the shard.

    Several parts of a frequent anchor can fall into one shard, and a stretch
    with them. It counts once, or all its windows would seem repeated.
    """
    pairs = np.stack([shard["anchor"].to_numpy(), shard["stretch"].to_numpy()])
    order = np.lexsort(pairs)
    again = (pairs[:, order[1:]] == pairs[:, order[:-1]]).all(axis=0)
    if again.any():
        shard = shard.take(pa.array(np.sort(np.delete(order, np.flatnonzero(again) + 1))))
    held = shard["words"].combine_chunks()
    words, bounds = held.flatten().to_numpy().view(np.uint32).astype(np.uint64), held.offsets.to_numpy()
    bounds = (bounds - bounds[0]).astype(np.int64)
    sizes = np.diff(bounds)
    # All blocks of a stretch, those that start 0, 5, 10, ... words in first, then 1, 6, 11, ...
    counts = sizes - BLOCK + 1
    at = _ranges(bounds[:-1], counts)
    blocks = range_hashes(words, at, at + BLOCK, GRAM_BASE)
    _, symbols = np.unique(blocks, return_inverse=True)
    place = np.zeros(len(words), np.int64)
    place[at] = symbols + 1
    inside = at - np.repeat(bounds[:-1], counts)
    order = np.lexsort((inside, inside % BLOCK, np.repeat(np.arange(len(sizes)), counts)))
    ordered = inside[order]
    # Symbol 0 parts the runs.
    breaks = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1] + BLOCK)))
    text = np.insert(symbols[order] + 1, breaks, 0)
    index = FMIndex(text, int(symbols.max()) + 2)

    windows = sizes - WINDOW + 1
    begin = _ranges(bounds[:-1], windows)
    patterns = place[begin[:, None] + np.arange(0, WINDOW, BLOCK)]
    repeated = index.matched(patterns) == WINDOW // BLOCK
    bit = np.int64(1) << (begin - np.repeat(bounds[:-1], windows))
    masks = np.add.reduceat(np.where(repeated, bit, 0), np.cumsum(windows) - windows)
    return pa.table({"anchor": shard["anchor"], "stretch": shard["stretch"], "repeated": masks})


def _remove(keep_spacing: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch["text"]):
                rows = batch.slice(words.first, len(words))
                texts, counts, left = _texts_left(words, rows["found"].fill_null([]))
                if keep_spacing:
                    texts = [old if few == many else new for old, new, few, many in zip(
                        rows["text"].to_pylist(), texts, left.tolist(), counts.tolist())]
                new = {"text": pa.array(texts, pa.string()), "n_words": pa.array(counts),
                       "n_removed": pa.array(counts - left)}
                names = [name for name in rows.schema.names if name not in ("found", "n_words", "n_removed")]
                yield pa.RecordBatch.from_arrays(
                    [new["text"] if name == "text" else rows[name] for name in names]
                    + [new["n_words"], new["n_removed"]], [*names, "n_words", "n_removed"])
    return run


def _texts_left(words: WordSlice, lists: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Each text without its repeated windows, joined by single spaces, and its words before and after."""
    owner = np.repeat(np.arange(len(words)), lists.value_lengths().to_numpy())
    start = words.bounds[owner] + lists.flatten().field("start").to_numpy()
    masks = lists.flatten().field("repeated").to_numpy()
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    for i in range(ANCHORS):
        begin = start[(masks >> i) & 1 == 1] + i
        np.add.at(edges, begin, 1)
        np.add.at(edges, begin + WINDOW, -1)
    kept = np.cumsum(edges)[:-1] == 0
    counts = np.diff(words.bounds)
    left = np.add.reduceat(np.append(kept, False), words.bounds[:-1], dtype=np.int64) * (counts > 0)
    begin, sizes = words.starts[kept], (words.ends - words.starts)[kept] + 1
    # Each kept word with the byte behind it, which becomes a space.
    text = np.append(words.data, np.uint8(32))[_ranges(begin, sizes)]
    text[np.cumsum(sizes) - 1] = 32
    ends = np.concatenate(([0], np.cumsum(sizes)))[np.concatenate(([0], np.cumsum(left)))]
    raw = text.tobytes()
    return [raw[a:max(a, b - 1)].decode() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], counts, left


def _repeated_anchors(docs: DataFrame) -> DataFrame:
    every = stored(docs.mapInArrow(_list_stretches, STRETCH), "stretches")
    # Stored first, so that the join deals out its rows by itself and can split a frequent anchor.
    anchors = stored(every.groupBy("anchor").count().where("count > 1").select("anchor"), "anchors")
    return stored(every.join(anchors, "anchor", "left_semi"), "repeated_anchors")


def _search(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """Masks of repeated windows of each distinct stretch with a repeated anchor."""
    distinct = repeated.groupBy("anchor", "stretch").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "windows")).alias("first"))
    listed = stored(distinct, "distinct_stretches")
    shards = listed.count() // SHARD_STRETCHES + 1
    by_doc = listed.groupBy(F.col("first.doc_id").alias("doc_id")).agg(F.collect_list(F.struct(
        "anchor", "stretch", "first.start", "first.windows")).alias("stretches"))
    texts = docs.join(by_doc, "doc_id").select("text", "stretches").mapInArrow(
        _add_words, "anchor long, stretch long, words array<int>")
    large = stored(large_groups(listed, "anchor", SHARD_STRETCHES), "large_groups")
    dealt = split_groups(texts, "anchor", "stretch", large).withColumn(
        "shard", F.pmod(F.xxhash64("anchor", "part"), F.lit(shards)))
    found = map_groups(dealt.select("shard", "anchor", "stretch", "words"), ["shard"], _search_shard,
                       "anchor long, stretch long, repeated long")
    masks = found.groupBy("anchor", "stretch").agg(F.bit_or("repeated").alias("repeated"))
    # A stretch that occurs twice as a whole is one entry of its shard, all of it repeated.
    return stored(listed.join(masks, ["anchor", "stretch"]).select("anchor", "stretch", F.when(
        F.col("copies") > 1, F.lit((1 << ANCHORS) - 1).bitwiseAND(
            F.expr("shiftleft(1L, first.windows) - 1"))).otherwise(F.col("repeated")).alias("repeated")).where(
        "repeated != 0"), "masks")


def remove_repeats(docs: DataFrame, keep_spacing: bool = False) -> DataFrame:
    """``docs`` without the words of any window that occurs more than once.

    A window may recur in another text or in the same one, also overlapping
    itself, and no occurrence is spared. ``text`` becomes the words left, joined
    by single spaces; with ``keep_spacing``, texts that lose nothing stay as
    they are. Adds n_words (before) and n_removed, and keeps all other columns.
    Null and empty texts have no words. Rows without a doc_id are neither
    searched nor changed. Other doc_ids must be unique.
    """
    searched = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    repeated = _repeated_anchors(searched)
    masks = _search(searched, repeated)
    found = repeated.join(masks, ["anchor", "stretch"]).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "repeated")).alias("found"))
    docs = docs.drop("n_words", "n_removed", "found")
    schema = StructType([*docs.schema.fields, StructField("n_words", LongType()),
                         StructField("n_removed", LongType())])
    return docs.join(found, "doc_id", "left").select(*docs.columns, "found").mapInArrow(
        _remove(keep_spacing), schema)
