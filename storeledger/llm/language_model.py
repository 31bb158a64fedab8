"""Quality of texts by the perplexity of an n-gram model trained on trusted text.

The model is an interpolated modified Kneser-Ney model over words and pairs of
words, which grows with the trusted text. It stays in tables, dealt to shards
by n-gram, and texts are scored by sending their n-grams to those shards.

Words are spelled by a second such model, over characters in ``ALPHABET``
classes of UTF-8 bytes, so that unseen words differ in probability too. It has
no more than ``ALPHABET ** ORDER`` n-grams (10 MB), which every task holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storeledger.llm.groups import remove_run_dir, stored
from storeledger.llm.words import GRAM_BASE, SLICE_BYTES, WordSlice, mix, word_slices
from storeledger.session import new_run_dir

ALPHABET, ORDER = 40, 4
SHARD_GRAMS = 3_000_000
# Texts that one copy of a shard scores, for each shard: the more shards, the fewer of a text's n-grams each one gets.
SLICE_TEXTS = 250_000
# Pairs of words are counted in halves and weighed in this many parts, one after another, so that only one of
# them at a time is shuffled. Fewer trusted texts than ``PART_TEXTS`` for each part make fewer parts.
PARTS, PART_TEXTS = 8, 4_000
# Writes hashes of words, which repeat, as places in a list, and packs the rest tightly.
COMPACT = {"parquet.dictionary.page.size": str(32 << 20), "compression": "zstd"}
# The most used n-grams, which all tasks hold, so that no text need send them: of each shard, and of all at most.
COMMON_GRAMS, ALL_COMMON_GRAMS = 50_000, 2_000_000
# Bytes of an n-gram's hash that are sent to its shard.
KEY_BYTES = 5
# Bits of the filter of seen n-grams, for each of them, and at most in all. A fuller filter only lets more n-grams pass.
FILTER_BITS, ALL_FILTER_BITS = 16, 1 << 30
# Texts are scored in this many turns, so that only the n-grams of one turn's texts are shuffled at a time.
# Fewer texts than ``TURN_TEXTS`` are scored in one.
TURNS, TURN_TEXTS = 2, 100_000
# Stands before and behind every text.
_EDGE = np.uint64(0x5851F42D4C957F2D)
# Characters of a typical text that are added to each text, since a mean over few characters says little.
PRIOR_CHARACTERS = 60


def _classes() -> np.ndarray:
    """Class of each byte: letters, capitals, white space, digits, marks by kind, and parts of other letters."""
    found = np.full(256, 34)
    found[ord("a"):ord("z") + 1] = np.arange(26)
    found[ord("A"):ord("Z") + 1] = 26
    found[[ord(" "), ord("\n"), ord("."), ord(","), ord("!")]] = 27, 28, 30, 31, 33
    found[ord("0"):ord("9") + 1] = 29
    found[[ord(c) for c in "'\"()-:;?/"]] = 32
    found[0x80:0xC0] = 36 + np.arange(0x40) % 4
    found[0xC3] = 35
    return found


_CLASS = _classes()


def _grams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, n-grams and bounds of slices of ``texts``; a text starts after line feeds."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        lead = ORDER - 1
        raw = ("\n" * lead).join(["", *texts.slice(row, end - row).to_pylist()]).encode()
        symbols = _CLASS[np.frombuffer(raw, np.uint8)]
        grams = np.zeros(max(len(symbols) - lead, 0), np.int64)
        for i in range(ORDER):
            grams = grams * ALPHABET + symbols[i:i + len(grams)]
        sizes = np.diff(offsets[row:end + 1])
        starts = np.arange(end - row) * lead + np.cumsum(sizes) - sizes
        keep = np.zeros(len(grams) + 1, np.int64)
        np.add.at(keep, starts, 1)
        np.add.at(keep, starts + sizes, -1)
        yield row, grams[np.cumsum(keep[:-1]) > 0], np.concatenate(([0], np.cumsum(sizes)))
        row = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, grams, _ in _grams(batch["text"]):
            found, counts = np.unique(grams, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["gram", "count"])


def _cut(counts: DataFrame) -> Column:
    """What to take off each count, by how many n-grams occur once to four times."""
    n = counts.agg(*[F.count_if(F.col("count") == i).alias(f"n{i}") for i in range(1, 5)]).first()
    share = n.n1 / max(n.n1 + 2 * n.n2, 1)
    cuts = [min(max(i - (i + 1) * share * more / max(some, 1), 0.1), i)
            for i, some, more in ((1, n.n1, n.n2), (2, n.n2, n.n3), (3, n.n3, n.n4))]
    return F.when(F.col("count") == 1, cuts[0]).when(F.col("count") == 2, cuts[1]).otherwise(cuts[2])


def _with_probability(counts: DataFrame, order: int, lower: DataFrame | None) -> DataFrame:
    """Add each n-gram's probability, and the weight its context leaves to shorter n-grams."""
    counts = counts.withColumn("cut", _cut(counts)).withColumn("context", F.expr(f"gram div {ALPHABET}"))
    contexts = counts.groupBy("context").agg(
        F.sum("count").alias("total"), (F.sum("cut") / F.sum("count")).alias("rest"))
    joined = counts.join(contexts, "context")
    if lower is None:
        joined = joined.withColumn("shorter", F.lit(1 / ALPHABET))
    else:
        joined = joined.withColumn("suffix", F.col("gram") % ALPHABET ** (order - 1)).join(
            lower.select(F.col("gram").alias("suffix"), F.col("probability").alias("shorter")), "suffix")
    return joined.select("gram", "context", "rest", (
        (F.col("count") - F.col("cut")) / F.col("total") + F.col("rest") * F.col("shorter")).alias("probability"))


def train(trusted: DataFrame) -> np.ndarray:
    """Log probability of every n-gram's last character, from all texts of ``trusted``."""
    counts = stored(trusted.select("text").mapInArrow(_count, "gram long, count long").groupBy("gram").agg(
        F.sum("count").alias("count")), "ngram_counts")
    by_order = [counts]
    for order in range(ORDER - 1, 0, -1):
        # A shorter n-gram counts once for each character it is seen behind.
        by_order.insert(0, by_order[0].groupBy((F.col("gram") % ALPHABET ** order).alias("gram")).agg(
            F.count("*").alias("count")))
    table, lower = np.full(ALPHABET, 1 / ALPHABET), None
    for order, counts in enumerate(by_order, 1):
        lower = stored(_with_probability(counts, order, lower), f"order_{order}")
        # As columns: a Python object for each value would take many times the memory.
        seen = {name: column.to_numpy() for name, column in zip(lower.columns, lower.toArrow().columns)}
        rest = np.ones(ALPHABET ** (order - 1))
        rest[seen["context"]] = seen["rest"]
        # Unseen n-grams fall back on the shorter one by what their context leaves.
        shorter = table if order == 1 else np.tile(table, ALPHABET)
        table = np.repeat(rest, ALPHABET) * shorter
        table[seen["gram"]] = seen["probability"]
    return np.log(table).astype(np.float32)


def _with_edges(words: WordSlice) -> tuple[np.ndarray, np.ndarray]:
    """Words of texts and the words before them. The edge behind a text is its last word, and the one before its first."""
    found = np.insert(words.hashes, words.bounds[1:], _EDGE)
    return found, np.roll(found, 1)


def _spelled_words(texts: pa.Array, spelling: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Slices of texts: first row, bounds, words, words before them, log probability of each spelling and text."""
    for (row, grams, _), words in zip(_grams(texts), word_slices(texts), strict=True):
        total = np.concatenate(([0.0], np.cumsum(spelling[grams], dtype=np.float64)))
        spelled = np.insert(total[words.ends] - total[words.starts], words.bounds[1:], 0.0)
        yield row, words.bounds + np.arange(len(words) + 1), *_with_edges(words), spelled, total


def _pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(GRAM_BASE) + words)


def _short(grams: np.ndarray) -> np.ndarray:
    """The upper ``KEY_BYTES`` of each hash; the shard comes from the whole hash."""
    return grams.astype("<i8").view(np.uint8).reshape(-1, 8)[:, 8 - KEY_BYTES:]


def _widened(keys: np.ndarray) -> np.ndarray:
    wide = np.zeros((len(keys), 8), np.uint8)
    wide[:, :KEY_BYTES] = keys
    return wide.view("<i8").ravel()


def _bits(grams: np.ndarray, bits: int) -> np.ndarray:
    return (grams.view(np.uint64) >> np.uint64(20) & np.uint64(bits - 1)).view(np.int64)


def _in_shards(gains: DataFrame, grams: int, parts: int) -> DataFrame:
    """The model (gram, uses, gain) dealt by n-gram, a row per shard: sorted keys, their gains, a
    filter, and the most used n-grams with their gains.

    ``grams`` counts the n-grams of all ``parts``, each of which fills its own shards.

    The filter is an array of bits, in which those that the shard's n-grams point at are set.
    """
    shards = (grams // SHARD_GRAMS // parts + 1) * parts
    bits = 1 << max(min(grams * FILTER_BITS, ALL_FILTER_BITS // 2) // shards, 8).bit_length()
    most_common = min(COMMON_GRAMS, ALL_COMMON_GRAMS // shards)

    def gather(table: pa.Table) -> pa.Table:
        keys = table["gram"].to_numpy()
        order = np.argsort(_widened(_short(keys)))
        seen = np.zeros(bits, bool)
        seen[_bits(keys, bits)] = True
        gains, uses = table["gain"].to_numpy(), table["uses"].to_numpy()
        common = np.lexsort((keys, -uses))[:most_common]
        # All keys' first bytes, then all second ones, and so on: sorted keys then compress well.
        columns = [_short(keys[order]).T, gains[order].astype("<f4"), np.packbits(seen), keys[common], gains[common]]
        return pa.table([table["shard"].slice(0, 1), *[pa.array([c.tobytes()], pa.binary()) for c in columns]],
                        ["shard", "grams", "gains", "seen", "common", "common_gains"])

    return gains.select(F.pmod("gram", F.lit(shards)).cast("long").alias("shard"), "gram", "uses", "gain").groupBy(
        "shard").applyInArrow(
        gather, "shard long, grams binary, gains binary, seen binary, common binary, common_gains binary")


def train_words(trusted: DataFrame, spelling: np.ndarray) -> tuple[DataFrame, float]:
    """What each seen word and pair adds to a text's log probability, and what any word adds.

    Both are added to the log probability of the text's spelling. A word's
    gain holds its own part and the weight it leaves to unseen pairs. The gains are
    stored in shards; the tables on the way there are removed as soon as they are used.
    """
    spark = trusted.sparkSession
    folder, model = new_run_dir(spark, "word_model"), new_run_dir(spark, "word_model")
    parts = min(trusted.count() // PART_TEXTS + 1, PARTS)
    halves = min(parts, 2)
    # Sent once, not with each step that reads the texts.
    sent = spark.sparkContext.broadcast(spelling)

    def count(half: int) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for words, before in map(_with_edges, word_slices(batch["text"])):
                    keys = _pair_keys(before, words)
                    part = keys.view(np.int64) % parts
                    own = np.flatnonzero(part % halves == half)
                    _, first, counts = np.unique(keys[own], return_index=True, return_counts=True)
                    first = own[first]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(before[first].view(np.int64)), pa.array(words[first].view(np.int64)),
                        pa.array(part[first].astype(np.int32)), pa.array(counts.astype(np.int32))],
                        ["before", "word", "part", "count"])

        return texts.mapInArrow(run, "before long, word long, part int, count int").groupBy("before", "word", "part").agg(
            F.sum("count").cast("int").alias("count"))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words, _, spelled, _ in _spelled_words(batch["text"], sent.value):
                found, place, counts = np.unique(words, return_inverse=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(found.view(np.int64)), pa.array(counts),
                    pa.array(np.bincount(place, spelled, len(found)))], ["word", "uses", "spelled"])

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, words = (batch[name].to_numpy().view(np.uint64) for name in ("before", "word"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(_pair_keys(before, words).view(np.int64)), batch["uses"], batch["gain"]], ["gram", "uses", "gain"])

    texts = trusted.select("text")
    by_half = [stored(count(half), f"pairs/half={half}", folder, **COMPACT) for half in range(halves)]
    pairs = spark.read.schema(by_half[0].schema).parquet(f"{folder}/pairs")
    spellings = texts.mapInArrow(spell, "word long, uses long, spelled double").groupBy("word").agg(
        (F.sum("spelled") / F.sum("uses")).alias("spelled"))
    words = stored(pairs.groupBy("word").agg(F.count("*").alias("count")).join(spellings, "word"), "words", folder)
    words = words.withColumn("cut", _cut(words))
    sums = words.agg(F.sum("count").alias("total"), F.sum("cut").alias("cut")).first()
    if not sums.total:
        return _in_shards(pairs.select(F.col("word").alias("gram"), F.lit(0).cast("long").alias("uses"), F.lit(0.0).alias("gain")), 0, 1), 0.0
    rest = sums.cut / sums.total
    cut = _cut(pairs)
    contexts = pairs.withColumn("cut", cut).groupBy(F.col("before").alias("word")).agg(
        F.sum("count").alias("total"), (F.sum("cut") / F.sum("count")).alias("rest"))
    # Stored first, so that the joins deal out their rows by themselves and can split a frequent word.
    words = stored(words.join(contexts, "word").select("word", "total", "rest", "spelled", (
        (F.col("count") - F.col("cut")) / sums.total + rest * F.exp("spelled")).alias("probability")), "word_model", folder)
    single = words.select(F.col("word").alias("gram"), F.col("total").cast("long").alias("uses"), (
        F.log("probability") - F.col("spelled") - float(np.log(rest)) + F.log("rest")).alias("gain"))
    grams = pairs.count() + words.count()
    for part in sorted(range(parts), key=lambda part: part % halves):
        gains = by_half[part % halves].where(F.col("part") == part).withColumn("cut", cut).join(
            words.select("word", "probability"), "word").join(
            words.select(F.col("word").alias("before"), "total", "rest"), "before").select("before", "word", F.col("count").cast("long").alias("uses"), F.log(
                1 + (F.col("count") - F.col("cut")) / F.col("total") / F.col("rest") / F.col("probability")).alias("gain"))
        gains = gains.mapInArrow(keyed, "gram long, uses long, gain double").union(
            single.where(F.pmod("gram", F.lit(parts)) == part))
        shards = stored(_in_shards(gains, grams, parts), f"shards/set={part}", model, **COMPACT)
        if part + halves >= parts:
            remove_run_dir(spark, f"{folder}/pairs/half={part % halves}")
    remove_run_dir(spark, folder)
    sent.destroy()
    return spark.read.schema(shards.schema).parquet(f"{model}/shards"), float(np.log(rest))


class _Packed:
    """Arrays that travel compressed, since each executor keeps what it is sent on disk."""

    def __init__(self, *arrays: np.ndarray):
        self.arrays = arrays

    def __getstate__(self) -> list[tuple]:
        return [(a.dtype.str, a.nbytes, pa.compress(a, "zstd", asbytes=True)) for a in self.arrays]

    def __setstate__(self, state: list[tuple]) -> None:
        self.arrays = tuple(np.frombuffer(pa.decompress(data, size, "zstd"), kind) for kind, size, data in state)


def send_common(model: DataFrame, spelling: np.ndarray) -> tuple[Broadcast, int, int]:
    """Sends to all tasks what they score texts with by themselves; returns that, the number of shards and a filter's bytes.

    That is ``spelling``, the filters of all shards, and the sorted common n-grams with their gains. The driver
    fetches one shard after another, so that it never holds the filters twice, and keeps nothing once they are sent.
    """
    found = model.agg(F.max("shard").alias("last"), F.max(F.length("seen")).alias("width")).first()
    shards, width = (found.last or 0) + 1, found.width or 1
    seen, common, gains = np.zeros(shards * width, np.uint8), [], []
    for row in model.select("shard", "seen", "common", "common_gains").toLocalIterator():
        seen[row.shard * width:row.shard * width + len(row.seen)] = np.frombuffer(row.seen, np.uint8)
        common.append(np.frombuffer(row.common, np.int64))
        gains.append(np.frombuffer(row.common_gains))
    # The last entry stands behind all n-grams, and for none.
    common = np.concatenate([*common, [np.iinfo(np.int64).max]])
    order = np.argsort(common, kind="stable")
    return model.sparkSession.sparkContext.broadcast(
        _Packed(spelling, seen, common[order], np.concatenate([*gains, [0.0]])[order])), shards, width


def surprise(docs: DataFrame, model: DataFrame, any_word: float, common: tuple[Broadcast, int, int]) -> DataFrame:
    """``docs`` with ``size`` in bytes and ``own``, the mean negative log probability of a byte, for ``text``.

    Every row is scored by itself. Null and empty texts have no ``own``. A text's
    distinct n-grams go to the shards that hold their gains. N-grams that the model
    has not seen gain nothing, and a filter holds nearly all of them back. The most
    common ones are added up on the spot. ``common`` is what ``send_common`` returned.
    """
    sent, shards, width = common
    slices = docs.count() // (SLICE_TEXTS * shards) + 1
    names = [name for name in docs.columns if name != "text"]
    kinds = StructType([docs.schema[name] for name in names])
    schema = StructType.fromDDL("shard long, slice long, row long, size long, total double, grams binary, "
                                "counts binary")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = TaskContext.get().partitionId() << 33
        spelling, seen, common, common_gains = sent.value.arrays
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).cast(pa.int64())
            for at, bounds, words, before, _, total in _spelled_words(batch["text"], spelling):
                n = len(bounds) - 1
                size = sizes.slice(at, n)
                edges = np.concatenate(([0], np.cumsum(size.fill_null(0).to_numpy())))
                owner = np.tile(np.repeat(np.arange(n), np.diff(bounds)), 2)
                grams = np.concatenate((words, _pair_keys(before, words)))
                grams = grams.view(np.int64)
                at_common = np.searchsorted(common, grams)
                known = common[at_common] == grams
                whole = np.diff(total[edges]) + any_word * np.diff(bounds) + np.bincount(
                    owner[known], common_gains[at_common[known]], n)
                bit = _bits(grams, width * 8)
                some = ~known & (seen[grams % shards * width + (bit >> 3)] >> (7 - (bit & 7)).astype(np.uint8) & 1 > 0)
                grams, owner = grams[some], owner[some]
                place = owner * shards + grams % shards
                # Each text's own figures go with a row that has no n-grams.
                order = np.lexsort((grams, place))
                grams, place = grams[order], place[order]
                new = np.flatnonzero(np.append(True, (grams[1:] != grams[:-1]) | (place[1:] != place[:-1]))[:len(grams)])
                counts = np.diff(np.append(new, len(grams))).astype("<u4")
                grams, place = _short(grams[new]), place[new]
                first = np.flatnonzero(np.append(True, place[1:] != place[:-1])[:len(place)])
                ends = np.append(first[1:], len(place))
                row = place[first] // shards
                lead = np.arange(n)
                own = pa.array(np.concatenate((lead + at, row)), mask=np.arange(n + len(row)) >= n)
                ids = np.concatenate((lead, row)) + at + done
                parts = list(zip(first.tolist(), ends.tolist()))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate((ids[:n] % shards, place[first] % shards))), pa.array(ids % slices),
                    pa.array(ids), sizes.take(own), pa.array(np.concatenate((whole, np.zeros(len(row))))),
                    pa.array([b""] * n + [grams[a:b].tobytes() for a, b in parts], pa.binary()),
                    pa.array([b""] * n + [counts[a:b].tobytes() for a, b in parts], pa.binary()),
                    *[batch[name].take(own) for name in names]], [*schema.names, *names])
            done += len(batch)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, known, gain = None, np.zeros(1, np.int64), np.zeros(1)
        for batch in batches:
            sums = batch["total"].to_numpy().copy()
            of = list(zip(batch["shard"].to_pylist(), batch["slice"].to_pylist()))
            rows, keys, counts = (batch[name].to_pylist() for name in ("row", "grams", "counts"))
            texts, first = np.array(rows) >= 0, 0
            while first < len(rows):
                if rows[first] < 0:
                    held, known, gain = of[first], _widened(np.frombuffer(keys[first], np.uint8).reshape(KEY_BYTES, -1).T), np.frombuffer(counts[first], "<f4")
                    first += 1
                    continue
                last = first
                while last < len(rows) and rows[last] >= 0 and of[last] == of[first]:
                    last += 1
                asked = _widened(np.frombuffer(b"".join(keys[first:last]), np.uint8).reshape(-1, KEY_BYTES))
                if held == of[first] and len(asked):
                    at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
                    value = np.where(known[at] == asked, gain[at], 0.0) * np.frombuffer(b"".join(counts[first:last]), "<u4")
                    owner = np.repeat(np.arange(first, last), [len(key) // KEY_BYTES for key in keys[first:last]])
                    sums += np.bincount(owner, value, len(sums))
                first = last
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["size"], pa.array(sums), *[batch[name] for name in names]],
                ["row", "size", "total", *names]).filter(pa.array(texts))

    dealt = docs.select("text", *names).mapInArrow(deal, StructType([*schema.fields, *kinds.fields]))
    # A shard's gains come before the texts' rows, as row -1, once for each slice of the texts.
    copies = model.select(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice"),
        F.lit(-1).cast("long").alias("row"), F.lit(None).cast("long").alias("size"), F.lit(0.0).alias("total"),
        "grams", F.col("gains").alias("counts"), *[F.lit(None).cast(docs.schema[name].dataType).alias(name) for name in names])
    summed = copies.union(dealt).repartition("shard", "slice").sortWithinPartitions("shard", "slice", "row").mapInArrow(
        add_up, StructType([schema["row"], schema["size"], schema["total"], *kinds.fields]))
    return summed.groupBy("row").agg(
        F.sum("total").alias("total"), F.max("size").alias("size"), *[F.max(name).alias(name) for name in names]).select(
        *names, "size", F.when(F.col("size") > 0, -F.col("total") / F.col("size")).alias("own"))


def judge_quality(docs: DataFrame, labels: DataFrame, quantile: float = 0.995, key: str = "doc_id") -> DataFrame:
    """Perplexity of every document, its language's limit, and whether it is ``kept``.

    ``docs`` has doc_id, text and lang, ``labels`` doc_id and quality. The
    documents labelled 1 are trusted. Four fifths of them train the model; it
    scores all documents. The perplexities of the last fifth set the limit, which
    is their ``quantile`` in each language, however few they are. A language without any has no limit, and its texts are
    kept. Short texts are judged together with ``PRIOR_CHARACTERS`` typical
    characters. Null and empty texts have no perplexity and are kept. ``key``
    names a column to return as well, where doc_ids do not tell rows apart.
    """
    names = list(dict.fromkeys([key, "doc_id", "lang"]))
    docs = docs.select(*names, "text")
    trusted = labels.where("quality = 1").select("doc_id").distinct()
    limits_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    # Stored, since the model reads these texts several times.
    folder = new_run_dir(docs.sparkSession, "trusted")
    training = stored(docs.join(trusted.where(~limits_fold), "doc_id", "left_semi").select("text"), "training", folder, **COMPACT)
    spelling = train(training)
    model, any_word = train_words(training, spelling)
    remove_run_dir(docs.sparkSession, folder)
    common, folder = send_common(model, spelling), new_run_dir(docs.sparkSession, "surprise")
    turns = min(docs.count() // TURN_TEXTS + 1, TURNS)
    turn = F.pmod(F.xxhash64(*names), F.lit(turns))
    for i in range(turns):
        scores = stored(surprise(docs.where(turn == i), model, any_word, common), f"scores/turn={i}", folder)
    common[0].destroy()
    scores = docs.sparkSession.read.schema(scores.schema).parquet(f"{folder}/scores").drop("turn")
    held_out = scores.join(trusted.where(limits_fold), "doc_id").where("own is not null")
    typical = held_out.agg(F.percentile_approx("own", 0.5)).first()[0]
    steadied = (F.col("own") * F.col("size") + F.lit(typical) * PRIOR_CHARACTERS) / (
        F.col("size") + PRIOR_CHARACTERS)
    limits = held_out.groupBy(F.col("lang").alias("of")).agg(
        F.percentile_approx(steadied, quantile, 10_000).alias("limit"))
    return scores.withColumn("surprise", steadied).join(limits, F.col("lang").eqNullSafe(F.col("of")), "left").select(
        *names, F.exp("surprise").alias("perplexity"), F.exp("limit").alias("limit")).withColumn(
        "kept", F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True)))
