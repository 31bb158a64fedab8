"""Winnowed fingerprints of texts, in Spark SQL functions alone.

Every run of ``GRAM_WORDS`` words has a hash. Of each ``WINDOW`` runs in a row
the one with the smallest hash is selected, the last one on ties. Two texts
that share ``GRAM_WORDS + WINDOW - 1`` words in a row thus share a selected hash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.plans.ids import assign_ids
from storeledger.session import checkpoint_root

GRAM_WORDS, WINDOW = 5, 12
# A selected run is one number: its hash above, its place below, counted down from PLACES.
PLACE_BITS = 28
PLACES = (1 << PLACE_BITS) - 1
BLOCK_IDS = 256


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def fingerprint(text: Column) -> Column:
    """Selected runs of a text, in order; see ``hashes`` and ``positions``.

    A text with fewer than ``GRAM_WORDS`` words is a single run. Null texts and
    texts without words have none.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), "[ \\t\\n\\x0B\\f\\r]+"), lambda word: word != "")

    def runs(hashes: Column) -> Column:
        def run(first: Column, i: Column) -> Column:
            value = F.xxhash64(first, *[F.get(hashes, i + j) for j in range(1, GRAM_WORDS)])
            return F.shiftleft(F.shiftright(value, PLACE_BITS), PLACE_BITS) + (F.lit(PLACES) - i)
        return F.slice(F.transform(hashes, run), F.lit(1), F.greatest(F.lit(1), F.size(hashes) - GRAM_WORDS + 1))

    def least(values: Column, step: int) -> Column:
        """Smallest of each value and the one ``step`` places on."""
        return F.zip_with(F.slice(values, F.lit(1), F.greatest(F.size(values) - step, F.lit(0))),
                          F.slice(values, step + 1, PLACES), lambda a, b: F.least(a, b))

    def select(values: Column) -> Column:
        # Windows of 2, 4 and 8 runs, then two windows of 8 that overlap.
        widest = _named(least(values, 1), lambda two: _named(least(two, 2), lambda four: _named(
            least(four, 4), lambda eight: least(eight, WINDOW - 8))))
        return F.when(F.size(values) <= WINDOW, F.filter(F.array(F.array_min(values)), lambda v: v.isNotNull())
                      ).otherwise(F.array_distinct(widest))

    return _named(F.transform(words, lambda word: F.xxhash64(word)),
                  lambda hashes: _named(runs(hashes), select))


def hashes(selected: Column) -> Column:
    """Hashes of selected runs."""
    return F.transform(selected, lambda run: F.shiftright(run, PLACE_BITS))


def positions(selected: Column) -> Column:
    """First word, from 0, of each selected run."""
    return F.transform(selected, lambda run: F.lit(PLACES) - run.bitwiseAND(F.lit(PLACES)))


def likeness(one: Column, other: Column) -> Column:
    """Share of the hashes of two fingerprints that both have; 1 if neither has any."""
    every = F.size(F.array_union(one, other))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / every)


def with_next(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` (doc_id, text) by blocks of neighbouring ids, each block closed by a copy of
    the row that follows it, marked ``borrowed``.

    A block has at most ``BLOCK_IDS`` ids. After the last row comes the first.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.withColumn("block", F.floor(F.col("doc_id") / BLOCK_IDS))
    firsts = assign_ids(docs.groupBy("block").agg(F.min("doc_id").alias("doc_id")), ["block"], "place", start=0)
    before = firsts.select(F.col("block").alias("before"), F.col("place").alias("at"))
    last = firsts.agg(F.max("place")).first()[0]
    borrowed = firsts.withColumn("at", F.when(F.col("place") == 0, F.lit(last)).otherwise(
        F.col("place") - 1)).join(before, "at").select("doc_id", "before")
    return docs.withColumn("borrowed", F.lit(False)).unionByName(docs.join(borrowed, "doc_id").select(
        "doc_id", "text", F.col("before").alias("block"), F.lit(True).alias("borrowed")))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text, of an edited copy, and how alike they and the next text's are.

    The edit replaces the second half of a text by the start of the next one in
    ascending doc_id. ``docs`` has unique doc_ids; rows without one are left
    out, and null texts count as empty. A fingerprint is written as hash:position, comma-joined.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.col("doc_id").isNotNull())
    order = Window.partitionBy("block").orderBy("borrowed", "doc_id")
    half = F.floor(F.length("text") / 2).cast("int")
    rows = with_next(docs).withColumn("next_text", F.lead("text").over(order)).withColumn(
        "edited", F.concat(F.expr("left(text, length(text) - int(floor(length(text) / 2)))"),
                           F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half)))
    rows = rows.select("doc_id", "block", "borrowed", F.length("text").cast("long").alias("n_chars"),
                       F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("text")).alias("own"),
                       F.when(~F.col("borrowed"), fingerprint(F.col("edited"))).alias("changed"))
    rows = rows.withColumn("following", F.lead("own").over(order)).where("not borrowed")

    def written(selected: str) -> Column:
        return F.array_join(F.transform(selected, lambda run: F.concat_ws(
            ":", F.lower(F.hex(F.shiftright(run, PLACE_BITS).bitwiseAND(F.lit((1 << 36) - 1)))),
            F.lit(PLACES) - run.bitwiseAND(F.lit(PLACES)))), ",")

    return rows.select(
        "doc_id", "n_chars", "edited_sha256", written("own").alias("fingerprint"),
        written("changed").alias("edited_fingerprint"),
        likeness(hashes(F.col("own")), hashes(F.col("changed"))).alias("near_edited"),
        likeness(hashes(F.col("own")), hashes(F.col("following"))).alias("near_next"))
