"""Mix sources to target weights by a low-discrepancy schedule, in Spark SQL functions alone.

The documents of a source are shuffled and laid end to end, and that row of words
is cut into blocks of equal size. The mix is a sequence of slots. Slot i takes the
point i * golden ratio (mod 1), which falls into one source's part of the cumulative
weights. Such points fill every interval evenly at any length, so each stretch of
the mix holds the sources in about their target shares. The n-th slot of a source
takes the n-th block, and starts over when the blocks are used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.llm.groups import stored

WORD = r"[^\x20\x09-\x0D]+"
# The unit interval in whole numbers, and the golden ratio's part of it (odd, so all points differ).
POINTS = 1 << 31
GOLDEN_STEP = 1_327_217_885
# Intervals of the cumulative weights are looked up by cell.
CELL = 1 << 19
SLOTS_PER_CHUNK = 1 << 16
DOCUMENTS_PER_BUCKET = 50_000

_before = (Window.unboundedPreceding, -1)


def _sum_before(value: str, window) -> Column:
    return F.coalesce(F.sum(value).over(window.rowsBetween(*_before)), F.lit(0))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, max_repeats: int) -> DataFrame:
    """Per source of (source, size): ``number`` in code point order, null last, ``source_size`` and ``target``.

    Sources take the ``weights`` in turn and share ``share`` times all words. None
    gets more than ``max_repeats`` times its own words; what is over goes to the
    others by weight. Sources are ordered by how soon they reach that limit: if the
    first k are full, the others get ``level`` words per weight, and the level is
    highest for the right k. There is one row per source.
    """
    all_sources = Window.orderBy(F.asc_nulls_last("source"))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("number", F.row_number().over(all_sources) - 1)
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                  F.col("number") % len(weights) + 1))
               .withColumn("most", F.col("source_size") * max_repeats))
    filling = Window.orderBy(F.col("most") / F.col("weight"), "number")
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * share - _sum_before("most", filling))
             / (F.sum("weight").over(everything) - _sum_before("weight", filling)))
    return (sources.withColumn("level", level)
            .withColumn("target", F.least(F.col("most").cast("double"),
                                          F.max("level").over(everything) * F.col("weight")))
            .select("source", "number", "source_size", "target"))


def _schedule(sources: DataFrame, max_repeats: int) -> DataFrame:
    """(slot, number, block): which block of which source each slot of the mix takes."""
    slots_wanted = F.col("target") / F.col("block_words")
    total = sources.agg(F.ceil(F.sum(slots_wanted))).first()[0] or 0
    upto = F.sum(slots_wanted).over(Window.orderBy("number"))
    whole = F.sum(slots_wanted).over(Window.partitionBy())
    parts = (sources.withColumn("high", F.round(upto / F.nullif(whole, F.lit(0.0)) * POINTS).cast("long"))
             .withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("number")), F.lit(0)))
             .where("high > low")
             .select("number", "blocks", "low", "high", F.explode(F.sequence(
                 F.expr(f"low div {CELL}"), F.expr(f"(high - 1) div {CELL}"))).alias("cell")))
    point = (F.col("slot") % POINTS) * GOLDEN_STEP % POINTS
    slots = (sources.sparkSession.range(total).withColumnRenamed("id", "slot").withColumn("point", point)
             .withColumn("cell", F.expr(f"point div {CELL}")).join(parts, "cell")
             .where("point >= low and point < high")
             .select("slot", "number", "blocks", F.expr(f"slot div {SLOTS_PER_CHUNK}").alias("chunk")))
    # Slots are ranked within chunks, so that no source's slots meet in one task.
    chunks = slots.groupBy("number", "chunk").count().select(
        "number", "chunk", _sum_before("count", Window.partitionBy("number").orderBy("chunk")).alias("earlier"))
    within = F.row_number().over(Window.partitionBy("number", "chunk").orderBy("slot")) - 1
    return (slots.withColumn("within", within).join(chunks, ["number", "chunk"])
            .withColumn("rank", F.col("earlier") + F.col("within"))
            .where(F.col("rank") < F.col("blocks") * max_repeats)
            .select("slot", "number", (F.col("rank") % F.col("blocks")).alias("block")))


def _lay_out(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Add ``start``, each document's first word in the shuffled row of its source.

    Documents are dealt into buckets by hash. A document adds up its own bucket
    only, and the sizes of the earlier buckets are joined to it.
    """
    buckets = sizes.count() // DOCUMENTS_PER_BUCKET + 1
    dealt = (sizes.withColumn("hash", F.xxhash64("doc_id", "size", F.lit(seed)))
             .withColumn("bucket", F.pmod("hash", F.lit(buckets)))
             .join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of"))
    filled = dealt.groupBy("number", "bucket").agg(F.sum("size").alias("words")).select(
        "number", "bucket", _sum_before("words", Window.partitionBy("number").orderBy("bucket")).alias("earlier"))
    within = _sum_before("size", Window.partitionBy("number", "bucket").orderBy("hash", "doc_id", "size"))
    return (dealt.withColumn("within", within).join(filled, ["number", "bucket"])
            .withColumn("start", F.col("earlier") + F.col("within")).drop("hash", "bucket", "earlier", "within"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                max_repeats: int = 2, block_words: int = 1024, least_blocks: int = 1000,
                seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Schedule a mix of ``docs`` (doc_id, text, source) whose sources come near their target sizes.

    Returns two tables. The first has one row per document: doc_id, source,
    ``number`` of the source, ``size`` in words, ``source_size``, ``target`` of the
    source and ``start``. The second is the mix: ``slot``, and which document of it
    (``number`` and ``start``) gives which words (``first_word``, ``words``), in the
    order slot, first_word's place. Blocks have ``block_words`` words, or fewer where
    a source would not fill ``least_blocks``, so that small sources meet their
    targets too. Null and empty texts have no words and no part in the mix. Rows
    with equal doc_ids are documents of their own. A run over the same rows with
    the same ``seed`` gives the same mix.
    """
    sizes = stored(docs.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    sources = stored(source_targets(sizes, weights, share, max_repeats).withColumn(
        "block_words", F.greatest(F.lit(1), F.least(F.lit(block_words), F.expr(f"source_size div {least_blocks}"))))
        .withColumn("blocks", F.expr("(source_size + block_words - 1) div block_words")), "sources")
    placed = stored(_lay_out(sizes, sources, seed), "placed")
    end = F.col("start") + F.col("size")
    first = F.greatest("start", F.col("block") * F.col("block_words"))
    last = F.least(end, (F.col("block") + 1) * F.col("block_words"))
    pieces = (placed.where("size > 0").select("*", F.explode(F.sequence(
        F.expr("start div block_words"), F.expr("(start + size - 1) div block_words"))).alias("block"))
        .select("number", "block", "doc_id", "start", (first - F.col("start")).alias("first_word"),
                (last - first).alias("words")))
    mix = _schedule(sources, max_repeats).join(pieces, ["number", "block"])
    return (placed.select("doc_id", "source", "number", "size", "source_size", "target", "start"),
            mix.select("slot", "number", "doc_id", "start", "first_word", "words"))


def words_taken(placed: DataFrame, mix: DataFrame) -> DataFrame:
    """``placed`` with ``taken``: the words that the mix takes of each document, repeats counted."""
    taken = mix.groupBy("number", "start").agg(F.sum("words").alias("taken"))
    # A document without words starts where the next one does, and takes nothing.
    return placed.join(taken, ["number", "start"], "left").withColumn(
        "taken", F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long"))
