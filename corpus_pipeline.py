"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it left. Stages tell rows
apart by a key of their own, since doc_ids can be missing or repeated. The column
``_corpus_row`` holds it and is reserved for that; all other columns may be named freely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.credentials import redact_secrets
from storeledger.llm.groups import stored
from storeledger.llm.language_model import judge_quality
from storeledger.llm.near_duplicates import near_duplicates
from storeledger.llm.packing import pack_documents
from storeledger.llm.repeats import remove_repeats
from storeledger.llm.tables import read_table
from storeledger.llm.tokens import default_tokenizer

END_ID = 2
ROW = "_corpus_row"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of each row, stored so that it stays the same whenever it is read."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def drop_unreadable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity is within their language's limit."""
    docs = with_row_keys(docs)
    judged = judge_quality(docs, read_table(spark, sf_dir, "labels"), key=ROW)
    return docs.join(judged.where("not kept").select(ROW), ROW, "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest doc_id, of each group of near duplicates."""
    docs = docs if ROW in docs.columns else with_row_keys(docs)
    found = near_duplicates(docs.select(F.col(ROW).alias("doc_id"), "text"))
    groups = stored(found.select(F.col("doc_id").alias(ROW), "component_id").join(
        docs.select(ROW, "doc_id"), ROW), "groups")
    # Rows without a doc_id come last.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    kept = groups.groupBy("component_id").agg(F.min(order).getField(ROW).alias(ROW))
    return docs.join(kept, ROW, "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur more than once; a text may become empty."""
    docs = docs if ROW in docs.columns else with_row_keys(docs)
    others = F.struct(*[name for name in docs.columns if name != "text"]).alias("others")
    left = remove_repeats(docs.select(F.col(ROW).alias("doc_id"), "text", others), keep_spacing=True)
    n_chars = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("others.n_chars"))
    return left.select([
        F.col("text") if name == "text" else n_chars.alias(name) if name == "n_chars" else F.col("others")[name].alias(name)
        for name in docs.columns])


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their secrets masked."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, placed in training sequences of at most 4096 tokens."""
    return pack_documents(docs, default_tokenizer("word_bpe_49k.json"), END_ID)


STAGES = [
    ("quality", drop_unreadable),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
