"""Corpus jobs over a folder of tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm import (
    byte_pairs, fingerprints, language_model, mixing, near_duplicates, packing, ranked_search, repeats,
    token_files, toxicity, vectors, whitening,
)
from storeledger.llm.credentials import KINDS, find_secrets
from storeledger.llm.tables import read_table
from storeledger.llm.tokens import default_tokenizer
from storeledger.session import new_run_dir

END_ID = 2


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts by kind, all spans, and a digest of those of fixed shape."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", find_secrets(F.col("text")).alias("found"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s.kind != "credential")
    counts = [count(kind) for kind in KINDS]
    return docs.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                       listed("found").alias("spans"),
                       F.array_max(F.col("found.log10_guesses")).alias("max_log10_guesses"))


def score_toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model fitted on four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"),
                       toxicity.score_toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five nearest neighbours of every fiftieth vector among all others."""
    return vectors.nearest_neighbours(
        read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text they decode to, as digests."""
    both = byte_pairs.encode_and_decode(F.col("text"), default_tokenizer("byte_bpe_50k.json"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", both.alias("both"))
    return docs.select("doc_id", F.size("both.ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("both.ids", ","), 256).alias("ids_sha256"),
                       F.sha2("both.decoded", 256).alias("decoded_sha256"))


def pack_training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents packed into sequences of at most 4096 tokens."""
    pieces = packing.pack_documents(
        read_table(spark, tables_dir, "documents"), default_tokenizer("word_bpe_49k.json"), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("token_bytes").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def write_and_read_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of all documents written as binary files, and each document read back from them."""
    folder = new_run_dir(spark, "token_files")
    manifest = token_files.write_token_files(
        read_table(spark, tables_dir, "documents"), folder, default_tokenizer("word_bpe_49k.json"), END_ID)
    return token_files.read_token_files(spark, folder, manifest)


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents over two-word shingles, 80 % alike or more."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left in each document once every passage of 35 words that recurs is gone, as a digest."""
    kept = repeats.remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def keep_readable_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose perplexity is within their language's limit, with both figures."""
    judged = language_model.judge_quality(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return judged.where("kept")


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winnowed fingerprints of all documents and of their edited copies, compared."""
    return fingerprints.compare_with_edits(read_table(spark, tables_dir, "documents"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of half again the size of all documents takes of each, with its source's target."""
    placed, mix = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mixing.words_taken(placed, mix).select("doc_id", "size", "source_size", "target", "taken")


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their 32 leading principal components, each with variance 1."""
    found = whitening.whiten(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def rank_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their common terms."""
    return ranked_search.search(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
