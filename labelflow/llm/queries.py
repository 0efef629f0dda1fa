"""Corpus jobs over a folder of tables: ``documents``, ``labels``, ``benchmark`` and ``embeddings``.

Each job applies one operator of this package to the whole table and returns
one row per document, vector or finding.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.llm import (
    decontaminate, fluency, near_duplicates, packing, pieces, secret_scan, substrings, token_counts, toxicity,
    vector_groups, whitening,
)
from labelflow.sources.tables import load_table

MAX_TRAINING_ROWS = 20_000
MAX_TOKENS = 2048


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id_col: str = "doc_id"):
    """One document in five, chosen by its id, is never used for training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def toxicity_training_texts(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Texts with their ``toxic`` label: at most ``max_rows`` of each class, chosen by a hash of the id."""
    known = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows) for c in (0, 1)]
    # Bounded by max_rows, so it can go to every task.
    return documents.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by a lexicon learned from the labelled documents not held out."""
    documents = load_table(spark, folder, "documents")
    lexicon = toxicity.fit_lexicon(toxicity_training_texts(documents, load_table(spark, folder, "labels")))
    return toxicity.score_toxicity(documents, lexicon, keep=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "n_hits")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of each whole document, and whether they decode to its text."""
    return pieces.encode_pieces(load_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"),
                                keep=["doc_id"]).select(
        "doc_id", "n_pieces", "round_trip", "piece_ids")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of its words there in order."""
    found = decontaminate.find_benchmark_leaks(load_table(spark, folder, "documents"),
                                               load_table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", F.inline("leaks"))


def find_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts by kind, a digest of the pattern matches and all spans."""
    return secret_scan.scan_secrets(load_table(spark, folder, "documents"), keep=["doc_id"]).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_guess",
        "max_log10_guesses")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of each document; the smallest id of a group is kept."""
    return near_duplicates.near_duplicate_groups(load_table(spark, folder, "documents")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 2,048 tokens."""
    return token_counts.count_tokens(load_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"),
                                     keep=["doc_id"]).withColumn(
        "over_limit", F.col("n_tokens") > MAX_TOKENS)


def group_near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of each embedding, among those with its label; the smallest id is kept."""
    return vector_groups.near_duplicate_vectors(load_table(spark, folder, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def remove_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that also start earlier in the corpus."""
    return substrings.drop_repeated_bytes(load_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def remove_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without runs of 35 words that occur anywhere else in the corpus."""
    return substrings.drop_repeated_words(load_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def score_document_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """The perplexity of each document under a model of the documents labelled as good, and whether to keep it."""
    trusted = load_table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return fluency.score_fluency(load_table(spark, folder, "documents"), trusted)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The leading whitened components of each embedding, one row for each, with how well they were fitted."""
    complete = whitening.complete_vectors(load_table(spark, folder, "embeddings"), "embedding")
    vectors = complete.select("vec_id", whitening.on_grid("embedding", 64, 1_000_000).alias("vector"))
    fitted = whitening.fit_whitening(vectors)
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    explained = F.array(*map(F.lit, fitted.explained)).cast("array<double>")
    rows = whitening.whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
                       "deviation", "whitened", F.get(explained, "place").alias("explained"),
                       F.lit(fitted.identity_error).alias("identity_error"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences of 2,048 tokens."""
    return packing.pack_texts(load_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), MAX_TOKENS)
