"""Prepares a document corpus for model training, stage by stage.

Each stage takes the documents that the one before it kept and returns the
rows to go on with; the last one returns them as token ids.  ``run`` writes
every stage's result as Parquet in the shared folder and reads it back, so a
lost executor costs at most one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.llm.batches import column
from labelflow.llm.decontaminate import find_benchmark_leaks
from labelflow.llm.near_duplicates import near_duplicate_groups
from labelflow.llm.pieces import encode_pieces
from labelflow.llm.queries import tokenizer_file, toxicity_training_texts
from labelflow.llm.secret_scan import redact_secrets
from labelflow.llm.toxicity import fit_lexicon, score_toxicity
from labelflow.session import scratch_path
from labelflow.sources.tables import load_table


def _apart(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``work`` leaves, with the columns of ``docs``, whatever those are called.

    ``work`` sees only ``doc_id`` and ``text`` under their own names, so what
    it adds can't replace a column of the documents.
    """
    hidden = [name if name in ("doc_id", "text") else f"own_{i}" for i, name in enumerate(docs.columns)]
    done = work(docs.toDF(*hidden))
    return done.select(*[column(there).alias(name) for there, name in zip(hidden, docs.columns, strict=True)])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a lexicon learned from the labelled ones doesn't mark as toxic."""
    lexicon = fit_lexicon(toxicity_training_texts(docs, load_table(spark, sf_dir, "labels")))
    return _apart(docs, lambda d: score_toxicity(d, lexicon).where("predicted = 0"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near-duplicates."""
    repeated = near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id")
    return _apart(docs, lambda d: d.join(repeated, "doc_id", "left_anti"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = load_table(spark, sf_dir, "benchmark")
    return _apart(docs, lambda d: find_benchmark_leaks(d, benchmark).where("size(leaks) = 0"))


def redact_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secret values in their texts replaced and ``n_chars`` brought up to date."""
    return _apart(docs, redact_secrets).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of each document, ready for training."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"), keep=["doc_id", "lang", "source"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", redact_documents),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
