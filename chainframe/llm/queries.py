"""Corpus jobs over the tables of a root folder; each takes ``(spark, root)`` and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from chainframe.llm.decontaminate import benchmark_leaks
from chainframe.llm.interpolation import score_texts
from chainframe.llm.licenses import license_scan
from chainframe.llm.pieces import decode_pieces, encode_pieces, load_pieces
from chainframe.llm.quality import quality_rules
from chainframe.llm.repeats import remove_repeats
from chainframe.llm.resampling import resample
from chainframe.llm.secrets import BASE_KINDS, find_secrets
from chainframe.llm.simhash import simhash_groups
from chainframe.llm.text import table
from chainframe.llm.toxicity import toxicity_scores
from chainframe.llm.vector_links import vector_groups
from chainframe.llm.whitening import whiten

PIECE_MODEL = "piece_bpe_32k.model"


def leaked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, in any order of its passages, with what they cover of it."""
    found = benchmark_leaks(table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def piece_encodings(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document, its next-best segmentations, and whether decoding gives the text back."""
    return encoded(table(spark, root, "documents"), model)


def encoded(docs: DataFrame, model: str | None = None) -> DataFrame:
    pieces = load_pieces(model or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    out = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    out = out.withColumn("e", encode_pieces(out, pieces))
    return (out.withColumn("round_trip", decode_pieces(docs.sparkSession, F.col("e.ids"), pieces) == F.col("text"))
            .select("doc_id", F.size("e.ids").alias("n_tokens"), "e.*", "round_trip"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the basic kinds, and all spans."""
    found = find_secrets(table(spark, root, "documents").select("doc_id", "text"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size("secrets") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in BASE_KINDS]
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document (four-word shingles, at most four differing bits)."""
    return simhash_groups(table(spark, root, "documents"), shingle=4, radius=4).drop("row_key", "group")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document, whether the quality rules keep it, and its text without boilerplate lines."""
    out = quality_rules(table(spark, root, "documents").select("doc_id", "text", "source"))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                      "kept", "n_removed_words", "lines_removed", "text")


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices of every document."""
    return license_scan(table(spark, root, "documents"))


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a document is toxic, learned from three quarters of the labelled documents."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = table(spark, root, "labels").where(~held_out).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    scores = toxicity_scores(docs, labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
                         "segments")


def without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without its 400-byte strings that occur more than once in the corpus."""
    return remove_repeats(table(spark, root, "documents"), length=400)


def model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a model learned from six sevenths of them."""
    return score_texts(table(spark, root, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the longer documents, drawn to read like the benchmark texts: weight, score and rank of each document."""
    return resample(table(spark, root, "documents"), table(spark, root, "benchmark"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whiten(table(spark, root, "embeddings"), components=4)


def vector_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate embeddings (cosine of 0.9 or more): links, group, and the one of each group to keep."""
    return vector_groups(table(spark, root, "embeddings"), cosine=0.9)
