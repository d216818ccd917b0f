"""Cleaning a document corpus in stages: quality rules, near duplicates, benchmark leaks, secrets, encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from chainframe.llm.decontaminate import benchmark_leaks
from chainframe.llm.quality import quality_rules
from chainframe.llm.queries import encoded
from chainframe.llm.secrets import find_secrets, mask_secrets
from chainframe.llm.simhash import simhash_groups
from chainframe.llm.text import row_key, stored, table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep, without their boilerplate lines."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    kept = quality_rules(docs.select("doc_id", "text", "source", others)).where("kept").select("text", "others.*")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    groups = simhash_groups(docs, shingle=4, radius=4)
    chosen = (groups.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
              .select("first.row_key"))
    return (docs.withColumn("row_key", row_key("doc_id", "text")).join(chosen, "row_key", "left_semi")
            .dropDuplicates(["row_key"]).select(*docs.columns))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return benchmark_leaks(docs, table(spark, sf_dir, "benchmark")).where(F.size("leaks") == 0).select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    clean = mask_secrets(find_secrets(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return encoded(docs)


STAGES = [
    ("quality", keep_quality),
    ("near_copies", drop_near_copies),
    ("decontaminate", drop_leaks),
    ("secrets", hide_secrets),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each stage's result written before the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
