"""The text operators applied to the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.llm import decontamination, language_model, line_dedup, personal_data, pieces, quality, repeated_bytes, simhash, toxicity
from visitlake.llm.storage import bounded_batches, held_out, store
from visitlake.sources.readers import read_table

FOLDS = 5


def training_labels(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Labels that may be learned from: those of ids outside the held-out fold."""
    return read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id"), FOLDS, 0)).select("doc_id", F.col(name).alias("label"))


def _spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    docs = read_table(spark, sf_dir, "documents")
    model = personal_data.train(docs)
    found = docs.select("doc_id", personal_data.personal_data(F.col("text"), model).alias("found"))
    count = lambda kind: F.size(F.filter("found.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(_spans(F.col("found.base")), 256).alias("base_sha256"),
                        _spans(F.col("found.spans")).alias("spans"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability of every document under a model of six sevenths of them."""
    return language_model.score_texts(read_table(spark, sf_dir, "documents"), ~held_out(F.col("doc_id"), 7, 2))


def piece_digests(spark: SparkSession, sf_dir: str, model: str | None = None) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them.
    ``model`` is a model file, by default the 32k one in ``TOKENIZER_DIR``."""
    codec = pieces.PieceCodec.from_file(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return read_table(spark, sf_dir, "documents").select("doc_id", pieces.digests(spark, F.col("text"), codec).alias("out")).select("doc_id", "out.*")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that each document is good, and the verdict at 0.3."""
    docs = read_table(spark, sf_dir, "documents")
    described = store(quality.describe(docs), "quality-statistics")
    model = quality.train(described, training_labels(spark, sf_dir, "quality"))

    return described.select(F.col("doc_id").cast("long").alias("doc_id"), model.column(F.col("x")).alias("score")).select(
        "doc_id", held_out(F.col("doc_id"), FOLDS, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that each document is toxic, and the verdict at 0.5."""
    docs = read_table(spark, sf_dir, "documents")
    model = toxicity.train(docs, training_labels(spark, sf_dir, "toxic"))
    bounded_batches(spark)
    return docs.select("doc_id", held_out(F.col("doc_id"), FOLDS, 0).alias("held_out"), model.column(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with passages that repeat across documents cut out."""
    return line_dedup.drop_repeated_passages(read_table(spark, sf_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.group_near_duplicates(read_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the item and the place."""
    return decontamination.benchmark_matches(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def without_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is left without strings of 100 bytes that stand
    at an earlier place too."""
    left = repeated_bytes.drop_repeated_strings(read_table(spark, sf_dir, "documents"))
    size = lambda name: F.length(name).cast("long")
    return left.select("doc_id", size("body").alias("n_bytes"), (size("body") - size("kept")).alias("n_removed"),
                       F.col("pieces").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
