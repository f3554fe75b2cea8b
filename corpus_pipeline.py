"""Training text from raw documents, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is written
before the next one reads it. ``sf_dir`` holds the Parquet tables ``documents``,
``labels`` and ``benchmark``. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.llm import decontamination, line_dedup, pieces, simhash, toxicity
from visitlake.llm.queries import training_labels
from visitlake.llm.storage import bounded_batches, store
from visitlake.sources.readers import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not. The classifier learns
    from the labels and the documents table, whatever ``docs`` still holds."""
    model = toxicity.train(read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir, "toxic"))
    return docs.where(model.column(F.col("text")) < 0.5)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one copy of each passage that several documents hold. ``n_chars``
    follows the text."""
    return line_dedup.drop_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document, with their number and whether decoding them
    gives the text back. The model file is looked up in ``TOKENIZER_DIR``."""
    codec = pieces.PieceCodec.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    out = docs.withColumn("out", pieces.encode_and_decode(spark, F.col("text"), codec))
    return out.select("doc_id", "lang", "source", F.col("out.ids").alias("ids"), F.expr("length(out.ids) div 4").alias("n_tokens"),
                      (F.col("out.decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokenizing", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    bounded_batches(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), "stage-" + name.replace(" ", "-"))
    return docs
