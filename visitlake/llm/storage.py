"""Intermediate tables in the shared folder, and bounded batches for Python."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.lake import checkpoint_dir

# Rows of text handed to a Python worker at a time.
TEXT_ROWS = 128


def shared_dir(spark: SparkSession) -> str:
    """The folder that driver and executors share: the session's checkpoint
    folder. A local session without one gets a temporary folder; a cluster
    without one is refused, since machine-local files would be lost."""
    found = checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    own = tempfile.mkdtemp(prefix="visitlake-")
    spark.sparkContext.setCheckpointDir(own)
    return own


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in shared storage and read it back.

    Later steps then start from files that survive lost executors, and nothing
    before them is computed twice."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_batches(spark: SparkSession) -> None:
    """Hand Python workers at most :data:`TEXT_ROWS` rows at a time, so that
    batches of very long texts fit their memory. A smaller setting is kept."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= TEXT_ROWS:
        spark.conf.set(key, str(TEXT_ROWS))


def held_out(doc_id, folds: int, fold: int):
    """True where the CRC-32 of the id as text leaves remainder ``fold``. A
    null id counts as the text ``null``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("null"))) % folds == fold
