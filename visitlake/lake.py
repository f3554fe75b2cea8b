"""Where a run keeps its layers.

The lake root is, in order: the ``root`` a caller passes, the session setting
``visitlake.lake.root``, a folder under the cluster's ``spark.checkpoint.dir``,
or a folder under ``spark.sql.warehouse.dir``. The last two are shared storage
on a cluster, so every executor sees the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

LAKE_ROOT_SETTING = "visitlake.lake.root"

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, if the cluster names one."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def lake_root(spark: SparkSession, root: str | None = None) -> str:
    """The folder that holds the bronze, silver and gold layers."""
    if root:
        return root.rstrip("/")
    conf = spark.conf.get(LAKE_ROOT_SETTING, None)
    if conf:
        return conf.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/visitlake"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/visitlake"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any store."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def layer(spark: SparkSession, name: str, table: str, root: str | None = None) -> str:
    """Path of ``table`` in layer ``name`` (bronze, silver or gold)."""
    return f"{lake_root(spark, root)}/{name}/{table}"


def fresh_dir(spark: SparkSession, purpose: str, root: str | None = None) -> str:
    """A new, unused folder under the lake root for one run's output."""
    return f"{lake_root(spark, root)}/runs/{purpose}-{uuid.uuid4().hex[:12]}"
