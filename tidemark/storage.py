"""Where jobs keep what they write: stored tables, checkpoints and models.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir`` (a path every
executor can reach), never under a machine-local temporary folder. Each run takes a fresh
sub-folder, so a job never has to remove anything it did not create itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). A session in local
    mode without one gets a fresh folder of its own, which is then also set as the context's
    checkpoint folder; on a cluster the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="tidemark-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/tidemark/{name}-{uuid.uuid4().hex[:12]}"


def read_or_empty(spark: SparkSession, path: str | None, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty table of ``schema`` when nothing was stored yet."""
    if path:
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        if fs.exists(jvm_path):
            return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a Parquet table (parallel file writes, one commit per job)."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back.

    This cuts the lineage: a lost executor re-reads the written files instead of recomputing
    the whole plan, and later stages scan a compact columnar copy.
    """
    path = run_dir(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def append_new(spark: SparkSession, df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append the rows of ``df`` whose ``keys`` are not stored at ``path`` yet.

    The rows are written to a fresh folder first, so the append never reads the table it
    writes; replaying the same rows appends nothing.
    """
    stored = read_or_empty(spark, path, df.schema)
    fresh = df.join(stored.select(*keys).distinct(), keys, "left_anti")
    fresh = materialize(fresh, spark, "append-new")
    append(fresh, path)
    return fresh
