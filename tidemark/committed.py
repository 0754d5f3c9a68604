"""Tables that grow by whole runs, and the log that says which rows count.

A run writes its rows of each table to a folder of their own. They count from the moment that the run's
entry for that table stands in the log, and not before. A run that stopped half-way can therefore start
again under the same name: it keeps what its entries name, writes the rest anew, and neither loses nor
repeats a row. Folders without an entry are never read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.storage import append, read_or_empty

LOG = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("run", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])


@dataclass(frozen=True)
class CommitLog:
    """The tables under ``folder``. One run writes at a time."""

    spark: SparkSession
    folder: str

    def entries(self) -> DataFrame:
        """One entry per table and run. Should a run have written one twice, the first counts."""
        written = read_or_empty(self.spark, f"{self.folder}/log", LOG)
        first = F.min(F.struct("committed_at", "folder", "n_rows")).alias("first")
        return written.groupBy("table_name", "run").agg(first).select("table_name", "run", "first.*")

    def folders(self, table: str, run: str | None = None) -> list[str]:
        """Where the rows of a table lie, oldest first; with ``run``, those of that run alone."""
        own = self.entries().where(F.col("table_name") == table)
        own = own if run is None else own.where(F.col("run") == run)
        return [row["folder"] for row in own.orderBy("committed_at", "folder").select("folder").collect()]

    def add(self, table: str, run: str, rows: Callable[[], DataFrame]) -> None:
        """Write what ``run`` brings to ``table``, unless it has done so already."""
        if self.folders(table, run):
            return
        folder = f"{self.folder}/{table}/{uuid4().hex}"
        rows().write.parquet(folder)
        written = self.spark.read.parquet(folder).agg(F.count("*").alias("n_rows"))
        append(written.select(
            F.lit(table).alias("table_name"), F.lit(run).alias("run"), F.lit(folder).alias("folder"), "n_rows",
            F.current_timestamp().alias("committed_at"),
        ), f"{self.folder}/log")

    def read(self, table: str, schema: T.StructType, run: str | None = None) -> DataFrame:
        """The rows of a table that count; with ``run``, those of that run alone."""
        folders = self.folders(table, run)
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def latest(self, table: str) -> DataFrame | None:
        """What the newest run wrote to a table that every run replaces."""
        folders = self.folders(table)
        return self.spark.read.parquet(folders[-1]) if folders else None
