"""Connected components of a link table, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.storage import materialize


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(set_id, component) for every end of a link (a, b); the component is its smallest end.

    In each round, every node hands its smallest neighbour to its larger neighbours, then to its
    smaller ones; the rounds end when the links form stars. Each round's links are written, so a
    lost executor costs a reread. An empty link table gives an empty result.
    """
    edges = materialize(_ordered(links.select(F.col("a").alias("u"), F.col("b").alias("v"))), spark, "components")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        edges = _ordered(both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")))
        down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        low = down.groupBy("u").agg(F.min("v").alias("low"))
        joined = down.join(low, "u")
        edges = _ordered(joined.select("v", "low").union(joined.select("u", "low")).toDF("u", "v"))
        edges = materialize(edges, spark, "components")
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))"), F.countDistinct("v")).first()
        if state == before:
            break
        before = state
    ends = edges.select(F.col("v").alias("set_id"), F.col("u").alias("component"))
    return ends.union(edges.select("u", "u").distinct())


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct links with the smaller end first, without loops."""
    return edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).where("u < v").distinct()
