"""Surrogate ids for appended rows: above every stored id and increasing with the order column.

``id = start + offset(group) + row_number() within group``. The per-group offsets are a prefix
sum over one row per group (per ticker), so no window ever spans the whole data set; the
per-group numbering runs in the tasks that already hold each group after the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assign_ids(rows: DataFrame, group: str, order: str, start: Column | int = 0,
               id_col: str = "id") -> DataFrame:
    """Add ``id_col``: unique bigints greater than ``start``, increasing with ``order`` per group.

    ``start`` is typically the stored maximum id (a one-row aggregate), so new ids never
    collide with stored ones. Within a group, ids are consecutive.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    counts = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    # One row per group: the prefix sum runs on a table the size of the group list.
    offsets = counts.select(
        group,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = rows.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(group).orderBy(order))
    )
    return (
        numbered.join(offsets, group)
        .withColumn(id_col, (start_col + F.col("_offset") + F.col("_rn")).cast("bigint"))
        .drop("_offset", "_rn")
    )


def max_id(stored: DataFrame, id_col: str) -> Column:
    """Scalar subquery with the stored maximum id (0 for an empty table)."""
    return stored.select(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint")).scalar()


def assign_dense_ids(rows: DataFrame, start: Column | int = 0, id_col: str = "id") -> DataFrame:
    """Add ``id_col``: the consecutive bigints ``start + 1 ..`` in the rows' partition order.

    Use this when ids need only be unique and dense, and no group may be held by one task: a
    key that holds a third of all rows is numbered by the tasks that already hold its rows.
    Each row's position within its partition comes from ``monotonically_increasing_id``
    (partition index in the upper bits); the partition offsets are a prefix sum over one row
    per partition. ``rows`` must be stable under recomputation (a written table read back),
    since the ids follow its partition layout.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    tagged = rows.select("*", F.spark_partition_id().alias("_pid"),
                         F.monotonically_increasing_id().alias("_mid"))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(id_col, (start_col + F.col("_offset") + within + 1).cast("bigint"))
        .drop("_pid", "_mid", "_offset")
    )
