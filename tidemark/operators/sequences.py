"""Model inputs: feature vectors, sliding sequences, chronological splits and min-max scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark import settings


def feature_vector(cols: Sequence[str] = settings.FEATURE_COLUMNS) -> Column:
    """The features as one array of doubles in the model's fixed order; nulls stay null."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def sliding_sequences(rows: DataFrame, length: int = settings.SEQUENCE_LENGTH,
                      label_offset: int = settings.LABEL_OFFSET, key: str = "ticker",
                      order: str = "date", label: str = "next_day_up",
                      carry: Sequence[str] = ()) -> DataFrame:
    """Sliding blocks of ``length`` rows per ticker (stride 1), labelled by a later row.

    A block of rows ``i .. i+length-1`` ends on ``end_date`` and takes ``label`` of row
    ``i + length - 1 + label_offset`` (offset 1: the row after the block). n rows give
    ``n - length - label_offset + 1`` blocks. Runs on the ticker partitioning; the frame holds
    ``length`` rows, so no task ever buffers a whole series. ``carry`` columns of the block's
    last row are kept. Whole blocks are told by their last row's number, so a caller that doesn't
    read ``features`` never has them built.
    """
    w = Window.partitionBy(key).orderBy(order)
    frame = w.rowsBetween(1 - length, 0)
    with_vec = rows.withColumn("_vec", feature_vector())
    seq = with_vec.select(
        key, F.col(order).alias("end_date"), *carry,
        F.collect_list("_vec").over(frame).alias("features"), F.row_number().over(w).alias("_row"),
        (F.lead(label, label_offset).over(w) if label_offset > 0 else F.col(label)).alias("label"),
        (F.lead(order, label_offset).over(w) if label_offset > 0 else F.col(order)).alias("_next"),
    )
    return seq.where((F.col("_row") >= length) & F.col("_next").isNotNull()).drop("_next", "_row")


def chronological_split(seqs: DataFrame, train: float = settings.TRAIN_RATIO,
                        validation: float = settings.VALIDATION_RATIO, key: str = "ticker",
                        order: str = "end_date") -> DataFrame:
    """Add ``split``: first 70% of each ticker's sequences 'train', next 15% 'validation'.

    Cut points are ``floor(n * train)`` and ``floor(n * (train + validation))`` in double
    arithmetic (90 sequences split 62/14/14).
    """
    w = Window.partitionBy(key).orderBy(order)
    k = F.row_number().over(w) - 1
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    a = F.floor(n * F.lit(float(train)))
    b = F.floor(n * F.lit(float(train) + float(validation)))
    return (
        seqs.withColumn("_k", k).withColumn("_a", a).withColumn("_b", b)
        .withColumn("split", F.when(F.col("_k") < F.col("_a"), F.lit("train"))
                    .when(F.col("_k") < F.col("_b"), F.lit("validation"))
                    .otherwise(F.lit("test")))
        .drop("_k", "_a", "_b")
    )


def feature_ranges(seqs: DataFrame, n_features: int) -> Column:
    """Scalar subquery: per feature position, (lo, hi) over every row of every train block."""
    def position(f: int):
        # A one-argument lambda: transform() would pass the element index to a second one.
        return lambda row: row[f]

    per_seq = seqs.where(F.col("split") == "train").select(*[
        F.array_min(F.transform("features", position(f))).alias(f"lo{f}")
        for f in range(n_features)
    ] + [
        F.array_max(F.transform("features", position(f))).alias(f"hi{f}")
        for f in range(n_features)
    ])
    agg = per_seq.agg(F.array(*[
        F.struct(F.min(f"lo{f}").alias("lo"), F.max(f"hi{f}").alias("hi"))
        for f in range(n_features)
    ]).alias("ranges"))
    return agg.scalar()


def minmax_scale(seqs: DataFrame, n_features: int = len(settings.FEATURE_COLUMNS)) -> DataFrame:
    """Scale each feature to [0, 1] with the minima and maxima of training blocks only.

    ``x -> (x - lo) / (hi - lo)``, 0 when ``hi = lo``; null stays null. Validation and test
    values may fall outside [0, 1]. The ranges are one scalar subquery, computed once.
    """
    ranges = F.col("_ranges")

    def scale(x: Column, f: Column) -> Column:
        lo = ranges[f]["lo"]
        hi = ranges[f]["hi"]
        return F.when(x.isNull(), F.lit(None).cast("double")).when(
            hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))

    return (
        seqs.withColumn("_ranges", feature_ranges(seqs, n_features))
        .withColumn("features", F.transform("features", lambda row: F.transform(row, scale)))
        .drop("_ranges")
    )
