"""Numeric expressions: classifier labels to scores, probabilities to classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_to_score(label: Column) -> Column:
    """1 for exactly 'positive', -1 for exactly 'negative', 0 for anything else (null too)."""
    return (
        F.when(label == F.lit("positive"), F.lit(1))
        .when(label == F.lit("negative"), F.lit(-1))
        .otherwise(F.lit(0))
    )


def binarize(probability: Column, threshold: float | Column = 0.5) -> Column:
    """Class 1 when the probability is strictly above the threshold; null stays null."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when(probability.isNotNull(), (probability > t).cast("int"))
