"""Classifier score runs: returned labels as numeric sentiment, one row per run and title."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.scores import label_to_score


def score_runs(scores: DataFrame) -> DataFrame:
    """One row per distinct (run_id, title); a retried batch's repeated rows count once.

    ``sentiment_score`` is 1, -1 or 0 from the label and ``score_confidence`` the returned
    probability. Repeats of a (run, title) are exact copies, so any one of them is kept; the
    smallest by label and score makes the choice deterministic.
    """
    picked = scores.groupBy("run_id", "title").agg(
        F.min(F.struct("label", "score", "model_name", "analyzed_at")).alias("_r"))
    return picked.select(
        "run_id", "title",
        label_to_score(F.col("_r.label")).cast("double").alias("sentiment_score"),
        F.col("_r.score").cast("double").alias("score_confidence"),
        F.col("_r.model_name").alias("model_name"),
        F.col("_r.analyzed_at").alias("analyzed_at"),
    )


def latest_run(runs: DataFrame) -> DataFrame:
    """Rows of the newest run of the whole table, not the newest per title.

    Of several runs with the newest ``analyzed_at``, the one with the highest ``run_id`` counts.
    Filter the raw score rows before ``score_runs``: older runs are then never aggregated.
    """
    newest = runs.select(F.max(F.struct("analyzed_at", "run_id"))["run_id"]).scalar()
    return runs.where(F.col("run_id") == newest)


def confident(runs: DataFrame, min_confidence: float) -> DataFrame:
    """Scores whose confidence is at least ``min_confidence`` (double comparison)."""
    return runs.where(F.col("score_confidence") >= F.lit(float(min_confidence)))
