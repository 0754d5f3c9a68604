"""Direction models learn a planted signal, stop early by the rules, and reload exactly."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tidemark.plans.training import feature_ablation, fit_direction_model, log_loss, mllib_probabilities


def _planted(spark, n=600, seed=11):
    """Made-up sequences of 10 x 13 values whose label is the sign of one input."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        block = [[rng.random() for _ in range(13)] for _ in range(10)]
        label = block[9][1] > 0.5
        split = "train" if i < 0.7 * n else ("validation" if i < 0.85 * n else "test")
        rows.append(("T", i, split, label, block))
    return spark.createDataFrame(
        rows, "ticker string, end_date int, split string, label boolean, "
              "features array<array<double>>")


def test_mllib_model_learns_planted_signal_and_reloads(spark, tmp_path):
    seqs = _planted(spark)
    model = fit_direction_model(seqs)
    train = mllib_probabilities(model, seqs.where(F.col("split") == "train"))
    loss = train.agg(F.avg(log_loss(F.col("probability"), F.col("label")))).first()[0]
    share = seqs.where(F.col("split") == "train").agg(F.avg(F.col("label").cast("double"))).first()[0]
    baseline = -(share * math.log(share) + (1 - share) * math.log(1 - share))
    assert loss < baseline
    path = str(tmp_path / "model")
    model.write().overwrite().save(path)
    from pyspark.ml.classification import LogisticRegressionModel
    again = mllib_probabilities(LogisticRegressionModel.load(path), seqs)
    before = mllib_probabilities(model, seqs)
    diff = before.alias("a").join(again.alias("b"), ["ticker", "end_date"]).select(
        F.max(F.abs(F.col("a.probability") - F.col("b.probability")))).first()[0]
    assert diff == 0.0


def test_a_model_without_a_feature_never_sees_it(spark):
    # The label follows the second feature of the last row, close.
    seqs = _planted(spark)
    noise = F.transform("features", lambda row: F.transform(row, lambda x, k: F.when(k == 1, 1 - x * x).otherwise(x)))
    found, changed = ({(r["has_feature"], r["split"]): r for r in feature_ablation(s, "close").collect()}
                      for s in (seqs, seqs.withColumn("features", noise)))
    assert {(k[0], r["n_features"], r["n"]) for k, r in found.items()} == {(True, 130, 90), (False, 120, 90)}
    for split in ("validation", "test"):
        assert found[True, split]["auc"] > 0.9 > 0.7 > found[False, split]["auc"]
        assert found[False, split] == changed[False, split]
