"""Training data, direction models and their evaluation.

Sequences are built per ticker on the ticker partitioning, split chronologically per ticker,
as they are read. What is written to the shared folder are the rows they are cut from, as ten
neighbouring sequences share each of them; the scaling with training-only ranges, the fits and the
metrics read that copy instead of recomputing the whole lineage.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import settings, storage
from tidemark.operators import metrics
from tidemark.committed import CommitLog
from tidemark.operators.direction import (
    DirectionModel, load_model, market_models, new_model_id, save_model,
)
from tidemark.operators.logistic import (
    HISTORY_SCHEMA, LogisticModel, fit_early_stopping, fit_scaled, flat_inputs, packed_inputs, packed_ranges,
)
from tidemark.operators.sequences import chronological_split, feature_vector, minmax_scale, sliding_sequences
from tidemark.plans import features as feat_plan
from tidemark.plans import prices as prices_plan
from tidemark.plans import sentiment as sentiment_plan
from tidemark.plans.indicators import complete_indicator_rows

N_INPUTS = settings.SEQUENCE_LENGTH * len(settings.FEATURE_COLUMNS)


def split_sequences(training_rows: DataFrame) -> DataFrame:
    """Sequences with ``split`` and the last row's ``rsi_14``."""
    seqs = sliding_sequences(training_rows, carry=["rsi_14"])
    return chronological_split(seqs)


def persisted_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Split sequences of rows written once to the shared folder, scaled as they are read back.

    The ranges for the scaling come from the written rows, so prices and news are worked through once.
    """
    return minmax_scale(_stored_sequences(spark, root))


def _vector(features: str = "features") -> Column:
    flat = F.transform(F.flatten(F.col(features)), lambda x: F.coalesce(x, F.lit(0.0)))
    return array_to_vector(flat)


def fit_direction_model(seqs: DataFrame, max_iter: int = 100, reg: float = 1e-4) -> LogisticRegressionModel:
    """MLlib logistic regression on the flattened 130 scaled inputs of 'train' sequences."""
    train = seqs.where(F.col("split") == "train").select(
        _vector().alias("vec"), F.col("label").cast("double").alias("y"))
    lr = LogisticRegression(featuresCol="vec", labelCol="y", maxIter=max_iter, regParam=reg,
                            standardization=False, family="binomial")
    return lr.fit(train)


def mllib_probabilities(model: LogisticRegressionModel, seqs: DataFrame) -> DataFrame:
    scored = model.transform(seqs.withColumn("vec", _vector()))
    return scored.withColumn("probability", vector_to_array("probability")[1]).drop(
        "vec", "rawPrediction", "prediction")


def log_loss(prob: Column, label: Column) -> Column:
    p = F.least(F.greatest(prob, F.lit(1e-12)), F.lit(1 - 1e-12))
    y = label.cast("double")
    return -(y * F.log(p) + (1 - y) * F.log(1 - p))


def logistic_probabilities(model: LogisticModel, seqs: DataFrame) -> DataFrame:
    wide, xs = flat_inputs(seqs, N_INPUTS)
    return wide.withColumn("probability", model.probability(xs)).drop(*[f"x{i}" for i in range(N_INPUTS)])


def predictions_by_strength(training_rows: DataFrame) -> DataFrame:
    """Each sequence of the training rows, with its last RSI over 100 as the up probability."""
    return split_sequences(training_rows).select(
        "ticker", "end_date", "split", "label", (F.col("rsi_14") / 100.0).alias("probability"))


# ----------------------------------------------------------------------------- queries


def feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each training row's 13 features as one array in the model's order."""
    return feat_plan.training_table(spark, root).select("ticker", "date", feature_vector().alias("features"))


def sequences(spark: SparkSession, root: str) -> DataFrame:
    """Sliding 10-row blocks of 13 features per ticker, labelled by the row after the block."""
    return sliding_sequences(feat_plan.training_table(spark, root)).select(
        "ticker", "end_date", "features", "label")


def sequence_splits(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's sequences split 70/15/15 in time order."""
    return split_sequences(feat_plan.training_table(spark, root)).select("ticker", "end_date", "split")


def scaled_features(spark: SparkSession, root: str) -> DataFrame:
    """Sequences scaled to [0, 1] with minima and maxima from training sequences only."""
    return persisted_sequences(spark, root).select("ticker", "end_date", "features")


def stand_in_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Deterministic predictions: the block's last RSI over 100 as the up probability."""
    return predictions_by_strength(feat_plan.training_table(spark, root))


def binarized(spark: SparkSession, root: str) -> DataFrame:
    p = stand_in_predictions(spark, root)
    return p.select("ticker", "end_date", metrics.binarize(F.col("probability")).alias("prediction"))


def confusion(spark: SparkSession, root: str) -> DataFrame:
    return metrics.confusion_matrix(stand_in_predictions(spark, root))


def report(spark: SparkSession, root: str) -> DataFrame:
    return metrics.classification_report(stand_in_predictions(spark, root))


def split_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return metrics.accuracy(stand_in_predictions(spark, root))


def up_class_scores(spark: SparkSession, root: str) -> DataFrame:
    return metrics.precision_recall_f1(stand_in_predictions(spark, root))


def exact_auc(spark: SparkSession, root: str) -> DataFrame:
    return metrics.roc_auc(stand_in_predictions(spark, root))


def binned_auc(spark: SparkSession, root: str) -> DataFrame:
    return metrics.roc_auc_binned(stand_in_predictions(spark, root))


def sweep(spark: SparkSession, root: str) -> DataFrame:
    return metrics.threshold_sweep(stand_in_predictions(spark, root))


def best_sweep_threshold(spark: SparkSession, root: str) -> DataFrame:
    return metrics.best_threshold(sweep(spark, root))


def tuned_test_accuracy(spark: SparkSession, root: str) -> DataFrame:
    preds = storage.materialize(stand_in_predictions(spark, root), spark, "predictions")
    t = metrics.best_threshold(metrics.threshold_sweep(preds)).select("threshold").scalar()
    return metrics.tuned_accuracy(preds, t)


def ticker_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return metrics.accuracy_by_group(stand_in_predictions(spark, root), "ticker")


def _stored_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Split, unscaled sequences, cut from training rows that are written once to the shared folder."""
    return split_sequences(storage.materialize(feat_plan.training_table(spark, root), spark, "training-rows"))


def _market_models(spark: SparkSession, root: str) -> CommitLog:
    return market_models(spark, storage.shared_dir(spark), root)


def fit_current_model(log: CommitLog, seqs: DataFrame, model_id: str | None = None) -> tuple[DirectionModel, float | None]:
    """Fit a model to the 'train' sequences and save it, with its scaling, as the current one; also its mean loss there."""
    packed = packed_inputs(seqs, missing=math.nan).cache()
    try:
        fit = fit_scaled(packed, N_INPUTS, packed_ranges(packed, N_INPUTS))
    finally:
        packed.unpersist()
    model = DirectionModel(model_id or new_model_id(), fit.weights, fit.bias, fit.lows, fit.highs, fit.n_train)
    save_model(log, model)
    return model, fit.train_loss


def trained_direction_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit the direction model on training sequences, save it as the current one, report its training fit."""
    seqs = split_sequences(feat_plan.training_table(spark, root))
    model, loss = fit_current_model(_market_models(spark, root), seqs)
    return spark.createDataFrame([(model.model_id, model.n_train, N_INPUTS, loss)], "model_id string, n_train long, n_features int, train_log_loss double")


def direction_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Up probabilities of every sequence by the saved direction model; one is trained only where there is none."""
    log = _market_models(spark, root)
    model = load_model(log)
    seqs = split_sequences(feat_plan.training_table(spark, root)) if model else _stored_sequences(spark, root)
    model = model or fit_current_model(log, seqs)[0]
    return seqs.select("ticker", "end_date", "split", "label", model.probability(F.col("features")).alias("probability"))


def forecasts(rows: DataFrame, model: DirectionModel) -> DataFrame:
    """The model's view of each ticker's newest rows: (ticker, as_of_date, probability, predicted_up).

    ``rows`` holds the model's features by ticker and date, labelled or not. Tickers with fewer rows than
    a sequence takes have no forecast.
    """
    last = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("date")))
    rows = rows.withColumn("_last", last).where(F.col("_last") <= settings.SEQUENCE_LENGTH).drop("_last")
    newest = sliding_sequences(rows, label_offset=0, label="date").groupBy("ticker").agg(
        F.max_by("features", "end_date").alias("features"), F.max("end_date").alias("as_of_date"))
    scored = newest.select("ticker", "as_of_date", model.probability(F.col("features")).alias("probability"))
    return scored.withColumn("predicted_up", F.col("probability") > settings.DECISION_THRESHOLD)


def next_move_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: the saved model's probability that the close rises after its newest ten days."""
    daily = sentiment_plan.daily_sentiment(spark, root)
    rows = complete_indicator_rows(feat_plan.with_sentiment(prices_plan.bars(spark, root), daily))
    log = _market_models(spark, root)
    model = load_model(log)
    if model is None:
        rows = storage.materialize(rows, spark, "forecast-rows")
        model, _ = fit_current_model(log, split_sequences(feat_plan.labelled(rows)))
    return forecasts(rows, model)


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Score test sequences before saving and after reloading; the largest difference."""
    seqs, log = _stored_sequences(spark, root), _market_models(spark, root)
    test = seqs.where(F.col("split") == "test")
    before = fit_current_model(log, seqs)[0].probability(F.col("features"))
    after = load_model(log).probability(F.col("features"))
    return test.agg(
        F.count(F.lit(1)).alias("n_scored"), F.coalesce(F.max(F.abs(before - after)), F.lit(0.0)).alias("max_abs_diff"))


def feature_ablation(seqs: DataFrame, feature: str) -> DataFrame:
    """(has_feature, split, n_features, n, accuracy, auc): what a model loses without one feature.

    ``seqs`` are split; both models have the same settings, scaling and training sequences.
    """
    place, parts = settings.FEATURE_COLUMNS.index(feature), []
    packed = packed_inputs(seqs, missing=math.nan).cache()
    try:
        ranges = packed_ranges(packed, N_INPUTS)
        for has_feature in (True, False):
            fit = fit_scaled(packed, N_INPUTS, ranges, without=None if has_feature else place)
            preds = storage.materialize(fit.probabilities(packed), seqs.sparkSession, "ablation")
            width = (len(settings.FEATURE_COLUMNS) - (not has_feature)) * settings.SEQUENCE_LENGTH
            parts.append(metrics.accuracy(preds).join(metrics.roc_auc(preds), "split").select(
                F.lit(has_feature).alias("has_feature"), "split", F.lit(width).alias("n_features"), "n", "accuracy", "auc"))
    finally:
        packed.unpersist()
    return parts[0].union(parts[1])


def sentiment_ablation(spark: SparkSession, root: str) -> DataFrame:
    """Does news improve the forecast? The same model with and without the sentiment feature."""
    variant = F.when(F.col("has_feature"), F.lit("with_sentiment")).otherwise(F.lit("without_sentiment"))
    found = feature_ablation(split_sequences(feat_plan.training_table(spark, root)), "sentiment_score")
    return found.select(variant.alias("variant"), "split", "n_features", "n", "accuracy", "auc")


def early_stopping_history(spark: SparkSession, root: str) -> DataFrame:
    """Per epoch of the early-stopping fit: train and validation loss, and the kept epoch.

    The best epoch's model is saved under the shared folder.
    """
    seqs = persisted_sequences(spark, root)
    packed = packed_inputs(seqs).cache()
    try:
        model = fit_early_stopping(packed, N_INPUTS)
    finally:
        packed.unpersist()
    model.save(spark, f"{storage.run_dir(spark, 'early-stopping')}/model")
    rows = [(h["epoch"], h["train_loss"], h["val_loss"], h["is_best"]) for h in model.history]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def training_job(spark: SparkSession, root: str) -> DataFrame:
    """Sequences, chronological split, early-stopped fit, saved model, metrics per split."""
    seqs = persisted_sequences(spark, root)
    packed = packed_inputs(seqs).cache()
    try:
        model = fit_early_stopping(packed, N_INPUTS)
    finally:
        packed.unpersist()
    out = storage.run_dir(spark, "training")
    model.save(spark, f"{out}/model")
    preds = logistic_probabilities(model, seqs).select("ticker", "end_date", "split", "label", "probability")
    preds.write.parquet(f"{out}/predictions")
    evaluation_table(spark.read.parquet(f"{out}/predictions")).write.parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def evaluation_table(preds: DataFrame) -> DataFrame:
    """One row per (split, metric) for validation and test, plus tuned test accuracy."""
    parts = []
    for split in metrics.SPLITS:
        acc = metrics.accuracy(preds, splits=(split,)).select(F.col("accuracy").alias("value"))
        prf = metrics.precision_recall_f1(preds, split)
        auc = metrics.roc_auc(preds, splits=(split,)).select(F.col("auc").alias("value"))
        parts += [
            acc.select(F.lit(split).alias("split"), F.lit("accuracy").alias("metric"), "value"),
            prf.select(F.lit(split), F.lit("precision"), F.col("precision")),
            prf.select(F.lit(split), F.lit("recall"), F.col("recall")),
            prf.select(F.lit(split), F.lit("f1"), F.col("f1")),
            auc.select(F.lit(split), F.lit("auc"), "value"),
        ]
    t = metrics.best_threshold(metrics.threshold_sweep(preds)).select("threshold").scalar()
    tuned = metrics.tuned_accuracy(preds, t)
    parts.append(tuned.select(F.lit("test"), F.lit("tuned_accuracy"), F.col("accuracy")))
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out.toDF("split", "metric", "value")


# ----------------------------------------------------------------------------- SQL statements
# DuckDB statements stating what the model-input and evaluation queries return, over the
# deterministic stand-in predictions. The ROC area is written as an explicit count over
# (positive, negative) pairs, and the sweep as every threshold against every row.

PREDICTIONS_SQL_CTE = feat_plan.FEATURES_SQL_CTE + """,
training_rows AS (
    SELECT ticker, date, rsi_14, next_day_up,
           [CAST(open AS DOUBLE), CAST(close AS DOUBLE), CAST(high AS DOUBLE), CAST(low AS DOUBLE),
            CAST(volume AS DOUBLE), sma_10, sma_20, ema_10, ema_20, rsi_14, daily_return,
            volume_sma_10, sentiment_score] AS features
    FROM features
),
blocks AS (
    SELECT ticker, date AS end_date, rsi_14,
           list(features) OVER frame AS features, count(*) OVER frame AS frame_rows,
           lead(next_day_up) OVER w AS label, lead(date) OVER w AS next_date
    FROM training_rows
    WINDOW w AS (PARTITION BY ticker ORDER BY date),
           frame AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
),
sequences AS (SELECT * FROM blocks WHERE frame_rows = 10 AND next_date IS NOT NULL),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY end_date) - 1 AS k,
           count(*) OVER (PARTITION BY ticker) AS n
    FROM sequences
),
split_sequences AS (
    SELECT *, CASE WHEN k < floor(n * CAST(0.7 AS DOUBLE)) THEN 'train'
                   WHEN k < floor(n * (CAST(0.7 AS DOUBLE) + CAST(0.15 AS DOUBLE))) THEN 'validation'
                   ELSE 'test' END AS split
    FROM numbered
),
predictions AS (
    SELECT ticker, end_date, split, label, round(rsi_14 / 100.0, 12) AS probability,
           CASE WHEN rsi_14 IS NULL THEN NULL WHEN round(rsi_14 / 100.0, 12) > 0.5 THEN 1 ELSE 0 END
             AS prediction,
           CAST(label AS INTEGER) AS y
    FROM split_sequences
),
validation_counts AS (
    SELECT count(*) FILTER (WHERE y = 1 AND prediction = 1) AS tp,
           count(*) FILTER (WHERE y = 0 AND prediction = 1) AS fp,
           count(*) FILTER (WHERE y = 1 AND prediction = 0) AS fn,
           count(*) FILTER (WHERE y = 0 AND prediction = 0) AS tn
    FROM predictions WHERE split = 'validation'
),
sweep AS (
    SELECT g.k, g.k * (1.0 / 99) AS threshold,
           avg(CASE WHEN (p.probability > g.k * (1.0 / 99)) = (p.y = 1) THEN 1.0 ELSE 0.0 END) AS accuracy
    FROM (SELECT CAST(range AS INTEGER) AS k FROM range(100)) g
    CROSS JOIN (SELECT * FROM predictions WHERE split = 'validation' AND probability IS NOT NULL) p
    GROUP BY g.k
),
best AS (SELECT * FROM sweep ORDER BY accuracy DESC, k LIMIT 1)"""

FEATURE_VECTORS_SQL = "WITH " + PREDICTIONS_SQL_CTE + """
SELECT ticker, date, features FROM training_rows"""

SEQUENCES_SQL = "WITH " + PREDICTIONS_SQL_CTE + """
SELECT ticker, end_date, features, label FROM sequences"""

SEQUENCE_SPLITS_SQL = "WITH " + PREDICTIONS_SQL_CTE + """
SELECT ticker, end_date, split FROM split_sequences"""

STAND_IN_PREDICTIONS_SQL = "WITH " + PREDICTIONS_SQL_CTE + """
SELECT ticker, end_date, split, label, probability FROM predictions"""

BINARIZED_SQL = "WITH " + PREDICTIONS_SQL_CTE + """
SELECT ticker, end_date, prediction FROM predictions"""

CONFUSION_SQL = "WITH " + PREDICTIONS_SQL_CTE + """
SELECT c.label, c.prediction, count(p.y) AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) c(label, prediction)
LEFT JOIN (SELECT * FROM predictions WHERE split = 'validation') p
  ON p.y = c.label AND p.prediction = c.prediction
GROUP BY c.label, c.prediction"""

REPORT_SQL = "WITH " + PREDICTIONS_SQL_CTE + """,
per_class AS (
    SELECT '1' AS class,
           coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
           coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall, tp + fn AS support
    FROM validation_counts
    UNION ALL
    SELECT '0', coalesce(tn / nullif(tn + fn, 0), 0.0), coalesce(tn / nullif(tn + fp, 0), 0.0),
           tn + fp
    FROM validation_counts
),
with_f1 AS (
    SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1
    FROM per_class
)
SELECT class, precision, recall, f1, support FROM with_f1
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM with_f1
UNION ALL
SELECT 'weighted avg',
       coalesce(sum(precision * support) / nullif(sum(support), 0), 0.0),
       coalesce(sum(recall * support) / nullif(sum(support), 0), 0.0),
       coalesce(sum(f1 * support) / nullif(sum(support), 0), 0.0), sum(support)
FROM with_f1"""

SPLIT_ACCURACY_SQL = "WITH " + PREDICTIONS_SQL_CTE + """
SELECT s.split, avg(CASE WHEN p.prediction = p.y THEN 1.0 ELSE 0.0 END) AS accuracy,
       count(p.y) AS n
FROM (VALUES ('validation'), ('test')) s(split)
LEFT JOIN predictions p ON p.split = s.split
GROUP BY s.split"""

UP_CLASS_SCORES_SQL = "WITH " + PREDICTIONS_SQL_CTE + """,
pr AS (
    SELECT coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
           coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall
    FROM validation_counts
)
SELECT precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1
FROM pr"""

EXACT_AUC_SQL = "WITH " + PREDICTIONS_SQL_CTE + """,
pairs AS (
    SELECT pos.split,
           sum(CASE WHEN pos.probability > neg.probability THEN 1.0
                    WHEN pos.probability = neg.probability THEN 0.5 ELSE 0.0 END) AS wins
    FROM predictions pos JOIN predictions neg
      ON pos.split = neg.split AND pos.y = 1 AND neg.y = 0
    GROUP BY pos.split
),
classes AS (
    SELECT split, count(*) FILTER (WHERE y = 1) AS n_pos, count(*) FILTER (WHERE y = 0) AS n_neg
    FROM predictions GROUP BY split
)
SELECT s.split, CASE WHEN c.n_pos > 0 AND c.n_neg > 0 THEN p.wins / (c.n_pos * c.n_neg) END AS auc
FROM (VALUES ('validation'), ('test')) s(split)
LEFT JOIN classes c ON c.split = s.split LEFT JOIN pairs p ON p.split = s.split"""

SWEEP_SQL = "WITH " + PREDICTIONS_SQL_CTE + """
SELECT k, threshold, accuracy FROM sweep"""

BEST_THRESHOLD_SQL = "WITH " + PREDICTIONS_SQL_CTE + """
SELECT k, threshold, accuracy FROM best"""

TUNED_TEST_ACCURACY_SQL = "WITH " + PREDICTIONS_SQL_CTE + """
SELECT b.threshold,
       avg(CASE WHEN (p.probability > b.threshold) = (p.y = 1) THEN 1.0 ELSE 0.0 END) AS accuracy,
       count(p.y) AS n
FROM best b LEFT JOIN predictions p ON p.split = 'test'
GROUP BY b.threshold"""

TICKER_ACCURACY_SQL = "WITH " + PREDICTIONS_SQL_CTE + """
SELECT ticker, avg(CASE WHEN prediction = y THEN 1.0 ELSE 0.0 END) AS accuracy, count(*) AS n
FROM predictions WHERE split = 'test' GROUP BY ticker"""

SCALED_FEATURES_SQL = "WITH " + PREDICTIONS_SQL_CTE + """,
train_rows AS (SELECT unnest(features) AS r FROM split_sequences WHERE split = 'train'),
positions AS (SELECT CAST(range AS INTEGER) + 1 AS f FROM range(13)),
ranges AS (
    SELECT list(lo ORDER BY f) AS lo, list(hi ORDER BY f) AS hi FROM (
        SELECT p.f, min(r[p.f]) AS lo, max(r[p.f]) AS hi
        FROM train_rows t CROSS JOIN positions p GROUP BY p.f)
)
SELECT s.ticker, s.end_date,
       list_transform(s.features, lambda row: list_transform(row, lambda x, i:
           CASE WHEN x IS NULL THEN NULL
                WHEN g.hi[i] = g.lo[i] THEN 0.0
                ELSE (x - g.lo[i]) / (g.hi[i] - g.lo[i]) END)) AS features
FROM split_sequences s CROSS JOIN ranges g"""
