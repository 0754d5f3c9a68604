"""What the models are trained on."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from tidemark import settings
from tidemark.plans import training


def test_features_are_gathered_only_for_those_who_read_them(spark):
    rows = spark.createDataFrame([("QMX", date(2025, 1, 1) + timedelta(k), float(k)) for k in range(40)], "ticker string, date date, x double")
    rows = rows.select("ticker", "date", *[F.col("x").alias(c) for c in settings.FEATURE_COLUMNS], F.lit(True).alias("next_day_up"))
    preds = training.predictions_by_strength(rows)
    assert preds.count() == 30
    assert "collect_list" not in preds._jdf.queryExecution().optimizedPlan().toString()


def test_training_stores_rows_and_no_sequences(spark, monkeypatch, tmp_path):
    # Made-up feature rows of one ticker that rises every third day.
    days = spark.createDataFrame([("QMX", date(2025, 1, 1) + timedelta(k), float(k % 7)) for k in range(60)], "ticker string, date date, x double")
    rows = days.select("ticker", "date", *[(F.col("x") * (k + 1)).alias(c) for k, c in enumerate(settings.FEATURE_COLUMNS)], (F.dayofyear("date") % 3 == 0).alias("next_day_up"))
    stored, materialize = [], training.storage.materialize
    monkeypatch.setattr(training.storage, "materialize", lambda df, *rest: stored.append(df.columns) or materialize(df, *rest))
    monkeypatch.setattr(training.feat_plan, "training_table", lambda spark, root: rows)
    assert training.model_roundtrip(spark, str(tmp_path)).first().asDict() == {"n_scored": 8, "max_abs_diff": 0.0}
    assert stored == [rows.columns]


def test_prices_and_news_are_worked_through_once(spark, monkeypatch):
    worked = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            worked.add(batch.num_rows)
            yield batch

    # Made-up feature rows of one ticker.
    days = spark.createDataFrame([("QMX", date(2025, 1, 1) + timedelta(k), float(k)) for k in range(40)], "ticker string, date date, x double")
    rows = days.select("ticker", "date", *[(F.col("x") + k).alias(c) for k, c in enumerate(settings.FEATURE_COLUMNS)], (F.col("x") % 2 == 0).alias("next_day_up"))
    monkeypatch.setattr(training.feat_plan, "training_table", lambda spark, root: rows.mapInArrow(counted, rows.schema))
    scaled = training.persisted_sequences(spark, "").where("split = 'train'").select(F.flatten("features").alias("x")).collect()
    assert min(min(r["x"]) for r in scaled) == 0 and max(max(r["x"]) for r in scaled) == 1
    assert worked.value == 40
