"""Runs that stop and start again, and the model that is current."""

import math

import pytest
from pyspark.sql import types as T

from tidemark.committed import CommitLog
from tidemark.operators.direction import DirectionModel, load_model, save_model
from tidemark.plans.training import forecasts
from tidemark.settings import FEATURE_COLUMNS

ROWS = T.StructType([T.StructField("k", T.LongType())])


def test_a_run_that_stops_neither_loses_nor_repeats_rows(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    assert log.read("a", ROWS).count() == 0 and log.latest("a") is None
    log.add("a", "one", lambda: spark.range(3).toDF("k"))

    def stops():
        raise RuntimeError("lost")

    with pytest.raises(RuntimeError):
        log.add("b", "one", stops)
    # Rows without an entry, as a run leaves them that stops before its commit.
    spark.range(50).toDF("k").write.parquet(f"{tmp_path}/b/unfinished")
    for _ in range(2):
        log.add("a", "one", stops)
        log.add("b", "one", lambda: spark.range(5).toDF("k"))
    log.add("a", "two", lambda: spark.range(10, 12).toDF("k"))
    assert sorted(r["k"] for r in log.read("a", ROWS).collect()) == [0, 1, 2, 10, 11]
    assert log.read("b", ROWS).count() == 5 and log.read("a", ROWS, "two").count() == log.latest("a").count() == 2
    assert {(r["table_name"], r["run"], r["n_rows"]) for r in log.entries().collect()} == {("a", "one", 3), ("b", "one", 5), ("a", "two", 2)}


def test_the_newest_model_is_loaded_whole_and_forecasts_equally(spark, tmp_path):
    width = len(FEATURE_COLUMNS)
    first = DirectionModel("m1", [0.5] * 10 * width, -1.25, [0.0] * width, [2.0] * (width - 1) + [0.0], 7)
    second = DirectionModel("m2", [0.1 * k for k in range(10 * width)], 0.1, [None] * width, [None] * width, 0)
    assert load_model(CommitLog(spark, str(tmp_path))) is None
    for model in (first, second, DirectionModel("m3", *list(vars(first).values())[1:])):
        save_model(CommitLog(spark, str(tmp_path)), model)
        assert load_model(CommitLog(spark.newSession(), str(tmp_path))) == model
    # Ticker A has twelve rows of ones, and in the last one a null; B is too short for a forecast.
    rows = [("A", day, *[1.0] * width) for day in range(12)] + [("B", day, *[1.0] * width) for day in range(9)]
    rows[11] = ("A", 11, None, *[1.0] * (width - 1))
    frame = spark.createDataFrame(rows, "ticker string, date int, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS))
    row, = forecasts(frame, load_model(CommitLog(spark, str(tmp_path)))).collect()
    # Each scaled one is a half; the feature without a range and the null add nothing.
    expected = 1 / (1 + math.exp(-(0.25 * (10 * (width - 1) - 1) - 1.25)))
    assert (row["ticker"], row["as_of_date"], row["predicted_up"]) == ("A", 11, True)
    assert abs(row["probability"] - expected) < 1e-12
