"""What trading on the predictions would have earned, next to holding throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import storage
from tidemark.plans import features, training


def backtest(predictions: DataFrame, rows: DataFrame) -> DataFrame:
    """Per ticker: returns of holding it only while the model says up, and of holding it throughout.

    ``predictions`` has ``ticker, end_date, probability``; each is about the feature row that follows
    ``end_date`` in ``rows`` and that row's ``next_day_return``. A probability above one half holds the
    ticker for that move; otherwise, and without a probability, the money rests. The largest fall from
    a peak of the strategy's value counts its start as a peak.
    """
    series = Window.partitionBy("ticker").orderBy("end_date")
    moves = rows.select("ticker", F.col("date").alias("end_date"), "next_day_return").select(
        "ticker", "end_date", F.lead("next_day_return").over(series).alias("move"))
    held = F.coalesce(F.col("probability") > 0.5, F.lit(False))
    placed = predictions.join(moves, ["ticker", "end_date"]).select(
        "ticker", "end_date", held.alias("held"), (1 + F.col("move")).alias("hold"),
        F.when(held, 1 + F.col("move")).otherwise(1.0).alias("factor"))
    so_far = series.rowsBetween(Window.unboundedPreceding, 0)
    valued = placed.withColumn("value", F.product("factor").over(so_far))
    peaks = valued.withColumn("peak", F.greatest(F.lit(1.0), F.max("value").over(so_far)))
    return peaks.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_moves"), F.count_if("held").alias("n_held"),
        (F.product("factor") - 1).alias("strategy_return"), (F.product("hold") - 1).alias("hold_return"),
        F.max((F.col("peak") - F.col("value")) / F.col("peak")).alias("max_drawdown"))


def prediction_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Trading on the test period's stand-in predictions."""
    rows = storage.materialize(features.build(spark, root), spark, "features")
    tests = training.predictions_by_strength(rows).where(F.col("split") == "test")
    return backtest(tests, rows)


BACKTEST_SQL = "WITH " + training.PREDICTIONS_SQL_CTE + """,
moves AS (
    SELECT ticker, date AS end_date, lead(next_day_return) OVER (PARTITION BY ticker ORDER BY date) AS r FROM features
),
placed AS (
    SELECT p.ticker, p.end_date, m.r, coalesce(p.probability > 0.5, false) AS held,
           CASE WHEN p.probability > 0.5 THEN 1 + m.r ELSE 1 END AS factor
    FROM predictions p JOIN moves m ON m.ticker = p.ticker AND m.end_date = p.end_date WHERE p.split = 'test'
),
valued AS (SELECT *, product(factor) OVER (PARTITION BY ticker ORDER BY end_date) AS value FROM placed),
peaks AS (SELECT *, greatest(1, max(value) OVER (PARTITION BY ticker ORDER BY end_date)) AS peak FROM valued)
SELECT ticker, count(*) AS n_moves, count(*) FILTER (WHERE held) AS n_held, product(factor) - 1 AS strategy_return,
       product(1 + r) - 1 AS hold_return, max((peak - value) / peak) AS max_drawdown
FROM peaks GROUP BY ticker"""
