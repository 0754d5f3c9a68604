"""The feature matrix: indicators joined with daily news sentiment and next-day labels.

Plan: indicator rows (one exchange by ticker, shared by every window), a left join to the
daily sentiment aggregate on ``(ticker, date)`` (aggregate before the join, so a day with many
articles still yields one row), then ``lead`` over the same ticker partitioning for the label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import settings, storage
from tidemark.operators.dedup import insert_if_absent
from tidemark.operators.indicators import next_day_labels
from tidemark.plans import indicators as ind_plan
from tidemark.plans import prices as prices_plan
from tidemark.plans import sentiment as sent_plan

INDICATORS = list(settings.INDICATOR_COLUMNS)
FEATURE_MATRIX_COLUMNS = [
    "ticker", "date", *INDICATORS, "sentiment_score", "next_day_return", "next_day_up",
]
TRAINING_COLUMNS = ["ticker", "date", *settings.FEATURE_COLUMNS, "next_day_up"]


def with_sentiment(indicator_rows: DataFrame, daily: DataFrame,
                   neutral: float = settings.NEUTRAL_SCORE) -> DataFrame:
    """Each indicator row with its ticker's sentiment on the same date, ``neutral`` if none."""
    d = daily.select("ticker", F.col("published_date").alias("date"),
                     F.col("sentiment_score").alias("_daily"))
    return indicator_rows.join(d, ["ticker", "date"], "left").withColumn(
        "sentiment_score", F.coalesce(F.col("_daily"), F.lit(float(neutral)))).drop("_daily")


def feature_rows(indicator_rows: DataFrame, daily: DataFrame) -> DataFrame:
    """Labelled feature rows; price columns are kept for the training table.

    The label uses the ticker's next indicator row by date; rows without a forward return
    (each ticker's last, or a zero close) are dropped.
    """
    return labelled(with_sentiment(indicator_rows, daily))


def labelled_rows(bars: DataFrame, daily: DataFrame) -> DataFrame:
    """Labelled feature rows of ``bars`` and the daily sentiment.

    The sentiment is attached to the bars before the indicator windows: both sides leave
    their aggregates hash-partitioned on ``(ticker, date)``, so the join needs no exchange, and
    the windows and the label then share one exchange by ticker. Attaching a column to every
    bar changes no indicator and no row.
    """
    return labelled(ind_plan.complete_indicator_rows(with_sentiment(bars, daily)))


def labelled(rows: DataFrame) -> DataFrame:
    """The rows with a forward return, labelled by their ticker's next row."""
    return next_day_labels(rows).drop("next_close").where(F.col("next_day_return").isNotNull())


def build(spark: SparkSession, root: str, tickers: Sequence[str] | None = None) -> DataFrame:
    """Labelled feature rows of the stored bars, of all assets or of some ``tickers``."""
    return labelled_rows(prices_plan.bars(spark, root, tickers), sent_plan.daily_sentiment(spark, root))


def store_features(spark: SparkSession, features: DataFrame, target: str) -> DataFrame:
    """Insert-if-absent of feature rows keyed by (ticker, date); returns the rows added."""
    rows = features.select(*FEATURE_MATRIX_COLUMNS)
    stored = storage.read_or_empty(spark, target, rows.schema)
    added = insert_if_absent(rows, stored, ["ticker", "date"], ["next_day_return"])
    added = storage.materialize(added.select(*FEATURE_MATRIX_COLUMNS), spark, "feature-batch")
    storage.append(added, target)
    return added


# ----------------------------------------------------------------------------- queries


def feature_matrix(spark: SparkSession, root: str, tickers: Sequence[str] | None = None) -> DataFrame:
    """Indicators, daily news sentiment and the next bar's return and direction."""
    return build(spark, root, tickers).select(*FEATURE_MATRIX_COLUMNS)


def indicators_with_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Each indicator row's same-day sentiment, zero where there is none."""
    rows = ind_plan.complete_indicator_rows(prices_plan.bars(spark, root))
    return with_sentiment(rows, sent_plan.daily_sentiment(spark, root)).select(
        "ticker", "date", "sentiment_score")


def training_table(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows with open, close, high, low and volume restored, in model order."""
    feats = build(spark, root)
    return feats.select(
        "ticker", "date",
        *[F.col(c).cast("double").alias(c) for c in settings.FEATURE_COLUMNS],
        "next_day_up",
    )


def sentiment_direction(spark: SparkSession, root: str) -> DataFrame:
    """Sign of daily sentiment against next-day direction: counts and mean forward return."""
    feats = feature_matrix(spark, root)
    sign = (F.when(F.col("sentiment_score") > 0, F.lit("positive"))
            .when(F.col("sentiment_score") < 0, F.lit("negative")).otherwise(F.lit("none")))
    return feats.groupBy(sign.alias("sign"), "next_day_up").agg(
        F.count(F.lit(1)).alias("n"), F.avg("next_day_return").alias("mean_return"))






def run_feature_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the labelled feature rows (insert-if-absent on ticker and date) and return them."""
    target = storage.run_dir(spark, "feature-job")
    store_features(spark, build(spark, root), target)
    return spark.read.parquet(target).select(*FEATURE_MATRIX_COLUMNS)



def new_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows the latest landing day adds to those stored from earlier landings.

    Insert-if-absent keyed by ``(ticker, date)``: the new bars' rows, and the row of each
    ticker's previous last bar, which gets its label once its next bar has landed.
    """
    stored_bars, full_bars = prices_plan.stored_and_full_bars(spark, root)
    daily = sent_plan.daily_sentiment(spark, root)
    stored = labelled_rows(stored_bars, daily).select("ticker", "date")
    return labelled_rows(full_bars, daily).select(*FEATURE_MATRIX_COLUMNS).join(
        stored, ["ticker", "date"], "left_anti")


# ----------------------------------------------------------------------------- SQL statements
# DuckDB statements stating what the feature queries return.

FEATURES_SQL_CTE = ind_plan.SERIES_SQL_CTE + "," + sent_plan.SCORED_MENTIONS_SQL_CTE + """,
with_sentiment AS (
    SELECT i.*, coalesce(d.sentiment_score, 0.0) AS sentiment_score
    FROM indicator_rows i
    LEFT JOIN daily d ON i.ticker = d.ticker AND i.date = d.published_date
),
labelled AS (
    SELECT *, CASE WHEN CAST(close AS DOUBLE) <> 0 THEN
               (CAST(lead(close) OVER (PARTITION BY ticker ORDER BY date) AS DOUBLE)
                - CAST(close AS DOUBLE)) / CAST(close AS DOUBLE) END AS next_day_return
    FROM with_sentiment
),
features AS (
    SELECT *, next_day_return > 0 AS next_day_up FROM labelled WHERE next_day_return IS NOT NULL
)"""

FEATURE_MATRIX_SQL = "WITH " + FEATURES_SQL_CTE + """
SELECT ticker, date, sma_10, sma_20, ema_10, ema_20, rsi_14, daily_return, volume_sma_10,
       sentiment_score, next_day_return, next_day_up
FROM features"""

INDICATORS_WITH_SENTIMENT_SQL = "WITH " + FEATURES_SQL_CTE + """
SELECT ticker, date, sentiment_score FROM with_sentiment"""

TRAINING_TABLE_SQL = "WITH " + FEATURES_SQL_CTE + """
SELECT ticker, date, CAST(open AS DOUBLE) AS open, CAST(close AS DOUBLE) AS close,
       CAST(high AS DOUBLE) AS high, CAST(low AS DOUBLE) AS low, CAST(volume AS DOUBLE) AS volume,
       sma_10, sma_20, ema_10, ema_20, rsi_14, daily_return, volume_sma_10, sentiment_score,
       next_day_up
FROM features"""

SENTIMENT_DIRECTION_SQL = "WITH " + FEATURES_SQL_CTE + """
SELECT CASE WHEN sentiment_score > 0 THEN 'positive' WHEN sentiment_score < 0 THEN 'negative'
            ELSE 'none' END AS sign,
       next_day_up, count(*) AS n, avg(next_day_return) AS mean_return
FROM features GROUP BY ALL"""


def labelled_sql(rows: str, name: str) -> str:
    """Feature rows, as expression ``name``, of the indicator rows named ``rows``."""
    return f""",
{name} AS (
    SELECT * FROM (
        SELECT i.*, coalesce(d.sentiment_score, 0.0) AS sentiment_score,
               CASE WHEN CAST(i.close AS DOUBLE) <> 0 THEN
                   (CAST(lead(i.close) OVER (PARTITION BY i.ticker ORDER BY i.date) AS DOUBLE)
                    - CAST(i.close AS DOUBLE)) / CAST(i.close AS DOUBLE) END AS next_day_return
        FROM {rows} i LEFT JOIN daily d ON i.ticker = d.ticker AND i.date = d.published_date)
    WHERE next_day_return IS NOT NULL
)"""


NEW_FEATURE_ROWS_SQL = (
    "WITH " + prices_plan.NEW_BARS_SQL_CTE + """,
full_bars AS (SELECT * FROM stored UNION ALL SELECT * FROM added)"""
    + ind_plan.indicator_rows_sql("stored", "s_") + ind_plan.indicator_rows_sql("full_bars", "f_")
    + "," + sent_plan.SCORED_MENTIONS_SQL_CTE
    + labelled_sql("s_indicator_rows", "s_features") + labelled_sql("f_indicator_rows", "f_features")
    + """
SELECT f.ticker, f.date, f.sma_10, f.sma_20, f.ema_10, f.ema_20, f.rsi_14, f.daily_return,
       f.volume_sma_10, f.sentiment_score, f.next_day_return, f.next_day_return > 0 AS next_day_up
FROM f_features f
WHERE NOT EXISTS (SELECT 1 FROM s_features s WHERE s.ticker = f.ticker AND s.date = f.date)"""
)
