"""The indicator job and the per-ticker series queries over stored bars.

All series work shares one exchange by ticker: the bars are aggregated by ``(ticker, date)``
and the windows then run ``partitionBy(ticker).orderBy(date)`` on the same partitioning.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import settings, storage
from tidemark.operators.dedup import insert_if_absent
from tidemark.operators.indicators import compute_indicators, next_day_labels, ordered_positions
from tidemark.plans import prices

INDICATORS = list(settings.INDICATOR_COLUMNS)


def with_indicators(bars: DataFrame) -> DataFrame:
    """Every bar with its seven indicators (warm-up rows included)."""
    return compute_indicators(bars)


def complete_indicator_rows(bars: DataFrame) -> DataFrame:
    """Bars past warm-up: prices, volume and all seven indicators present."""
    full = with_indicators(bars)
    required = ["open", "high", "low", "close", "volume", *INDICATORS]
    return full.na.drop("any", subset=required)


def indicator_job(bars: DataFrame, computed_at: datetime | None = None) -> DataFrame:
    """Indicator rows for stored bars, stamped with one ``computed_at`` per run."""
    rows = complete_indicator_rows(bars)
    stamp = F.lit(computed_at).cast("timestamp_ntz") if computed_at else F.localtimestamp()
    return rows.withColumn("computed_at", stamp)


def store_indicators(spark: SparkSession, priced_bars: DataFrame, target: str,
                     computed_at: datetime | None = None) -> DataFrame:
    """Insert-if-absent of indicator rows keyed by ``price_id``; returns the rows added."""
    rows = indicator_job(priced_bars, computed_at).select(
        "price_id", "ticker", "date", "close", *INDICATORS, "computed_at")
    stored = storage.read_or_empty(spark, target, rows.schema)
    added = insert_if_absent(rows, stored, ["price_id"], ["computed_at"])
    added = storage.materialize(added, spark, "indicator-batch")
    storage.append(added, target)
    return added


# ----------------------------------------------------------------------------- queries

INDICATOR_OUTPUT = ["ticker", "date", "close", *INDICATORS]


def indicator_rows(spark: SparkSession, root: str, tickers: Sequence[str] | None = None) -> DataFrame:
    """Seven indicators per stored bar, bars past warm-up with every value present."""
    return complete_indicator_rows(prices.bars(spark, root, tickers)).select(*INDICATOR_OUTPUT)


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    return with_indicators(prices.bars(spark, root)).select("ticker", "date", "sma_10", "sma_20")


def volume_average(spark: SparkSession, root: str) -> DataFrame:
    return with_indicators(prices.bars(spark, root)).select("ticker", "date", "volume_sma_10")


def exponential_averages(spark: SparkSession, root: str) -> DataFrame:
    return with_indicators(prices.bars(spark, root)).select("ticker", "date", "ema_10", "ema_20")


def relative_strength(spark: SparkSession, root: str) -> DataFrame:
    return with_indicators(prices.bars(spark, root)).select("ticker", "date", "rsi_14")


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    return with_indicators(prices.bars(spark, root)).select("ticker", "date", "daily_return")


def next_bar_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each bar with the next bar's close, the forward return and whether it rose."""
    return next_day_labels(prices.bars(spark, root)).select(
        "ticker", "date", "next_close", "next_day_return", "next_day_up")


def ordered_series(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's bars numbered in date order, with the ticker's row count."""
    return ordered_positions(prices.bars(spark, root)).select("ticker", "date", "position", "n_rows")


def latest_indicator_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, the indicator row of its most recent complete bar."""
    rows = indicator_rows(spark, root)
    others = [c for c in INDICATOR_OUTPUT if c not in ("ticker", "date")]
    latest = rows.groupBy("ticker").agg(F.max_by(F.struct("date", *others), "date").alias("_r"))
    return latest.select("ticker", *[F.col(f"_r.{c}").alias(c) for c in ["date", *others]])


def return_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each ticker's daily returns.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error about
    ``1 / accuracy``) and merges sketches map-side, so no group is ever collected whole.
    """
    rets = daily_returns(spark, root).where(F.col("daily_return").isNotNull())
    q = F.percentile_approx("daily_return", [0.05, 0.5, 0.95], accuracy)
    return rets.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "ticker", "n",
        F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"),
    )


def bars_with_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars paired with their indicator rows; bars without one drop out.

    Indicator rows are computed from the bars themselves, so the pairing is the complete
    indicator rows with the bar's close and volume; no second scan or join is needed.
    """
    return complete_indicator_rows(prices.bars(spark, root)).select(
        "ticker", "date", "close", "volume", *INDICATORS)


def labelled_indicator_keys(indicator_rows: DataFrame) -> DataFrame:
    """``(ticker, date)`` of indicator rows that have a next row with a forward return."""
    return next_day_labels(indicator_rows).where(F.col("next_day_return").isNotNull()).select(
        "ticker", "date")



def run_indicator_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the indicator rows of a freshly loaded price table, stamped with one run time."""
    bars = prices.run_price_job(spark, root)
    target = storage.run_dir(spark, "indicator-job")
    store_indicators(spark, bars, target, datetime.now())
    return spark.read.parquet(target).select(*INDICATOR_OUTPUT)



def new_indicator_rows(spark: SparkSession, root: str) -> DataFrame:
    """Indicator rows the latest landing day adds to those stored from earlier landings.

    Insert-if-absent keyed by bar: a complete indicator row over the bars after the load whose
    ``(ticker, date)`` had no stored indicator row. Stored rows are not revised.
    """
    stored_bars, full_bars = prices.stored_and_full_bars(spark, root)
    stored = complete_indicator_rows(stored_bars).select("ticker", "date")
    rows = complete_indicator_rows(full_bars).select(*INDICATOR_OUTPUT)
    return rows.join(stored, ["ticker", "date"], "left_anti")


# ----------------------------------------------------------------------------- SQL statements
# DuckDB statements stating what the indicator queries return. Exponential means are written
# as explicit weighted sums over all earlier rows of the ticker (a self-join), independent of
# the blocked running sums the Spark job uses.

_SERIES_SQL_PART = r""",
series AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) - 1 AS i,
           CAST(close AS DOUBLE) AS c
    FROM bars
),
diffs AS (
    SELECT *, c - lag(c) OVER (PARTITION BY ticker ORDER BY date) AS d FROM series
),
averages AS (
    SELECT ticker, date,
           CASE WHEN count(close) OVER w10 = 10 THEN CAST(sum(close) OVER w10 AS DOUBLE) / 10 END AS sma_10,
           CASE WHEN count(close) OVER w20 = 20 THEN CAST(sum(close) OVER w20 AS DOUBLE) / 20 END AS sma_20,
           CASE WHEN count(volume) OVER w10 = 10 THEN CAST(sum(volume) OVER w10 AS DOUBLE) / 10 END AS volume_sma_10,
           CASE WHEN lag(c) OVER w <> 0 THEN c / lag(c) OVER w - 1 END AS daily_return
    FROM series
    WINDOW w AS (PARTITION BY ticker ORDER BY date),
           w10 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
           w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
emas AS (
    SELECT a.ticker, a.date,
           sum(pow(1 - 2 / 11.0, a.i - b.i) * b.c) FILTER (WHERE b.c IS NOT NULL)
             / sum(pow(1 - 2 / 11.0, a.i - b.i)) FILTER (WHERE b.c IS NOT NULL) AS ema_10,
           sum(pow(1 - 2 / 21.0, a.i - b.i) * b.c) FILTER (WHERE b.c IS NOT NULL)
             / sum(pow(1 - 2 / 21.0, a.i - b.i)) FILTER (WHERE b.c IS NOT NULL) AS ema_20
    FROM series a JOIN series b ON a.ticker = b.ticker AND b.i <= a.i
    GROUP BY a.ticker, a.date
),
rsis AS (
    SELECT ticker, date,
           CASE WHEN nd >= 14 AND g + l > 0 THEN 100 * g / (g + l) END AS rsi_14
    FROM (
        SELECT a.ticker, a.date, count(b.d) AS nd,
               sum(pow(13 / 14.0, a.i - b.i) * greatest(b.d, 0)) FILTER (WHERE b.d IS NOT NULL) AS g,
               sum(pow(13 / 14.0, a.i - b.i) * greatest(-b.d, 0)) FILTER (WHERE b.d IS NOT NULL) AS l
        FROM diffs a JOIN diffs b ON a.ticker = b.ticker AND b.i <= a.i
        GROUP BY a.ticker, a.date)
),
full_rows AS (
    SELECT s.ticker, s.date, s.open, s.high, s.low, s.close, s.volume,
           v.sma_10, v.sma_20, e.ema_10, e.ema_20, r.rsi_14, v.daily_return, v.volume_sma_10
    FROM series s
    JOIN averages v ON s.ticker = v.ticker AND s.date = v.date
    JOIN emas e ON s.ticker = e.ticker AND s.date = e.date
    JOIN rsis r ON s.ticker = r.ticker AND s.date = r.date
),
indicator_rows AS (
    SELECT * FROM full_rows
    WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
      AND volume IS NOT NULL AND sma_10 IS NOT NULL AND sma_20 IS NOT NULL AND ema_10 IS NOT NULL
      AND ema_20 IS NOT NULL AND rsi_14 IS NOT NULL AND daily_return IS NOT NULL
      AND volume_sma_10 IS NOT NULL
)"""

# Names of the common table expressions in the indicator statement, for renaming.
_SERIES_SQL_NAMES = ("series", "diffs", "averages", "emas", "rsis", "full_rows", "indicator_rows")


def indicator_rows_sql(bars: str = "bars", prefix: str = "") -> str:
    """The indicator expressions over the bars named ``bars``, their names prefixed."""
    text = _SERIES_SQL_PART
    for name in _SERIES_SQL_NAMES:
        text = re.sub(rf"\b{name}\b", prefix + name, text)
    return re.sub(r"\bFROM bars\b", f"FROM {bars}", text)


SERIES_SQL_CTE = prices.BARS_SQL_CTE + indicator_rows_sql()

INDICATOR_ROWS_SQL = "WITH " + SERIES_SQL_CTE + """
SELECT ticker, date, close, sma_10, sma_20, ema_10, ema_20, rsi_14, daily_return, volume_sma_10
FROM indicator_rows"""

MOVING_AVERAGES_SQL = "WITH " + SERIES_SQL_CTE + """
SELECT ticker, date, sma_10, sma_20 FROM averages"""

VOLUME_AVERAGE_SQL = "WITH " + SERIES_SQL_CTE + """
SELECT ticker, date, volume_sma_10 FROM averages"""

EXPONENTIAL_AVERAGES_SQL = "WITH " + SERIES_SQL_CTE + """
SELECT ticker, date, ema_10, ema_20 FROM emas"""

RELATIVE_STRENGTH_SQL = "WITH " + SERIES_SQL_CTE + """
SELECT ticker, date, rsi_14 FROM rsis"""

DAILY_RETURNS_SQL = "WITH " + SERIES_SQL_CTE + """
SELECT ticker, date, daily_return FROM averages"""

NEXT_BAR_LABELS_SQL = "WITH " + prices.BARS_SQL_CTE + """,
labelled AS (
    SELECT ticker, date, lead(close) OVER (PARTITION BY ticker ORDER BY date) AS next_close,
           CAST(close AS DOUBLE) AS c
    FROM bars
)
SELECT ticker, date, next_close,
       CASE WHEN c <> 0 THEN (CAST(next_close AS DOUBLE) - c) / c END AS next_day_return,
       CASE WHEN c <> 0 THEN (CAST(next_close AS DOUBLE) - c) / c > 0 END AS next_day_up
FROM labelled"""

ORDERED_SERIES_SQL = "WITH " + prices.BARS_SQL_CTE + """
SELECT ticker, date, row_number() OVER (PARTITION BY ticker ORDER BY date) AS position,
       count(*) OVER (PARTITION BY ticker) AS n_rows
FROM bars"""

LATEST_INDICATOR_SNAPSHOT_SQL = "WITH " + SERIES_SQL_CTE + """
SELECT ticker, date, close, sma_10, sma_20, ema_10, ema_20, rsi_14, daily_return, volume_sma_10
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn FROM indicator_rows)
WHERE rn = 1"""

BARS_WITH_INDICATORS_SQL = "WITH " + SERIES_SQL_CTE + """
SELECT ticker, date, close, volume, sma_10, sma_20, ema_10, ema_20, rsi_14, daily_return,
       volume_sma_10
FROM indicator_rows"""

NEW_INDICATOR_ROWS_SQL = "WITH " + prices.NEW_BARS_SQL_CTE + """,
full_bars AS (SELECT * FROM stored UNION ALL SELECT * FROM added)""" + indicator_rows_sql(
    "stored", "s_") + indicator_rows_sql("full_bars", "f_") + """
SELECT f.ticker, f.date, f.close, f.sma_10, f.sma_20, f.ema_10, f.ema_20, f.rsi_14,
       f.daily_return, f.volume_sma_10
FROM f_indicator_rows f
WHERE NOT EXISTS (SELECT 1 FROM s_indicator_rows s WHERE s.ticker = f.ticker AND s.date = f.date)"""
