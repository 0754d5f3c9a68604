"""Rebuild the stored rows of chosen tickers from the vendor's latest values.

Loads never change a stored bar, so a correction by the vendor stays out until its ticker is rebuilt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import storage
from tidemark.operators.dedup import last_wins
from tidemark.plans import features, indicators, prices, sentiment
from tidemark.sources.prices import accepted_lines


def revised_tickers(lines: DataFrame) -> DataFrame:
    """Tickers for which some day's accepted lines disagree on a value; null is a value."""
    values = F.struct(*prices.BAR_FIELDS)
    days = lines.groupBy(*prices.BAR_KEYS).agg(F.min(values).alias("least"), F.max(values).alias("most"))
    return days.where(~F.col("least").eqNullSafe(F.col("most"))).select("ticker").distinct()


def rebuild_tickers(spark: SparkSession, root: str, tickers: Sequence[str] | None = None) -> DataFrame:
    """Rebuild prices, indicators and features of ``tickers`` and return their feature rows.

    Without ``tickers``, all whose bars the vendor has revised are rebuilt. The last accepted line of
    each day gives the bar's values. A new version of the three stored tables is written, in which the
    rebuilt rows replace all of those tickers' rows, and every other ticker's rows are as before.
    """
    lines = accepted_lines(prices.parsed_lines(spark, root))
    if tickers is None:
        chosen = revised_tickers(lines)
    else:
        chosen = lines.where(F.col("ticker").isin(list(tickers))).select("ticker").distinct()
    chosen = storage.materialize(chosen, spark, "rebuilt-tickers")
    daily = storage.materialize(sentiment.daily_sentiment(spark, root), spark, "daily-sentiment")
    stored = storage.materialize(prices.price_table(spark, root), spark, "prices")

    latest = last_wins(lines.join(chosen, "ticker", "left_semi"), prices.BAR_KEYS, prices.LANDING_ORDER, prices.BAR_FIELDS)
    ids = stored.select(*prices.BAR_KEYS, "price_id")
    rebuilt = latest.join(ids, list(prices.BAR_KEYS)).select(*stored.columns)
    bars = storage.materialize(stored.join(chosen, "ticker", "left_anti").unionByName(rebuilt), spark, "prices-rebuilt")

    # Other tickers' indicators and features come from unchanged bars, so they keep their values.
    rows = indicators.complete_indicator_rows(bars).select("price_id", *indicators.INDICATOR_OUTPUT)
    storage.materialize(rows, spark, "indicators-rebuilt")
    table = features.labelled_rows(bars, daily).select(*features.FEATURE_MATRIX_COLUMNS)
    table = storage.materialize(table, spark, "features-rebuilt")
    return table.join(chosen, "ticker", "left_semi")


REBUILT_FEATURES_SQL = "WITH " + prices.PARSED_LINES_SQL_CTE + """,
revised AS (
    SELECT DISTINCT ticker FROM (
        SELECT ticker FROM accepted GROUP BY ticker, date
        HAVING count(DISTINCT concat_ws('|', coalesce(CAST(open AS VARCHAR), '-'), coalesce(CAST(high AS VARCHAR), '-'),
            coalesce(CAST(low AS VARCHAR), '-'), coalesce(CAST(close AS VARCHAR), '-'), coalesce(CAST(volume AS VARCHAR), '-'))) > 1)
),
bars AS (
    SELECT ticker, date, open, high, low, close, volume FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, date
                                     ORDER BY landed_at DESC, download_id DESC, line_no DESC) AS rn
        FROM accepted WHERE ticker IN (SELECT ticker FROM revised)) WHERE rn = 1
)""" + indicators.indicator_rows_sql() + "," + sentiment.SCORED_MENTIONS_SQL_CTE + features.labelled_sql(
    "indicator_rows", "features") + """
SELECT ticker, date, sma_10, sma_20, ema_10, ema_20, rsi_14, daily_return, volume_sma_10,
       sentiment_score, next_day_return, next_day_return > 0 AS next_day_up
FROM features"""
