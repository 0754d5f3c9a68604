"""Data-quality audits and maintenance over the stored tables.

* ``orphan_audit``: child values without a parent (price vendor codes without an asset, scored
  titles without a fetched item), found with anti-joins on the distinct child values.
* ``cascade_purge``: delete old prices and mentions with their indicator and score rows, refusing
  bars that a feature row still references.
* ``news_reach_report``: how many mentions reach the features, and where the others are lost.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import catalog, settings, storage
from tidemark.operators.purge import cascade_delete
from tidemark.plans import features as features_plan
from tidemark.plans import indicators as ind_plan
from tidemark.plans import mentions as mentions_plan
from tidemark.plans import prices as prices_plan
from tidemark.sources.scores import latest_run, score_runs


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
            kind: str) -> DataFrame:
    """Distinct non-null child values absent from the parent column, with their row counts.

    The child is pre-aggregated per value (a partial aggregate) before the anti-join, so a
    value repeated in a third of all rows costs one row in the shuffle.
    """
    counts = child.where(F.col(child_col).isNotNull()).groupBy(
        F.col(child_col).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
    keys = parent.select(F.col(parent_col).alias("value")).where(F.col("value").isNotNull())
    return counts.join(keys.distinct(), "value", "left_anti").select(
        F.lit(kind).alias("kind"), "value", "n_rows")


def orphan_audit(spark: SparkSession, root: str) -> DataFrame:
    """Vendor codes no asset carries, and scored titles no fetched item carries."""
    codes = orphans(catalog.price_landing(spark, root), "vendor_code",
                    catalog.asset_master(spark, root), "vendor_code", "vendor_code")
    titles = orphans(catalog.title_scores(spark, root), "title",
                     catalog.feed_items(spark, root), "title", "title")
    return codes.unionByName(titles)


#: Prices and mentions dated before this day are history that may go.
HISTORY_END = dt.date(2026, 7, 1)


def cascade_purge(spark: SparkSession, root: str, before: dt.date = HISTORY_END) -> DataFrame:
    """Delete prices and mentions dated before a day, with the rows that hang off them.

    A bar takes its indicator row along, and a mention the scores of its title that no remaining
    mention needs. A bar that a feature row references is refused and stays. The price, indicator,
    mention and score tables are written anew without the deleted rows. Returns one row per bar and
    mention of that time: what became of it, and how many rows depended on it.
    """
    bars = storage.materialize(prices_plan.price_table(spark, root), spark, "prices")
    rows = storage.materialize(ind_plan.complete_indicator_rows(bars), spark, "indicators")
    mentions = storage.materialize(mentions_plan.mention_table(spark, root), spark, "mentions")
    scores = storage.materialize(score_runs(catalog.title_scores(spark, root)), spark, "scores")

    keys = ["ticker", "date"]
    purge = cascade_delete(bars, bars.where(F.col("date") < F.lit(before)), keys, {"indicators": rows},
                           {"features": ind_plan.labelled_indicator_keys(rows)}, parent_name="prices")
    old = F.col("published_date") < F.lit(before)
    remaining = mentions.where(~old)
    unused = mentions.where(old).select("title").distinct().join(remaining, "title", "left_anti")
    folder = storage.run_dir(spark, "purged")
    kept = {"prices": purge.survivors["prices"], "indicators": purge.survivors["indicators"],
            "mentions": remaining, "scores": scores.join(unused, "title", "left_anti")}
    for name, table in kept.items():
        table.write.parquet(f"{folder}/{name}")

    def report(parents: DataFrame, kind: str, day: str, title: Column, outcome: str, n: Column) -> DataFrame:
        return parents.select(F.lit(kind).alias("kind"), "ticker", F.col(day).alias("date"), title.alias("title"),
                              F.lit(outcome).alias("outcome"), F.coalesce(n, F.lit(0)).cast("bigint").alias("n_cascaded"))

    none, n = F.lit(0), F.col("count")
    deleted = purge.deleted.join(rows.groupBy(*keys).count(), keys, "left")
    scored = mentions.where(old).join(scores.groupBy("title").count(), "title", "left")
    return (report(deleted, "price", "date", F.lit(""), "deleted", n)
            .unionByName(report(purge.refused, "price", "date", F.lit(""), "refused", none))
            .unionByName(report(scored, "mention", "published_date", F.col("title"), "deleted", n)))


def news_reach_report(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: how many mentions reach the features, and where the others are lost.

    A mention is 'unscored' by the newest run, scored but 'unsure', dated on a day with 'no_bar'
    (weekends) or 'no_features' (warm-up, the last bar), or 'used'.
    """
    bars = storage.materialize(prices_plan.bars(spark, root), spark, "prices")
    featured = ind_plan.labelled_indicator_keys(ind_plan.complete_indicator_rows(bars))
    scores = score_runs(latest_run(catalog.title_scores(spark, root))).select("title", "score_confidence", F.lit(True).alias("scored"))
    days = bars.select("ticker", "date").join(
        featured.withColumn("featured", F.lit(True)), ["ticker", "date"], "left",
    ).select("ticker", F.col("date").alias("published_date"), F.lit(True).alias("traded"), "featured")
    mentions = mentions_plan.mention_table(spark, root).select("title", "ticker", "published_date")
    outcome = (F.when(F.col("scored").isNull(), "unscored")
               .when(F.coalesce(F.col("score_confidence") >= settings.MIN_CONFIDENCE, F.lit(False)),
                     F.when(F.col("traded").isNull(), "no_bar").when(F.col("featured").isNull(), "no_features").otherwise("used"))
               .otherwise("unsure"))
    return (mentions.join(scores, "title", "left").join(days, ["ticker", "published_date"], "left")
            .groupBy("ticker", outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("n_mentions"), F.countDistinct("published_date").alias("n_days")))


def trading_calendar(bars: DataFrame) -> DataFrame:
    """Every day on which any ticker has a stored bar, numbered in date order from 1.

    The calendar has one row per day in the history, whatever the number of tickers, so the
    numbering runs over a small table.
    """
    days = bars.select("date").distinct()
    return days.select("date", F.row_number().over(Window.orderBy("date")).alias("day_no"))


def price_gaps(bars: DataFrame) -> DataFrame:
    """Per ticker: trading days missing between its first and last bar, and its longest gap.

    A trading day is a day on which any ticker has a bar. ``n_missing`` counts trading days
    inside the ticker's span without a bar; ``longest_gap`` is the largest run of consecutive
    missing trading days and ``gap_after`` the last bar before it (null when there is none).
    """
    numbered = bars.select("ticker", "date").join(trading_calendar(bars), "date")
    w = Window.partitionBy("ticker").orderBy("date")
    stepped = (numbered.withColumn("_gap", F.col("day_no") - F.lag("day_no").over(w) - 1)
               .withColumn("_prev", F.lag("date").over(w)))
    # The earliest of the longest gaps: larger gap first, then the earlier bar before it.
    order = F.when(F.col("_gap") > 0, F.struct(
        F.col("_gap"), F.datediff(F.lit("9999-12-31").cast("date"), F.col("_prev"))))
    return stepped.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_bars"),
        (F.max("day_no") - F.min("day_no") + 1 - F.count(F.lit(1))).cast("bigint").alias("n_missing"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("bigint").alias("longest_gap"),
        F.max_by("_prev", order).alias("gap_after"),
    )


def price_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Trading days missing inside each ticker's stored series, to find failed downloads."""
    return price_gaps(prices_plan.bars(spark, root))


PRICE_GAPS_SQL = "WITH " + prices_plan.BARS_SQL_CTE + """,
calendar AS (SELECT date, row_number() OVER (ORDER BY date) AS day_no FROM (SELECT DISTINCT date FROM bars)),
numbered AS (
    SELECT b.ticker, b.date, c.day_no,
           c.day_no - lag(c.day_no) OVER (PARTITION BY b.ticker ORDER BY b.date) - 1 AS gap,
           lag(b.date) OVER (PARTITION BY b.ticker ORDER BY b.date) AS prev
    FROM bars b JOIN calendar c ON b.date = c.date
),
longest AS (
    SELECT ticker, prev AS gap_after FROM (
        SELECT ticker, prev, row_number() OVER (PARTITION BY ticker ORDER BY gap DESC, prev) AS rn
        FROM numbered WHERE gap > 0) WHERE rn = 1
)
SELECT n.ticker, min(n.date) AS first_date, max(n.date) AS last_date, count(*) AS n_bars,
       max(n.day_no) - min(n.day_no) + 1 - count(*) AS n_missing,
       coalesce(max(n.gap), 0) AS longest_gap, any_value(l.gap_after) AS gap_after
FROM numbered n LEFT JOIN longest l ON n.ticker = l.ticker
GROUP BY n.ticker"""


CASCADE_PURGE_SQL = "WITH " + features_plan.FEATURES_SQL_CTE + f"""
SELECT 'price' AS kind, b.ticker, b.date, '' AS title,
       CASE WHEN f.ticker IS NULL THEN 'deleted' ELSE 'refused' END AS outcome,
       CASE WHEN f.ticker IS NULL AND i.ticker IS NOT NULL THEN 1 ELSE 0 END AS n_cascaded
FROM bars b
LEFT JOIN features f ON f.ticker = b.ticker AND f.date = b.date
LEFT JOIN indicator_rows i ON i.ticker = b.ticker AND i.date = b.date
WHERE b.date < DATE '{HISTORY_END}'
UNION ALL
SELECT 'mention', m.ticker, m.published_date, m.title, 'deleted',
       (SELECT count(*) FROM runs r WHERE r.title = m.title)
FROM mentions m WHERE m.published_date < DATE '{HISTORY_END}'"""

NEWS_REACH_SQL = "WITH " + features_plan.FEATURES_SQL_CTE + """,
placed AS (
    SELECT m.ticker, m.published_date,
           CASE WHEN NOT EXISTS (SELECT 1 FROM latest l WHERE l.title = m.title) THEN 'unscored'
                WHEN NOT EXISTS (SELECT 1 FROM confident c WHERE c.title = m.title) THEN 'unsure'
                WHEN NOT EXISTS (SELECT 1 FROM bars b WHERE b.ticker = m.ticker AND b.date = m.published_date) THEN 'no_bar'
                WHEN NOT EXISTS (SELECT 1 FROM features f WHERE f.ticker = m.ticker AND f.date = m.published_date)
                THEN 'no_features' ELSE 'used' END AS outcome
    FROM mentions m
)
SELECT ticker, outcome, count(*) AS n_mentions, count(DISTINCT published_date) AS n_days
FROM placed GROUP BY ticker, outcome"""
