"""Daily incremental runs of the price, indicator and feature loads.

Each run loads one landing day's lines into the price table (insert-if-absent), recomputes
indicators and labelled features only for the tickers that received new bars (a semi-join on
the ticker list), and inserts the indicator and feature rows whose keys are new. Stored rows
are frozen: a bar that arrives late does not revise rows stored earlier, and the previous last
bar of a ticker gets its feature row in the run that brings its next bar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import catalog, storage
from tidemark.operators.dedup import insert_if_absent
from tidemark.plans import features as features_plan
from tidemark.plans import indicators as ind_plan
from tidemark.plans import mentions as mentions_plan
from tidemark.plans import prices as prices_plan
from tidemark.plans import sentiment as sentiment_plan

FEATURE_TABLE = T.StructType(
    [T.StructField("ticker", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in (*ind_plan.INDICATORS, "sentiment_score",
                                                   "next_day_return")]
    + [T.StructField("next_day_up", T.BooleanType()), T.StructField("run", T.IntegerType())]
)

INDICATOR_TABLE_COLUMNS = ["price_id", "ticker", "date", "close", *ind_plan.INDICATORS]


def daily_run(spark: SparkSession, lines: DataFrame, assets: DataFrame, daily: DataFrame,
              folder: str, run: int) -> None:
    """One daily run: load new bars, then add indicator and feature rows of touched tickers."""
    added = prices_plan.load_prices(spark, lines, assets, f"{folder}/prices", f"{folder}/price_rejects")
    touched = added.select("ticker").distinct()
    bars = storage.read_or_empty(spark, f"{folder}/prices", prices_plan.PRICE_TABLE)
    series = bars.join(touched, "ticker", "left_semi")

    rows = ind_plan.complete_indicator_rows(series)
    ind_rows = rows.select(*INDICATOR_TABLE_COLUMNS).withColumn("run", F.lit(run))
    ind_target = f"{folder}/indicators"
    stored_ind = storage.read_or_empty(spark, ind_target, ind_rows.schema)
    new_ind = ind_rows.join(stored_ind.select("price_id"), "price_id", "left_anti")
    storage.append(storage.materialize(new_ind, spark, "indicator-run"), ind_target)

    # Features use the stored (frozen) indicator rows of the touched tickers.
    frozen = storage.read_or_empty(spark, ind_target, ind_rows.schema).join(touched, "ticker", "left_semi")
    with_prices = frozen.join(series.select("price_id", "open", "high", "low", "volume"), "price_id")
    feats = features_plan.feature_rows(with_prices, daily).select(
        *features_plan.FEATURE_MATRIX_COLUMNS).withColumn("run", F.lit(run))
    feat_target = f"{folder}/features"
    stored_feat = storage.read_or_empty(spark, feat_target, feats.schema)
    new_feat = insert_if_absent(feats, stored_feat, ["ticker", "date"], ["run"])
    storage.append(storage.materialize(new_feat.select(*feats.columns), spark, "feature-run"), feat_target)


def landing_days(landing: DataFrame, n_runs: int) -> list:
    """The last ``n_runs`` landing days, oldest first (a top-k of at most ``n_runs`` rows)."""
    days = (landing.select(F.to_date("landed_at").alias("day")).distinct()
            .orderBy(F.desc("day")).limit(n_runs).collect())
    return sorted(r["day"] for r in days)


def sentiment_known_before(mentions: DataFrame, scores: DataFrame, day: dt.date | None) -> DataFrame:
    """Daily sentiment from the news fetched and the scoring runs made before ``day`` (None: all)."""
    if day is not None:
        midnight = F.lit(day).cast("timestamp_ntz")
        mentions = mentions.where(F.col("scraped_at") < midnight)
        scores = scores.where(F.col("analyzed_at") < midnight)
    return sentiment_plan.daily_means(sentiment_plan.scored_mentions(mentions, scores))


def replay_daily_runs(spark: SparkSession, root: str, n_runs: int = 3) -> str:
    """Replay the last ``n_runs`` landing days as daily runs after one initial load.

    The initial run (run 0) loads every line that landed before those days. Each run sees only the
    news and scores of its time. Returns the folder
    holding the stored ``prices``, ``indicators`` and ``features`` tables.
    """
    landing = catalog.price_landing(spark, root)
    assets = catalog.asset_master(spark, root).cache()
    mentions = storage.materialize(mentions_plan.mention_table(spark, root), spark, "mentions")
    scores = catalog.title_scores(spark, root)
    folder = storage.run_dir(spark, "incremental-features")
    days = landing_days(landing, n_runs)
    bounds = [None, *days, None]
    try:
        for run in range(len(bounds) - 1):
            lo, hi = bounds[run], bounds[run + 1]
            day = F.to_date("landed_at")
            cond = F.lit(True)
            if lo is not None:
                cond = cond & (day >= F.lit(lo))
            if hi is not None:
                cond = cond & (day < F.lit(hi))
            daily = sentiment_known_before(mentions, scores, hi)
            daily_run(spark, landing.where(cond), assets, daily, folder, run)
    finally:
        assets.unpersist()
    return folder


def incremental_feature_runs(spark: SparkSession, root: str, n_runs: int = 3) -> DataFrame:
    """The stored feature table after the daily runs, with the run that added each row."""
    folder = replay_daily_runs(spark, root, n_runs)
    return storage.read_or_empty(spark, f"{folder}/features", FEATURE_TABLE)


def indicator_drift(spark: SparkSession, root: str, n_runs: int = 3,
                    tolerance: float = 1e-9) -> DataFrame:
    """Stored indicator rows that a full rebuild would now compute differently.

    Stored rows are frozen, so a bar that lands late (or a series that grows past a gap)
    leaves earlier rows as they were computed. This compares the rows stored by the daily runs
    with the rows recomputed over the final bars, on ``(ticker, date)``: one row per stored
    row whose indicators differ by more than ``tolerance`` (relative) or changed between null
    and a value, with the run that stored it, the number of indicators that moved and the
    largest absolute change.
    """
    folder = replay_daily_runs(spark, root, n_runs)
    frozen = spark.read.parquet(f"{folder}/indicators")
    bars = storage.read_or_empty(spark, f"{folder}/prices", prices_plan.PRICE_TABLE)
    return drifted_rows(frozen, bars, tolerance)


def drifted_rows(frozen: DataFrame, bars: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Rows of the stored indicator table ``frozen`` that differ from a rebuild over ``bars``."""
    rebuilt = ind_plan.with_indicators(bars).select("ticker", "date", *ind_plan.INDICATORS)
    joined = frozen.alias("s").join(rebuilt.alias("r"), ["ticker", "date"], "inner")
    moved = []
    gaps = []
    for c in ind_plan.INDICATORS:
        a, b = F.col(f"s.{c}"), F.col(f"r.{c}")
        gap = F.abs(a - b)
        bound = F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs(a), F.abs(b))
        changed = (a.isNull() != b.isNull()) | (gap > bound)
        moved.append(F.coalesce(changed, F.lit(False)).cast("int"))
        gaps.append(F.coalesce(gap, F.lit(0.0)))
    n_changed = moved[0]
    for m in moved[1:]:
        n_changed = n_changed + m
    return joined.select(
        "ticker", "date", F.col("s.run").alias("run"),
        n_changed.alias("n_changed"), F.greatest(*gaps).alias("max_abs_diff"),
    ).where(F.col("n_changed") > 0)
