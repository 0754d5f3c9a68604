"""The daily run: new prices and news through every stored table, in the order of their dependence.

Prices and mentions come first, then the indicators of the tickers that got new bars, a scoring run over
all titles, the features that are now complete, and a model trained on all of them. Stored rows never
change. Every table's rows are committed on their own (see ``tidemark.committed``), so a run that stopped
after any of them goes on from there when it is started again under its name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import catalog, settings, storage
from tidemark.committed import CommitLog
from tidemark.operators.dedup import insert_if_absent
from tidemark.operators.direction import MODEL_TABLE
from tidemark.operators.ids import assign_dense_ids, assign_ids, max_id
from tidemark.plans import features, indicators, mentions, prices, sentiment, training
from tidemark.sources import prices as lines_source
from tidemark.sources.feeds import document_items
from tidemark.sources.scores import confident, latest_run, score_runs

TABLES = ("prices", "mentions", "indicators", "scores", "features")
_KEYS = ["ticker", "date"]
_DOUBLES = [T.StructField(c, T.DoubleType()) for c in settings.INDICATOR_COLUMNS]
INDICATOR_TABLE = T.StructType([*prices.PRICE_TABLE.fields, *_DOUBLES])
FEATURE_TABLE = T.StructType([
    *prices.PRICE_TABLE.fields[1:3], *_DOUBLES, T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("next_day_return", T.DoubleType()), T.StructField("next_day_up", T.BooleanType()),
])

Scores = Callable[[DataFrame, int], DataFrame]


def load_run(log: CommitLog, run: str, lines: DataFrame, items: DataFrame, assets: DataFrame, feeds: DataFrame,
             scores: Scores) -> None:
    """Take landed price ``lines`` and fetched news ``items`` through all tables of ``log``.

    ``scores`` gives the run's title scores, from all stored mentions and the next free run id. Rejected
    lines and items are kept in tables of their own.
    """
    spark = log.spark
    parsed = lines_source.parse_price_lines(lines, lines_source.asset_universe(assets))

    def new_prices() -> DataFrame:
        stored = log.read("prices", prices.PRICE_TABLE)
        accepted = lines_source.accepted_lines(parsed)
        added = insert_if_absent(accepted, stored, prices.BAR_KEYS, prices.LANDING_ORDER, prices.BAR_FIELDS)
        added = assign_ids(added.select(*prices.BAR_KEYS, *prices.BAR_FIELDS), "ticker", "date", max_id(stored, "price_id"), "price_id")
        return added.select(*prices.PRICE_TABLE.fieldNames())

    def new_mentions() -> DataFrame:
        stored = log.read("mentions", mentions.MENTION_TABLE)
        found = mentions.alias_mentions(items, assets, feeds).mentions
        added = insert_if_absent(found, stored, mentions.MENTION_KEYS, ["scraped_at"], ["source", "body", "url"])
        # Ids follow the partitions of the written rows, so no task numbers all mentions of a busy ticker.
        added = assign_dense_ids(storage.materialize(added, spark, "mention-rows"), max_id(stored, "content_id"), "content_id")
        return added.select(*mentions.MENTION_TABLE.fieldNames())

    def touched(table: str, schema: T.StructType) -> DataFrame:
        """The rows of the tickers that this run brought new bars; nothing else can change."""
        tickers = log.read("prices", prices.PRICE_TABLE, run).select("ticker").distinct()
        return log.read(table, schema).join(tickers, "ticker", "left_semi")

    def new_indicators() -> DataFrame:
        rows = indicators.complete_indicator_rows(touched("prices", prices.PRICE_TABLE))
        stored = log.read("indicators", INDICATOR_TABLE).select(_KEYS)
        return rows.select(*INDICATOR_TABLE.fieldNames()).join(stored, _KEYS, "left_anti").select(*INDICATOR_TABLE.fieldNames())

    def new_scores() -> DataFrame:
        last = log.read("scores", sentiment.SCORE_TABLE).agg(F.max("run_id")).first()[0] or 0
        return scores(log.read("mentions", mentions.MENTION_TABLE), last + 1).select(*sentiment.SCORE_TABLE.fieldNames())

    def new_features() -> DataFrame:
        newest = confident(latest_run(log.read("scores", sentiment.SCORE_TABLE)), settings.MIN_CONFIDENCE)
        scored = log.read("mentions", mentions.MENTION_TABLE).join(newest.select("title", "sentiment_score"), "title")
        rows = features.feature_rows(touched("indicators", INDICATOR_TABLE), sentiment.daily_means(scored))
        stored = log.read("features", FEATURE_TABLE).select(_KEYS)
        return rows.select(*FEATURE_TABLE.fieldNames()).join(stored, _KEYS, "left_anti").select(*FEATURE_TABLE.fieldNames())

    log.add("price_rejects", run, lambda: lines_source.rejected_lines(parsed))
    log.add("prices", run, new_prices)
    log.add("mention_rejects", run, lambda: mentions.undated_items(items))
    log.add("mentions", run, new_mentions)
    log.add("indicators", run, new_indicators)
    log.add("scores", run, new_scores)
    log.add("features", run, new_features)


def retrain(log: CommitLog, run: str) -> None:
    """Train a model on all stored features and make it the current one."""
    if not log.folders(MODEL_TABLE, run):
        bars = log.read("prices", prices.PRICE_TABLE).drop("price_id")
        rows = log.read("features", FEATURE_TABLE).join(bars, _KEYS)
        training.fit_current_model(log, training.split_sequences(rows), run)


def run_day(log: CommitLog, run: str, responses: DataFrame, documents: DataFrame, assets: DataFrame, feeds: DataFrame,
            headlines: DataFrame | None = None) -> None:
    """Load raw vendor responses and RSS documents, score all titles anew, and retrain the model.

    ``headlines`` is a learnt headline classifier; without one, a word list scores the titles.
    """
    lines, unread_lines = lines_source.response_lines(responses)
    items, unread_items = document_items(documents)
    log.add("unread_responses", run, lambda: unread_lines)
    log.add("unread_documents", run, lambda: unread_items)
    log.add("document_items", run, lambda: items)
    items = log.read("document_items", items.schema, run)
    load_run(log, run, lines, items, assets, feeds, lambda stored, run_id: score_titles(stored, run_id, headlines))
    retrain(log, run)


def score_titles(stored: DataFrame, run_id: int, headlines: DataFrame | None = None) -> DataFrame:
    """A scoring run over the distinct titles of all stored mentions."""
    now = stored.sparkSession.sql("SELECT localtimestamp()").first()[0]
    return sentiment.sentiment_job(stored, run_id, now, model=headlines)


def gains(log: CommitLog, run: str) -> DataFrame:
    """(table_name, n_before, n_added): what ``run`` added to each table, from the log alone."""
    entries = log.entries().where(F.col("table_name").isin(*TABLES))
    started = entries.where(F.col("run") == run).select("table_name", F.col("committed_at").alias("at"))
    earlier = F.when(F.col("committed_at") < F.col("at"), F.col("n_rows")).otherwise(0)
    own = F.when(F.col("run") == run, F.col("n_rows")).otherwise(0)
    return entries.join(started, "table_name").groupBy("table_name").agg(
        F.sum(earlier).cast("long").alias("n_before"), F.sum(own).cast("long").alias("n_added"))


def daily_run(spark: SparkSession, root: str) -> DataFrame:
    """Store the older tables, take the raw responses and documents through all of them, report the gains."""
    log = CommitLog(spark, storage.run_dir(spark, "daily-run"))
    assets, feeds = catalog.asset_master(spark, root), catalog.news_feeds(spark, root)
    load_run(log, "stored", catalog.price_landing(spark, root), catalog.feed_items(spark, root), assets, feeds,
             lambda mentioned, run_id: score_runs(catalog.title_scores(spark, root)))
    run_day(log, "today", catalog.price_responses(spark, root), catalog.feed_documents(spark, root), assets, feeds,
            sentiment.headline_model(spark, root))
    return gains(log, "today")
