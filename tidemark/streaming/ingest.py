"""Streaming ingestion of landed price lines and fetched feed items.

Every stream runs ``foreachBatch`` into tables under one folder (``StreamTables``):

* prices: the first-wins price table (insert-if-absent on ``(ticker, date)``) and the
  quarantine of rejected lines;
* news: the first-wins mention table (insert-if-absent on ``(title, published_date,
  ticker)``), the quarantine of undated items, and per-key snapshots of the daily mention
  counts and daily sentiment.

No watermark is set, so late lines and old items are never dropped; the stored tables are the
state. A micro-batch that is replayed after a failure recomputes the same rows: inserts skip
stored keys and snapshots of a key are recomputed from the stored mentions, so nothing is lost
or counted twice. The derived tables (counts, sentiment) are snapshots per touched key: the
result is the latest snapshot of each key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import catalog, settings, storage
from tidemark.operators.dedup import last_wins
from tidemark.plans import mentions as mentions_plan
from tidemark.plans import prices as prices_plan
from tidemark.plans import sentiment as sentiment_plan


@dataclass
class StreamTables:
    """Where one streaming job keeps its tables and its checkpoint."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def checkpoint(self) -> str:
        return self.path("_checkpoint")


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder of landed files, or over one landed file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        parent, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def run_available(stream: DataFrame, on_batch, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ----------------------------------------------------------------------------- prices


def ingest_prices(spark: SparkSession, source: str, assets: DataFrame, tables: StreamTables,
                  max_files_per_trigger: int | None = None) -> None:
    """Stream landed price lines into the first-wins price table, quarantining rejects."""
    assets = assets.cache()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        prices_plan.load_prices(batch.sparkSession, batch, assets,
                                tables.path("prices"), tables.path("price_rejects"))

    stream = file_stream(spark, source, catalog.PRICE_LANDING, max_files_per_trigger)
    try:
        run_available(stream.select(*catalog.PRICE_LANDING.fieldNames()), on_batch,
                      tables.checkpoint)
    finally:
        assets.unpersist()


def streamed_price_table(spark: SparkSession, root: str) -> DataFrame:
    """The price table built by streaming every landed line through the incremental load."""
    tables = StreamTables(storage.run_dir(spark, "price-stream"))
    ingest_prices(spark, f"{root}/price_landing.parquet", catalog.asset_master(spark, root), tables)
    return storage.read_or_empty(spark, tables.path("prices"), prices_plan.PRICE_TABLE)


# ----------------------------------------------------------------------------- news

MENTION_KEYS = list(mentions_plan.MENTION_KEYS)
DAY_KEYS = ["ticker", "published_date"]

COUNT_SNAPSHOTS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("published_date", T.DateType()),
    T.StructField("n_mentions", T.LongType()),
    T.StructField("n_sources", T.LongType()),
])

SENTIMENT_SNAPSHOTS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("published_date", T.DateType()),
    T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("n_mentions", T.LongType()),
])


def _touched_keys(derived: DataFrame) -> DataFrame:
    return derived.select(*DAY_KEYS).distinct()


def _count_snapshot(stored: DataFrame, touched: DataFrame, batch_id: int) -> DataFrame:
    rows = stored.join(touched, DAY_KEYS, "left_semi")
    return rows.groupBy(*DAY_KEYS).agg(
        F.count(F.lit(1)).alias("n_mentions"),
        F.countDistinct("source").alias("n_sources"),
    ).select(F.lit(batch_id).cast("bigint").alias("batch_id"), *DAY_KEYS, "n_mentions", "n_sources")


def _sentiment_snapshot(stored: DataFrame, touched: DataFrame, confident: DataFrame,
                        batch_id: int) -> DataFrame:
    rows = stored.join(touched, DAY_KEYS, "left_semi")
    scored = rows.join(confident, "title", "inner")
    daily = sentiment_plan.daily_means(scored)
    return daily.select(F.lit(batch_id).cast("bigint").alias("batch_id"), *DAY_KEYS,
                        "sentiment_score", "n_mentions")


def ingest_news(spark: SparkSession, source: str, assets: DataFrame, feeds: DataFrame,
                tables: StreamTables, scores: DataFrame | None = None,
                max_files_per_trigger: int | None = None) -> None:
    """Stream feed items into the first-wins mention table and the per-day snapshots.

    Each micro-batch links its items to assets (alias substrings), inserts mention keys not
    yet stored, and recomputes the daily counts (and, given ``scores``, the daily sentiment of
    the latest confident run) of every ``(ticker, published_date)`` the batch touches, from
    the stored mentions. ``scores`` is a static table read whole.
    """
    assets = assets.cache()
    feeds = feeds.cache()
    confident = (sentiment_plan.confident_latest(scores).cache() if scores is not None else None)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        result = mentions_plan.alias_mentions(batch, assets, feeds)
        derived = storage.materialize(result.mentions, session, "mention-derived")
        storage.append_new(session, result.rejects, tables.path("undated_items"),
                           ["fetch_id", "item_pos"])
        mentions_plan.load_mentions(session, derived, tables.path("mentions"))
        stored = storage.read_or_empty(session, tables.path("mentions"), mentions_plan.MENTION_TABLE)
        touched = _touched_keys(derived)
        storage.append(_count_snapshot(stored, touched, batch_id), tables.path("daily_counts"))
        if confident is not None:
            storage.append(_sentiment_snapshot(stored, touched, confident, batch_id),
                           tables.path("daily_sentiment"))

    stream = file_stream(spark, source, catalog.FEED_ITEMS, max_files_per_trigger)
    try:
        run_available(stream.select(*catalog.FEED_ITEMS.fieldNames()), on_batch, tables.checkpoint)
    finally:
        for cached in (assets, feeds, confident):
            if cached is not None:
                cached.unpersist()


def latest_snapshots(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The latest snapshot row of every key."""
    snaps = storage.read_or_empty(spark, path, schema)
    payload = [c for c in schema.fieldNames() if c not in ("batch_id", *DAY_KEYS)]
    return last_wins(snaps, DAY_KEYS, ["batch_id"], payload).drop("batch_id")


def _news_stream(spark: SparkSession, root: str, name: str, with_scores: bool) -> StreamTables:
    tables = StreamTables(storage.run_dir(spark, name))
    scores = catalog.title_scores(spark, root) if with_scores else None
    ingest_news(spark, f"{root}/feed_items.parquet", catalog.asset_master(spark, root),
                catalog.news_feeds(spark, root), tables, scores)
    return tables


def streamed_mention_table(spark: SparkSession, root: str) -> DataFrame:
    """The mention table built by streaming every fetched item through the incremental load."""
    tables = _news_stream(spark, root, "news-stream", with_scores=False)
    stored = storage.read_or_empty(spark, tables.path("mentions"), mentions_plan.MENTION_TABLE)
    return stored.select(*mentions_plan.MENTION_COLUMNS)


def streamed_mention_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-ticker, per-day mention and source counts kept up to date by the news stream."""
    tables = _news_stream(spark, root, "mention-count-stream", with_scores=False)
    return latest_snapshots(spark, tables.path("daily_counts"), COUNT_SNAPSHOTS).select(
        *DAY_KEYS, "n_mentions", "n_sources")


def streamed_daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Daily ticker sentiment of the latest confident run, kept up to date by the news stream."""
    tables = _news_stream(spark, root, "sentiment-stream", with_scores=True)
    return latest_snapshots(spark, tables.path("daily_sentiment"), SENTIMENT_SNAPSHOTS).select(
        *DAY_KEYS, "sentiment_score", "n_mentions")
