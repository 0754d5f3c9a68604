"""Readers for the raw input tables, each cast to its declared schema.

Every table lives at ``{root}/{name}.parquet``. Columns are selected by name and cast to the
declared type, so a reader only scans the columns a job needs (Parquet column pruning) and
filters written later reach the scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ASSET_MASTER = T.StructType([
    T.StructField("asset_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("pseudonym", T.StringType()),
    T.StructField("asset_type", T.StringType()),
    T.StructField("vendor_code", T.StringType()),
])

PRICE_LANDING = T.StructType([
    T.StructField("download_id", T.LongType()),
    T.StructField("vendor_code", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("open", T.StringType()),
    T.StructField("high", T.StringType()),
    T.StructField("low", T.StringType()),
    T.StructField("close", T.StringType()),
    T.StructField("volume", T.StringType()),
])

FEED_ITEMS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("feed_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("item_pos", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("pub_date", T.StringType()),
    T.StructField("description", T.StringType()),
])

TITLE_SCORES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("analyzed_at", T.TimestampNTZType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("score", T.DoubleType()),
])

NEWS_FEEDS = T.StructType([
    T.StructField("feed_url", T.StringType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("language", T.StringType()),
])

PRICE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("vendor_code", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

FEED_DOCUMENTS = T.StructType([
    T.StructField("document_id", T.LongType()),
    T.StructField("feed_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("document", T.StringType()),
])

SCHEMAS = {
    "feed_documents": FEED_DOCUMENTS,
    "price_responses": PRICE_RESPONSES,
    "asset_master": ASSET_MASTER,
    "price_landing": PRICE_LANDING,
    "feed_items": FEED_ITEMS,
    "title_scores": TITLE_SCORES,
    "news_feeds": NEWS_FEEDS,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with the declared schema of ``name``."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return conform(df, SCHEMAS[name]) if name in SCHEMAS else df


def asset_master(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "asset_master")


def price_landing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_landing")


def feed_items(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_items")


def title_scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "title_scores")


def news_feeds(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "news_feeds")


def price_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_responses")


def feed_documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_documents")
