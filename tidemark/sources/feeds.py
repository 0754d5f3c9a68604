"""Fetched RSS items: article rows, publication days and landed XML feeds."""

from __future__ import annotations

from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.shipping import ship_by_value
from tidemark.functions.text import rfc822_date

ship_by_value(__name__)

#: What is read of an RSS channel.
CHANNEL = "link string, item array<struct<title: string, link: string, pubDate: string, description: string>>"


def article_rows(items: DataFrame, feeds: DataFrame) -> DataFrame:
    """One article row per fetched item, with its feed's source name.

    ``summary`` is the description, or the empty string when the item has none; title, link
    and stamp are copied as delivered.
    """
    return items.join(feeds.select("feed_url", "source_name"), "feed_url", "left").select(
        "fetch_id", "item_pos",
        F.col("source_name").alias("source"),
        "title", "link",
        F.col("pub_date").alias("published"),
        F.coalesce(F.col("description"), F.lit("")).alias("summary"),
        F.col("fetched_at").alias("scraped_at"),
    )


def with_published_date(items: DataFrame) -> DataFrame:
    """Add ``published_date`` from ``pub_date``, in the stamp's own offset."""
    return items.withColumn("published_date", rfc822_date(F.col("pub_date")))


def _channel_items(document: str | None) -> list[dict] | None:
    """The texts of each item's fields, null where it has none; null for a document that isn't XML."""
    try:
        items = ElementTree.fromstring(document or "").iterfind("channel/item")
    except (ElementTree.ParseError, ValueError):
        return None
    found = [{name: item.find(name) for name in ("title", "link", "pubDate", "description")} for item in items]
    return [{k: None if e is None else "".join(e.itertext()) for k, e in item.items()} for item in found]


def document_items(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw RSS documents as feed items, and the documents and items that can't be one.

    Documents that are null or not well-formed are rejected as item 0, and items without a title singly.
    """

    @F.pandas_udf("array<struct<title:string,link:string,pubDate:string,description:string>>")
    def channel_items(texts: pd.Series) -> pd.Series:
        return pd.Series([_channel_items(t) for t in texts], dtype=object)

    parsed = documents.select(F.col("document_id").alias("fetch_id"), "feed_url", "fetched_at", channel_items("document").alias("items"))
    rows = parsed.select("fetch_id", "feed_url", "fetched_at", F.posexplode_outer("items").alias("_pos", "_item"), F.col("items").isNull().alias("unread"))
    items = rows.select(
        "fetch_id", "feed_url", "fetched_at", (F.coalesce(F.col("_pos"), F.lit(-1)) + 1).cast("int").alias("item_pos"),
        F.col("_item.title").alias("title"), F.col("_item.link").alias("link"),
        F.col("_item.pubDate").alias("pub_date"), F.col("_item.description").alias("description"), "unread",
    )
    reason = F.when(F.col("unread"), "not_xml").when(F.col("item_pos") > 0, "no_title")
    rejected = items.where(F.col("title").isNull() & reason.isNotNull())
    return items.where("title IS NOT NULL").drop("unread"), rejected.select(
        "fetch_id", "item_pos", "feed_url", "pub_date", reason.alias("reason"))


def read_landed_feeds(spark: SparkSession, path: str) -> DataFrame:
    """Read landed RSS documents (one file per fetch) into the feed-item shape.

    Layout: ``{path}/feed_id=N/fetch_id=M/<file>.xml``; the file's modification time stands for
    ``fetched_at`` and the channel's ``link`` for ``feed_url``. Items keep their order within
    the fetch as ``item_pos``. Spark's XML source parses the documents; entities such as
    ``&amp;`` are decoded by the parser.
    """
    docs = (
        spark.read.format("xml").option("rowTag", "channel").schema(CHANNEL)
        .load(path)
        .select(
            F.col("fetch_id").cast("bigint").alias("fetch_id"),
            F.col("link").alias("feed_url"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
            F.posexplode("item").alias("_pos", "_item"),
        )
    )
    return docs.select(
        "fetch_id", "feed_url", "fetched_at",
        (F.col("_pos") + 1).cast("int").alias("item_pos"),
        F.col("_item.title").alias("title"),
        F.col("_item.link").alias("link"),
        F.col("_item.pubDate").alias("pub_date"),
        F.col("_item.description").alias("description"),
    )
