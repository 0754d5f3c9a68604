"""Raw RSS documents: which mentions they add, and what is quarantined."""

import datetime as dt

from tidemark import catalog, storage
from tidemark.plans import mentions

DATE = "<pubDate>Thu, 01 Jan 2026 10:00:00 GMT</pubDate>"
# Made-up documents: escapes, CDATA, fields in any order, a single item, missing fields, broken XML.
DOCUMENTS = [
    f"<rss><channel><title>Acme feed</title><item>{DATE}<title>Acme &amp;amp; Co</title><link>u1</link></item></channel></rss>",
    f"<rss><channel><item><description><![CDATA[ <b>acme</b> ]]></description><title>News</title>{DATE}</item>"
    f"<item>{DATE}<description>Acme</description></item><item><title>Acme</title></item></channel></rss>",
    "<rss><channel></channel></rss>", "<rss><channel><item>", None,
]


def test_mentions_of_documents_are_added_once(spark):
    rows = [(k, "f", dt.datetime(2026, 1, 2 + k), d) for k, d in enumerate(DOCUMENTS)]
    documents = spark.createDataFrame(rows, catalog.FEED_DOCUMENTS)
    assets = spark.createDataFrame([(1, "ACM", "Acme", None, "stock", "V")], catalog.ASSET_MASTER)
    feeds = spark.createDataFrame([("f", "Source", "en")], catalog.NEWS_FEEDS)
    folder = storage.run_dir(spark, "test-documents")
    args = (spark, documents, assets, feeds, f"{folder}/mentions", f"{folder}/rejects")
    added = {(r["title"], r["body"], r["url"], r["source"]) for r in mentions.load_documents(*args).collect()}
    assert added == {("Acme &amp; Co", "", "u1", "Source"), ("News", " <b>acme</b> ", None, "Source")}
    rejects = {(r["fetch_id"], r["item_pos"]): r["reason"] for r in spark.read.parquet(f"{folder}/rejects").collect()}
    assert rejects == {(1, 2): "no_title", (1, 3): "bad_pub_date", (3, 0): "not_xml", (4, 0): "not_xml"}
    assert mentions.load_documents(*args).count() == 0


def test_documents_add_mentions_to_the_stored_ones(spark, odd):
    added = mentions.new_document_mentions(spark, odd)
    keys = list(mentions.MENTION_KEYS)
    assert added.count() == added.select(*keys).distinct().count() > 0
    assert added.join(mentions.mention_table(spark, odd), keys, "left_semi").count() == 0
