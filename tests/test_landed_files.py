"""Readers of landed vendor CSV responses and fetched RSS documents."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tidemark.sources import feeds, prices

# Made-up vendor responses: two CSV files (newest bar first) and a failed request.
CSV_FILES = {
    ("AAA", 1): "timestamp,open,high,low,close,volume\n"
                "2026-01-06,10.5000,11.0000,10.0000,10.7500,1200\n"
                "2026-01-05,10.0000,10.6000,9.9000,10.5000,\n",
    ("AAA.US", 2): "timestamp,close,open,high,low,volume\n"
                   "2026-01-06,10.8000,10.5000,11.0000,10.0000,1300\n",
    ("BBB", 3): '{\n  "error": "rate limit",\n  "code": 429\n}\n',
}

# A made-up RSS document with two items; the second has no description.
RSS = """<?xml version="1.0" encoding="UTF-8"?>
<rss version="2.0"><channel>
<title>Example Markets</title>
<link>https://feeds.example.com/markets</link>
<item><title>Acme beats estimates</title><link>https://example.com/a</link>
<pubDate>Mon, 05 Jan 2026 23:30:00 -0500</pubDate><description>Shares rose.</description></item>
<item><title>Zeta &amp; Co slips</title><link>https://example.com/b</link>
<pubDate>Tue, 06 Jan 2026 08:00:00 GMT</pubDate></item>
</channel></rss>
"""


def test_landed_csv_lines_bind_columns_by_header(spark, tmp_path):
    for (code, download), text in CSV_FILES.items():
        folder = tmp_path / f"vendor_code={code}" / f"download_id={download}"
        os.makedirs(folder)
        (folder / "response.csv").write_text(text)
    lines = prices.read_landed_csv(spark, str(tmp_path))
    assets = spark.createDataFrame([(1, "AAA", "AAA"), (2, "AAA", "AAA.US"), (3, "BBB", "BBB")],
                                   "asset_id bigint, ticker string, vendor_code string")
    parsed = prices.parse_price_lines(lines, prices.asset_universe(assets))
    rows = {(r["download_id"], r["line_no"]): r for r in parsed.collect()}
    first = rows[(1, 1)]
    assert first["date"] == dt.date(2026, 1, 6) and float(first["close"]) == 10.75
    assert first["volume"] == 1200 and first["reason"] is None
    assert rows[(1, 2)]["volume"] is None and rows[(1, 2)]["reason"] is None
    moved = rows[(2, 1)]
    assert float(moved["close"]) == 10.8 and float(moved["open"]) == 10.5 and moved["ticker"] == "AAA"
    errors = [r for k, r in rows.items() if k[0] == 3]
    assert errors and all(r["reason"] == "bad_date" for r in errors)


def test_landed_rss_items(spark, tmp_path):
    folder = tmp_path / "feed_id=1" / "fetch_id=7"
    os.makedirs(folder)
    (folder / "feed.xml").write_text(RSS)
    items = feeds.read_landed_feeds(spark, str(tmp_path)).orderBy("item_pos").collect()
    assert [(r["fetch_id"], r["item_pos"]) for r in items] == [(7, 1), (7, 2)]
    assert items[0]["feed_url"] == "https://feeds.example.com/markets"
    assert items[0]["title"] == "Acme beats estimates" and items[1]["description"] is None
    dated = feeds.with_published_date(spark.createDataFrame(
        [(r["pub_date"],) for r in items], "pub_date string"))
    assert [r["published_date"] for r in dated.collect()] == [dt.date(2026, 1, 5), dt.date(2026, 1, 6)]
    assert items[1]["title"] == "Zeta & Co slips"


def test_landed_rss_document_with_one_item(spark, tmp_path):
    folder = tmp_path / "feed_id=1" / "fetch_id=8"
    os.makedirs(folder)
    first, second = RSS.index("<item>"), RSS.index("<item>", RSS.index("<item>") + 1)
    (folder / "feed.xml").write_text(RSS[:first] + RSS[second:])
    items = feeds.read_landed_feeds(spark, str(tmp_path)).collect()
    assert [(r["fetch_id"], r["item_pos"], r["title"]) for r in items] == [(8, 1, "Zeta & Co slips")]
