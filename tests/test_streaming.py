"""Streaming ingestion in several micro-batches with a restart equals one full load."""

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import catalog
from tidemark.plans import mentions, prices
from tidemark.streaming.ingest import StreamTables, file_stream, ingest_news, ingest_prices, latest_snapshots, \
    run_available, COUNT_SNAPSHOTS, SENTIMENT_SNAPSHOTS


def _stage(table_path, order_col, folder, n_parts, first, last):
    """Write parts ``first..last`` of the table, cut in ``order_col`` order, as separate files."""
    table = pq.read_table(table_path).sort_by(order_col)
    size = -(-table.num_rows // n_parts)
    for k in range(first, last + 1):
        part = table.slice(k * size, size)
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))


def test_price_stream_with_restart_equals_price_job(spark, sf001):
    src = tempfile.mkdtemp(prefix="landing-")
    tables = StreamTables(tempfile.mkdtemp(prefix="price-stream-"))
    assets = catalog.asset_master(spark, sf001)
    landing = os.path.join(sf001, "price_landing.parquet")
    _stage(landing, "landed_at", src, 5, 0, 2)
    ingest_prices(spark, src, assets, tables, max_files_per_trigger=1)
    _stage(landing, "landed_at", src, 5, 3, 4)
    ingest_prices(spark, src, assets, tables, max_files_per_trigger=2)
    ingest_prices(spark, src, assets, tables, max_files_per_trigger=1)
    got = spark.read.parquet(tables.path("prices"))
    want = prices.price_table(spark, sf001)
    cols = ["ticker", "date", "open", "high", "low", "close", "volume"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0
    assert got.select("price_id").distinct().count() == got.count()
    rejects = spark.read.parquet(tables.path("price_rejects"))
    assert rejects.count() == prices.rejected_price_lines(spark, sf001).count()


def test_news_stream_with_restart_equals_whole_table(spark, sf001):
    src = tempfile.mkdtemp(prefix="items-")
    tables = StreamTables(tempfile.mkdtemp(prefix="news-stream-"))
    items = os.path.join(sf001, "feed_items.parquet")
    args = (catalog.asset_master(spark, sf001), catalog.news_feeds(spark, sf001), tables,
            catalog.title_scores(spark, sf001))
    _stage(items, "fetched_at", src, 4, 0, 1)
    ingest_news(spark, src, *args, max_files_per_trigger=1)
    _stage(items, "fetched_at", src, 4, 2, 3)
    ingest_news(spark, src, *args, max_files_per_trigger=1)
    cols = list(mentions.MENTION_COLUMNS)
    stored = spark.read.parquet(tables.path("mentions"))
    assert stored.select("content_id").distinct().count() == stored.count()
    got = stored.select(*cols)
    want = mentions.mention_table(spark, sf001).select(*cols)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    counts = latest_snapshots(spark, tables.path("daily_counts"), COUNT_SNAPSHOTS)
    want_counts = mentions.daily_mention_counts(spark, sf001)
    c = ["ticker", "published_date", "n_mentions", "n_sources"]
    assert counts.select(*c).exceptAll(want_counts.select(*c)).count() == 0
    assert want_counts.select(*c).exceptAll(counts.select(*c)).count() == 0
    daily = latest_snapshots(spark, tables.path("daily_sentiment"), SENTIMENT_SNAPSHOTS)
    assert daily.count() > 0
    assert daily.where(F.abs("sentiment_score") > 1).count() == 0


def test_file_stream_reads_one_file_and_not_its_siblings(spark, tmp_path):
    rows = pa.table({"n": [1, 2, 3]})
    for name in ("items.parquet", "items.parquet.old"):
        pq.write_table(rows, tmp_path / name)
    stream = file_stream(spark, str(tmp_path / "items.parquet"), T.StructType([T.StructField("n", T.LongType())]))
    target = str(tmp_path / "out" / "rows")
    run_available(stream, lambda batch, _: batch.write.mode("append").parquet(target), str(tmp_path / "out" / "log"))
    assert spark.read.parquet(target).count() == 3
