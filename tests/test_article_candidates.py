"""Names found in articles and the assets they resolve to."""

import pytest

from tidemark.operators.aliases import alias_dictionary
from tidemark.plans.mentions import alias_mentions, candidate_names, numbered_articles, resolved_articles, tagged_mentions


@pytest.fixture(scope="module")
def assets(spark):
    # Made-up assets.
    return spark.createDataFrame(
        [(1, "QMX", "Quantrix Systems Inc", "Quantrix"), (2, "NVLT", "Novalith Corp.", None)],
        "asset_id long, ticker string, name string, pseudonym string")


def test_candidates_carry_no_article_text(spark, assets):
    # Made-up articles, two of them with one title.
    rows = [("Quantrix and Novalith rise", "Quantrix Systems gains"), ("Quantrix and Novalith rise", ""), ("nothing here", "")]
    articles = numbered_articles(spark.createDataFrame(rows, "title string, body string"))
    found = candidate_names(articles, alias_dictionary(assets), "article_id")
    assert found.columns == ["article_id", "candidate"]
    named = sorted((r["body"], r["candidate"]) for r in articles.join(found, "article_id").collect())
    assert named == [("", "Novalith"), ("", "Quantrix")] + [
        ("Quantrix Systems gains", name) for name in ("Novalith", "Quantrix", "Quantrix Systems")]
    resolved = resolved_articles(articles.drop("article_id"), assets).select("title", "body", "ticker").collect()
    assert sorted(r["ticker"] for r in resolved) == ["QMX", "QMX"]


def test_first_fetch_of_a_tagged_mention_wins(spark, assets):
    # Made-up items: one article fetched twice, and one without a date.
    item = ("f", "Quantrix rises", "l", "Mon, 30 Jun 2025 23:30:00 -0500")
    rows = [(2, 0, "2025-07-02", *item, None), (1, 0, "2025-07-01", *item, "Quantrix again"), (1, 1, "2025-07-01", *item[:3], "", None)]
    items = spark.createDataFrame(
        rows, "fetch_id long, item_pos int, at string, feed_url string, title string, link string, pub_date string, description string"
    ).selectExpr("*", "cast(at as timestamp_ntz) as fetched_at")
    found = tagged_mentions(items, assets, spark.createDataFrame([("f", "Feed")], "feed_url string, source_name string"))
    assert [(r["ticker"], r["source"], r["body"]) for r in found.mentions.collect()] == [("QMX", "Feed", "Quantrix again")]
    assert found.rejects.count() == 1


def test_mentions_leave_unneeded_texts_out_of_their_shuffle(spark, assets):
    # A made-up item.
    items = spark.createDataFrame(
        [(1, 0, "f", "Quantrix rises", "l", "Mon, 30 Jun 2025 23:30:00 -0500", "a summary")],
        "fetch_id long, item_pos int, feed_url string, title string, link string, pub_date string, description string",
    ).selectExpr("*", "timestamp_ntz'2025-07-01' as fetched_at")
    feeds = spark.createDataFrame([("f", "Feed")], "feed_url string, source_name string")
    found = alias_mentions(items, assets, feeds, ("title", "ticker", "source")).mentions
    assert [tuple(r) for r in found.collect()] == [("Quantrix rises", "QMX", "Feed")]
    firsts = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "min(" in line and "fetched_at" in line]
    assert firsts and all("body" not in line and "link" not in line for line in firsts)
