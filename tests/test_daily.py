"""The daily run: what it adds to each table, stopped on the way and started again."""

from dataclasses import dataclass

import pytest

from tidemark import catalog, storage
from tidemark.committed import CommitLog
from tidemark.operators.direction import load_model
from tidemark.plans import daily, features, indicators, mentions, prices
from tidemark.sources.scores import score_runs


@dataclass(frozen=True)
class StoppingLog(CommitLog):
    """Loses its run when it comes to one of the tables."""

    stop_at: str = ""

    def add(self, table, run, rows):
        if table == self.stop_at:
            raise RuntimeError(table)
        super().add(table, run, rows)


def test_a_stopped_day_goes_on_and_a_repeated_one_adds_scores_only(spark, sf001):
    assets, feeds = catalog.asset_master(spark, sf001), catalog.news_feeds(spark, sf001)
    folder = storage.run_dir(spark, "test-daily")
    log = CommitLog(spark, folder)
    landed = catalog.price_landing(spark, sf001), catalog.feed_items(spark, sf001)
    fetched = catalog.price_responses(spark, sf001), catalog.feed_documents(spark, sf001)
    daily.load_run(log, "stored", *landed, assets, feeds, lambda found, run_id: score_runs(catalog.title_scores(spark, sf001)))
    for stop in ("mentions", "features"):
        with pytest.raises(RuntimeError, match=stop):
            daily.run_day(StoppingLog(spark, folder, stop), "today", *fetched, assets, feeds)
    daily.run_day(log, "today", *fetched, assets, feeds)
    found = {r["table_name"]: (r["n_before"], r["n_added"]) for r in daily.gains(log, "today").collect()}

    bars = log.read("prices", prices.PRICE_TABLE)
    titles = log.read("mentions", mentions.MENTION_TABLE).select("title").distinct().count()
    assert found["prices"] == (prices.bars(spark, sf001).count(), prices.new_response_bars(spark, sf001).count())
    assert found["mentions"] == (mentions.mention_table(spark, sf001).count(), mentions.new_document_mentions(spark, sf001).count())
    assert found["scores"] == (score_runs(catalog.title_scores(spark, sf001)).count(), titles)
    assert found["indicators"][0] == indicators.indicator_rows(spark, sf001).count()
    assert found["features"][0] == features.feature_matrix(spark, sf001).count()
    complete = indicators.complete_indicator_rows(bars).select("ticker", "date")
    stored = log.read("indicators", daily.INDICATOR_TABLE).select("ticker", "date")
    assert stored.count() == stored.distinct().count() == sum(found["indicators"])
    assert complete.join(stored, ["ticker", "date"], "left_anti").count() == 0
    # One row of each ticker still waits for its label.
    assert sum(found["indicators"]) - sum(found["features"]) >= stored.select("ticker").distinct().count()
    assert load_model(log).model_id == "today"

    daily.run_day(log, "again", *fetched, assets, feeds)
    again = {r["table_name"]: r["n_added"] for r in daily.gains(log, "again").collect()}
    assert again == {"prices": 0, "mentions": 0, "indicators": 0, "features": 0, "scores": titles}
