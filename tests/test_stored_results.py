"""Worked-out results: quiet series, tied scoring runs, undated articles and repeated inserts."""

import datetime as dt

import pytest

from tidemark import storage
from tidemark.operators.indicators import compute_indicators
from tidemark.plans.mentions import article_candidates
from tidemark.plans.sentiment import SCORE_TABLE, append_run
from tidemark.sources.scores import latest_run, score_runs


@pytest.mark.parametrize("tail", ["flat", "missing"])
def test_averages_keep_their_value_over_long_quiet_stretches(spark, tail):
    moving = [100.0 + (k * 7 % 11) for k in range(30)]
    closes = moving + [moving[-1] if tail == "flat" else None] * 3000
    rows = [("A", dt.date(2000, 1, 1) + dt.timedelta(days=k), c, 1) for k, c in enumerate(closes)]
    bars = spark.createDataFrame(rows, "ticker string, date date, close double, volume long")
    found = compute_indicators(bars.withColumn("close", bars["close"].cast("decimal(20,6)"))).orderBy("date").collect()
    gain = loss = 0.0
    for before, now in zip(moving, moving[1:]):
        gain = gain * 13 / 14 + max(now - before, 0)
        loss = loss * 13 / 14 + max(before - now, 0)
    wanted = 100 * gain / (gain + loss)
    assert found[29]["rsi_14"] == pytest.approx(wanted)
    assert found[-1]["rsi_14"] == found[29]["rsi_14"]
    top = bottom = 0.0
    for close in closes if tail == "flat" else moving:
        top, bottom = top * 9 / 11 + close, bottom * 9 / 11 + 1
    assert found[-1]["ema_10"] == pytest.approx(top / bottom)


def test_one_run_counts_where_two_share_the_newest_time(spark):
    # Made-up scores of one headline.
    old, new = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    rows = [(1, old, "m", "t", "negative", 0.9), (2, new, "m", "t", "negative", 0.9), (3, new, "m", "t", "positive", 0.9)]
    scores = spark.createDataFrame(rows, "run_id long, analyzed_at timestamp_ntz, model_name string, title string, label string, score double")
    assert [r["sentiment_score"] for r in score_runs(latest_run(scores)).collect()] == [1.0]


def test_a_run_is_appended_once(spark):
    target = f"{storage.run_dir(spark, 'test-runs')}/scores"
    run = spark.createDataFrame([(1, "t", 1.0, 0.9, "m", dt.datetime(2025, 1, 1))], SCORE_TABLE)
    assert append_run(spark, run, target).count() == 1
    assert append_run(spark, run, target).count() == 0
    assert spark.read.parquet(target).count() == 1


def test_candidates_cover_undated_articles_without_repeats(spark, odd):
    found = article_candidates(spark, odd)
    assert found.where("published_date IS NULL").count() > 0
    assert found.count() == found.distinct().count()
