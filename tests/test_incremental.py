"""Daily incremental runs: keys stored once, and the initial run equals a load of its lines."""

from pyspark.sql import functions as F

from tidemark import catalog
from tidemark.plans import features as features_plan
from tidemark.plans import indicators as ind_plan
from tidemark.plans import prices as prices_plan
from tidemark.plans import sentiment as sentiment_plan
from tidemark.plans.mentions import alias_mentions
from tidemark.streaming.incremental import incremental_feature_runs, landing_days


def test_incremental_runs(spark, sf001):
    stored = incremental_feature_runs(spark, sf001, n_runs=2).cache()
    assert stored.groupBy("ticker", "date").count().where("count > 1").count() == 0
    assert {r["run"] for r in stored.select("run").distinct().collect()} <= {0, 1, 2}

    landing = catalog.price_landing(spark, sf001)
    first_day = landing_days(landing, 2)[0]
    initial = landing.where(F.to_date("landed_at") < F.lit(first_day))
    bars = prices_plan.price_job(initial, catalog.asset_master(spark, sf001)).prices
    rows = ind_plan.complete_indicator_rows(bars)
    # The first run knows only the news fetched and scored before the next landing day.
    items = catalog.feed_items(spark, sf001).where(F.to_date("fetched_at") < F.lit(first_day))
    known = alias_mentions(items, catalog.asset_master(spark, sf001), catalog.news_feeds(spark, sf001)).mentions
    scores = catalog.title_scores(spark, sf001).where(F.to_date("analyzed_at") < F.lit(first_day))
    want = features_plan.feature_rows(rows, sentiment_plan.daily_means(sentiment_plan.scored_mentions(known, scores)))
    cols = list(features_plan.FEATURE_MATRIX_COLUMNS)
    got = stored.where("run = 0").select(*cols)
    assert got.exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got).count() == 0
    # Later runs only add keys; every stored key is a bar of the full load.
    all_bars = prices_plan.bars(spark, sf001).select("ticker", "date")
    assert stored.select("ticker", "date").exceptAll(all_bars).count() == 0


def test_new_indicator_and_feature_rows(spark, sf001):
    from tidemark.plans import indicators, features

    stored_bars, full_bars = prices_plan.stored_and_full_bars(spark, sf001)
    keys = ["ticker", "date"]
    # The bars after the load are the first-wins bars of every line.
    assert full_bars.exceptAll(prices_plan.bars(spark, sf001)).count() == 0
    assert prices_plan.bars(spark, sf001).exceptAll(full_bars).count() == 0

    new_ind = indicators.new_indicator_rows(spark, sf001)
    stored_ind = ind_plan.complete_indicator_rows(stored_bars).select(*keys)
    all_ind = indicators.indicator_rows(spark, sf001).select(*keys)
    assert new_ind.select(*keys).join(stored_ind, keys, "inner").count() == 0
    assert stored_ind.unionByName(new_ind.select(*keys)).exceptAll(all_ind).count() == 0
    assert all_ind.exceptAll(stored_ind.unionByName(new_ind.select(*keys))).count() == 0

    new_feat = features.new_feature_rows(spark, sf001)
    assert new_feat.groupBy(*keys).count().where("count > 1").count() == 0
    all_feat = features.feature_matrix(spark, sf001)
    cols = list(features.FEATURE_MATRIX_COLUMNS)
    assert new_feat.select(*cols).exceptAll(all_feat.select(*cols)).count() == 0
    # The latest day's bars that now have a next bar are labelled in this batch.
    added = prices_plan.new_price_rows(spark, sf001).select(*keys)
    assert new_feat.count() > 0 or added.count() == 0


def test_drift_finds_rows_a_late_bar_changes(spark):
    import datetime as dt

    from tidemark.operators.indicators import compute_indicators
    from tidemark.streaming.incremental import drifted_rows

    # Made-up bars: day 20 arrives late, after the rows of days 21..39 were stored.
    start = dt.date(2020, 1, 1)
    closes = {i: 100.0 + (i % 7) for i in range(40)}
    rows = [("T", start + dt.timedelta(days=i), c, 1000) for i, c in closes.items()]
    schema = "ticker string, date date, close double, volume bigint"

    def bars(data):
        df = spark.createDataFrame(data, schema)
        return df.select("ticker", "date", F.col("close").cast("decimal(20,6)").alias("close"),
                         "volume", *[F.col("close").cast("decimal(20,6)").alias(c)
                                     for c in ("open", "high", "low")])

    early = bars([r for r in rows if r[1] != start + dt.timedelta(days=20)])
    frozen = compute_indicators(early).withColumn("run", F.lit(0))
    drift = drifted_rows(frozen, bars(rows)).collect()
    changed = {r["date"] for r in drift}
    assert start + dt.timedelta(days=21) in changed
    assert all(d > start + dt.timedelta(days=20) for d in changed)
    assert all(r["n_changed"] >= 1 and r["run"] == 0 for r in drift)
    assert drifted_rows(compute_indicators(bars(rows)).withColumn("run", F.lit(0)),
                        bars(rows)).count() == 0
