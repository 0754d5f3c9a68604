"""Approximate queries stay within their stated error of the exact answers."""

import numpy as np

from tidemark.plans import indicators, mentions, training


def test_return_quantiles_within_rank_error(spark, sf001):
    rets = indicators.daily_returns(spark, sf001).where("daily_return IS NOT NULL").toPandas()
    got = indicators.return_quantiles(spark, sf001).toPandas().set_index("ticker")
    for ticker, grp in rets.groupby("ticker"):
        values = np.sort(grp["daily_return"].to_numpy())
        n = len(values)
        assert got.loc[ticker, "n"] == n
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            v = got.loc[ticker, col]
            lo = np.searchsorted(values, v, side="left") + 1
            hi = np.searchsorted(values, v, side="right")
            assert hi >= lo, f"{ticker} {col} is not one of the returns"
            assert min(abs(r - q * n) for r in (lo, hi)) <= 0.01 * n + (hi - lo), (ticker, col)


def test_distinct_links_within_five_percent(spark, sf001):
    items = spark.read.parquet(f"{sf001}/feed_items.parquet").toPandas()
    items["month"] = items["fetched_at"].dt.to_period("M").dt.start_time.dt.date
    exact = items.groupby(["feed_url", "month"]).agg(n_links=("link", "nunique"), n_rows=("link", "size"))
    got = mentions.distinct_links_per_month(spark, sf001).toPandas().set_index(["feed_url", "month"])
    assert len(got) == len(exact)
    for key, row in exact.iterrows():
        assert got.loc[key, "n_rows"] == row["n_rows"]
        assert abs(got.loc[key, "n_links"] - row["n_links"]) <= 0.05 * row["n_links"]


def test_binned_auc_within_a_hundredth(spark, sf001):
    exact = {r["split"]: r["auc"] for r in training.exact_auc(spark, sf001).collect()}
    binned = {r["split"]: r["auc"] for r in training.binned_auc(spark, sf001).collect()}
    for split, value in exact.items():
        if value is None:
            assert binned[split] is None
        else:
            assert abs(binned[split] - value) <= 0.01
