"""Indicators on long and edge-case series, first-wins loads, ids, splits and metrics."""

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F
from tidemark.operators.dedup import first_wins, insert_if_absent
from tidemark.operators.ids import assign_ids
from tidemark.operators.indicators import compute_indicators
from tidemark.operators.sequences import chronological_split

START = dt.date(2000, 1, 3)


def _bars(spark, closes, ticker="T"):
    rows = [(ticker, START + dt.timedelta(days=i), None if c is None else float(c))
            for i, c in enumerate(closes)]
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    return df.select("ticker", "date", F.col("close").cast("decimal(20,6)").alias("close"),
                     F.lit(1000).cast("bigint").alias("volume"))


def _normalised_ema(x, r):
    num = den = 0.0
    out = []
    for v in x:
        num, den = num * r, den * r
        if v is not None:
            num, den = num + v, den + 1.0
        out.append(num / den if den > 0 else None)
    return out


def test_ema_on_a_long_series_with_nulls(spark):
    rng = np.random.default_rng(3)
    closes = list(np.round(100 + np.cumsum(rng.normal(0, 1, 20_000)), 4))
    closes = [None if i % 997 == 5 else c for i, c in enumerate(closes)]
    got = compute_indicators(_bars(spark, closes)).orderBy("date").select("ema_10", "ema_20").collect()
    for span, col in ((10, "ema_10"), (20, "ema_20")):
        want = _normalised_ema(closes, 1 - 2 / (span + 1))
        for g, w in zip((r[col] for r in got), want):
            assert (g is None and w is None) or abs(g - w) <= 1e-9 * abs(w)


def test_rsi_edges(spark):
    rising = compute_indicators(_bars(spark, range(1, 40))).orderBy("date").collect()
    assert [r["rsi_14"] for r in rising[:14]] == [None] * 14
    assert all(r["rsi_14"] == 100.0 for r in rising[14:])
    flat = compute_indicators(_bars(spark, [5] * 30)).collect()
    assert all(r["rsi_14"] is None for r in flat)


def test_windows_count_rows_and_tickers_are_independent(spark):
    a = _bars(spark, range(1, 31), "A")
    b = _bars(spark, [None] + list(range(100, 129)), "B")
    out = {(r["ticker"], r["date"]): r for r in compute_indicators(a.unionByName(b)).collect()}
    r = out[("A", START + dt.timedelta(days=9))]
    assert r["sma_10"] == 5.5 and r["sma_20"] is None
    assert out[("B", START + dt.timedelta(days=9))]["sma_10"] is None
    assert out[("B", START + dt.timedelta(days=10))]["sma_10"] == sum(range(100, 110)) / 10
    assert out[("B", START + dt.timedelta(days=1))]["daily_return"] is None


def test_first_wins_and_replay(spark):
    batch = spark.createDataFrame([
        ("T", 1, 3, 10.0), ("T", 1, 1, 11.0), ("T", 1, 2, 12.0), ("U", 1, 5, 1.0),
    ], "ticker string, day int, landed int, close double")
    firsts = {(r["ticker"], r["day"]): r["close"]
              for r in first_wins(batch, ["ticker", "day"], ["landed"], ["close"]).collect()}
    assert firsts == {("T", 1): 11.0, ("U", 1): 1.0}
    stored = spark.createDataFrame([("T", 1)], "ticker string, day int")
    added = insert_if_absent(batch, stored, ["ticker", "day"], ["landed"], ["close"])
    assert [(r["ticker"], r["close"]) for r in added.collect()] == [("U", 1.0)]
    again = insert_if_absent(batch, stored.unionByName(added.select("ticker", "day")),
                             ["ticker", "day"], ["landed"], ["close"])
    assert again.count() == 0


def test_assign_ids_laws(spark):
    rows = spark.createDataFrame([(t, d) for t in "ABC" for d in range(5, 0, -1)],
                                 "ticker string, day int")
    ids = assign_ids(rows, "ticker", "day", 41, "price_id").collect()
    values = [r["price_id"] for r in ids]
    assert len(set(values)) == len(values) and min(values) > 41
    for t in "ABC":
        seq = sorted((r["day"], r["price_id"]) for r in ids if r["ticker"] == t)
        assert [p for _, p in seq] == sorted(p for _, p in seq)


def test_chronological_split_counts(spark):
    for n, want in ((20, (14, 3, 3)), (90, (62, 14, 14))):
        seqs = spark.createDataFrame([("T", i) for i in range(n)], "ticker string, end_date int")
        counts = {r["split"]: r["count"] for r in chronological_split(seqs).groupBy("split").count().collect()}
        assert (counts.get("train"), counts.get("validation"), counts.get("test")) == want


def _six_rows(spark):
    rows = [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.5), (0, 0.7), (1, 0.8)]
    return spark.createDataFrame([("validation", bool(y), p) for y, p in rows],
                                 "split string, label boolean, probability double")


def test_minmax_scale_uses_training_ranges_only(spark):
    from tidemark.operators.sequences import minmax_scale

    # Made-up blocks of two rows by two features.
    rows = [
        ("T", 1, "train", [[1.0, 10.0], [3.0, None]]),
        ("T", 2, "train", [[2.0, 20.0], [5.0, 10.0]]),
        ("T", 3, "validation", [[9.0, 30.0], [None, 40.0]]),
        ("U", 1, "train", [[4.0, 10.0], [1.0, 10.0]]),
    ]
    seqs = spark.createDataFrame(rows, "ticker string, end_date int, split string, "
                                       "features array<array<double>>")
    got = {(r["ticker"], r["end_date"]): r["features"]
           for r in minmax_scale(seqs, n_features=2).collect()}
    # Feature 0 spans 1..5 over training rows, feature 1 spans 10..20.
    assert got[("T", 1)] == [[0.0, 0.0], [0.5, None]]
    assert got[("T", 3)] == [[2.0, 2.0], [None, 3.0]]
    assert got[("U", 1)] == [[0.75, 0.0], [0.0, 0.0]]
    constant = spark.createDataFrame([("T", 1, "train", [[7.0], [7.0]])],
                                     "ticker string, end_date int, split string, "
                                     "features array<array<double>>")
    assert minmax_scale(constant, n_features=1).first()["features"] == [[0.0], [0.0]]


def test_dense_ids_are_unique_and_consecutive(spark, tmp_path):
    from tidemark.operators.ids import assign_dense_ids

    path = str(tmp_path / "rows")
    spark.range(0, 1000, 1, 7).selectExpr("id % 3 AS k", "id AS v").write.parquet(path)
    rows = spark.read.parquet(path)
    ids = sorted(r["content_id"] for r in assign_dense_ids(rows, 500, "content_id").collect())
    assert ids == list(range(501, 1501))
