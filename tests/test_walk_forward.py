"""Yearly models: what they are trained on, against a plain least-squares fit."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.plans.walk_forward import fit_products, settled_sequences, walk_forward, yearly_products
from tidemark.settings import FEATURE_COLUMNS


@pytest.fixture(scope="module")
def seqs(spark):
    """Made-up sequences of two rows of two values; the label follows one value, and turns round in 2024."""
    rng, rows = random.Random(8), []
    for k in range(900):
        day = dt.date(2021, 1, 1) + dt.timedelta(days=k * 4 // 2)
        block = [[rng.gauss(50, 3), None if k % 50 == 0 else rng.random()] for _ in range(2)]
        up = (block[1][0] > 50) == (day.year < 2024)
        rows.append((f"T{k % 3}", day, block, up, day + dt.timedelta(days=5)))
    return spark.createDataFrame(rows, "ticker string, end_date date, features array<array<double>>, label boolean, settled_on date").repartition(5)


def test_each_year_is_judged_by_a_model_of_the_past(seqs):
    found = {r["year"]: r for r in walk_forward(seqs, 4).collect()}
    rows = seqs.collect()
    assert sorted(found) == sorted({r["end_date"].year for r in rows} - {2021})
    for year, row in found.items():
        past = [r for r in rows if r["settled_on"].year < year]
        tested = [r for r in rows if r["end_date"].year == year]
        assert (row["n_train"], row["n_test"], row["train_end"]) == (len(past), len(tested), max(r["end_date"] for r in past))
        assert abs(row["up_share"] - np.mean([r["label"] for r in tested])) < 1e-12
    assert found[2022]["accuracy"] > 0.9 and found[2023]["accuracy"] > 0.9 and found[2024]["accuracy"] < 0.1


def test_later_rows_never_change_an_earlier_model(seqs):
    changed = seqs.withColumn("label", F.when(F.year("end_date") >= 2023, ~F.col("label")).otherwise(F.col("label")))
    before, after = ({r["year"]: r["accuracy"] for r in walk_forward(s, 4).where("year = 2022").collect()} for s in (seqs, changed))
    assert before == after


def test_sums_give_the_least_squares_fit(seqs):
    total = sum(yearly_products(seqs, 4).values())
    bias, *weights = fit_products(total, 0.0)
    inputs = np.array([[x or 0.0 for row in r["features"] for x in row] for r in seqs.collect()])
    labels = np.array([float(r["label"]) for r in seqs.collect()])
    expected, *_ = np.linalg.lstsq(np.column_stack([np.ones(len(inputs)), inputs]), labels, rcond=None)
    assert np.allclose([bias, *weights], expected, atol=1e-8)


def test_a_label_is_settled_by_the_row_after_its_own(spark):
    days = [dt.date(2026, 1, k + 1) for k in range(14)]
    rows = [("A", day, *[float(k * k % 7 + 1)] * len(FEATURE_COLUMNS)) for k, day in enumerate(days)]
    frame = spark.createDataFrame(rows, "ticker string, date date, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS))
    found = {r["end_date"]: (r["settled_on"], r["label"]) for r in settled_sequences(frame).collect()}
    closes = [row[2] for row in rows]
    # The block of days k - 9 to k takes the label of day k + 1, which day k + 2 settles.
    assert found == {days[k]: (days[k + 2], closes[k + 2] > closes[k + 1]) for k in range(9, 12)}
