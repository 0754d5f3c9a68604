"""The headline classifier: learnt wording, odd titles, and later headlines against the word list."""

from pyspark.sql import functions as F

from tidemark import catalog
from tidemark.operators.headlines import LABELS, classify, fit_headlines
from tidemark.plans import sentiment

# Made-up headlines.
EXAMPLES = [
    ("Acme soars after results", "positive"), ("Zed soars again", "positive"), ("Profit not bad at Zed", "positive"),
    ("Acme sinks after results", "negative"), ("Bad day at Zed", "negative"), ("Bad numbers", "negative"),
    ("Acme holds meeting", "neutral"), ("Zed holds meeting", "neutral"), ("Acme names chair", "neutral"), ("Zed names chair", "neutral"),
    (None, "positive"), ("Unlabelled", None), ("Other", "mixed"),
]


def test_labels_follow_the_wording_and_no_other_title(spark):
    model = fit_headlines(spark.createDataFrame(EXAMPLES * 2, "title string, label string"))
    asked = {"Omega SOARS!": "positive", "Omega sinks": "negative", "not bad": "positive", "bad": "negative",
             "names": "neutral", "": "neutral", None: "neutral", "unknown words only": "neutral"}
    titles = spark.createDataFrame([(t,) for t in asked] * 2, "title string")
    found = {r["title"]: (r["label"], r["score"]) for r in classify(titles, model).collect()}
    assert {t: label for t, (label, _) in found.items()} == asked
    assert all(1 / 3 <= score <= 1 for _, score in found.values())
    alone = classify(titles.where("title = 'bad'"), model).first()
    assert (alone["label"], alone["score"]) == found["bad"]


def test_titles_are_worked_out_once(spark, tmp_path):
    spark.createDataFrame([("Acme soars",), ("bad",)], "title string").write.parquet(f"{tmp_path}/titles")
    model = fit_headlines(spark.createDataFrame(EXAMPLES, "title string, label string"))
    plan = classify(spark.read.parquet(f"{tmp_path}/titles"), model)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [title#") == 1


def test_without_examples_every_label_is_as_likely(spark):
    model = fit_headlines(spark.createDataFrame([], "title string, label string"))
    row = classify(spark.createDataFrame([("a title",)], "title string"), model).first()
    assert row["label"] == LABELS[0] and abs(row["score"] - 1 / 3) < 1e-12


def test_later_headlines_are_labelled_better_than_by_the_word_list(spark, sf01):
    rows = {r["label"]: r for r in sentiment.headline_classifier(spark, sf01).collect()}
    assert set(rows) == set(LABELS)
    examples = sentiment.labelled_titles(catalog.feed_items(spark, sf01), catalog.title_scores(spark, sf01))
    later = examples.where("first_fetched >= '2026-07-01'")
    assert sum(r["n_test"] for r in rows.values()) == later.count()
    assert sum(r["n_train"] + r["n_test"] for r in rows.values()) == examples.count()
    listed = sentiment.lexicon_scores(later.select("title")).select("title", F.col("label").alias("answer"))
    assert sum(r["n_correct"] for r in rows.values()) > later.join(listed, "title").where("answer = label").count()
