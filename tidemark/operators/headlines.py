"""A headline classifier that is a table: how strongly each word speaks for each label.

Training counts the titles of each label that hold a word or a pair of words; scoring joins a title's words
with those counts. Both are plain joins and aggregates, so neither the vocabulary nor the titles pass
through one task. A title's label depends on no other title.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELS = ("positive", "negative", "neutral")
#: Stands for the share of each label among all titles, where the other rows have a word.
_PRIOR = ""


def title_words(titles: DataFrame) -> DataFrame:
    """``titles`` with one row per distinct ``word`` of the title: its words and pairs of neighbours.

    A title without words has one row, whose word is null.
    """
    words = F.filter(F.split(F.lower(F.coalesce("title", F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return titles.withColumn("word", F.explode_outer(F.array_distinct(F.concat(words, F.filter(pairs, lambda p: p.isNotNull())))))


def fit_headlines(examples: DataFrame, smoothing: float = 5.0) -> DataFrame:
    """(word, positive, negative, neutral) from labelled titles (title, label), each counted once.

    A word's numbers are the logarithms of each label's share of the titles that hold it, over its share of
    all titles. ``smoothing`` titles of the usual mix are added to each word's, so that rare words say
    little. Other labels and null titles are left out.
    """
    known = examples.where(F.col("label").isin(*LABELS) & F.col("title").isNotNull()).select("title", "label").distinct()

    counts = [F.count_if(F.col("label") == label).alias(label) for label in LABELS]
    totals = known.agg(*counts).first()
    usual = {label: (totals[label] + 1) / (sum(totals) + len(LABELS)) for label in LABELS}
    held = title_words(known).where(F.col("word").isNotNull()).groupBy("word").agg(*counts, F.count("*").alias("n"))
    shares = [F.log((F.col(label) / usual[label] + smoothing) / (F.col("n") + smoothing)).alias(label) for label in LABELS]
    priors = [F.lit(math.log(usual[label])).alias(label) for label in LABELS]
    prior = examples.sparkSession.range(1).select(F.lit(_PRIOR).alias("word"), *priors)
    return held.select("word", *shares).unionByName(prior)


def classify(titles: DataFrame, model: DataFrame) -> DataFrame:
    """(title, label, score) for every distinct title: its most likely label and that label's probability.

    A title without a known word has the commonest label; of equally likely ones the first counts.
    """
    titles = titles.select("title").distinct()
    prior = model.where(F.col("word") == _PRIOR).select(F.struct(*LABELS)).scalar()
    # Titles without a known word stay in the join, so the titles are worked out only once.
    summed = title_words(titles).join(model, "word", "left").groupBy("title").agg(
        *[F.sum(label).alias(label) for label in LABELS]).withColumn("prior", prior)
    logits = [F.coalesce(F.col(label), F.lit(0.0)) + F.col("prior")[label] for label in LABELS]
    likely = summed.select("title", F.array(*logits).alias("logits")).withColumn("top", F.array_max("logits"))
    total = F.aggregate(F.transform("logits", lambda x: F.exp(x - F.col("top"))), F.lit(0.0), lambda a, b: a + b)
    place = F.array_position("logits", F.col("top")).cast("int")
    return likely.select("title", F.element_at(F.array(*map(F.lit, LABELS)), place).alias("label"), (1 / total).alias("score"))
