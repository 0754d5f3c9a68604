"""Sentiment: classifier runs as numeric scores, the latest full run, and daily means.

Only the newest run of the whole score table feeds the features (each run rescores every
title seen so far, so it is a full snapshot). Scores attach to mentions by exact title; every
ticker a title names gets the title's score.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from uuid import uuid4

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import catalog, settings, storage
from tidemark.committed import CommitLog
from tidemark.functions.scores import label_to_score
from tidemark.functions.shipping import ship_by_value
from tidemark.operators.direction import market_models
from tidemark.operators.headlines import LABELS, classify, fit_headlines
from tidemark.plans import mentions as mentions_plan
from tidemark.sources.scores import confident, latest_run, score_runs

ship_by_value(__name__)

SCORE_TABLE = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("score_confidence", T.DoubleType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("analyzed_at", T.TimestampNTZType()),
])


def confident_latest(scores: DataFrame, min_confidence: float = settings.MIN_CONFIDENCE) -> DataFrame:
    """``title, sentiment_score, score_confidence`` of the newest run, confident rows only."""
    return confident(score_runs(latest_run(scores)), min_confidence).select(
        "title", "sentiment_score", "score_confidence")


def scored_mentions(mentions: DataFrame, scores: DataFrame,
                    min_confidence: float = settings.MIN_CONFIDENCE) -> DataFrame:
    """Mentions whose title has a confident score in the newest run, with that score."""
    return mentions.join(confident_latest(scores, min_confidence), "title", "inner").select(
        "title", "published_date", "ticker", "sentiment_score", "score_confidence")


def daily_means(scored: DataFrame) -> DataFrame:
    """Unweighted mean score per ticker and publication day; neutral scores count."""
    return scored.groupBy("ticker", "published_date").agg(
        F.avg("sentiment_score").alias("sentiment_score"),
        F.count(F.lit(1)).alias("n_mentions"),
    )


def append_run(spark: SparkSession, run: DataFrame, target: str) -> DataFrame:
    """Append a scoring run to the score table, partitioned by run; earlier runs stay.

    Rows whose (run_id, title) is already stored are skipped, so loading a run twice adds
    nothing.
    """
    stored = storage.read_or_empty(spark, target, SCORE_TABLE)
    added = run.join(stored.select("run_id", "title"), ["run_id", "title"], "left_anti")
    added = storage.materialize(added.select(*SCORE_TABLE.fieldNames()), spark, "score-run")
    storage.append(added, target, partition_by=["run_id"])
    return added


# Words a headline uses for good and bad news, for the stand-in classifier.
POSITIVE_WORDS = (
    "beats", "beat", "surges", "surge", "raises", "raise", "gains", "gain", "rises", "rise",
    "jumps", "jump", "soars", "rallies", "rally", "upgrade", "upgraded", "record", "growth",
    "strong", "tops", "wins", "expands", "boosts",
)
NEGATIVE_WORDS = (
    "misses", "miss", "cuts", "cut", "falls", "fall", "slumps", "slump", "tumbles", "tumble",
    "warns", "warning", "probe", "lags", "lag", "downgrade", "downgraded", "loss", "losses",
    "weak", "drops", "drop", "plunges", "sinks", "recall", "lawsuit",
)

Scorer = Callable[[pd.Series], pd.DataFrame]


def lexicon_scores(titles: DataFrame, model_name: str = "lexicon-1") -> DataFrame:
    """Stand-in headline classifier inside the JVM: lexicon hits to a three-way softmax.

    Logits are the counts of positive and negative words and a constant 0.5 for neutral;
    the label is the most probable class and the confidence its probability.
    """
    words = titles.select(
        "title", F.explode(F.split(F.lower(F.col("title")), r"[^\p{L}\p{N}]+")).alias("word"))
    lexicon = titles.sparkSession.createDataFrame(
        [(w, 1) for w in POSITIVE_WORDS] + [(w, -1) for w in NEGATIVE_WORDS],
        "word string, polarity int")
    hits = words.join(F.broadcast(lexicon), "word").groupBy("title").agg(
        F.count_if(F.col("polarity") > 0).alias("_pos"),
        F.count_if(F.col("polarity") < 0).alias("_neg"))
    full = titles.join(hits, "title", "left").na.fill(0, ["_pos", "_neg"])
    ep, en, ez = F.exp(F.col("_pos").cast("double")), F.exp(F.col("_neg").cast("double")), F.exp(F.lit(0.5))
    total = ep + en + ez
    label = (F.when((ep >= en) & (ep > ez), F.lit("positive"))
             .when((en > ep) & (en > ez), F.lit("negative")).otherwise(F.lit("neutral")))
    return full.select(
        "title", label.alias("label"),
        (F.greatest(ep, en, ez) / total).alias("score"),
        F.lit(model_name).alias("model_name"),
    )


def model_scores(titles: DataFrame, scorer: Scorer, model_name: str) -> DataFrame:
    """A caller's classifier (Series of titles to a frame of label and score), Arrow-batched."""
    udf = F.pandas_udf(scorer, "label string, score double")
    return titles.select("title", udf(F.col("title")).alias("_s")).select(
        "title", "_s.label", "_s.score", F.lit(model_name).alias("model_name"))


def learnt_scores(titles: DataFrame, model: DataFrame, model_name: str = "headlines-1") -> DataFrame:
    """Labels of the classifier that was learnt from an external one's labels."""
    return classify(titles, model).withColumn("model_name", F.lit(model_name))


def sentiment_job(mentions: DataFrame, run_id: int, analyzed_at: datetime, scorer: Scorer | None = None,
                  model_name: str = "lexicon-1", model: DataFrame | None = None) -> DataFrame:
    """Score every stored mention's title once (distinct titles) and shape it as a run.

    A caller's ``scorer`` comes first, then a learnt ``model``, then the word list.
    """
    titles = mentions.select("title").distinct()
    if scorer is not None:
        raw = model_scores(titles, scorer, model_name)
    else:
        raw = lexicon_scores(titles, model_name) if model is None else learnt_scores(titles, model)
    return raw.select(
        F.lit(run_id).cast("bigint").alias("run_id"), "title",
        label_to_score(F.col("label")).cast("double").alias("sentiment_score"),
        F.col("score").cast("double").alias("score_confidence"),
        "model_name", F.lit(analyzed_at).cast("timestamp_ntz").alias("analyzed_at"),
    )


HEADLINE_TABLE = "headline_model"


def labelled_titles(items: DataFrame, scores: DataFrame) -> DataFrame:
    """(title, label, first_fetched) for fetched titles that the newest scoring run labelled."""
    fetched = items.groupBy("title").agg(F.min("fetched_at").alias("first_fetched"))
    label = F.when(F.col("sentiment_score") > 0, F.lit("positive")).when(F.col("sentiment_score") < 0, F.lit("negative"))
    return score_runs(latest_run(scores)).join(fetched, "title").select(
        "title", label.otherwise(F.lit("neutral")).alias("label"), "first_fetched")


def save_headline_model(log: CommitLog, examples: DataFrame) -> DataFrame:
    """Learn from labelled titles and make the result the current headline classifier."""
    log.add(HEADLINE_TABLE, uuid4().hex, lambda: fit_headlines(examples))
    return log.latest(HEADLINE_TABLE)


def headline_model(spark: SparkSession, root: str) -> DataFrame:
    """The saved headline classifier of this market; it is learnt from all labels only if there is none."""
    log = market_models(spark, storage.shared_dir(spark), root)
    saved = log.latest(HEADLINE_TABLE)
    if saved is not None:
        return saved
    return save_headline_model(log, labelled_titles(catalog.feed_items(spark, root), catalog.title_scores(spark, root)))


# ----------------------------------------------------------------------------- queries


def headline_classifier(spark: SparkSession, root: str, tested_from: date = date(2026, 7, 1)) -> DataFrame:
    """Learn headline sentiment from labelled titles, save the classifier, and test it on later titles."""
    examples = labelled_titles(catalog.feed_items(spark, root), catalog.title_scores(spark, root))
    examples = storage.materialize(
        examples.withColumn("tested", F.col("first_fetched") >= F.lit(tested_from).cast("timestamp_ntz")), spark, "headlines")
    model = save_headline_model(market_models(spark, storage.shared_dir(spark), root), examples.where(~F.col("tested")))
    answers = classify(examples.where("tested"), model).select("title", F.col("label").alias("answer"))
    every = spark.createDataFrame([(label,) for label in LABELS], "label string")
    return every.join(examples.join(answers, "title", "left"), "label", "left").groupBy("label").agg(
        F.count_if(~F.col("tested")).alias("n_train"), F.count_if("tested").alias("n_test"),
        F.count_if(F.col("tested") & (F.col("answer") == F.col("label"))).alias("n_correct"))


def score_run_table(spark: SparkSession, root: str) -> DataFrame:
    """Classifier runs as numeric scores, one row per run and title."""
    return score_runs(catalog.title_scores(spark, root))


def label_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct label (null included) with its numeric score and row count."""
    return catalog.title_scores(spark, root).groupBy("label").agg(
        F.count(F.lit(1)).alias("n_rows")).select(
        "label", label_to_score(F.col("label")).cast("int").alias("score"), "n_rows")


def latest_run_time(spark: SparkSession, root: str) -> DataFrame:
    """The newest scoring time, the run holding it and that run's row count."""
    scores = catalog.title_scores(spark, root)
    per_run = scores.groupBy("run_id").agg(
        F.max("analyzed_at").alias("at"), F.count(F.lit(1)).alias("n_rows"))
    best = per_run.agg(F.max_by(F.struct("at", "run_id", "n_rows"), F.struct("at", "run_id")).alias("_b"))
    return best.select(F.col("_b.at").alias("latest_analyzed_at"),
                       F.col("_b.run_id").alias("run_id"), F.col("_b.n_rows").alias("n_rows"))


def latest_run_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the newest run of the whole table."""
    return score_runs(latest_run(catalog.title_scores(spark, root))).select(
        "title", "sentiment_score", "score_confidence")


def confident_run_scores(spark: SparkSession, root: str) -> DataFrame:
    """Newest-run scores with confidence at least 0.8."""
    return confident_latest(catalog.title_scores(spark, root))


def mention_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every stored mention whose title has a confident newest-run score, with the score."""
    return scored_mentions(mentions_plan.mention_table(spark, root, mentions_plan.MENTION_KEYS),
                           catalog.title_scores(spark, root))


def daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Mean sentiment per ticker and publication day from confident newest-run scores."""
    return daily_means(mention_scores(spark, root))


def mention_scores_with_daily_mean(spark: SparkSession, root: str) -> DataFrame:
    """Each scored mention next to its ticker's daily mean."""
    scored = mention_scores(spark, root)
    daily = daily_means(scored).select(
        "ticker", "published_date", F.col("sentiment_score").alias("daily_mean"))
    return scored.join(daily, ["ticker", "published_date"]).select(
        "title", "published_date", "ticker", "sentiment_score", "daily_mean")


def stand_in_sentiment_run(spark: SparkSession, root: str) -> DataFrame:
    """Append a new run over every stored mention title, by the learnt classifier; return it."""
    mentions = mentions_plan.mention_table(spark, root, mentions_plan.MENTION_KEYS)
    target = f"{storage.run_dir(spark, 'sentiment-job')}/scores"
    append_run(spark, score_run_table(spark, root), target)
    next_run = spark.read.parquet(target).select(
        (F.coalesce(F.max("run_id"), F.lit(0)) + 1).cast("bigint")).scalar()
    run = sentiment_job(mentions, 0, datetime(1970, 1, 1), model=headline_model(spark, root))
    run = run.select(
        next_run.alias("run_id"), "title", "sentiment_score", "score_confidence", "model_name",
        F.current_timestamp().cast("timestamp_ntz").alias("analyzed_at"))
    return append_run(spark, run, target)


def mentions_with_scores_run(spark: SparkSession, root: str) -> DataFrame:
    """Stored mentions with their asset names and the learnt classifier's label.

    The mentions are written once to the shared folder, as both their titles and their rows are read.
    """
    named = storage.materialize(mentions_plan.mentions_with_asset(spark, root), spark, "named-mentions")
    titles = named.select("title").distinct()
    return named.join(learnt_scores(titles, headline_model(spark, root)), "title").select(
        "title", "published_date", "ticker", "name", "label", "score")



def run_score_load(spark: SparkSession, root: str) -> DataFrame:
    """Append the classifier runs to a score table partitioned by run and return the table."""
    target = storage.run_dir(spark, "score-runs")
    append_run(spark, score_run_table(spark, root), target)
    return storage.read_or_empty(spark, target, SCORE_TABLE).select(*SCORE_TABLE.fieldNames())



def source_sentiment_bias(spark: SparkSession, root: str) -> DataFrame:
    """Mean confident sentiment per news source and ticker, next to the ticker's overall mean.

    A source whose mean differs much from the ticker's mean over all sources skews the daily
    score on days it dominates. Mentions without a known source form their own group.
    """
    mentions = mentions_plan.mention_table(spark, root, (*mentions_plan.MENTION_KEYS, "source"))
    confident = confident_latest(catalog.title_scores(spark, root))
    scored = mentions.join(confident, "title", "inner")
    per_source = scored.groupBy("source", "ticker").agg(
        F.avg("sentiment_score").alias("mean_score"), F.count(F.lit(1)).alias("n_mentions"))
    per_ticker = scored.groupBy("ticker").agg(F.avg("sentiment_score").alias("ticker_mean"))
    return per_source.join(per_ticker, "ticker").select(
        "source", "ticker", "mean_score", "n_mentions", "ticker_mean",
        (F.col("mean_score") - F.col("ticker_mean")).alias("bias"))


# ----------------------------------------------------------------------------- SQL statements
# DuckDB statements stating what the sentiment queries return.

SCORE_RUNS_SQL_CTE = """
runs AS (
    SELECT DISTINCT run_id, title,
           CAST(CASE WHEN label = 'positive' THEN 1 WHEN label = 'negative' THEN -1 ELSE 0 END
                AS DOUBLE) AS sentiment_score,
           score AS score_confidence, model_name, analyzed_at
    FROM title_scores
),
latest AS (SELECT * FROM runs WHERE analyzed_at = (SELECT max(analyzed_at) FROM title_scores)),
confident AS (SELECT * FROM latest WHERE score_confidence >= 0.8)"""

SCORED_MENTIONS_SQL_CTE = mentions_plan.MENTIONS_SQL_CTE + "," + SCORE_RUNS_SQL_CTE + """,
scored AS (
    SELECT m.title, m.published_date, m.ticker, c.sentiment_score, c.score_confidence
    FROM mentions m JOIN confident c ON m.title = c.title
),
daily AS (
    SELECT ticker, published_date, avg(sentiment_score) AS sentiment_score, count(*) AS n_mentions
    FROM scored GROUP BY ticker, published_date
)"""

SCORE_RUNS_SQL = "WITH " + SCORE_RUNS_SQL_CTE + """
SELECT run_id, title, sentiment_score, score_confidence, model_name, analyzed_at FROM runs"""

LABEL_SCORES_SQL = """
SELECT label,
       CASE WHEN label = 'positive' THEN 1 WHEN label = 'negative' THEN -1 ELSE 0 END AS score,
       count(*) AS n_rows
FROM title_scores GROUP BY label"""

LATEST_RUN_TIME_SQL = """
SELECT analyzed_at AS latest_analyzed_at, run_id, n_rows FROM (
    SELECT run_id, max(analyzed_at) AS analyzed_at, count(*) AS n_rows FROM title_scores GROUP BY run_id)
ORDER BY analyzed_at DESC, run_id DESC LIMIT 1"""

LATEST_RUN_SCORES_SQL = "WITH " + SCORE_RUNS_SQL_CTE + """
SELECT title, sentiment_score, score_confidence FROM latest"""

CONFIDENT_RUN_SCORES_SQL = "WITH " + SCORE_RUNS_SQL_CTE + """
SELECT title, sentiment_score, score_confidence FROM confident"""

MENTION_SCORES_SQL = "WITH " + SCORED_MENTIONS_SQL_CTE + """
SELECT title, published_date, ticker, sentiment_score, score_confidence FROM scored"""

DAILY_SENTIMENT_SQL = "WITH " + SCORED_MENTIONS_SQL_CTE + """
SELECT ticker, published_date, sentiment_score, n_mentions FROM daily"""

MENTION_SCORES_WITH_DAILY_MEAN_SQL = "WITH " + SCORED_MENTIONS_SQL_CTE + """
SELECT s.title, s.published_date, s.ticker, s.sentiment_score, d.sentiment_score AS daily_mean
FROM scored s JOIN daily d ON s.ticker = d.ticker AND s.published_date = d.published_date"""

SOURCE_SENTIMENT_BIAS_SQL = "WITH " + mentions_plan.MENTIONS_SQL_CTE + "," + SCORE_RUNS_SQL_CTE + """,
scored AS (SELECT m.source, m.ticker, c.sentiment_score FROM mentions m JOIN confident c ON m.title = c.title),
per_source AS (
    SELECT source, ticker, avg(sentiment_score) AS mean_score, count(*) AS n_mentions
    FROM scored GROUP BY source, ticker
),
per_ticker AS (SELECT ticker, avg(sentiment_score) AS ticker_mean FROM scored GROUP BY ticker)
SELECT s.source, s.ticker, s.mean_score, s.n_mentions, t.ticker_mean,
       s.mean_score - t.ticker_mean AS bias
FROM per_source s JOIN per_ticker t ON s.ticker = t.ticker"""
