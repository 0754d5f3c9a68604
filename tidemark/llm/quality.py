"""Quality rules: robust outliers among text statistics, per language and source.

Each text becomes a vector of transformed statistics. For every (language, source) group the
minimum covariance determinant estimate gives a centre and a scatter matrix that outliers cannot
pull towards themselves, and a text is rejected by its Mahalanobis distance from them. All of it is
column expressions and grouped sums: a group's texts are never gathered, only the moment sums of
distance bins are, so a group that holds a third of all texts is as cheap as many small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.storage import materialize

WHITE_SPACE = "\\x20\\x09-\\x0D"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
STATISTICS = ("word_length", "symbols", "line_repeats", "word_repeats", "variety")
#: Rounds of concentration, and the share of a group that the estimate rests on: with half, no
#: smaller part of a group can take part in judging itself.
STEPS = 5
CORE_SHARE = 0.5
#: Median of the chi-square distribution for 5 statistics, and the squared distance (in units in
#: which regular texts have that median) beyond which a text is rejected.
CHI2_MEDIAN = 4.3515
MAX_DISTANCE = 40.0
#: Groups smaller than this are judged by the estimate of all texts together.
MIN_GROUP = 200
#: Least spread of a statistic: most texts have no symbols or repeats at all, and one repeated
#: passage alone must not make a text an outlier.
LEAST_SPREAD = (0.05, 0.15, 0.15, 0.2, 0.04)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in an 8-word window found twice or more."""

    def covered(starts: Column) -> Column:
        # Neighbouring windows overlap: each covers the words up to the next one's start.
        return F.aggregate(
            F.transform(starts, lambda start, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - start, F.lit(WINDOW)))),
            F.lit(0).cast("long"), lambda total, n: total + n,
        )

    def repeated(windows: Column) -> Column:
        def positions(order: Column) -> Column:
            same = lambda i, j: F.coalesce(F.get(order, i)["hash"] == F.get(order, j)["hash"], F.lit(False))
            twice = F.filter(order, lambda w, i: same(i, i + 1) | ((i > 0) & same(i, F.greatest(i - 1, F.lit(0)))))
            return _let(F.array_sort(F.transform(twice, lambda w: w["at"])), covered)

        some = F.size(F.array_distinct(windows)) < F.size(windows)
        order = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(some, _let(order, positions)).otherwise(F.lit(0).cast("long"))

    def windows(hashes: Column) -> Column:
        count = F.size(hashes) - WINDOW + 1
        starts = F.sequence(F.lit(1), count)
        return _let(F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, WINDOW))), repeated)

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > WINDOW, _let(hashed, windows)).otherwise(F.lit(0).cast("long"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` plus n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed.

    A text fails with too few words or too many inside repeated windows. A null text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    blank = F.regexp_replace(text, f"[{WHITE_SPACE}]+", " ")
    words = F.filter(F.split(blank, " "), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))

    def measure(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"),
            F.size(F.array_distinct(w)).alias("_distinct"),
        )

    repeats = _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))
    symbols = F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long")
    measured = docs.withColumns({"_words": _let(words, measure), "n_symbols": symbols, "n_dup_lines": repeats, "_lines": F.size(F.split(text, "\n"))})
    few = F.col("n_words") < MIN_WORDS
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    return measured.select(
        *docs.columns, "_words.n_words", "_words.word_chars", "n_symbols", "n_dup_lines", "_words.n_repeat_words", "_lines", "_words._distinct"
    ).withColumn("base_failed", few | repetitive)


def _vector() -> list[Column]:
    """The statistics, transformed so that regular texts are roughly normal."""
    words = F.greatest("n_words", F.lit(1))
    return [
        F.log1p(F.col("word_chars") / words),
        F.sqrt(F.col("n_symbols") / words),
        F.sqrt(F.col("n_dup_lines") / F.greatest("_lines", F.lit(1))),
        F.sqrt(F.col("n_repeat_words") / words),
        F.log(F.greatest("_distinct", F.lit(1))) / F.log(words + 1),
    ]


_N = range(len(STATISTICS))
_PAIRS = [(i, j) for i in _N for j in range(i + 1)]


def _moments() -> list[Column]:
    sums = [F.sum(F.col(f"x{i}")).alias(f"s{i}") for i in _N]
    return [F.count(F.lit(1)).alias("n"), *sums, *(F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}{j}") for i, j in _PAIRS)]


def _with_factors(moments: DataFrame) -> DataFrame:
    """Centre m0, m1, ... and Cholesky factors l00, l10, l11, ... of the scatter, per group."""
    out = moments.withColumns({f"m{i}": F.col(f"s{i}") / F.col("n") for i in _N})
    for i, j in _PAIRS:
        rest = F.col(f"s{i}{j}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}")
        for k in range(j):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        factor = F.sqrt(F.greatest(rest, F.lit(LEAST_SPREAD[i]) ** 2)) if i == j else rest / F.col(f"l{j}{j}")
        out = out.withColumn(f"l{i}{j}", factor)
    return out.select("team", *(f"m{i}" for i in _N), *(f"l{i}{j}" for i, j in _PAIRS))


def _with_distance(vectors: DataFrame, estimate: DataFrame) -> DataFrame:
    """``vectors`` with the squared Mahalanobis distance from the estimate of their group."""
    out = vectors.join(estimate, "team", "left")
    for i in _N:
        rest = F.col(f"x{i}") - F.col(f"m{i}")
        for k in range(i):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"y{k}")
        out = out.withColumn(f"y{i}", rest / F.col(f"l{i}{i}"))
    distance = sum((F.col(f"y{i}") ** 2 for i in _N), F.lit(0.0))
    scaled = distance / F.col("scale") if "scale" in estimate.columns else distance
    return out.withColumn("distance", scaled).drop(*(f"y{i}" for i in _N), *estimate.drop("team").columns)


def _concentrated(spark: SparkSession, vectors: DataFrame, estimate: DataFrame) -> DataFrame:
    """One concentration step: the moments of each group's nearest texts give the next estimate.

    Texts are summed up by narrow bins of their distance, and the nearest bins that together hold
    the core share of the group are taken whole.
    """
    binned = _with_distance(vectors, estimate).withColumn("bin", F.floor(32 * F.log(F.col("distance") + 1e-6)))
    bins = binned.groupBy("team", "bin").agg(*_moments())
    group = Window.partitionBy("team")
    nearer = F.coalesce(F.sum("n").over(group.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    core = bins.withColumns({"nearer": nearer, "all": F.sum("n").over(group)}).where(F.col("nearer") < CORE_SHARE * F.col("all"))
    sums = [c for c in bins.columns if c not in ("team", "bin")]
    return materialize(_with_factors(core.groupBy("team").agg(*(F.sum(c).alias(c) for c in sums))), spark, "quality-estimate")


def judge_quality(spark: SparkSession, docs: DataFrame, with_text: bool = True) -> DataFrame:
    """``docs`` (without ``text`` unless asked) plus the statistics, base_failed, distance and kept.

    Texts that fail the base rules are not kept and don't enter the estimates. Groups are pairs of
    lang and source, where null counts as a value of its own; groups with fewer than ``MIN_GROUP``
    such texts share one estimate. Columns of ``docs`` with the name of a new one are replaced. Repeated rows count as often as
    they occur.
    """
    made = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", "kept", "team")
    measured = text_statistics(docs.drop(*made))
    measured = materialize(measured if with_text else measured.drop("text"), spark, "text-statistics")
    measured = measured.withColumn("team", F.to_json(F.struct("lang", "source")))
    regular = measured.where(~F.col("base_failed"))
    large = regular.groupBy("team").count().where(F.col("count") >= MIN_GROUP).select("team", F.lit(True).alias("large"))
    large = materialize(large, spark, "quality-groups")
    names = [F.when(F.col("large"), F.col("team")).otherwise("").alias("team"), *(x.alias(f"x{i}") for i, x in enumerate(_vector()))]
    vectors = regular.join(large, "team", "left").select(*names)

    # The first estimate: medians, with each statistic's spread from the median absolute deviation.
    medians = vectors.groupBy("team").agg(*(F.percentile_approx(f"x{i}", 0.5, 2000).alias(f"m{i}") for i in _N))
    medians = materialize(medians, spark, "quality-medians")
    away = (F.percentile_approx(F.abs(F.col(f"x{i}") - F.col(f"m{i}")), 0.5, 2000).alias(f"d{i}") for i in _N)
    deviations = vectors.join(medians, "team").groupBy("team").agg(*away)
    spread = {i: F.greatest(1.4826 * F.col(f"d{i}"), F.lit(LEAST_SPREAD[i])) for i in _N}
    estimate = medians.join(deviations, "team").select(
        "team", *(f"m{i}" for i in _N), *((spread[i] if i == j else F.lit(0.0)).alias(f"l{i}{j}") for i, j in _PAIRS)
    )
    estimate = materialize(estimate, spark, "quality-estimate")
    for _ in range(STEPS):
        estimate = _concentrated(spark, vectors, estimate)

    # The core is narrower than the whole group: scale by where the median distance should be.
    median = _with_distance(vectors, estimate).groupBy("team").agg(F.percentile_approx("distance", 0.5, 2000).alias("median"))
    scale = F.greatest(F.col("median") / CHI2_MEDIAN, F.lit(1.0)).alias("scale")
    estimate = materialize(estimate.join(median, "team").select(*estimate.columns, scale), spark, "quality-estimate")
    extra = [c for c in measured.columns if c not in ("team", "_lines", "_distinct")]
    judged = _with_distance(measured.join(large, "team", "left").select(*extra, *names), estimate)
    return judged.select(*extra, F.col("distance")).withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(True))
    )
