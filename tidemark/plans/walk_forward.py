"""Does the forecast hold up over time? A fresh model for every year, trained on what was known before it.

The models are linear and fitted by least squares, so a year's training set enters through sums of
products alone. One pass adds them up by the year in which a label is settled; running totals over the
years then give every model its growing training set, and no row is read twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import settings, storage
from tidemark.functions.shipping import ship_by_value
from tidemark.operators.indicators import next_day_labels
from tidemark.operators.sequences import sliding_sequences
from tidemark.plans import prices, sentiment
from tidemark.plans.features import with_sentiment
from tidemark.plans.indicators import complete_indicator_rows

ship_by_value(__name__)

#: How strongly weights are drawn to zero, as a share of a feature's variance.
RIDGE = 0.05
#: The tasks' sums of a year are first added up in so many groups.
GROUPS = 64


def settled_sequences(rows: DataFrame) -> DataFrame:
    """Labelled sequences of indicator rows, with the day ``settled_on`` on which each label became known.

    That is the day of the indicator row after the one that carries the label.
    """
    series = Window.partitionBy("ticker").orderBy("date")
    known = rows.withColumn("settled_on", F.lead("date").over(series))
    labelled = next_day_labels(known).where(F.col("next_day_return").isNotNull())
    seqs = sliding_sequences(labelled.withColumn("outcome", F.struct("next_day_up", "settled_on")), label="outcome")
    return seqs.select("ticker", "end_date", "features", F.col("label.next_day_up").alias("label"), "label.settled_on")


def yearly_products(seqs: DataFrame, n_inputs: int) -> dict[int, np.ndarray]:
    """Per year of settlement: the sums of all products of (1, the inputs, the label) over its sequences."""
    width = n_inputs + 2

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            years = batch["year"].to_numpy()
            inputs = np.asarray(batch["inputs"].flatten()).reshape(-1, n_inputs)
            rows = np.column_stack([np.ones(len(years)), inputs, batch["label"].to_numpy()])
            for year in np.unique(years).tolist():
                own = rows[years == year]
                sums[year] = sums.get(year, 0) + own.T @ own
        if sums:
            part = TaskContext.get().partitionId() % GROUPS
            yield pa.RecordBatch.from_arrays(
                [pa.array([*sums], pa.int32()), pa.array([part] * len(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()])],
                ["year", "part", "sums"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(width * width)
        for row in sorted(table["sums"].to_pylist()):
            total += np.frombuffer(row)
        return table.slice(0, 1).set_column(2, "sums", pa.array([total.tobytes()]))

    flat = F.transform(F.flatten("features"), lambda x: F.coalesce(x, F.lit(0.0)))
    inputs = seqs.select(F.year("settled_on").alias("year"), flat.alias("inputs"), F.col("label").cast("double").alias("label"))
    schema = "year int, part int, sums binary"
    parts = inputs.mapInArrow(partial, schema).groupBy("year", "part").applyInArrow(add, schema)
    return {row["year"]: np.frombuffer(row["sums"]).reshape(width, width) for row in parts.groupBy("year").applyInArrow(add, schema).collect()}


def fit_products(sums: np.ndarray, ridge: float = RIDGE) -> list[float]:
    """Bias and weights of the least-squares model for the label, over inputs scaled by mean and deviation."""
    means = sums[0] / sums[0, 0]
    spread = sums / sums[0, 0] - np.outer(means, means)
    scale = np.sqrt(np.maximum(np.diag(spread), 0))[1:-1]
    used = scale > 1e-9 * (1 + np.abs(means[1:-1]))
    weights, own = np.zeros(len(scale)), 1 + np.flatnonzero(used)
    shared = spread[np.ix_(own, own)] / np.outer(scale[used], scale[used])
    weights[used] = np.linalg.solve(shared + ridge * np.eye(len(own)), spread[own, -1] / scale[used]) / scale[used]
    return [float(means[-1] - weights @ means[1:-1]), *weights.tolist()]


def walk_forward(seqs: DataFrame, n_inputs: int) -> DataFrame:
    """One row per year: how a model does on it that knows only labels settled before the year began."""
    spark = seqs.sparkSession
    products = yearly_products(seqs, n_inputs)
    ends = {r["year"]: r["last"] for r in seqs.groupBy(F.year("settled_on").alias("year")).agg(F.max("end_date").alias("last")).collect()}
    models = []
    for year in range(min(products, default=0) + 1, max(products, default=0) + 1):
        past = sum(sums for settled, sums in products.items() if settled < year)
        if 0 < past[0, -1] < past[0, 0]:
            last = max(end for settled, end in ends.items() if settled < year)
            models.append((year, last, int(past[0, 0]), fit_products(past)))
    table = spark.createDataFrame(models, "year int, train_end date, n_train long, weights array<double>")
    tested = seqs.withColumn("year", F.year("end_date")).join(F.broadcast(table), "year")
    flat = F.concat(F.array(F.lit(1.0)), F.flatten("features"))
    terms = F.zip_with(flat, "weights", lambda x, w: F.coalesce(x, F.lit(0.0)) * w)
    probability = F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
    up = probability > settings.DECISION_THRESHOLD
    return tested.groupBy("year", "train_end", "n_train").agg(
        F.count("*").alias("n_test"), F.avg(F.col("label").cast("double")).alias("up_share"),
        F.avg((F.col("label") == up).cast("double")).alias("accuracy"),
    )


def walk_forward_job(spark: SparkSession, root: str) -> DataFrame:
    """Train a model for each calendar year on earlier data only and test it on that year."""
    rows = complete_indicator_rows(with_sentiment(prices.bars(spark, root), sentiment.daily_sentiment(spark, root)))
    seqs = storage.materialize(settled_sequences(rows), spark, "settled-sequences")
    return walk_forward(seqs, settings.SEQUENCE_LENGTH * len(settings.FEATURE_COLUMNS))
