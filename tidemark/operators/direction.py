"""The up/down model as it is stored: weights with the scaling that they were fitted on."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.committed import CommitLog

MODEL_TABLE = "direction_model"
_COLUMNS = "model_id string, weights array<double>, bias double, lows array<double>, highs array<double>, n_train long"


@dataclass(frozen=True)
class DirectionModel:
    """A logistic model over the values of a block of rows, each scaled by its feature's range in training."""

    model_id: str
    weights: list[float]
    bias: float
    lows: list[float | None]
    highs: list[float | None]
    n_train: int

    def probability(self, features: Column) -> Column:
        """The probability of a rise, from unscaled ``features``; a missing value counts as the lowest."""

        def values(numbers: list[float]) -> Column:
            return F.array(*map(F.lit, numbers))

        width = len(self.lows)
        spans = [(high - low) if low is not None and high is not None else 0.0 for low, high in zip(self.lows, self.highs, strict=True)]
        # A feature that never changed in training has no say.
        slopes = values([w / spans[k % width] if spans[k % width] else 0.0 for k, w in enumerate(self.weights)])
        lows = values([(self.lows[k % width] or 0.0) for k in range(len(self.weights))])
        terms = F.transform(F.flatten(features), lambda x, k: F.coalesce((x - lows[k]) * slopes[k], F.lit(0.0)))
        return 1 / (1 + F.exp(-F.aggregate(terms, F.lit(float(self.bias)), lambda total, term: total + term)))


def save_model(log: CommitLog, model: DirectionModel) -> None:
    """Make ``model`` the current one: whoever loads next gets it whole, or the one before."""
    log.add(MODEL_TABLE, model.model_id, lambda: log.spark.createDataFrame([tuple(asdict(model).values())], _COLUMNS).coalesce(1))


def load_model(log: CommitLog) -> DirectionModel | None:
    """The current model, or None where none was saved."""
    stored = log.latest(MODEL_TABLE)
    return None if stored is None else DirectionModel(**stored.first().asDict())


def new_model_id() -> str:
    return f"logistic-{uuid4().hex[:12]}"


def market_models(spark: SparkSession, shared: str, root: str) -> CommitLog:
    """The models of the market whose tables lie in ``root``, kept under the folder ``shared``."""
    from zlib import crc32

    return CommitLog(spark, f"{shared}/tidemark/models-{crc32(root.rstrip('/').encode()):08x}")
