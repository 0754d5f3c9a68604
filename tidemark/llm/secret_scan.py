"""Find secrets in texts: fixed patterns, and a character network over every other candidate.

Candidates are long tokens with a digit. The network reads each candidate with the characters
around it, so it can tell a key from a card number, a phone number or a path. It is trained on
labelled findings, and its threshold is the highest that still finds the wanted share of secrets
among findings it was not trained on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.storage import materialize

ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
#: Kinds in the order in which spans with one start are listed; ``network`` is the trained one.
KINDS = ("assign", "access", "hex", "network")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}")

#: Characters before and after a candidate's start that the network reads.
BEFORE, AFTER = 24, 40
WIDTH, FILTERS, DIMENSIONS = 5, 16, 8
#: Labelled findings that one task trains on at a time, and the share of secrets that must be found.
GROUP_FINDINGS = 4000
RECALL = 0.98
EPOCHS = 12


def pattern_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every match of the fixed patterns, in code points.

    A match that is too short still uses up its characters, so nothing inside it is found.
    """
    spans = [(m.start(), "assign", m.end()) for m in ASSIGNMENT.finditer(text) if len(m[1]) >= 8]
    spans += [(m.start(), "access", m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 16]
    spans += [(m.start(), "hex", m.end()) for m in HEX_RUN.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))


def encode(text: str, start: int) -> np.ndarray:
    """Bytes around a candidate's start; characters beyond ASCII and beyond the text count as one."""
    around = text[max(0, start - BEFORE) : start + AFTER]
    codes = np.frombuffer(around.encode("ascii", "replace"), np.uint8) & 127
    out = np.zeros(BEFORE + AFTER, np.uint8)
    first = BEFORE - min(start, BEFORE)
    out[first : first + len(codes)] = codes
    return out


@dataclass
class CharacterNetwork:
    """Character embedding, one layer of filters with max pooling, output weights and threshold."""

    embedding: np.ndarray
    filters: np.ndarray
    weights: np.ndarray
    bias: float
    threshold: float = 0.0

    def _windows(self, codes: np.ndarray) -> np.ndarray:
        embedded = self.embedding[codes]
        return np.concatenate([embedded[:, k : codes.shape[1] - WIDTH + 1 + k] for k in range(WIDTH)], axis=2)

    def logits(self, codes: np.ndarray) -> np.ndarray:
        pooled = np.maximum(self._pool(codes)[0], 0)
        return pooled @ self.weights + self.bias

    def _pool(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per finding, the largest response in each third of the window, by filter."""
        windows = self._windows(codes)
        response = windows @ self.filters
        thirds = np.array_split(np.arange(response.shape[1]), 3)
        at = np.concatenate([third[0] + response[:, third].argmax(1) for third in thirds], axis=1)
        channel = np.tile(np.arange(FILTERS), 3)
        return response[np.arange(len(codes))[:, None], at, channel], at, windows


def start_training(n: int, seed: int = 3) -> tuple[CharacterNetwork, np.random.Generator, np.ndarray, np.ndarray]:
    """A new network, the generator after it, and which of ``n`` findings set the threshold or are trained on.

    A quarter is held back for the threshold.
    """
    rng = np.random.default_rng(seed)
    scale = (WIDTH * DIMENSIONS) ** -0.5
    net = CharacterNetwork(
        rng.normal(0, 1, (128, DIMENSIONS)), rng.normal(0, scale, (WIDTH * DIMENSIONS, FILTERS)), rng.normal(0, 0.2, 3 * FILTERS), 0.0
    )
    order = rng.permutation(n)
    return net, rng, order[: n // 4], order[n // 4 :]


def train_epoch(net: CharacterNetwork, codes: np.ndarray, labels: np.ndarray, epoch: int) -> None:
    """Change the network by one pass of mini-batches over the findings that are not held back."""
    _, rng, _, fit = start_training(len(codes))
    # Each epoch has an order of its own, which a task finds without the epochs before it.
    order = [rng.permutation(fit) for _ in range(epoch + 1)][-1]
    rate = 0.1 / (1 + epoch / 4)
    channel = np.tile(np.arange(FILTERS), 3)
    for batch in np.array_split(order, max(1, len(fit) // 32)):
        pooled, at, windows = net._pool(codes[batch])
        active = np.maximum(pooled, 0)
        error = (1 / (1 + np.exp(-(active @ net.weights + net.bias))) - labels[batch]) / max(1, len(batch))
        back = error[:, None] * net.weights * (pooled > 0)
        net.weights = net.weights - rate * (active.T @ error)
        net.bias -= rate * error.sum()
        chosen = windows[np.arange(len(batch))[:, None], at]
        change = np.zeros_like(net.filters)
        np.add.at(change.T, np.broadcast_to(channel, at.shape), back[:, :, None] * chosen)
        net.filters = net.filters - rate * change


def findings(docs: DataFrame) -> DataFrame:
    """(codes, secret) for candidates whose label the text itself settles.

    What a fixed pattern matches is a secret. Its opposite are candidates made up of digits and
    separators or of several plain words, such as card numbers, phone numbers and paths.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = re.compile(r"[0-9_+/=-]+|(?:[A-Za-z]{3,}[0-9]{0,4}[_/=+-]+)+[A-Za-z0-9]*")
        for batch in batches:
            codes, secret = [], []
            for text in batch["text"].to_pylist():
                spans = pattern_spans(text or "")
                for m in CANDIDATE.finditer(text or ""):
                    known = any(a < m.end() and m.start() < b for a, _, b in spans)
                    if known or plain.fullmatch(m[0]):
                        codes.append(encode(text, m.start()).tobytes())
                        secret.append(int(known))
            yield pa.RecordBatch.from_arrays([pa.array(codes, pa.binary()), pa.array(secret, pa.int32())], ["codes", "secret"])

    return docs.select("text").mapInArrow(label, "codes binary, secret int")


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(codes, labels) of each group of findings."""
    for batch in batches:
        for found in batch["found"]:
            found = found.as_py()
            codes = np.frombuffer(b"".join(f["codes"] for f in found), np.uint8).reshape(-1, BEFORE + AFTER)
            yield codes, np.array([f["secret"] for f in found], np.int64)


def _trained(groups: DataFrame, net: CharacterNetwork, epoch: int) -> CharacterNetwork:
    """The mean of the networks that one pass over each group makes of ``net``."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, labels in _grouped(batches):
            own = replace(net)
            train_epoch(own, codes, labels, epoch)
            values = np.concatenate([own.filters.ravel(), own.weights, [own.bias]])
            yield pa.RecordBatch.from_arrays([pa.array([values.tolist()])], ["parameters"])

    # Sums of decimals do not depend on the order in which the groups arrive.
    means = groups.mapInArrow(train, "parameters array<double>").select(F.posexplode("parameters")).groupBy("pos").agg(
        F.avg(F.col("col").cast("decimal(28,14)")).cast("double").alias("mean"))
    values = np.array([mean for _, mean in sorted(means.collect())])
    size = net.filters.size
    return replace(net, filters=values[:size].reshape(net.filters.shape), weights=values[size:-1], bias=float(values[-1]))


def _threshold(groups: DataFrame, net: CharacterNetwork) -> float:
    """The highest threshold that finds the wanted share of the secrets held back."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, labels in _grouped(batches):
            held = start_training(len(codes))[2]
            yield pa.RecordBatch.from_arrays([pa.array(net.logits(codes[held])[labels[held] == 1])], ["logit"])

    logits = groups.mapInArrow(score, "logit double")
    missed = int((1 - RECALL) * logits.count())
    lowest = logits.orderBy("logit").offset(missed).limit(1).collect()
    return lowest[0]["logit"] if lowest else np.inf


def fit_network(labelled: DataFrame) -> CharacterNetwork:
    """Train on every distinct labelled finding (codes, secret).

    The findings are dealt to groups by a hash. In each epoch every group trains a copy of the network
    in its own task, and the next epoch starts from their mean. Without findings of both kinds the
    network accepts no candidate.
    """
    spark = labelled.sparkSession
    found = materialize(labelled.distinct(), spark, "secret-findings")
    size = found.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("secret").alias("kinds")).first()
    net = start_training(0)[0]
    if size["kinds"] < 2:
        return replace(net, threshold=np.inf)
    n_groups = -(-size["n"] // GROUP_FINDINGS)
    groups = found.groupBy(F.pmod(F.xxhash64("codes"), F.lit(n_groups)).alias("group")).agg(
        F.array_sort(F.collect_list(F.struct(F.xxhash64("codes").alias("hash"), "codes", "secret"))).alias("found"))
    groups = materialize(groups.repartition(n_groups, "group"), spark, "secret-groups")
    for epoch in range(EPOCHS):
        net = _trained(groups, net, epoch)
    return replace(net, threshold=_threshold(groups, net))


def scan_secrets(spark: SparkSession, docs: DataFrame, net: CharacterNetwork) -> DataFrame:
    """(doc_id, spans) of every row; spans are (kind, start, end) in code points, ordered by start.

    A candidate that overlaps a pattern's match is not reported again. A null or empty text has no
    spans; repeated rows are each scanned.
    """
    shared = spark.sparkContext.broadcast(net)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found, open_rows, places, codes = [], [], [], []
            for row, text in enumerate(batch["text"]):
                text = text.as_py() or ""
                spans = pattern_spans(text)
                found.append(spans)
                for m in CANDIDATE.finditer(text):
                    if not any(a < m.end() and m.start() < b for a, _, b in spans):
                        open_rows.append(row)
                        places.append(m.span())
                        codes.append(encode(text, m.start()))
            for low in range(0, len(codes), 1024):
                accepted = shared.value.logits(np.array(codes[low : low + 1024])) >= shared.value.threshold
                for k in np.flatnonzero(accepted).tolist():
                    start, end = places[low + k]
                    found[open_rows[low + k]] = [*found[open_rows[low + k]], (start, "network", end)]
            rows = [
                [{"kind": k, "start": a, "end": b} for a, k, b in sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))]
                for spans in found
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, kind)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, spans array<struct<kind:string,start:bigint,end:bigint>>"
    )
