"""Exact similarity join of word-shingle sets, and the near-duplicate groups it links.

Two sets are linked when their Jaccard similarity reaches a threshold. Two linked sets of sizes
``r`` and ``s`` differ in at most ``(1 - t) / (1 + t) * (r + s)`` elements, which bounds how many
parts of a partitioned universe can differ:

* sizes fall into bands; in a band the universe of shingle hashes is cut into as many segments as
  the largest allowed difference plus one, so at least one segment of two linked sets is equal;
* a set indexes its non-empty segments in its own band and, for larger partners, the subset of
  segments that suffices in the next bands (the fullest ones, as these are shared least by chance);
* a set with too few non-empty segments for that guarantee also indexes its one-deletion
  neighbourhoods, and its single elements where even those could miss a partner.

Sets that share an index key are candidates; every candidate pair that counts is verified on the
texts. Inside a key, members are first compared with a few members only, so a large group of near
copies costs about one comparison per member. Pairs that no link connects yet are then listed for
keys with few members. Members of larger keys meet once more, on their rarest elements: a linked partner lacks at most a fifth of a set, so the two
share one of the rarest elements of both. Texts that share a common passage, or are heavily edited
copies of one text, have enough elements of their own to never meet there, and no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.words import hash_blocks, mix, shingle_hashes
from tidemark.storage import materialize

BAND_RATIO = 1.5
HUB_ROUNDS = 2
#: Members of keys with up to this many are compared pair by pair, the others by rare elements.
SMALL_KEY = 16


@dataclass(frozen=True)
class Similarity:
    """Sets of ``words``-word shingles are linked from ``percent`` % Jaccard similarity on."""

    words: int = 5
    percent: int = 80

    def difference(self, a: int, b: int) -> int:
        """The most elements in which linked sets of sizes ``a`` and ``b`` differ."""
        return (100 - self.percent) * (a + b) // (100 + self.percent)

    def alike(self, a: str, b: str) -> F.Column:
        """Whether sets of the sizes in columns ``a`` and ``b`` can be linked."""
        return F.least(a, b) * 100 >= F.greatest(a, b) * self.percent

    def largest_partner(self, size: int) -> int:
        return size * 100 // self.percent


def size_bands(limit: int) -> np.ndarray:
    """Lower limits of the size bands up to beyond ``limit``."""
    bands = [1]
    while bands[-1] <= limit:
        bands.append(max(bands[-1] + 1, int(bands[-1] * BAND_RATIO)))
    return np.array(bands)


def index_keys(elements: np.ndarray, rule: Similarity, bands: np.ndarray) -> np.ndarray:
    """The index keys of one set, given its sorted distinct 64-bit hashes."""
    size = len(elements)
    own = int(np.searchsorted(bands, size, "right")) - 1
    spread, keys = mix(elements), []
    for band in range(own, int(np.searchsorted(bands, rule.largest_partner(size), "right"))):
        top = int(bands[band + 1]) - 1
        segments = rule.difference(top, top) + 1
        # Elements are sorted, and a segment is a range of hashes: its elements are neighbours.
        segment = (elements >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
        first = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
        counts = np.diff(np.r_[first, size])
        name = mix(segment[first] + np.uint64(band << 40) + np.uint64(1))
        sums = np.add.reduceat(spread, first)
        full = mix(sums ^ name)
        allowed = rule.difference(size, min(top, rule.largest_partner(size)))
        if len(full) > allowed:
            keys.append(full if band == own else full[np.argsort(-counts, kind="stable")[: allowed + 1]])
            continue
        keys.append(full)
        at = np.repeat(np.arange(len(first)), counts)
        several = counts[at] > 1
        keys.append(mix((sums[at] - spread)[several] ^ name[at][several]))
        left = len(full) - int(np.searchsorted(np.cumsum(np.sort(counts)), allowed, "right"))
        if len(full) + left <= allowed:
            keys.append(mix(spread + np.uint64(band)))
    return np.unique(np.concatenate(keys))


def _sets(column: pa.Array, rule: Similarity) -> Iterator[tuple[int, np.ndarray]]:
    for block in hash_blocks(column):
        for k, (a, b) in enumerate(zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist(), strict=True)):
            yield block.first_row + k, np.unique(shingle_hashes(block.hashes[a:b], rule.words))


def _set_id(elements: np.ndarray) -> int:
    """A 64-bit name of a set: among 10 billion different sets, about three pairs share one."""
    return int(mix(np.array([mix(elements).sum() + np.uint64(len(elements))], np.uint64)).view(np.int64)[0])


def shingle_sets(docs: DataFrame, rule: Similarity) -> DataFrame:
    """(doc_id, n_shingles, set_id) of every row; ``set_id`` names the set, null without shingles."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids = (np.zeros(len(batch), np.int64) for _ in range(2))
            for row, elements in _sets(batch["text"], rule):
                if len(elements):
                    sizes[row], ids[row] = len(elements), _set_id(elements)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes), pa.array(ids, mask=sizes == 0)], ["doc_id", "n_shingles", "set_id"]
            )

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, set_id long")


def shared_keys(docs: DataFrame, rule: Similarity) -> DataFrame:
    """(key, set_id) for the index keys that at least two different sets have."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = size_bands(1 << 40)
        for batch in batches:
            seen: set[int] = set()
            keys: list[np.ndarray] = []
            ids: list[np.ndarray] = []
            held = 0
            for _, elements in _sets(batch["text"], rule):
                if not len(elements) or (name := _set_id(elements)) in seen:
                    continue
                seen.add(name)
                keys.append(index_keys(elements, rule, bands).view(np.int64))
                ids.append(np.full(len(keys[-1]), name))
                held += len(keys[-1])
                if held > 1 << 20:
                    yield pa.RecordBatch.from_arrays([np.concatenate(keys), np.concatenate(ids)], ["key", "set_id"])
                    keys, ids, held = [], [], 0
            if keys:
                yield pa.RecordBatch.from_arrays([np.concatenate(keys), np.concatenate(ids)], ["key", "set_id"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted: keep the distinct ones whose neighbour has the same key."""
        last_key, last_id, last_sent = None, None, True
        for batch in batches:
            key, name = batch["key"].to_numpy(), batch["set_id"].to_numpy()
            if last_key is not None:
                key, name = np.r_[last_key, key], np.r_[last_id, name]
            new = np.r_[True, (key[1:] != key[:-1]) | (name[1:] != name[:-1])]
            key, name = key[new], name[new]
            same = key[1:] == key[:-1]
            keep = np.r_[False, same] | np.r_[same, False]
            sent = last_sent and last_key is not None
            last_key, last_id = key[-1], name[-1]
            last_sent = bool(keep[-1]) if len(key) > 1 or not sent else sent
            if sent:
                keep[0] = False
            yield pa.RecordBatch.from_arrays([key[keep], name[keep]], ["key", "set_id"])

    keys = docs.select("text").mapInArrow(index, "key long, set_id long")
    return (
        keys.repartition("key").sortWithinPartitions("key", "set_id").mapInArrow(repeated, "key long, set_id long")
    )


def _with_parity(texts: DataFrame, rule: Similarity) -> DataFrame:
    """Add ``parity``: per place of a bit table, whether an odd number of elements fall on it.

    The tables of two sets differ in at most as many bits as the sets differ in elements. A table
    has two to four bits per element, a fraction of the size of the text.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = [np.zeros(1, np.int64)] * len(batch)
            for row, elements in _sets(batch["text"], rule):
                bits = max(64, 1 << (2 * len(elements) - 1).bit_length())
                odd = np.bincount((elements & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
                tables[row] = np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)
            offsets = np.cumsum([0, *map(len, tables)]).astype(np.int32)
            parity = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(tables)))
            yield pa.RecordBatch.from_arrays([*batch.columns, parity], [*batch.schema.names, "parity"])

    fields = "text string, set_id long, n_shingles long"
    return texts.select("text", "set_id", "n_shingles").mapInArrow(add, f"{fields}, parity array<long>")


def _can_be_linked(rule: Similarity) -> F.Column:
    """Whether the sizes and parity tables of sets a and b allow the similarity."""

    def folded(table: str, other: str) -> F.Column:
        half = F.size(other)
        halves = F.slice(table, F.lit(1), half), F.slice(table, half + 1, half)
        return F.when(F.size(table) > half, F.zip_with(*halves, lambda x, y: x.bitwiseXOR(y))).otherwise(F.col(table))

    bits = F.zip_with(folded("a_parity", "b_parity"), folded("b_parity", "a_parity"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differing = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    allowed = (F.col("a_n_shingles") + F.col("b_n_shingles")) * (100 - rule.percent)
    return rule.alike("a_n_shingles", "b_n_shingles") & (differing * (100 + rule.percent) <= allowed)


def _verified(spark: SparkSession, pairs: DataFrame, texts: DataFrame, rule: Similarity) -> DataFrame:
    """The pairs (a, b) of set identifiers whose texts reach the similarity."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = dict(_sets(batch["a_text"], rule))
            keep = np.zeros(len(batch), bool)
            for row, other in _sets(batch["b_text"], rule):
                both = len(np.intersect1d(left[row], other, assume_unique=True))
                keep[row] = 100 * both >= rule.percent * (len(left[row]) + len(other) - both)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    def side(name: str, *columns: str) -> DataFrame:
        return texts.select(F.col("set_id").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in columns))

    for name in "ab":
        pairs = pairs.join(side(name, "n_shingles", "parity"), name)
    # Written first: with their size known, few pairs are sent to the texts, not all texts to them.
    pairs = materialize(pairs.where(_can_be_linked(rule)).select("a", "b"), spark, "likely-links")
    compared = pairs
    for name in "ab":
        compared = compared.join(side(name, "text").join(pairs.select(name), name, "left_semi"), name)
    return compared.select("a", "b", "a_text", "b_text").mapInArrow(verify, "a long, b long")


def rarest_elements(texts: DataFrame, rule: Similarity) -> DataFrame:
    """(element, set_id, n_shingles, place): the elements that a linked partner must share one of.

    Elements are ordered by how many of the sets hold them, ``place`` counting from 0. Those before
    the first element that two sets share are missing in the other, which bounds their number.
    Elements of a single set take places but are left out.
    """

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch["set_id"].to_numpy()
            for row, held in _sets(batch["text"], rule):
                yield pa.RecordBatch.from_arrays([held.view(np.int64), np.full(len(held), names[row])], ["element", "set_id"])

    held = texts.select("text", "set_id").mapInArrow(elements, "element long, set_id long")
    holders = held.groupBy("element").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = held.join(holders, "element").groupBy("set_id").agg(
        F.sort_array(F.collect_list(F.struct("holders", "element"))).alias("shared")
    )
    placed = shared.join(texts.select("set_id", "n_shingles"), "set_id").select(
        "set_id", "n_shingles", F.posexplode("shared").alias("at", "held"), F.size("shared").alias("n_shared")
    )
    placed = placed.select("held.element", "set_id", "n_shingles", (F.col("n_shingles") - F.col("n_shared") + F.col("at")).alias("place"))
    return placed.where(F.col("place") * 100 <= F.col("n_shingles") * (100 - rule.percent))


def _unlinked_pairs(spark: SparkSession, members: DataFrame, texts: DataFrame, rule: Similarity) -> DataFrame:
    """Pairs (a, b) of sets in different components that can still be linked."""
    members = members.select("key", "set_id", F.coalesce("component", "set_id").alias("part"))
    large = members.groupBy("key").count().where(F.col("count") > SMALL_KEY)
    small = members.join(large, "key", "left_anti")
    one, two = (small.select("key", F.col("set_id").alias(s), F.col("part").alias(f"{s}_part")) for s in "ab")
    listed = one.join(two, "key").where("a < b AND a_part != b_part").select("a", "b")

    open_sets = members.join(large, "key", "left_semi").select("set_id", "part").distinct()
    open_sets = materialize(open_sets, spark, "open-sets")
    rare = rarest_elements(texts.join(open_sets, "set_id", "left_semi"), rule).join(open_sets, "set_id")
    rare = materialize(rare, spark, "rarest-elements")
    one, two = (rare.select("element", *(F.col(c).alias(f"{s}_{c}") for c in rare.columns if c != "element")) for s in "ab")
    # Neither set holds what the other has before their first shared element.
    near = (F.col("a_place") + F.col("b_place")) * (100 + rule.percent) <= (F.col("a_n_shingles") + F.col("b_n_shingles")) * (100 - rule.percent)
    pairs = one.join(two, "element").where("a_set_id < b_set_id AND a_part != b_part")
    pairs = pairs.where(near & rule.alike("a_n_shingles", "b_n_shingles"))
    return listed.union(pairs.select("a_set_id", "b_set_id"))


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles and component_id.

    ``component_id`` is the smallest doc_id reachable over links, the document's own included. A
    null or wordless text has no shingles and no link. Rows that repeat a doc_id are kept, and a
    row without doc_id counts as a document whose component is that of its copies, or null.
    """
    sets = materialize(shingle_sets(docs, rule), spark, "shingle-sets")
    keys = materialize(shared_keys(docs, rule), spark, "shared-keys")

    # One text for each set that shares a key.
    holders = sets.join(keys.select("set_id").distinct(), "set_id", "left_semi").groupBy("set_id")
    holders = holders.agg(F.min_by(F.struct("doc_id", "n_shingles"), "doc_id").alias("held"))
    holders = materialize(holders.select("set_id", "held.*"), spark, "set-holders")
    texts = docs.select("doc_id", "text").join(holders, "doc_id")
    texts = materialize(_with_parity(texts.dropDuplicates(["set_id"]), rule), spark, "shingle-texts")

    links, groups = None, None
    for turn in range(HUB_ROUNDS + 1):
        members = keys if groups is None else _open_keys(keys, groups)
        if turn < HUB_ROUNDS:
            hub = F.min_by("set_id", F.xxhash64("set_id", F.lit(turn))).alias("hub")
            pairs = members.join(members.groupBy("key").agg(hub), "key").where("set_id != hub")
            if groups is not None:
                hubs = groups.select(F.col("set_id").alias("hub"), F.col("component").alias("hub_component"))
                pairs = pairs.join(hubs, "hub", "left").where(
                    F.coalesce("component", "set_id") != F.coalesce("hub_component", "hub")
                )
            pairs = pairs.select(F.least("set_id", "hub").alias("a"), F.greatest("set_id", "hub").alias("b"))
        else:
            pairs = _unlinked_pairs(spark, members, texts, rule)
        found = materialize(_verified(spark, pairs.distinct(), texts, rule), spark, "shingle-links")
        links = found if links is None else links.union(found)
        groups = connected_components(spark, links)

    # Back from sets to documents: a component is named by its smallest document.
    smallest = sets.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    smallest = smallest.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    named = smallest.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_set = smallest.join(named, "component").select("set_id", "component_id")
    return sets.join(of_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _open_keys(keys: DataFrame, groups: DataFrame) -> DataFrame:
    """The members, with their components, of keys whose members are not all linked yet."""
    members = keys.join(groups, "set_id", "left")
    part = F.coalesce("component", "set_id")
    apart = members.groupBy("key").agg(F.min(part).alias("low"), F.max(part).alias("high")).where("low != high")
    return members.join(apart.select("key"), "key", "left_semi")
