"""Rank all documents for a set of queries, with an index that is split by term.

The index lists for each term the documents that hold it, in slices of the corpus. The terms in use are
dealt to a few owners, rare ones first. A bundle per slice carries the scores that its documents have so
far from one owner to the next, where they meet that owner's lists; each stage adds whole-number
contributions and leaves out the documents that can no longer reach a query's best. The last stage keeps
each slice's best documents, and the best of these are the result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.words import NOT_ALPHANUMERIC, hash_blocks
from tidemark.storage import materialize

#: Documents of one slice, owners of terms, and queries that are searched at a time. A bundle holds at most
#: one score for each document of a slice and each of these queries.
SLICE_DOCS = 1 << 14
OWNERS = 4
PASS_QUERIES = 1 << 10
#: Stands for a missing id among 64-bit ids.
_NO_ID = -(1 << 63)
_INDEX = "slice long, term long, held long, total long, docs binary, counts binary"
_BUNDLE = "slice long, query long, docs binary, scores binary"


def term_lists(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """(slice, term, held, total, docs, counts): where each of the ``wanted`` terms occurs, and how often.

    ``docs`` holds 32-bit places in the slice, ``held`` their number, and ``total`` the sum of ``counts``.
    The row without a term lists the slice's documents: their 64-bit ids, in ``counts`` their numbers of
    terms of any kind, and in ``held`` how many have one. Terms are hashes of runs of letters and digits,
    with A-Z lower-cased; any character beyond ASCII counts as a letter.
    """
    wanted = np.sort(wanted)

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number, ids, found, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            names = batch["doc_id"].fill_null(_NO_ID).to_numpy()
            for block in hash_blocks(batch["text"], NOT_ALPHANUMERIC):
                rows = np.diff(block.bounds)
                terms = block.hashes.view(np.int64)
                used = np.flatnonzero(np.append(wanted, 0)[np.searchsorted(wanted, terms)] == terms)
                found.append(np.stack([terms[used], np.repeat(np.arange(size, size + len(rows)), rows)[used]]))
                ids.append(np.stack([names[block.first_row : block.first_row + len(rows)], rows]))
                size += len(rows)
                if size >= SLICE_DOCS:
                    yield slice_lists(number, *np.concatenate(ids, axis=1), *np.concatenate(found, axis=1))
                    number, ids, found, size = number + 1, [], [], 0
        if size:
            yield slice_lists(number, *np.concatenate(ids, axis=1), *np.concatenate(found, axis=1))

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(invert, _INDEX)


def slice_lists(number: int, ids: np.ndarray, lengths: np.ndarray, terms: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """One slice's rows, from the place of every occurrence of a term."""
    order = np.lexsort((places, terms))
    terms, places = terms[order], places[order]
    entry = np.flatnonzero(np.append(True, (np.diff(terms) != 0) | (np.diff(places) != 0))[: len(terms)])
    counts, terms, places = np.diff(np.append(entry, len(order))), terms[entry], places[entry]
    first = np.flatnonzero(np.append(True, np.diff(terms) != 0)[: len(terms)])
    ends, sums = np.append(first, len(terms)), np.append(0, np.cumsum(counts))

    def column(values: np.ndarray, own: int) -> pa.Array:
        return pa.array(np.append(values, own).astype(np.int64))

    def lists(values: np.ndarray, own: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(ends.astype(np.int32) * 4), pa.py_buffer(values.astype("<u4"))]
        return pa.concat_arrays([pa.Array.from_buffers(pa.binary(), len(first), buffers), pa.array([own.astype("<i8").tobytes()])])

    return pa.RecordBatch.from_arrays(
        [
            column(np.full(len(first), number), number), pa.concat_arrays([pa.array(terms[first]), pa.nulls(1, pa.int64())]),
            column(np.diff(ends), np.count_nonzero(lengths)), column(np.diff(sums[ends]), lengths.sum()),
            lists(places, ids), lists(counts, lengths),
        ],
        ["slice", "term", "held", "total", "docs", "counts"],
    )


def query_terms(queries: DataFrame) -> DataFrame:
    """(query, term), once each, for queries (query, text)."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in hash_blocks(batch["text"], NOT_ALPHANUMERIC):
                rows = np.repeat(np.arange(len(block.bounds) - 1), np.diff(block.bounds)) + block.first_row
                yield pa.RecordBatch.from_arrays(
                    [batch["query"].take(pa.array(rows)), pa.array(block.hashes.view(np.int64))], ["query", "term"]
                )

    return queries.select("query", "text").mapInArrow(split, "query long, term long").distinct()


def contributions(weight: int, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """What a term adds to the scores of documents that hold it ``counts`` times, in whole numbers.

    ``sizes`` is each document's length in hundredths of the mean, a tenth of which counts for nothing.
    """
    return weight * (1_000_000_000 * counts // (1000 * counts + 8 * sizes))


def term_weight(documents: int, held: int) -> int:
    """The weight of a term that ``held`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1)))


def deal_terms(weights: dict[int, int], held: dict[int, int], terms: dict[int, list[int]]) -> dict[int, int]:
    """The owner of each term: rare terms come first, and the owners have about equally much to add."""
    uses = Counter(term for own in terms.values() for term in own)
    order = sorted(weights, key=lambda term: (held[term], term))
    work = np.cumsum([held[term] * uses[term] for term in order])
    return {term: int(done * OWNERS // (work[-1] + 1)) for term, done in zip(order, work.tolist(), strict=True)}


def search(spark: SparkSession, docs: DataFrame, queries: dict[int, list[int]], best: int) -> DataFrame:
    """(query, doc_id, score): candidates for the ``best`` documents of each query, given as lists of terms."""
    wanted = np.array(sorted({term for own in queries.values() for term in own}), np.int64)
    index = materialize(term_lists(docs, wanted), spark, "term-lists")
    totals = {row["term"]: (row["held"], row["total"]) for row in index.groupBy("term").agg(
        F.sum("held").alias("held"), F.sum("total").alias("total")).collect()}
    documents, words = totals.pop(None, (0, 0))
    held = {term: count for term, (count, _) in totals.items()}
    weights = {term: term_weight(documents, count) for term, count in held.items()}
    owners = deal_terms(weights, held, queries)

    def stage(owner: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        """Add what the owner's terms contribute to the scores that a slice's bundle brings along."""
        own = {query: [t for t in terms if owners.get(t) == owner] for query, terms in queries.items()}
        # No contribution reaches a million times the weight.
        rest = {query: sum(10**6 * weights[t] for t in terms if owners.get(t, 0) > owner) for query, terms in queries.items()}
        last = owner == OWNERS - 1

        def add(bundle: pa.Table, lists: pa.Table) -> pa.Table:
            carried = {row["query"]: row for row in bundle.to_pylist()}
            table = carried[None]
            lengths = np.frombuffer(table["scores"], "<i8")
            sizes, added = 10 + 90 * lengths * documents // max(words, 1), {}
            for term, places, counts in zip(*(lists[c].to_pylist() for c in ("term", "docs", "counts")), strict=True):
                places = np.frombuffer(places, "<u4")
                added[term] = places, contributions(weights[term], np.frombuffer(counts, "<u4").astype(np.int64), sizes[places])
            ids, rows = np.frombuffer(table["docs"], "<i8"), []
            for query, terms in own.items():
                scores = np.zeros(len(ids), np.int64)
                if query in carried:
                    scores[np.frombuffer(carried[query]["docs"], "<u4")] = np.frombuffer(carried[query]["scores"], "<i8")
                for term in terms:
                    if term in added:
                        scores[added[term][0]] += added[term][1]
                kept = np.flatnonzero(scores)
                if len(kept) > best:
                    least = np.partition(scores[kept], -best)[-best]
                    kept = kept[scores[kept] + rest[query] >= least]
                if last:
                    kept = kept[np.lexsort((ids[kept], -scores[kept]))[:best]]
                if len(kept):
                    places = ids[kept] if last else kept.astype("<u4")
                    rows.append((table["slice"], query, places.tobytes(), scores[kept].tobytes()))
            if not last:
                rows.append((table["slice"], None, table["docs"], table["scores"]))
            return pa.Table.from_pylist([dict(zip(_names(_BUNDLE), row, strict=True)) for row in rows], _BUNDLE_TYPES)

        return add

    dealt = spark.createDataFrame([*owners.items()], "term long, owner int")
    lists = index.join(F.broadcast(dealt), "term").select("slice", "term", "docs", "counts", "owner")
    bundles = index.where("term IS NULL").select("slice", "term", "docs", "counts").toDF(*_names(_BUNDLE))
    for owner in range(OWNERS):
        own = lists.where(F.col("owner") == owner).drop("owner")
        bundles = bundles.groupBy("slice").cogroup(own.groupBy("slice")).applyInArrow(stage(owner), _BUNDLE)
    return bundles.mapInArrow(_unpack, "query long, doc_id long, score long")


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


_BUNDLE_TYPES = pa.schema(dict(zip(_names(_BUNDLE), (pa.int64(), pa.int64(), pa.binary(), pa.binary()), strict=True)))


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, scores = (np.frombuffer(row[c], "<i8") for c in ("docs", "scores"))
            yield pa.RecordBatch.from_arrays([np.full(len(ids), row["query"]), ids, scores], ["query", "doc_id", "score"])


def rank_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, best: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): for each item, the ``best`` documents that its text finds.

    Only documents with a score above 0 count; equal scores go by ascending doc_id. Rows of ``items``
    with the same item_id are one item with the terms of all their texts. An item without terms, or
    whose terms no document holds, has no rows. Repeated documents are ranked as often as they occur.
    Missing ids count as one id that comes first.
    """
    queries = items.select(F.coalesce(F.col("item_id").cast("long"), F.lit(_NO_ID)).alias("query"), "text")
    passes = queries.select("query").distinct().count() // PASS_QUERIES + 1
    terms = materialize(query_terms(queries), spark, "query-terms")
    found = []
    for number in range(passes):
        block = terms.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == number).groupBy("query")
        lists = {row["query"]: row["terms"] for row in block.agg(F.collect_set("term").alias("terms")).collect()}
        found.append(search(spark, docs, lists, best))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select(
        F.nullif("query", F.lit(_NO_ID)).alias("item_id"), "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score"
    )
