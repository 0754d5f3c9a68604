"""Drop lines that other documents hold too, by probing a sharded minimal perfect hash.

The distinct lines found in several documents are cut into shards by their hash. Each shard becomes
one row of arrays: the bit levels of a minimal perfect hash, and at a line's place its fingerprint,
the number of documents that hold it and the smallest of their ids. Documents send the packed
hashes of their lines to the shards and get back the positions of the lines to drop; line texts are
never shuffled or joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import hash_blocks, mix
from tidemark.storage import materialize

#: Lines of one shard, and the parts into which a shard's probes are dealt: a line that a third of
#: all documents hold sends its probes to as many tasks.
SHARD_LINES = 1 << 18
PROBE_PARTS = 16
_BITS_PER_KEY = 2


def line_hashes(column: pa.Array, min_chars: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, line number and hash of every stripped, lower-cased line of ``min_chars`` or more."""
    for block in hash_blocks(column):
        if not len(block.starts):
            continue
        breaks = np.flatnonzero(block.data == 10)
        row = np.repeat(np.arange(len(block.bounds) - 1), np.diff(block.bounds))
        line = np.searchsorted(breaks, block.starts)
        first = np.flatnonzero(np.r_[True, (np.diff(line) > 0) | (np.diff(row) > 0)])
        last = np.r_[first[1:], len(line)] - 1
        starts, ends, row = block.starts[first], block.ends[last], row[first]
        chars = np.r_[0, np.cumsum((block.data & 0xC0) != 0x80)]
        long = chars[ends] - chars[starts] >= min_chars
        starts, ends, row = starts[long], ends[long], row[long]
        number = line[first][long] - np.searchsorted(breaks, block.offsets[row])
        yield block.first_row + row, number, block.span_hashes(starts, ends)


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)


def build_perfect_hash(keys: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Level sizes, the bits of all levels, and the place of each distinct key in 0 ... n - 1.

    A key takes the bit it hashes to if no other key does; the rest go on to the next level. A
    key's place is the number of set bits before its own.
    """
    sizes, levels, left = [], [], np.arange(len(keys))
    at = np.zeros(len(keys), np.int64)
    while len(left):
        size = _BITS_PER_KEY * len(left)
        spot = _place(keys[left], len(sizes), size)
        alone = np.bincount(spot, minlength=size) == 1
        settled = alone[spot]
        at[left[settled]] = sum(sizes) + spot[settled]
        sizes.append(size)
        levels.append(alone)
        left = left[~settled]
    bits = np.concatenate(levels) if levels else np.zeros(0, bool)
    return sizes, bits, (np.cumsum(bits) - 1)[at]


def probe_perfect_hash(keys: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The place of each key, or -1 where it certainly has none."""
    ranks, out, left, base = np.cumsum(bits) - 1, np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, size in enumerate(sizes):
        at = base + _place(keys[left], level, size)
        out[left[bits[at]]] = ranks[at[bits[at]]]
        left = left[~bits[at]]
        base += size
    return out


_INDEX = "shard long, part int, sizes array<long>, bits binary, prints binary, counts binary, keepers binary"


def build_shards(lines: DataFrame, shards: int) -> DataFrame:
    """One row of arrays per shard and part, from (line, documents, keeper) with distinct lines."""

    def build(table: pa.Table) -> pa.Table:
        keys = table["line"].to_numpy().view(np.uint64)
        sizes, bits, place = build_perfect_hash(keys)
        order = np.argsort(place)
        arrays = [np.packbits(bits), keys[order]]
        arrays += [table[c].to_numpy()[order] for c in ("documents", "keeper")]
        row = {"shard": table["shard"][0].as_py(), "sizes": sizes}
        row |= dict(zip(("bits", "prints", "counts", "keepers"), (a.tobytes() for a in arrays), strict=True))
        return pa.Table.from_pylist([row | {"part": p} for p in range(PROBE_PARTS)], schema=_arrow_index())

    shard = F.pmod("line", F.lit(shards)).alias("shard")
    return lines.select(shard, "line", "documents", "keeper").groupBy("shard").applyInArrow(build, _INDEX)


def _arrow_index() -> pa.Schema:
    kinds = {"shard": pa.int64(), "part": pa.int32(), "sizes": pa.list_(pa.int64())}
    return pa.schema([*kinds.items(), *((c, pa.binary()) for c in ("bits", "prints", "counts", "keepers"))])


def duplicate_lines(spark: SparkSession, docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """(doc_id, text_id, dropped): the numbers of the lines each document loses."""
    source = docs.where("doc_id IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_id"), "text")

    def list_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for row, _, line in line_hashes(batch["text"], min_chars):
                pairs = np.unique(np.stack([ids[row], line.view(np.int64)]), axis=1) if len(row) else np.zeros((2, 0), np.int64)
                yield pa.RecordBatch.from_arrays([pairs[1], pairs[0]], ["line", "doc_id"])

    held = source.mapInArrow(list_lines, "line long, doc_id long").groupBy("line")
    held = held.agg(F.count("*").alias("documents"), F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"))
    shared = materialize(held.where("keeper < last").drop("last"), spark, "shared-lines")
    shards = shared.count() // SHARD_LINES + 1
    index = materialize(build_shards(shared, shards), spark, "line-shards")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The probes of a batch, packed by shard; the part changes from batch to batch."""
        for number, batch in enumerate(batches):
            ids, texts = batch["doc_id"].to_numpy(), batch["text_id"].to_numpy()
            for turn, (row, at, line) in enumerate(line_hashes(batch["text"], min_chars)):
                shard = line.view(np.int64) % shards
                order = np.argsort(shard, kind="stable")
                names, first = np.unique(shard[order], return_index=True)
                groups = np.split(order, first[1:]) if len(names) else []
                packed = [np.stack([line[g].view(np.int64), ids[row[g]], texts[row[g]], at[g]]).tobytes() for g in groups]
                part = (number + turn + int(ids[0])) % PROBE_PARTS
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64()), pa.array([part] * len(names), pa.int32()), pa.array(packed, pa.binary())],
                    ["shard", "part", "probes"],
                )

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each shard's arrays come first, then the probes sent to it; a shard without lines has none."""
        here = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["probes"] is None:
                    bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(row["sizes"])).astype(bool)
                    sizes, prints = row["sizes"], np.frombuffer(row["prints"], np.uint64)
                    counts, keepers = (np.frombuffer(row[c], np.int64) for c in ("counts", "keepers"))
                    here = (row["shard"], row["part"])
                    continue
                if here != (row["shard"], row["part"]):
                    continue
                line, doc, text, at = np.frombuffer(row["probes"], np.int64).reshape(4, -1)
                place = probe_perfect_hash(line.view(np.uint64), sizes, bits)
                drop = (place >= 0) & (prints[place] == line.view(np.uint64)) & (counts[place] > 1) & (keepers[place] != doc)
                yield pa.RecordBatch.from_arrays(
                    [doc[drop], text[drop], at[drop].astype(np.int32)], ["doc_id", "text_id", "line_no"]
                )

    probes = source.mapInArrow(pack, "shard long, part int, probes binary")
    both = index.unionByName(probes, allowMissingColumns=True).repartition("shard", "part")
    both = both.sortWithinPartitions("shard", "part", F.col("probes").isNotNull())
    dropped = both.mapInArrow(probe, "doc_id long, text_id long, line_no int")
    return dropped.groupBy("doc_id", "text_id").agg(F.collect_set("line_no").alias("dropped"))


def drop_duplicate_lines(spark: SparkSession, docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, plus n_lines and n_dropped.

    Lines are compared without white space at the ends and with A-Z lower-cased. A line of at
    least ``min_chars`` code points that several documents hold stays only in the one with the
    smallest doc_id. A null text counts as one empty line. A row without doc_id keeps all its
    lines and does not count as a holder; other columns pass through, but for any named
    n_lines or n_dropped.
    """
    docs = docs.drop("n_lines", "n_dropped")
    lines = duplicate_lines(spark, docs, min_chars).select(
        F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text"), F.col("dropped").alias("_dropped")
    )
    joined = docs.join(lines, (F.col("doc_id") == F.col("_doc")) & (F.xxhash64("text") == F.col("_text")), "left")
    joined = joined.withColumn("_lines", F.split(F.coalesce("text", F.lit("")), "\n"))
    places = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_dropped"))
    kept = F.array_join(F.transform(places, lambda i: F.get("_lines", i)), "\n")
    return joined.select(
        *(F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(kept).alias(c) if c == "text" else F.col(c) for c in docs.columns),
        F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
