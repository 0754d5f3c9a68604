"""Find benchmark items inside documents, edited copies included.

Words are compared, not characters. An item is cut into one piece more than it may have edits, so at
least one piece stands unedited in every copy within the bound: no copy is missed. The pieces' hashes
are looked up at every word of a document, and the exact edit distance around each hit confirms or
rejects it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import NOT_ALPHANUMERIC, hash_blocks, shingle_hashes

#: Items compared per pass over the documents; more items take more passes.
BLOCK_ITEMS = 100_000
#: The most edits per hundred words of an item.
MAX_EDIT_PERCENT = 20
#: Words of text whose edit distances are computed at once.
WINDOW_WORDS = 1 << 18


def edit_windows(item: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least number of word edits that turn ``item`` into a stretch of ``text``, and its end.

    Both may hold many items and texts, one per row.
    """
    steps = np.arange(text.shape[-1] + 1)
    before = np.zeros((*text.shape[:-1], len(steps)), np.int64)
    for k in range(item.shape[-1]):
        row = np.empty_like(before)
        row[..., 0] = k + 1
        row[..., 1:] = np.minimum(before[..., :-1] + (text != item[..., k, None]), before[..., 1:] + 1)
        # An insertion costs one more than the cell on the left: a running minimum.
        before = np.minimum.accumulate(row - steps, axis=-1) + steps
    return before.min(-1), before.argmin(-1)


def _items(rows: list) -> dict[int, np.ndarray]:
    column = pa.array([r["item"] for r in rows], pa.string())
    return {
        rows[block.first_row + k]["item_id"]: block.hashes[a:b]
        for block in hash_blocks(column, NOT_ALPHANUMERIC)
        for k, (a, b) in enumerate(zip(block.bounds[:-1], block.bounds[1:], strict=True)) if b > a
    }


def _pieces(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The item, first word and end of every piece of items with ``sizes`` words."""
    parts = sizes * MAX_EDIT_PERCENT // 100 + 1
    item = np.repeat(np.arange(len(sizes)), parts)
    turn = np.arange(len(item)) - np.repeat(np.cumsum(parts) - parts, parts)
    return item, turn * sizes[item] // parts[item], (turn + 1) * sizes[item] // parts[item]


def _matcher(items: dict[int, np.ndarray]):
    """A function from the words of one block of rows to their (row, item_id): (distance, end)."""
    names, sizes = list(items), np.array([len(words) for words in items.values()], np.int64)
    every, first = np.concatenate([np.zeros(0, np.uint64), *items.values()]), np.cumsum(sizes) - sizes
    owner, begin, end = _pieces(sizes)
    tables = []
    for length in np.unique(end - begin).tolist():
        which = np.flatnonzero(end - begin == length)
        keys = shingle_hashes(every, length)[first[owner[which]] + begin[which]]
        order = np.argsort(keys)
        tables.append((length, keys[order], owner[which][order], begin[which][order]))

    def candidates(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Row, item and place of all hits; a place is as many neighbouring starts as edits allow."""
        found = [np.zeros((3, 0), np.int64)]
        for length, keys, owners, offsets in tables:
            runs = shingle_hashes(words, length)
            low = np.searchsorted(keys, runs)
            at = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == runs)
            count = np.searchsorted(keys, runs[at], "right") - low[at]
            piece = np.repeat(low[at] - np.cumsum(count) + count, count) + np.arange(count.sum())
            start, item = np.repeat(at, count), owners[piece]
            place = (start - offsets[piece]) // (sizes[item] * MAX_EDIT_PERCENT // 100 + 1)
            found.append(np.unique([np.searchsorted(bounds, start, "right") - 1, item, place], axis=1))
        return np.unique(np.concatenate(found, axis=1), axis=1)

    def match(words: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], tuple[int, int]]:
        best: dict[tuple[int, int], tuple[int, int]] = {}
        rows, found, places = candidates(words, bounds)
        for size in np.unique(sizes[found]).tolist():
            edits, here = size * MAX_EDIT_PERCENT // 100, np.flatnonzero(sizes[found] == size)
            span = np.arange(size + 3 * edits)
            for part in np.array_split(here, len(here) * len(span) // WINDOW_WORDS + 1):
                row, item = rows[part], found[part]
                start = places[part] * (edits + 1) - edits
                at = start[:, None] + span
                inside = (at >= bounds[row][:, None]) & (at < bounds[row + 1][:, None])
                text = np.where(inside, words.take(at, mode="clip"), np.uint64(0))
                distance, stop = edit_windows(every[first[item][:, None] + np.arange(size)], text)
                for k in np.flatnonzero(distance <= edits).tolist():
                    key = int(row[k]), names[item[k]]
                    match = int(distance[k]), int(start[k] + stop[k] - bounds[row[k]])
                    best[key] = min(best.get(key, match), match)
        return best

    return match


def benchmark_matches(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` plus ``matches``: the benchmark items found in each text.

    A match is (item_id, distance, end_word): the fewest word edits between the item and a stretch
    of the text, and where that stretch ends. An item matches from one edit in five words down.
    Case and punctuation don't count. Items of fewer than four words must occur as they are. A null
    or empty text or item matches nothing; repeated rows are each compared. The benchmark is a
    query set: it is read in blocks of ``BLOCK_ITEMS``, and each block is compared with all texts.
    """
    kind = "array<struct<item_id:bigint,distance:int,end_word:int>>"
    out = docs.withColumn("matches", F.array().cast(kind))
    queries = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", F.lower("text").alias("item"))
    blocks = queries.count() // BLOCK_ITEMS + 1
    for number in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).collect()
        shared = spark.sparkContext.broadcast(_items(block))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            match = _matcher(shared.value)
            for batch in batches:
                rows: list[list[dict]] = [list(x) for x in batch["matches"].to_pylist()]
                for part in hash_blocks(batch["_lower"], NOT_ALPHANUMERIC):
                    for (row, item), (distance, end) in match(part.hashes, part.bounds).items():
                        rows[part.first_row + row].append({"item_id": item, "distance": distance, "end_word": end})
                names = [n for n in batch.schema.names if n not in ("matches", "_lower")]
                found = pa.array(rows, batch.schema.field("matches").type)
                yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), found], [*names, "matches"])

        out = out.withColumn("_lower", F.lower("text")).mapInArrow(search, out.schema)
    return out
