"""Find stretches of a text that repeat the same words over and over, whatever their period.

Suffixes of a text are sorted, and the classes of suffixes that begin alike are united by falling length
of what they share, as Kruskal's algorithm unites trees. A class keeps its positions in order. Two
positions that become neighbours in a class repeat the words between them if they share more than lies
between them: such a pair seeds a run. Every run has one seed at its start, so none is found twice.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.words import WordBlock, hash_blocks, shingle_hashes


@dataclass(frozen=True)
class RunRule:
    """What counts as a run: its least number of words, and of times that its period fits into it."""

    min_words: int = 6
    min_repeats: int = 4

    def shared(self, period: int) -> int:
        """The words that two suffixes must share if a run of this period begins at both."""
        return max(self.min_words - period, (self.min_repeats - 1) * period, 1)

    def least_shared(self) -> int:
        return min(self.shared(period) for period in range(1, self.min_words + 1))


def suffix_ranks(words: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Ranks of the stretches of 1, 2, 4, ... words from each position on; the last ones are all different.

    ``bounds`` cuts ``words`` into texts. A text's positions rank after those of earlier texts, and a
    stretch that the text's end cuts short ranks before longer ones.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    last, n = bounds[text + 1], len(words)
    _, number = np.unique(words, return_inverse=True)
    active, key, step = np.arange(n), text * (number.max(initial=0) + 1) + number, 1
    rank, levels = np.zeros(n, np.int64), []
    while True:
        order = np.argsort(key, kind="stable")
        active, key = active[order], key[order]
        group = rank[active]
        at, places = np.flatnonzero(np.r_[True, np.diff(key) != 0]), np.arange(len(key))
        old = np.flatnonzero(np.r_[True, np.diff(group) != 0])
        sizes = np.diff(np.r_[at, len(key)])
        first = np.repeat(at, sizes) - np.repeat(old, np.diff(np.r_[old, len(key)]))
        rank = rank.copy()
        rank[active] = group + first[places]
        levels.append(rank)
        active = active[np.repeat(sizes > 1, sizes)]
        if not len(active):
            return levels
        following = active + step
        inside = following < last[active]
        key = rank[active] * (n + 1) + np.where(inside, rank[np.minimum(following, n - 1)] + 1, 0)
        step *= 2


def shared_words(levels: list[np.ndarray], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``one`` and ``other`` have in common from their start."""
    shared = np.zeros(len(one), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        rank = np.append(levels[k], -1)
        shared += (rank[one + shared] == rank[other + shared]).astype(np.int64) << k
    return shared


def seeds(one: list[int], other: list[int], shared: list[int], rule: RunRule) -> Iterator[tuple[int, int, int]]:
    """(position, words, period) where positions become neighbours that share enough for a run.

    ``one`` and ``other`` are suffixes next to each other in sorted order, by falling number of
    ``shared`` words.
    """
    owner: dict[int, list[int]] = {}
    for a, b, common in zip(one, other, shared, strict=True):
        small, large = owner.get(a) or [a], owner.get(b) or [b]
        if len(small) > len(large):
            small, large = large, small
        for position in small:
            insort(large, position)
            owner[position] = large
        owner[a] = owner[b] = large
        moved = set(small) if len(small) > 1 else small
        for position in small:
            at = bisect_left(large, position)
            for left, right in ((at - 1, at), (at, at + 1)):
                if left < 0 or right == len(large) or (large[left] in moved and large[right] in moved):
                    continue
                period = large[right] - large[left]
                if common >= rule.shared(period):
                    yield large[left], common + period, period


def find_runs(words: np.ndarray, bounds: np.ndarray, rule: RunRule) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, in that order; ``start`` counts from the text's first word."""
    least, sizes = rule.least_shared(), np.diff(bounds)
    repeats = np.zeros(len(sizes), bool)
    for k in np.flatnonzero(sizes > least):
        stretches = np.sort(shingle_hashes(words[bounds[k] : bounds[k + 1]], least))
        repeats[k] = (stretches[1:] == stretches[:-1]).any()
    texts = np.flatnonzero(repeats)
    if not len(texts):
        return np.zeros((0, 4), np.int64)
    words = words[np.repeat(repeats, sizes)]
    starts = np.append(0, np.cumsum(sizes[texts]))
    levels = suffix_ranks(words, starts)
    order = np.argsort(levels[-1])
    one, other = order[:-1], order[1:]
    shared = shared_words(levels, one, other)
    edges = np.flatnonzero(shared >= least)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    found = list(seeds(one[edges].tolist(), other[edges].tolist(), shared[edges].tolist(), rule))
    start, length, period = np.array(found, np.int64).reshape(-1, 3).T
    text = np.searchsorted(starts, start, "right") - 1
    # A run whose period also holds one word earlier has its seed there.
    first = (start == starts[text]) | (words[start - 1] != words[start - 1 + period])
    runs = np.stack([texts[text], start - starts[text], length, period], axis=1)[first]
    return runs[np.lexsort(runs.T[::-1])]


def collapsed_texts(block: WordBlock, runs: np.ndarray) -> pa.Array:
    """Each text's words joined by one space, of every run only the first period."""
    begin = block.bounds[runs[:, 0]] + runs[:, 1]
    change = np.zeros(len(block.starts) + 1, np.int64)
    np.add.at(change, begin + runs[:, 3], 1)
    np.add.at(change, begin + runs[:, 2], -1)
    kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
    sizes = block.ends[kept] - block.starts[kept] + 1
    ends = np.append(0, np.cumsum(sizes))
    source = np.arange(ends[-1]) + np.repeat(block.starts[kept] - ends[:-1], sizes)
    data = np.append(block.data, np.uint8(0x20))[source]
    data[ends[1:] - 1] = 0x20
    cuts = ends[np.searchsorted(kept, block.bounds)]
    texts = [data[a : max(a, b - 1)].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
    return pa.array(texts, pa.binary()).cast(pa.string())


def repeated_stretches(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every row of ``docs``.

    Words are what stands between white space. A run is a stretch of words that repeats with a smallest
    period, is as long as ``rule`` asks, and cannot grow in either direction; ``runs`` lists start, length
    and period in words, by start and then period. ``collapsed`` is the text with one period of every run,
    its words joined by single spaces. A null or empty text has no runs and collapses to an empty one.
    Rows are judged one by one, so repeated rows and missing ids change nothing; other columns are left out.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in hash_blocks(batch["text"], fold=False):
                rows = len(block.bounds) - 1
                runs = find_runs(block.hashes, block.bounds, rule)
                ends = np.searchsorted(runs[:, 0], np.arange(rows + 1)).astype(np.int32)
                fields = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(block.first_row, rows), pa.array(np.diff(block.bounds)),
                        pa.ListArray.from_arrays(pa.array(ends), fields), collapsed_texts(block, runs),
                    ],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )

    runs = "array<struct<start: long, length: long, period: long>>"
    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(
        scan, f"doc_id long, n_words long, runs {runs}, collapsed string"
    )
