"""Indel similarity of token-sort keys: ``200 * LCS(a, b) / (len(a) + len(b))``.

The longest common subsequence is computed with the bit-parallel recurrence of Allison-Dix /
Hyyrö: one machine-word step per character of ``b``, so a pair costs O(len(b)) big-integer
operations. A column of pairs is scored one by one, two lists of keys all at once: then each step
takes one character of every key on one side, against all keys of the other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.shipping import ship_by_value

ship_by_value(__name__)


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of the characters of ``a`` and ``b``."""
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - v.bit_count()


def indel_similarity(a: str | None, b: str | None) -> float | None:
    """Similarity 0..100; 100 when both are empty, null when either is null."""
    if a is None or b is None:
        return None
    total = len(a) + len(b)
    if total == 0:
        return 100.0
    return 200.0 * lcs_length(a, b) / total


def _letters(keys: list[str]) -> np.ndarray:
    """The keys' code points plus one, a row for each key, with 0 after its end."""
    sizes = np.array([len(key) for key in keys], np.int64)
    letters = np.array(keys, f"U{max(1, sizes.max(initial=0))}").view(np.uint32).reshape(len(keys), -1).astype(np.int64)
    return np.where(np.arange(letters.shape[1]) < sizes[:, None], letters + 1, 0)


def lcs_lengths(ones: list[str], others: list[str]) -> np.ndarray:
    """``lcs_length`` of every key of ``others`` (rows) with every key of ``ones`` (columns)."""
    own, letters = _letters(ones), _letters(others)
    alphabet = np.unique(own)
    alphabet = alphabet[alphabet > 0]
    words = -(-own.shape[1] // 64)
    # The last row has no bits: it stands for letters that no key of ``ones`` has, and for the end of a key.
    masks = np.zeros((words, len(alphabet) + 1, len(ones)), np.uint64)
    for i in range(own.shape[1]):
        held = np.flatnonzero(own[:, i])
        masks[i // 64, np.searchsorted(alphabet, own[held, i]), held] |= np.uint64(1 << i % 64)
    places = np.searchsorted(alphabet, letters)
    known = np.append(alphabet, -1)[places] == letters
    steps = np.where(known, places, len(alphabet)).T.copy()
    state = np.full((words, len(others), len(ones)), ~np.uint64(0))
    hits, total = np.empty_like(state[0]), np.empty_like(state[0])
    for step in steps:
        carry = None
        for w in range(words):
            v = state[w]
            np.take(masks[w], step, axis=0, out=hits, mode="clip")
            np.bitwise_and(hits, v, out=hits)
            np.add(v, hits, out=total)
            if words > 1:
                over = total < v
                if carry is not None:
                    total += carry
                    over |= total < carry
                carry = over
            np.bitwise_xor(v, hits, out=v)
            np.bitwise_or(v, total, out=v)
    return np.bitwise_count(~state).sum(axis=0, dtype=np.int64)


@F.pandas_udf(T.DoubleType())
def _indel_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([indel_similarity(x, y) for x, y in zip(a, b)], dtype="float64")


def name_similarity(a: Column, b: Column) -> Column:
    """Indel similarity of two (already normalised) strings as a double column."""
    return _indel_udf(a, b)


def can_reach(len_a: Column, len_b: Column, threshold: float) -> Column:
    """Lossless length bound: a pair can only score ``>= threshold`` if this holds."""
    # The small term keeps pairs that reach the threshold exactly, whatever rounding does.
    return F.lit(200.0) * F.least(len_a, len_b) + 1e-6 >= F.lit(threshold) * (len_a + len_b)
