"""The similarity join against a comparison of every key with every other."""

import random

import pytest
from pyspark.sql import functions as F

from tidemark.functions.similarity import indel_similarity, lcs_length, lcs_lengths
from tidemark.operators import aliases
from tidemark.operators.aliases import similar_keys


def _keys():
    """Made-up keys: edited copies, repeated letters, lengths from 0 on."""
    rng = random.Random(11)
    base = ["".join(rng.choices("abcd ", k=rng.randint(0, 24))) for _ in range(120)] + ["a" * k for k in range(12)]
    edited = []
    for key in base * 2:
        letters = list(key)
        for _ in range(rng.randint(0, 4)):
            at = rng.randint(0, len(letters))
            letters[at : at + rng.randint(0, 1)] = rng.choices("abcdé", k=rng.randint(0, 2))
        edited.append("".join(letters))
    return base, edited


@pytest.mark.parametrize("threshold", [100.0, 85.0, 200 / 3, 60.0, 30.0])
def test_no_similar_pair_is_missed(spark, threshold):
    one, other = _keys()
    frames = [spark.createDataFrame([(k,) for k in keys], "key string") for keys in (one, other)]
    found = {(r["key"], r["other"]) for r in similar_keys(*frames, threshold).collect()}
    assert found == {(a, b) for a in set(one) for b in set(other) if indel_similarity(a, b) >= threshold}


def test_few_pairs_are_scored(spark, monkeypatch):
    # Names of common words: nearly all share some bigram, few are alike.
    rng = random.Random(12)
    words = ["global", "gold", "growth", "grand", "trust", "fund", "energy", "general", "holding", "motors", "mining", "metals"]
    names = sorted({" ".join(sorted(rng.sample(words, 3))) + f" {rng.randint(0, 99)}" for _ in range(300)})
    keys = spark.createDataFrame([(n,) for n in names], "key string")
    monkeypatch.setattr(aliases, "name_similarity", lambda a, b: F.lit(100.0))
    pairs = similar_keys(keys, keys, 85.0).count()
    sharing = sum(bool({a[k : k + 2] for k in range(len(a) - 1)} & {b[k : k + 2] for k in range(len(b) - 1)}) for a in names for b in names)
    assert pairs < sharing / 5


def test_keys_compared_at_once_score_as_pairs_do():
    # Made-up keys on both sides of a machine word's 64 bits, some with a null character.
    rng = random.Random(13)
    ones, others = ([("".join(rng.choices(letters, k=size))) for size in (0, 3, 20, 63, 64, 65, 130) * 4] for letters in ("abcé\0 ", "abxé\0 "))
    found = lcs_lengths(ones, others)
    assert found.tolist() == [[lcs_length(a, b) for a in ones] for b in others]
