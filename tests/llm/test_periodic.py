"""Runs of repeated words against a search over all starts and periods."""

import random

import numpy as np
import pytest

from tidemark.llm.periodic import RunRule, find_runs, repeated_stretches


def brute_force(words, rule):
    """Every run, from its definition: for each period, the longest stretches on which it holds."""
    runs, n = {}, len(words)
    for period in range(1, n // rule.min_repeats + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(rule.min_words, rule.min_repeats * period):
                # The smallest period of a stretch comes first.
                if not any(s <= start and end <= s + length for (s, length), p in runs.items() if period % p == 0):
                    runs[start, end - start] = period
            start = end - period + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


@pytest.mark.parametrize("rule", [RunRule(), RunRule(2, 2), RunRule(9, 3)])
def test_runs_of_random_words(rule):
    rng = random.Random(7)
    texts = [[rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randint(0, 60))] for _ in range(400)]
    for text in texts[::3]:
        period = rng.randint(1, 9)
        text += [text[-period:], [0]][len(text) < period] * rng.randint(1, 6)
    bounds = np.append(0, np.cumsum([len(t) for t in texts]))
    found = find_runs(np.array([w for t in texts for w in t], np.uint64), bounds, rule)
    for k, text in enumerate(texts):
        assert [tuple(run[1:]) for run in found.tolist() if run[0] == k] == brute_force(text, rule), text


def test_texts_with_odd_rows(spark):
    long = " ".join(f"w{k % 7}" for k in range(200_000))
    rows = [
        (1, None), (2, ""), (3, " \n\t"), (4, "a a a a a"), (5, "\n so  so so so\tso so good"), (5, "é b é b é b é b c"),
        (6, long), (None, "x y x y x y x y"), (7, "No no No no No no No no"),
    ]
    docs = spark.createDataFrame([(d, t, 0, "x") for d, t in rows], "doc_id long, text string, runs int, collapsed string")
    found = [(r["doc_id"], r["n_words"], [tuple(run) for run in r["runs"]], r["collapsed"]) for r in repeated_stretches(docs).collect()]
    assert sorted(found, key=str) == sorted([
        (1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), (4, 5, [], "a a a a a"), (5, 7, [(0, 6, 1)], "so good"),
        (5, 9, [(0, 8, 2)], "é b c"), (6, 200_000, [(0, 200_000, 7)], "w0 w1 w2 w3 w4 w5 w6"), (None, 8, [(0, 8, 2)], "x y"),
        (7, 8, [(0, 8, 2)], "No no"),
    ], key=str)
    assert repeated_stretches(docs.where("doc_id = 99")).collect() == []
