"""Rankings against a plain scoring of every document."""

import math
import random
import re
from collections import Counter

import pytest

from tidemark.llm import ranked_search
from tidemark.llm.ranked_search import rank_documents

FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(FOLD))


def brute_force(docs, items, best):
    own = [(doc, Counter(terms(text))) for doc, text in docs]
    filled = [counts for _, counts in own if counts]
    number, total, found = len(filled), sum(sum(c.values()) for c in filled), []
    held = Counter(term for counts in filled for term in counts)
    for item in {i for i, _ in items}:
        wanted, scores = {t for i, text in items if i == item for t in terms(text)} & set(held), []
        for doc, counts in own:
            size = 10 + 90 * sum(counts.values()) * number // total
            score = sum(
                math.floor(1000 * math.log((2 * number + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * size))
                for t in wanted & set(counts)
            )
            scores.append((-score, doc is not None, doc or 0, doc))
        scores = [(doc, -score) for score, _, _, doc in sorted(scores) if score][:best]
        found += [(item, rank, *pair) for rank, pair in enumerate(scores, 1)]
    return sorted(found, key=str)


@pytest.fixture
def corpus():
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(300)] + ["Été", "漢字", "A1"]

    def text(size):
        return rng.choice([" ", ", ", "\n"]).join(vocabulary[min(int(rng.expovariate(0.02)), 302)] for _ in range(size))

    docs = [(k, text(rng.randint(1, 60))) for k in range(400)]
    items = [(k, text(rng.randint(1, 25))) for k in range(12)] + [(3, "w250 w251"), (3, "w250 w251"), (None, "w1 w200")]
    # Copies tie; one document repeats whole; some rows are empty, very long or without an id.
    docs += [(k, docs[k % 3][1].upper()) for k in range(400, 430)] + [docs[7], (None, docs[8][1])]
    docs += [(500, None), (501, ""), (502, " ,. "), (503, "w9 " * 60_000)]
    return docs, items + [(90, None), (91, "!"), (92, "nowhere")]


@pytest.mark.parametrize("slice_docs, queries", [(1 << 14, 1 << 10), (50, 5)])
def test_rankings_equal_a_plain_scoring(spark, corpus, monkeypatch, slice_docs, queries):
    monkeypatch.setattr(ranked_search, "SLICE_DOCS", slice_docs)
    monkeypatch.setattr(ranked_search, "PASS_QUERIES", queries)
    docs, items = (spark.createDataFrame([(*row, 1) for row in rows], f"{name} long, text string, query int")
                   for rows, name in zip(corpus, ("doc_id", "item_id")))
    found = rank_documents(spark, docs.repartition(3), items).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(*corpus, 10)


def test_empty_tables(spark, corpus):
    docs = spark.createDataFrame(corpus[0], "doc_id long, text string")
    items = spark.createDataFrame(corpus[1], "item_id long, text string")
    assert rank_documents(spark, docs.where("doc_id = -1"), items).collect() == []
    assert rank_documents(spark, docs, items.where("item_id = -1")).collect() == []
