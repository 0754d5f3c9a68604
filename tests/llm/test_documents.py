"""Document operators against plain Python versions, on small rows with odd cases among them."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm.decontaminate import _matcher, benchmark_matches, edit_windows
from tidemark.llm.line_dedup import build_perfect_hash, drop_duplicate_lines, probe_perfect_hash
from tidemark.llm.ngram_join import Similarity, index_keys, near_duplicate_groups, size_bands
from tidemark.llm.packing import best_fit, pack_documents
from tidemark.llm.quality import judge_quality

FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
BLANKS = " \t\n\v\f\r"


def words(text):
    return re.findall(f"[^{BLANKS}]+", text or "")


@pytest.fixture(scope="module")
def corpus():
    """Texts with copies, near copies, repeats, an empty, a null and a very long one."""
    rng = random.Random(4)
    vocabulary = [f"w{k}" for k in range(400)]
    rows = []
    for doc in range(60):
        lines = [" ".join(rng.choices(vocabulary, k=12)) for _ in range(rng.randint(1, 8))]
        rows.append((doc, "\n".join(lines)))
    for doc in range(60, 90):
        text = words(rows[rng.randrange(20)][1])
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(len(text))] = "Edited"
        rows.append((doc, " ".join(text)))
    shared = "A line that  many documents hold"
    rows += [(doc, f"{rows[doc - 60][1]}\n {shared.upper() if doc % 2 else shared}\t\n") for doc in range(90, 100)]
    rows += [(100, None), (101, ""), (102, "one"), (103, "One"), (104, "a b c d"), (105, "é " * 30), (106, "x y z " * 9000)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame([(d, t, "en", "web", 1) for d, t in corpus], "doc_id long, text string, lang string, source string, n_words int")


def test_statistics_and_verdicts(docs, corpus, spark):
    found = {r["doc_id"]: r for r in judge_quality(spark, docs).collect()}
    assert len(found) == len(corpus)
    for doc, text in corpus:
        own, seen = words(text), set()
        windows = Counter(tuple(own[k : k + 8]) for k in range(len(own) - 7))
        repeated = {k + j for k in range(len(own) - 7) if windows[tuple(own[k : k + 8])] > 1 for j in range(8)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        doubles = len(lines) - len(set(lines))
        row = found[doc]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(own), sum(map(len, own)), doubles, len(repeated)), doc
        assert row["base_failed"] == (len(own) < 20 or 100 * len(repeated) > 30 * len(own))
        assert not (row["kept"] and row["base_failed"]) and not seen


def test_an_outlier_is_rejected_and_regular_texts_stay(spark):
    rng = random.Random(1)
    rows = [(d, " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(80)), "en", "a") for d in range(300)]
    rows.append((300, " ".join(w + "###$$$" for w in rows[0][1].split()), "en", "a"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r["doc_id"] for r in judge_quality(spark, docs).where("NOT kept").collect()} == {300}


def test_junk_that_fills_a_third_of_a_group_is_rejected(spark):
    rng = random.Random(2)
    rows = [(d, " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(80)), "en", "a") for d in range(600)]
    rows = [(d, " ".join(w + "###$$$" for w in text.split()) if d % 3 == 0 else text, *rest) for d, text, *rest in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r["doc_id"] for r in judge_quality(spark, docs).where("NOT kept").collect()} == set(range(0, 600, 3))


def test_repeated_lines_stay_in_the_first_document(spark, docs, corpus):
    held = defaultdict(set)
    for doc, text in corpus:
        for line in (text or "").split("\n"):
            held[line.strip(BLANKS).translate(FOLD)].add(doc)
    found = {r["doc_id"]: r for r in drop_duplicate_lines(spark, docs).collect()}
    for doc, text in corpus:
        lines = (text or "").split("\n")
        key = [line.strip(BLANKS).translate(FOLD) for line in lines]
        kept = [line for line, k in zip(lines, key) if len(k) < 10 or min(held[k]) == doc]
        assert (found[doc]["text"] or "", found[doc]["n_lines"]) == ("\n".join(kept), len(lines))


def test_documents_without_shared_lines_stay_whole(spark):
    rows = [(d, f"the only line of document {d}\nand another one, number {d}") for d in range(20)]
    found = drop_duplicate_lines(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["text"]) for r in found) == rows and not any(r["n_dropped"] for r in found)


def test_a_text_of_very_many_shared_lines(spark):
    # Every other line is shared; the cost must not grow with the square of their number.
    lines = [f"a line that is shared, number {k}" if k % 2 else f"own {{}} {k}" for k in range(120_000)]
    rows = [(d, "\n".join(lines).replace("{}", str(d))) for d in (1, 2)]
    found = {r["doc_id"]: r for r in drop_duplicate_lines(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1]["text"] == rows[0][1] and found[1]["n_dropped"] == 0
    assert found[2]["text"].split("\n") == rows[1][1].split("\n")[::2] and found[2]["n_dropped"] == 60_000


def test_perfect_hash_gives_every_key_its_own_place():
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 63, 5000).astype(np.uint64))
    sizes, bits, place = build_perfect_hash(keys)
    assert sorted(place) == list(range(len(keys)))
    assert (probe_perfect_hash(keys, sizes, bits) == place).all()


def _brute_force_groups(corpus):
    sets = {}
    for doc, text in corpus:
        own = words((text or "").translate(FOLD))
        sets[doc] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {doc: (len(sets[doc]), group[doc]) for doc in sets}


def test_near_duplicate_groups(spark, docs, corpus):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(spark, docs).collect()}
    assert found == _brute_force_groups(corpus)


def test_similar_sets_share_an_index_key():
    rng, rule, bands = np.random.default_rng(3), Similarity(), size_bands(10_000)
    for _ in range(1500):
        size = int(rng.integers(1, 120))
        one = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
        changes = int(rng.integers(0, rule.difference(len(one), len(one)) + 1))
        other = np.unique(np.r_[one[rng.permutation(len(one))[changes // 2 :]], rng.integers(0, 1 << 63, changes - changes // 2).astype(np.uint64)])
        both = len(np.intersect1d(one, other))
        if len(other) and 100 * both >= 80 * (len(one) + len(other) - both):
            assert len(np.intersect1d(index_keys(one, rule, bands), index_keys(other, rule, bands)))


def test_packing_is_gapless_and_tight(spark, docs, corpus):
    pieces, places = pack_documents(spark, docs, length=64)
    rows = pieces.join(places, ["row_id", "piece"]).toPandas().sort_values(["sequence_id", "offset"])
    before = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
    assert (before == rows["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= 64
    assert rows["doc_id"].nunique() == len(corpus)
    assert rows["sequence_id"].nunique() <= 1.05 * rows["length"].sum() / 64 + 1


def test_a_text_of_a_million_blanks_is_packed(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = " " * 1_000_000 + "x"
    pieces, _ = pack_documents(spark, spark.createDataFrame([(1, text)], "doc_id long, text string"))
    ids = b"".join(r["ids"] for r in pieces.orderBy("piece").collect())
    assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text).ids, 2]


def test_token_ids_equal_those_of_the_tokenizers_file(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["<|endoftext|>", "one  <|endoftext|>  two<|endoftext|><|endoftext|>\n", "no <|endoftext |> here", "é's 12 \n\n x"]
    pieces, _ = pack_documents(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in pieces.collect()}
    assert found == {k: [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for k, t in enumerate(texts)}


def test_best_fit_takes_the_tightest_open_sequence():
    sequence, offset = best_fit(np.array([6, 7, 3, 4]), 10)
    assert sequence.tolist() == [1, 0, 0, 1] and offset.tolist() == [0, 0, 7, 6]


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(6)
    text = [f"t{rng.randrange(300)}" for _ in range(4000)]
    items = [(k, " ".join(f"t{rng.randrange(300)}" for _ in range(30))) for k in range(40)] + [(90, None), (91, ""), (92, "two words")]
    rows = []
    for k in range(40):
        item = items[k][1].split()
        for _ in range(k % 4):
            item[rng.randrange(len(item))] = "changed"
        rows.append((k, " ".join([*text[k * 50 : k * 50 + 100], *item, *text[k * 50 + 100 : k * 50 + 150]]).upper()))
    rows += [(100, " ".join(text)), (101, None), (102, ""), (103, "Two, words!")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], m["item_id"]) for r in benchmark_matches(spark, docs, benchmark).collect() for m in r["matches"]}
    wanted = {(k, k) for k in range(40)} | {(103, 92)}
    assert found <= wanted and len(found) >= 0.95 * len(wanted)


def test_items_that_open_short_documents_are_found(spark):
    rng = random.Random(12)
    items = [(k, " ".join(f"t{rng.randrange(300)}" for _ in range(30))) for k in range(200)]
    docs = spark.createDataFrame([(k, f"{text} the end") for k, text in items], "doc_id long, text string").coalesce(1)
    found = benchmark_matches(spark, docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], m["item_id"], m["distance"]) for r in found for m in r["matches"]} == {(k, k, 0) for k, _ in items}


@pytest.mark.parametrize("place", ["start", "end", "spread", "anywhere"])
def test_every_copy_within_the_edit_bound_is_found(place):
    rng = random.Random(place)
    for size in [*range(1, 60), 150]:
        item, edits = list(range(1, size + 1)), size // 5
        at = {"start": range(edits), "end": range(size - edits, size), "spread": range(4, size, 5)}.get(place, rng.sample(range(size), edits))
        copy = [[w] for w in item]
        for k in at:
            copy[k] = rng.choice([[], [1000 + k], [item[k], 1000 + k]])
        before, copy = [2000 + k for k in range(rng.randrange(9))], [w for words in copy for w in words]
        # The rows before and after hold a part of the item that must not count.
        rows = [item[-2:], [*before, *copy], item[:2]]
        found = _matcher({7: np.array(item, np.uint64)})(np.array(sum(rows, []), np.uint64), np.cumsum([0, *map(len, rows)]))
        wanted = edit_windows(np.array(item), np.array(rows[1]))
        assert found[1, 7] == wanted and wanted[0] <= edits


def test_edit_windows_counts_word_edits():
    item, text = np.array([1, 2, 3, 4]), np.array([9, 1, 2, 7, 4, 9])
    assert edit_windows(item, text) == (1, 5)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert judge_quality(spark, none).count() == 0
    assert drop_duplicate_lines(spark, none).count() == 0
    assert near_duplicate_groups(spark, none).count() == 0
    assert benchmark_matches(spark, none, none.selectExpr("doc_id AS item_id", "text")).count() == 0
    pieces, places = pack_documents(spark, none)
    assert pieces.count() == places.count() == 0
    assert hashlib.sha256(b"").hexdigest()
