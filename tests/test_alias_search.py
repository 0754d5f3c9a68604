"""The alias matcher against Python's own search."""

import random

import pyarrow as pa

from tidemark.operators.aliases import _anchored, _word_grams, substring_matches


def test_matches_equal_a_plain_search(spark):
    # Made-up texts and aliases, among them an empty one, repeated rows and a very long text.
    rng = random.Random(2)

    def text(size):
        return "".join(rng.choices("abcAB ", k=size))

    texts = [(k, text(rng.randint(0, 40)), text(rng.randint(0, 40)) if k % 3 else None) for k in range(200)]
    texts += [texts[1], (900, text(50_000), None), (901, None, None)]
    texts += [(902, "\U0001f600 漢字\nÉTÉ", None)]
    names = sorted({text(rng.randint(1, 6)) for _ in range(60)} | {"", "zebra", text(12), "\U0001f600", "字\nété", "漢字\n"})
    found = substring_matches(
        spark.createDataFrame(texts, "id int, title string, body string"),
        spark.createDataFrame([(n,) for n in names], "alias string"), ["title", "body"],
    ).select("id", "alias").collect()
    expected = [(k, n) for k, a, b in texts for n in names if n.lower() in (a or "").lower() or n.lower() in (b or "").lower()]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_no_aliases_and_no_texts(spark):
    texts = spark.createDataFrame([(1, "a text")], "id int, title string")
    aliases = spark.createDataFrame([("a",)], "alias string")
    assert substring_matches(texts, aliases.where("alias = 'x'"), ["title"]).collect() == []
    assert substring_matches(texts.where("id = 2"), aliases, ["title"]).collect() == []


def test_few_aliases_share_the_gram_they_are_found_by(spark):
    # Made-up names of the same ten syllables: three letters of one occur in hundreds of others.
    names = {"".join(random.Random(k).choices(["ba", "ko", "ri", "ta", "mu", "se", "lo", "vi", "da", "ne"], k=6)) for k in range(2000)}
    anchored = _anchored(spark.createDataFrame([(n,) for n in names], "alias string"))
    assert anchored.count() == len(names)
    assert anchored.select("_gram").distinct().count() > len(names) * 0.8


def test_a_word_is_read_once_however_often_it_occurs():
    read = []
    texts = pa.array(["horizon motors rise as horizon motors gain"] * 500)

    def wanted(sizes, length, hashes):
        read.append(len(hashes))
        return length == 6

    rows, grams, *_ = _word_grams(texts, wanted)
    assert sum(read) < 10 * len(texts[0].as_py())
    # Two grams of six bytes in "horizon" and one in "motors", each at two places of every text.
    assert len(rows) == 500 * 6 and len(set(grams.tolist())) == 3
