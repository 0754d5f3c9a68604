"""Name cleaning, token-sort keys, Indel similarity, fuzzy matching and stamp parsing."""

import datetime as dt
import random

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tidemark.functions.similarity import indel_similarity, lcs_length
from tidemark.functions.text import clean_org_name, rfc822_date, token_sort_key
from tidemark.operators.aliases import alias_dictionary, best_fuzzy_alias, substring_matches


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["out"] for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


def test_clean_org_name(spark):
    cases = {
        "Acme, Inc.": "Acme,",
        "shop.com LLC": "shopcom",
        "Inc.": "",
        "Horizon Motors Inc.": "Horizon",
        "Quantrix Systems Inc": "Quantrix Systems",
        "Novalith  Semiconductor corp.": "Novalith  Semiconductor",
        "\tTabbed Ltd\t": "Tabbed",
        "Café Incorporated": "Café",
        "IncaGold": "IncaGold",
        "ÉtoileInc": "ÉtoileInc",
        "Smith & Sons Corporation": "Smith & Sons",
        None: None,
    }
    assert _apply(spark, clean_org_name, list(cases)) == list(cases.values())


def test_token_sort_key(spark):
    cases = {"S&P 500": "500 s&p", "  Broad   Market 500 ": "500 broad market",
             "Zeta alpha": "alpha zeta", "": ""}
    assert _apply(spark, token_sort_key, list(cases)) == list(cases.values())


def _lcs_table(a, b):
    t = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            t[i + 1][j + 1] = t[i][j] + 1 if x == y else max(t[i][j + 1], t[i + 1][j])
    return t[-1][-1]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abcé &,.", max_size=30), st.text(alphabet="abcé &,.", max_size=30))
def test_lcs_matches_dynamic_programming(a, b):
    assert lcs_length(a, b) == _lcs_table(a, b)
    assert lcs_length(a, b) == lcs_length(b, a)


def test_indel_similarity_examples():
    assert indel_similarity("500 s&p", "500 s&p") == 100.0
    assert abs(indel_similarity("acme,", "acme") - 800 / 9) < 1e-12
    assert abs(indel_similarity("general", "general motors") - 200 / 3) < 1e-12
    assert indel_similarity("", "") == 100.0
    assert indel_similarity(None, "a") is None


def _brute_force_best(candidates, aliases, threshold):
    out = {}
    for c in candidates:
        ck = " ".join(sorted(w for w in c.lower().split() if w))
        best = None
        for alias, ticker, rank in aliases:
            ak = " ".join(sorted(w for w in alias.lower().split() if w))
            s = indel_similarity(ck, ak)
            if best is None or (s, -rank) > (best[0], -best[3]):
                best = (s, alias, ticker, rank)
        if best is not None and best[0] >= threshold:
            out[c] = (best[1], best[2], best[0])
    return out


def test_fuzzy_join_equals_brute_force(spark):
    # Made-up asset names and organisation names for the test.
    rng = random.Random(7)
    words = ["acme", "acne", "horizon", "horizons", "quantrix", "gold", "trust", "bond",
             "fund", "s&p", "500", "meridian", "broad", "market", "ab", "a"]
    aliases = []
    for k in range(60):
        name = " ".join(rng.choice(words) for _ in range(rng.randint(1, 3)))
        aliases.append((name, f"T{k}", k))
    seen, uniq = set(), []
    for a in aliases:
        if a[0] not in seen:
            seen.add(a[0])
            uniq.append(a)
    cands = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 3))) for _ in range(80)]
    cands += ["Acme,", "Horizon", "Acme Trust", "x"]
    al = spark.createDataFrame(uniq, "alias string, ticker string, alias_rank bigint")
    cd = spark.createDataFrame([(c,) for c in cands], "candidate string")
    got = {r["candidate"]: (r["alias"], r["ticker"], r["score"])
           for r in best_fuzzy_alias(cd, al, 85.0).collect()}
    expected = _brute_force_best(set(cands), uniq, 85.0)
    assert set(got) == set(expected)
    for c, (alias, ticker, score) in expected.items():
        assert got[c][1] == ticker and abs(got[c][2] - score) < 1e-9, c


def test_alias_dictionary_ranks_and_later_entries(spark):
    # Made-up asset list: a pseudonym repeats another asset's name.
    assets = spark.createDataFrame([
        (1, "AAA", "Acme Corp", "Acme", None, "AAA"),
        (2, "BBB", "Acme", None, None, "BBB"),
        (3, "CCC", "Zeta Ltd", "Acme Corp", None, None),
    ], "asset_id bigint, ticker string, name string, pseudonym string, asset_type string, "
       "vendor_code string")
    got = {r["alias"]: (r["ticker"], r["alias_rank"]) for r in alias_dictionary(assets).collect()}
    assert got == {"Acme Corp": ("CCC", 2), "Acme": ("BBB", 3), "Zeta Ltd": ("CCC", 6)}


def test_substring_matches(spark):
    # Made-up headlines and aliases: short ones, one with a capital sigma, and a common beginning.
    texts = spark.createDataFrame([
        (1, "Quantrixes rally as ACME beats", None),
        (2, "nothing here", "but Horizon's outlook"),
        (3, "S&P 500 slips", ""),
        (4, "\u039d\u0399\u039a\u039f\u03a3\u0391 rises", None),
        (5, None, None),
    ], "id int, title string, body string")
    names = ["Quantrix", "Acme", "Horizon", "S&P 500", "Zed", "es", "Q", "\u039d\u0399\u039a\u039f\u03a3", "The Horizon"]
    aliases = spark.createDataFrame([(n, n[0]) for n in names], "alias string, ticker string")
    found = sorted((r["id"], r["alias"]) for r in substring_matches(texts, aliases, ["title", "body"]).collect())
    assert found == [(1, "Acme"), (1, "Q"), (1, "Quantrix"), (1, "es"), (2, "Horizon"), (3, "S&P 500"),
                     (4, "es"), (4, "\u039d\u0399\u039a\u039f\u03a3")]


def test_rfc822_date(spark):
    cases = {
        "Mon, 30 Jun 2025 23:30:00 -0500": dt.date(2025, 6, 30),
        "15 Feb 2013 07:59:13 +0100": dt.date(2013, 2, 15),
        "Sat, 02 Mar 2013 17:45:49 GMT": dt.date(2013, 3, 2),
        "Tue, 1 jul 2025 00:10:00 +0900": dt.date(2025, 7, 1),
        "2026-08-14T10:38:18Z": None,
        "Mon, 31 Feb 2025 10:00:00 GMT": None,
        None: None,
    }
    assert _apply(spark, rfc822_date, list(cases)) == list(cases.values())
