"""Alias dictionary and the two ways news text is linked to assets.

* ``substring_matches``: every alias that occurs inside a text, ignoring case and word
  boundaries, by an equi-join on each alias's rarest gram and an exact test.
* ``best_fuzzy_alias``: the single best alias per candidate name by token-sort Indel similarity,
  kept when it reaches the threshold. Token-sort keys are compared block by block, all keys of one
  length with all of another, where the two lengths can reach the threshold.

Whether a dictionary is broadcast or shuffled is left to the optimizer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import storage
from tidemark.functions.shipping import ship_by_value
from tidemark.functions.similarity import can_reach, lcs_lengths, name_similarity
from tidemark.functions.text import token_sort_key

ship_by_value(__name__)


def alias_dictionary(assets: DataFrame) -> DataFrame:
    """One row per distinct alias text: every asset name and non-null pseudonym, as stored.

    ``ticker`` is that of the highest ``asset_id`` holding the text (later entries win) and
    ``alias_rank = min(2 * asset_id + 0 for a name, + 1 for a pseudonym)``: smaller is earlier.
    The ticker symbol itself is not an alias.
    """
    exploded = assets.select(
        "asset_id", "ticker",
        F.posexplode(F.array("name", "pseudonym")).alias("_pos", "alias"),
    ).where(F.col("alias").isNotNull())
    return exploded.groupBy("alias").agg(
        F.max_by("ticker", "asset_id").alias("ticker"),
        F.min(F.col("asset_id") * 2 + F.col("_pos")).cast("bigint").alias("alias_rank"),
    )


def resolve_by_sort_key(aliases: DataFrame) -> DataFrame:
    """Map every alias to the ticker of the earliest alias with the same token-sort key.

    This is what fuzzy matching gives an alias found verbatim: it scores 100 against every
    alias with an equal key, and the smallest ``alias_rank`` wins the tie.
    """
    keyed = aliases.withColumn("sort_key", token_sort_key(F.col("alias")))
    winners = keyed.groupBy("sort_key").agg(
        F.min_by("ticker", "alias_rank").alias("resolved_ticker"))
    return keyed.join(winners, "sort_key").select(
        "alias", "alias_rank", "sort_key", F.col("resolved_ticker").alias("ticker"))


def _lowered(text: Column) -> Column:
    """Lower case character by character: a capital sigma never becomes the word-final form."""
    return F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u03a3"), F.lit("\u03c3")))


#: Lengths in bytes of the grams on which aliases and texts meet. An alias's word has grams of the longest
#: that fits, so few aliases share one, and a text is read for no more lengths than these.
ANCHOR_LENGTHS = (0, 1, 2, 3, 4, 6, 8, 12, 16)
#: Shorter ones are in most texts, so they only count for an alias without a longer one.
COMMON_BYTES = 3
#: Bits of the filter for such grams, as a power of two.
FILTER_BITS = 22
#: Bytes of text hashed at once.
HASHED_BYTES = 1 << 16
_BASE, _MIX, _WORD = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 1 << 64


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2 to the 64th."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _hashed_grams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(length, first row, last row, hash) of all grams of the texts' UTF-8 bytes, one length and some rows at a time.

    The texts are read as one, so a gram whose first and last byte lie in different rows is none.

    A gram's hash is a polynomial of its bytes, so the difference of two running sums gives it for any length.
    """
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))]).astype(np.int64)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + HASHED_BYTES, "right")) - 1)
        size = int(ends[last] - ends[first])
        codes = np.frombuffer(b"".join(texts[first:last].cast(pa.binary()).to_pylist()), np.uint8).astype(np.uint64) + np.uint64(1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _powers(_BASE, size), dtype=np.uint64)])
        back = _powers(pow(_BASE, -1, _WORD), size)
        rows = np.repeat(np.arange(first, last), np.diff(ends[first : last + 1]))
        for length in ANCHOR_LENGTHS:
            if not length:
                yield length, (every := np.arange(first, last)), every, np.zeros(last - first, np.uint64)
            elif length <= size:
                starts = size - length + 1
                hashes = (sums[length:] - sums[:starts]) * back[:starts]
                yield length, rows[:starts], rows[length - 1 :], (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_MIX)
        first = last


#: Bytes at the end of the word before that count as well.
BEFORE_BYTES = 3


def _word_grams(texts: pa.Array, wanted: Callable[[np.ndarray, int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, ...]:
    """(row, hash, length, ends, number of ends) for the wanted grams of the words between a text's blanks.

    ``ends`` are the last bytes of the word before it, from the last. Each distinct word is read once, however
    often it occurs; ``wanted`` says which grams to keep, from their words' sizes, their length and their hashes.
    """
    words = pc.split_pattern(texts, " ")
    rows, coded = pc.list_parent_indices(words).to_numpy(), words.flatten().dictionary_encode()
    codes, known = coded.indices.to_numpy(), coded.dictionary
    sizes = pc.binary_length(known).to_numpy(zero_copy_only=False).astype(np.int64)
    parts = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for length, first, last, hashes in _hashed_grams(known):
        at = np.flatnonzero(wanted(sizes[first], length, hashes) & (first == last))
        parts.append((first[at], hashes[at], np.full(len(at), length)))
    word, gram, size = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(word, kind="stable")
    held = np.bincount(word, minlength=len(known))
    # Every place of a word with such grams, once for each of them.
    at = np.flatnonzero(held[codes])
    times = held[codes[at]]
    place = np.repeat(at, times)
    own = order[np.repeat((np.cumsum(held) - held)[codes[at]] - np.cumsum(times) + times, times) + np.arange(len(place))]
    before = np.maximum(place - 1, 0)
    follows = (rows[before] == rows[place]) & (before < place)
    ends = b"".join(w[: -BEFORE_BYTES - 1 : -1].ljust(BEFORE_BYTES) for w in known.cast(pa.binary()).to_pylist())
    ends = np.frombuffer(ends, np.uint8).reshape(-1, BEFORE_BYTES)[codes[before]]
    return rows[place], gram[own], size[own], ends, np.where(follows, np.minimum(sizes[codes[before]], BEFORE_BYTES), 0)


def _with_ends(grams: np.ndarray, ends: np.ndarray, taken: np.ndarray | int) -> np.ndarray:
    """The grams' hashes together with ``taken`` bytes of the ends of the words before them."""
    out = grams.copy()
    for k in range(BEFORE_BYTES):
        factor = np.uint64(pow(_BASE, k + 2, _WORD))
        out += np.where(k < taken, (ends[:, k].astype(np.uint64) + np.uint64(1)) * factor, np.uint64(0))
    return out


def _anchored(aliases: DataFrame) -> DataFrame:
    """Each alias with the anchor (``_gram``) of it that the fewest aliases hold, and that anchor's part within a word."""

    def own_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def longest(sizes: np.ndarray, length: int, hashes: np.ndarray) -> np.ndarray:
            return np.array(ANCHOR_LENGTHS)[np.searchsorted(ANCHOR_LENGTHS, sizes, "right") - 1] == length

        for batch in batches:
            rows, grams, sizes, ends, taken = _word_grams(batch["_alias_lc"], longest)
            columns = [_with_ends(grams, ends, taken).view(np.int64), grams.view(np.int64), sizes.astype(np.int64), taken.astype(np.int64)]
            yield pa.RecordBatch.from_arrays(
                [batch["_alias_lc"].take(pa.array(rows)), *map(pa.array, columns)], ["_alias_lc", "_gram", "_part", "_size", "_taken"])

    lowered = aliases.withColumn("_alias_lc", _lowered(F.col("alias")))
    held = lowered.select("_alias_lc").distinct().mapInArrow(own_grams, "_alias_lc string, _gram long, _part long, _size long, _taken long").distinct()
    shared = held.groupBy("_gram").agg(F.countDistinct("_alias_lc").alias("count"))
    rarest = held.join(shared, "_gram").groupBy("_alias_lc").agg(
        F.min(F.struct(F.col("_size") < COMMON_BYTES, "count", -F.col("_size") - F.col("_taken"), "_gram", "_part")).alias("_rarest"))
    return lowered.join(rarest.select("_alias_lc", "_rarest._gram", "_rarest._part"), "_alias_lc")


def _gram_filter(anchored: DataFrame) -> np.ndarray:
    """A Bloom filter of the anchors and their parts with two bits for each, of one size whatever the number of aliases."""
    places = [place for name in ("_gram", "_part") for place in (
        F.shiftrightunsigned(name, 64 - FILTER_BITS), F.shiftrightunsigned(name, 8).bitwiseAND(F.lit((1 << FILTER_BITS) - 1)))]
    bits = anchored.select(F.explode(F.array(*places)).alias("place"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place").bitwiseAND(F.lit(63)).cast("int"))
    words = bits.groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(bit).alias("word")).collect()
    out = np.zeros(1 << FILTER_BITS - 6, np.int64)
    for row in words:
        out[row["at"]] = row["word"]
    return out


def _wanted_grams(texts: DataFrame, anchored: DataFrame) -> DataFrame:
    """(_tid, _gram): the grams of each ``_text`` that may be an alias's anchor."""
    shared = texts.sparkSession.sparkContext.broadcast(_gram_filter(anchored))

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(shared.value.view(np.uint8), bitorder="little").view(bool)

        def held(hashes: np.ndarray) -> np.ndarray:
            return bits[hashes >> np.uint64(64 - FILTER_BITS)] & bits[hashes >> np.uint64(8) & np.uint64((1 << FILTER_BITS) - 1)]

        for batch in batches:
            rows, grams, _, ends, taken = _word_grams(batch["_text"], lambda sizes, length, hashes: held(hashes))
            found = []
            for k in range(BEFORE_BYTES + 1):
                at = np.flatnonzero(taken >= k)
                keys = _with_ends(grams[at], ends[at], k)
                kept = held(keys)
                found.append(pd.DataFrame({"row": rows[at[kept]], "gram": keys[kept].view(np.int64)}))
            pairs = pd.concat(found).drop_duplicates()
            yield pa.RecordBatch.from_arrays([batch["_tid"].take(pa.array(pairs["row"])), pa.array(pairs["gram"])], ["_tid", "_gram"])

    return texts.mapInArrow(wanted, "_tid long, _gram long")


def substring_matches(texts: DataFrame, aliases: DataFrame, text_cols: Sequence[str],
                      text_id: str | None = None) -> DataFrame:
    """Rows of ``texts`` joined to every alias whose lower-cased text occurs in a text column.

    A null text counts as empty. Lower-casing is per Unicode character; no other
    normalisation, so an alias also matches inside a longer word. ``aliases`` must have an
    ``alias`` column; its other columns are carried along. The texts are written once to number
    them, unless ``text_id`` names a column that numbers stored rows.

    Texts and aliases meet in an equi-join on each alias's rarest gram within a word, taken together with
    the end of the word before, which a text that contains the alias holds too; the pairs are then tested
    exactly. A Bloom filter of those grams, of a fixed size, drops nearly all grams of a text before they
    become rows. Only row ids and grams are joined,
    and the texts come back last.
    """
    spark = texts.sparkSession
    # Writing the numbered texts once fixes their row ids for both uses below.
    keyed = texts.withColumn("_tid", F.col(text_id)) if text_id else storage.materialize(
        texts.withColumn("_tid", F.monotonically_increasing_id()), spark, "matcher-texts")
    anchored = storage.materialize(_anchored(aliases), spark, "alias-anchors")
    whole = [_lowered(F.col(c)) for c in text_cols]
    text_grams = _wanted_grams(keyed.select("_tid", F.concat_ws(" ", *whole).alias("_text")), anchored)
    pairs = text_grams.join(anchored, "_gram").drop("_gram", "_part")
    found = F.lit(False)
    for text in whole:
        found = found | F.contains(text, F.col("_alias_lc"))
    return keyed.join(pairs, "_tid").where(found).drop("_tid", "_alias_lc")


#: Keys in a block, on average, and those of one side that are compared at once with as many of the other.
BLOCK_KEYS = 2048
COMPARED_KEYS = 256


def _key_blocks(keys: DataFrame, name: str) -> DataFrame:
    """(length, name): the distinct keys as lists of about ``BLOCK_KEYS``, each of one length."""
    sized = keys.select("key").distinct().withColumn("length", F.length("key"))
    counts = sized.groupBy("length").agg(F.ceil(F.count("*") / BLOCK_KEYS).alias("_blocks"))
    dealt = sized.join(F.broadcast(counts), "length").withColumn("_block", F.pmod(F.xxhash64("key"), F.col("_blocks")))
    return dealt.groupBy("length", "_block").agg(F.collect_list("key").alias(name)).drop("_block")


def similar_keys(one: DataFrame, other: DataFrame, threshold: float, best: bool = False) -> DataFrame:
    """(key, other, score) for all pairs of distinct keys whose similarity reaches ``threshold``.

    ``best`` leaves out pairs whose key scores higher with another key of the same block, which
    keeps every highest score. Only keys whose lengths rule the threshold out aren't compared.
    """
    if threshold <= 0:
        raise ValueError("a threshold of 0 or less keeps every pair")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ones, others in zip(batch["ones"].to_pylist(), batch["others"].to_pylist()):
                total = len(ones[0]) + len(others[0])
                for a in range(0, len(ones), COMPARED_KEYS):
                    keys, found = ones[a : a + COMPARED_KEYS], []
                    for b in range(0, len(others), COMPARED_KEYS):
                        common = lcs_lengths(keys, others[b : b + COMPARED_KEYS])
                        scores = 200.0 * common / total if total else np.full(common.shape, 100.0)
                        kept = scores >= threshold
                        if best:
                            kept &= scores == scores.max(axis=0)
                        row, column = np.nonzero(kept)
                        found += [(keys[k], others[b + n]) for n, k in zip(row.tolist(), column.tolist())]
                    yield pa.RecordBatch.from_arrays([pa.array([pair[k] for pair in found], pa.string()) for k in (0, 1)], ["key", "other"])

    ratio = threshold / (200 - threshold)
    reached = F.sequence(F.floor(F.col("length") * ratio), F.ceil(F.col("length") / ratio))
    left = _key_blocks(one, "ones").select("ones", F.col("length").alias("own"), F.explode(reached.cast("array<int>")).alias("length"))
    pairs = left.join(_key_blocks(other, "others"), "length").where(can_reach(F.col("own"), F.col("length"), threshold))
    # A block pair is little to send and much to compute, so the pairs are dealt out by number, not by size.
    spread = 4 * one.sparkSession.sparkContext.defaultParallelism
    similar = pairs.select("ones", "others").repartition(spread).mapInArrow(compare, "key string, other string")
    return similar.withColumn("score", name_similarity(F.col("key"), F.col("other"))).where(F.col("score") >= threshold)


def best_fuzzy_alias(candidates: DataFrame, aliases: DataFrame, threshold: float,
                     candidate_col: str = "candidate") -> DataFrame:
    """Per distinct candidate, the best-scoring alias when its score reaches ``threshold``.

    Scores compare token-sort keys by Indel similarity; ties go to the smallest
    ``alias_rank``. Returns ``candidate, alias, ticker, score``. Only pairs that provably
    cannot reach the threshold are skipped, and names with the same key are compared once.
    """
    cands = candidates.select(F.col(candidate_col).alias("candidate")).distinct().withColumn(
        "key", token_sort_key(F.col("candidate")))
    firsts = aliases.groupBy(token_sort_key(F.col("alias")).alias("key")).agg(
        F.min(F.struct("alias_rank", "alias", "ticker")).alias("first"))
    scored = similar_keys(cands, firsts, threshold, best=True).join(firsts.withColumnRenamed("key", "other"), "other")
    best = scored.groupBy("key").agg(F.max_by(
        F.struct("first.alias", "first.ticker", "score"),
        F.struct(F.col("score"), -F.col("first.alias_rank")),
    ).alias("best"))
    return cands.join(best, "key").select("candidate", "best.alias", "best.ticker", "best.score")
