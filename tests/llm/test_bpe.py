"""Encoding by distinct words against the tokenizers library, and decoding back to the text."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidemark.llm.bpe import (
    character_kinds, decode_documents, encode_documents, piece_starts, read_vocabulary, squeeze, unsqueeze, vocabulary_pieces,
)
from tidemark.llm.words import hash_blocks

ADDED = "<|endoftext|>"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of blanks, quotes, letters, digits and signs in odd order, with some special cases."""
    rng = random.Random(5)
    signs = [*"aab's'tmdrevl  \n\t1²½é漢 .,!_\x85 　", ADDED, "'ll", "'re", "\U0001f600", "<|", "\x00", "it's "]
    odd = [None, "", " ", ADDED, f"{ADDED}{ADDED} ", f"a {ADDED} b", " " * 200_000 + "x", "na" * 50_000, "word " * 50_000]
    return odd + ["".join(rng.choices(signs, k=rng.randint(1, 30))) for _ in range(1500)]


def test_words_are_split_as_the_library_splits_them(library, texts):
    vocabulary = read_vocabulary()
    starts, kinds = character_kinds(vocabulary)
    kinds = np.repeat(kinds, np.diff(np.append(starts, 0x110000)))
    texts = texts + [f"a{chr(c)}1{chr(c)}!{chr(c)} {chr(c)}" for c in range(1, 0x20000, 7) if not 0xD800 <= c < 0xE000]
    for block in hash_blocks(pa.array(texts), separators=b"", fold=False):
        at = piece_starts(block.data, block.offsets[:-1][np.diff(block.offsets) > 0], kinds, [ADDED.encode()])
        data, bounds = block.data.tobytes(), np.searchsorted(at, block.offsets)
        ends = np.append(at[1:], len(data))
        for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
            text, expected = texts[block.first_row + k] or "", []
            for n, part in enumerate(text.split(ADDED)):
                expected += [ADDED] * (n > 0) + [part[i:j] for _, (i, j) in library.pre_tokenizer.pre_tokenize_str(part)]
            assert [data[i:j].decode() for i, j in zip(at[a:b], ends[a:b])] == expected


def test_ids_and_texts_equal_those_of_the_library(spark, library, texts):
    rows = [(k, text, "extra", 1) for k, text in enumerate(texts)] + [(None, "no id", "extra", 1), (3, texts[3], "extra", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, vocabulary int").repartition(3)
    encoded = encode_documents(docs)
    found = decode_documents(encoded, vocabulary_pieces(spark)).collect()
    expected = [(doc, library.encode(text or "", add_special_tokens=False).ids) for doc, text, *_ in rows]

    def order(row):
        return row[0] is None, row[0] or 0

    assert sorted(((r["doc_id"], r["ids"]) for r in found), key=order) == sorted(expected, key=order)
    whole = dict(expected)
    assert all(r["text"] == library.decode(whole[r["doc_id"]], skip_special_tokens=False) for r in found)
    assert all(np.frombuffer(r["packed"], "<u4").tolist() == r["ids"] for r in found)


def test_an_empty_table_and_ids_that_no_text_has(spark, library):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode_documents(docs).collect() == []
    pieces = vocabulary_pieces(spark)
    name = pieces.first()["vocabulary"]
    # Half a character, an id outside the vocabulary, no ids, and a vocabulary that is not at hand.
    rows = [(1, [library.encode("漢").ids[0], 99_999], name), (2, [], name), (3, [5], 0), (4, None, name)]
    found = decode_documents(spark.createDataFrame(rows, "doc_id long, ids array<int>, vocabulary long"), pieces)
    half = library.decode(rows[0][1][:1], skip_special_tokens=False)
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {1: half, 2: "", 3: None, 4: None}


def test_packed_numbers_come_back():
    values = np.random.default_rng(1).integers(0, 1 << 32, 1000).astype(np.uint32)
    assert (unsqueeze(squeeze(values)) == values).all() and not len(unsqueeze(squeeze(values[:0])))
