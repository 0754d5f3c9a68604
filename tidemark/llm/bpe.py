"""Encode and decode whole corpora with a byte-level BPE vocabulary, each distinct word once.

Merging bytes into tokens depends on nothing but the word, and a corpus repeats its words. Texts are
therefore split in Spark tasks into blocks: the distinct words of a bunch of documents, and for every
position the number of its word. The words go to shards by checksum, so that a word has one owner,
which encodes it once for all blocks; its ids then return to the positions that hold it. Token ids are
decoded by looking every id up in the vocabulary's table of pieces.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import WordBlock, hash_blocks

#: Bytes of text whose words share a block, and bytes of text per shard of the distinct words.
BLOCK_TEXT = 1 << 24
SHARD_TEXT = 1 << 24
_BLANK, _LETTER, _NUMBER, _OTHER, _ADDED = range(5)
_BLOCKS = "block long, docs array<long>, lengths array<int>, numbers binary, ranks binary, sizes binary, letters binary"


def character_kinds(vocabulary: str) -> tuple[np.ndarray, np.ndarray]:
    """Where the kind of characters changes along the code points, and the kind from there on.

    The kinds are white space, letter, number and other, as the vocabulary's own splitter sees them: which
    code points are letters depends on the Unicode version of the library.
    """
    from tokenizers import Tokenizer

    split = Tokenizer.from_str(vocabulary).pre_tokenizer.pre_tokenize_str

    def kind(c: str) -> int:
        ends = [end for _, (_, end) in split(f"1{c}a")]
        if len(ends) == 2 and c != " ":
            return _LETTER if ends[0] == 1 else _NUMBER
        return _OTHER if len(split(f"!{c}")) == 1 else _BLANK

    # The planes from 4 on hold neither letters nor numbers.
    points = [c for c in range(0x80, 0x40000) if not 0xD800 <= c < 0xE000]
    runs = [points[start] for _, (start, _) in split("".join(map(chr, points)))]
    starts = np.array([*range(0x80), *runs])
    return starts, np.array([kind(chr(c)) for c in starts], np.uint8)


def _code_points(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The code points that begin at the bytes ``at`` of UTF-8 ``data``."""
    points = data[at].astype(np.uint32)
    for lead, size in ((0xC0, 2), (0xE0, 3), (0xF0, 4)):
        long = np.flatnonzero((points >= lead) & (data[at] >= lead) & (data[at] < (lead >> 1 | 0x80 if size < 4 else 0xF8)))
        value = data[at[long]].astype(np.uint32) & (0xFF >> (size + 1))
        for k in range(1, size):
            value = value << 6 | (data[at[long] + k] & 0x3F)
        points[long] = value
    return points


def piece_starts(data: np.ndarray, rows: np.ndarray, kinds: np.ndarray, added: list[bytes]) -> np.ndarray:
    """Where the words begin that the vocabulary splits the texts into, as byte positions.

    ``rows`` holds the first byte of each text, ``kinds`` the kind of every code point. Words tile a text: a run of letters, of numbers or of
    other signs, with one space before it; the endings 's 't 'm 'd 're 've 'll; and white space that
    no word takes. A token that the vocabulary adds, such as <|endoftext|>, cuts the text around it.
    """
    at = np.flatnonzero((data & 0xC0) != 0x80)
    points = _code_points(data, at)
    kind = kinds[points]
    edge = np.zeros(len(at) + 1, bool)
    edge[np.searchsorted(at, rows)] = True
    edge[-1] = True
    whole = data.tobytes() if added else b""
    for token in added:
        found = whole.find(token)
        while found >= 0:
            a, b = np.searchsorted(at, [found, found + len(token)])
            if not edge[a + 1 : b].any():
                edge[[a, b]], kind[a:b] = True, _ADDED
            found = whole.find(token, found + len(token))
    starts = edge.copy()
    starts[1:-1] |= kind[1:] != kind[:-1]
    joined = 1 + np.flatnonzero(starts[1:-1] & ~edge[1:-1] & (kind[:-1] == _BLANK))
    starts[joined - 1] = True
    starts[joined] = points[joined - 1] != 0x20
    quote = np.flatnonzero(starts[:-1] & (points == ord("'")) & ~edge[1:])
    following = np.append(points, [0, 0])
    one = quote[np.isin(following[quote + 1], [ord(c) for c in "stmd"])]
    pair = quote[~edge[np.minimum(quote + 2, len(at))]]
    first, second = following[pair + 1], following[pair + 2]
    two = pair[(second == ord("e")) & ((first == ord("r")) | (first == ord("v"))) | (first == ord("l")) & (second == ord("l"))]
    starts[np.append(one, two) + 1] = False
    starts[np.append(one + 2, two + 3)] = True
    return at[starts[:-1]]


class _Block:
    """The distinct words of a bunch of documents, numbered as they first occur."""

    def __init__(self) -> None:
        self.known: dict[int, int] = {}
        self.words: list[bytes] = []
        self.docs: list[int | None] = []
        self.lengths: list[np.ndarray] = []
        self.numbers: list[np.ndarray] = []
        self.size = 0

    def add(self, text: WordBlock, docs: list[int | None], kinds: np.ndarray, added: list[bytes]) -> None:
        filled = text.offsets[:-1][np.diff(text.offsets) > 0]
        starts = piece_starts(text.data, filled, kinds, added) if len(filled) else np.zeros(0, np.int64)
        ends = np.append(starts[1:], len(text.data))[: len(starts)]
        hashes, first, where = np.unique(text.span_hashes(starts, ends), return_index=True, return_inverse=True)
        data, numbers = text.data.tobytes(), np.zeros(len(hashes), np.uint32)
        for k, (key, a, b) in enumerate(zip(hashes.tolist(), starts[first].tolist(), ends[first].tolist(), strict=True)):
            number = self.known.get(key)
            if number is None:
                number = self.known[key] = len(self.words)
                self.words.append(data[a:b])
            numbers[k] = number
        self.numbers.append(numbers[where])
        self.lengths.append(np.diff(np.searchsorted(starts, text.offsets)))
        self.docs += docs
        self.size += len(data)

    def row(self, name: int) -> pa.RecordBatch:
        """The block as one row: words in the order of their checksums, so that a shard owns a stretch."""
        order = np.argsort([crc32(w) for w in self.words], kind="stable")
        ranks = np.empty(len(order), np.uint32)
        ranks[order] = np.arange(len(order))
        values = [
            name, self.docs, np.concatenate(self.lengths), squeeze(np.concatenate(self.numbers)), squeeze(ranks),
            *pack_words([self.words[k] for k in order]),
        ]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], _names(_BLOCKS))


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def squeeze(values: np.ndarray) -> bytes:
    """Compress unsigned 32-bit values: all lowest bytes first, then the next ones, which are mostly zero."""
    planes = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()
    return len(planes).to_bytes(8, "little") + (pa.compress(planes, "zstd", asbytes=True) if planes else b"")


def unsqueeze(packed: bytes) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    planes = pa.decompress(packed[8:], size, "zstd", asbytes=True) if size else b""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def pack_words(words: list[bytes]) -> tuple[bytes, bytes]:
    """The compressed sizes and letters of a list of words."""
    letters = b"".join(words)
    return squeeze(np.array([len(w) for w in words], np.uint32)), pa.compress(letters, "zstd", asbytes=True) if letters else b""


def unpack_words(sizes: bytes, letters: bytes) -> pa.Array:
    offsets = np.append(0, np.cumsum(unsqueeze(sizes))).astype(np.int32)
    data = pa.decompress(letters, int(offsets[-1]), "zstd") if letters else pa.py_buffer(b"")
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), data])


def word_blocks(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Split the texts of (doc_id, text) into blocks of words, dealt by block.

    A task that runs again gives the same blocks under the same numbers.
    """
    added = [*token_bytes(vocabulary)[1]]
    changes = character_kinds(vocabulary)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        kinds = np.repeat(changes[1], np.diff(np.append(changes[0], 0x110000)))
        block, name = _Block(), TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            for text in hash_blocks(batch["text"], separators=b"", fold=False):
                block.add(text, ids[text.first_row : text.first_row + len(text.offsets) - 1], kinds, added)
                if block.size >= BLOCK_TEXT:
                    yield block.row(name)
                    block, name = _Block(), name + 1
        if block.docs:
            yield block.row(name)

    return docs.select("doc_id", "text").mapInArrow(split, _BLOCKS).repartition("block")


def gather(ids: np.ndarray, counts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The ids of ``words`` one after another, where word k has the next ``counts[k]`` of ``ids``."""
    first, parts = np.cumsum(counts, dtype=np.int64) - counts, [ids[:0]]
    for a in range(0, len(words), 1 << 18):
        own = words[a : a + (1 << 18)]
        used = counts[own].astype(np.int64)
        parts.append(ids[np.arange(used.sum()) + np.repeat(first[own] - (np.cumsum(used) - used), used)])
    return np.concatenate(parts)


def word_ids(blocks: DataFrame, vocabulary: str, shards: int) -> DataFrame:
    """(block, shard, counts, ids): the token ids of each block's words, every word encoded by its one owner."""
    ranks, added = token_bytes(vocabulary)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, *packed in zip(*(batch[c].to_pylist() for c in ("block", "sizes", "letters")), strict=True):
                words = unpack_words(*packed).to_pylist()
                owner = np.array([crc32(w) * shards >> 32 for w in words], np.int64)
                names, first = np.unique(owner, return_index=True)
                for shard, a, b in zip(names.tolist(), first.tolist(), [*first[1:].tolist(), len(owner)], strict=True):
                    row = (shard, block, *pack_words(words[a:b]))
                    yield pa.RecordBatch.from_arrays([pa.array([value]) for value in row], ["shard", "block", "sizes", "letters"])

    def encode(table: pa.Table) -> pa.Table:
        from tiktoken import Encoding

        lists = [unpack_words(*packed) for packed in zip(table["sizes"].to_pylist(), table["letters"].to_pylist(), strict=True)]
        words = pa.concat_arrays(lists).dictionary_encode()
        # The words are split already, so the pattern takes each one whole.
        encoder = Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        counts, ids = np.zeros(len(words.dictionary), np.uint32), array("I")
        for k, word in enumerate(words.dictionary):
            word = word.as_py()
            tokens = [added[word]] if word in added else encoder.encode_ordinary(word.decode())
            counts[k] = len(tokens)
            ids.extend(tokens)
        rows, at, tokens = [], 0, np.array(ids, np.uint32)
        for block, own in zip(table["block"].to_pylist(), lists, strict=True):
            used = words.indices[at : at + len(own)].to_numpy()
            rows.append((block, table["shard"][0].as_py(), squeeze(counts[used]), squeeze(gather(tokens, counts, used))))
            at += len(own)
        return pa.table(dict(zip(_names(_WORD_IDS), zip(*rows, strict=True), strict=True)))

    dealt = blocks.mapInArrow(deal, "shard long, block long, sizes binary, letters binary")
    return dealt.groupBy("shard").applyInArrow(encode, _WORD_IDS)


_WORD_IDS = "block long, shard long, counts binary, ids binary"


def encode_documents(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """(doc_id, ids, packed, vocabulary) for every row of ``docs``: the token ids of its whole text.

    ``packed`` holds the ids as little-endian unsigned 32-bit integers. The ids equal those of the tokenizers library without special tokens around a text; one that is
    written out in a text counts as that token. A null or empty text has no ids. Repeated rows and rows
    without doc_id are encoded like all others; other columns are left out. ``vocabulary_path`` defaults
    to byte_bpe_50k.json in the folder that TOKENIZER_DIR names, and is read by the driver alone.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    blocks = word_blocks(docs, vocabulary)
    name = crc32(vocabulary.encode())
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def place(texts: pa.Table, encoded: pa.Table) -> pa.Table:
        """Give every position of a block's documents the ids of its word."""
        encoded, text = encoded.sort_by("shard"), texts.to_pylist()[0]
        counts, ids = (
            np.concatenate([np.zeros(0, np.uint32), *map(unsqueeze, encoded[c].to_pylist())]) for c in ("counts", "ids")
        )
        words = unsqueeze(text["ranks"])[unsqueeze(text["numbers"])] if len(counts) else np.zeros(0, np.int64)
        bounds = np.append(0, np.cumsum(text["lengths"], dtype=np.int64))
        ends = np.append(0, np.cumsum(counts[words], dtype=np.int64))[bounds]
        tokens = gather(ids, counts, words).astype("<u4")
        lists = pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(tokens.view(np.int32)))
        buffers = [None, pa.py_buffer(ends.astype(np.int32) * 4), pa.py_buffer(tokens)]
        packed = pa.Array.from_buffers(pa.binary(), len(lists), buffers)
        columns = [pa.array(text["docs"], pa.int64()), lists, packed, pa.array([name] * len(lists))]
        return pa.table(columns, ["doc_id", "ids", "packed", "vocabulary"])

    encoded = word_ids(blocks, vocabulary, size // SHARD_TEXT + 1)
    return blocks.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(
        place, "doc_id long, ids array<int>, packed binary, vocabulary long"
    )


def read_vocabulary(path: str | None = None) -> str:
    """The text of a tokenizers file; by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def token_bytes(vocabulary: str) -> tuple[dict[bytes, int], dict[bytes, int]]:
    """Ids of the tokens that a vocabulary merges from bytes, and of those that it adds as a whole.

    Vocabulary files write bytes as printable characters: those of Latin-1 that can be printed stand for
    themselves, the others for the code points from 256 on, in order.
    """
    file = json.loads(vocabulary)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    values = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    added = {token["content"]: token["id"] for token in file["added_tokens"]}
    merged = {bytes(values[c] for c in w): k for w, k in file["model"]["vocab"].items() if w not in added}
    return merged, {w.encode(): k for w, k in added.items()}


def vocabulary_pieces(spark: SparkSession, vocabulary_path: str | None = None) -> DataFrame:
    """(vocabulary, pieces): one row, with the bytes that token id k stands for at place k of ``pieces``."""
    vocabulary = read_vocabulary(vocabulary_path)
    merged, added = token_bytes(vocabulary)
    tokens = {k: w for w, k in (merged | added).items()}
    pieces = [bytearray(tokens[k]) if k in tokens else None for k in range(max(tokens) + 1)]
    rows = spark.createDataFrame([(crc32(vocabulary.encode()), pieces)], "vocabulary long, pieces array<binary>")
    return rows.withColumn("pieces", F.transform("pieces", lambda piece: piece.cast("string")))


def decode_documents(encoded: DataFrame, pieces: DataFrame) -> DataFrame:
    """``encoded`` with the ``text`` that its ``ids`` stand for, in place of any text it had.

    Rows join the pieces of the vocabulary that encoded them. A vocabulary has a fixed size, so its
    pieces are one broadcast row in which each id finds its own, and no token is shuffled. Ids outside
    the vocabulary are skipped, and bytes that form no character become U+FFFD; ids of a vocabulary that
    ``pieces`` lacks give null.
    """
    joined = encoded.drop("text", "pieces").join(F.broadcast(pieces), "vocabulary", "left")
    text = F.array_join(F.transform("ids", lambda k: F.get("pieces", k)), "")
    return joined.withColumn("text", F.make_valid_utf8(F.when(F.col("pieces").isNotNull(), text))).drop("pieces")
