"""Pack tokenised documents into fixed-length training sequences, best fit decreasing.

Documents are tokenised once and written as pieces of at most one sequence. The pieces are then
dealt into packing groups of bounded size, and each group is packed on its own: pieces in falling
order of length, each into the open sequence with the least room that still holds it, which a
segment tree over the rooms finds in logarithmic time. Only lengths move, never token ids.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.storage import materialize

#: Pieces that are packed together. The last sequences of a group stay open, so larger groups waste
#: less; one group is held by one task.
GROUP_PIECES = 1 << 17
#: How the vocabulary splits text into words before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ids of a byte-pair vocabulary, from lines of a base64 token and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def read_added_tokens(path: str) -> dict[str, int]:
    """Ids of the tokens that a tokenizers file adds to its vocabulary, such as <|endoftext|>."""
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def token_pieces(docs: DataFrame, vocabulary_path: str, length: int, end_id: int) -> DataFrame:
    """(doc_id, row_id, piece, start, length, ids): each document's ids, cut only where it is too long.

    The first piece of a long document takes the remainder, so that the others fill a sequence.
    ``ids`` holds little-endian unsigned 32-bit token ids. The vocabulary's added tokens come from the
    tokenizers file beside it, of the same name but for its ending.
    """
    whole_path = os.path.splitext(vocabulary_path)[0] + ".json"
    added = read_added_tokens(whole_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks = read_ranks(vocabulary_path)
        encoding = tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        encode_quickly = partial(encoding.encode, allowed_special="all") if added else encoding.encode_ordinary

        def encode(text: str) -> list[int]:
            try:
                return encode_quickly(text)
            except ValueError:
                # A run of about a million blanks is too long for this library's splitter.
                from tokenizers import Tokenizer

                return Tokenizer.from_file(whole_path).encode(text, add_special_tokens=False).ids

        for batch in batches:
            rows = []
            for doc, row, text in zip(*(batch[c] for c in ("doc_id", "row_id", "text")), strict=True):
                ids = np.append(encode(text.as_py() or ""), end_id).astype("<u4")
                first = len(ids) % length or length
                starts = [0, *range(first, len(ids), length)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                    rows.append((doc.as_py(), row.as_py(), piece, a, b - a, ids[a:b].tobytes()))
                if len(rows) > 4096:
                    yield _batch(rows)
                    rows = []
            if rows:
                yield _batch(rows)

    numbered = docs.select("doc_id", F.monotonically_increasing_id().alias("row_id"), "text")
    return numbered.mapInArrow(cut, "doc_id long, row_id long, piece int, start long, length long, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "row_id", "piece", "start", "length", "ids"])


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, packed in falling order of length.

    The tree's leaves are the possible amounts of room, 0 to ``capacity``; a node counts the open
    sequences below it, so a walk from leaf ``length`` upwards finds the tightest one.
    """
    leaves = 1 << int(capacity).bit_length()
    count = [0] * (2 * leaves)
    open_with: list[list[int]] = [[] for _ in range(leaves)]
    sequence, offset, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0

    def change(room: int, by: int) -> None:
        node = room + leaves
        while node:
            count[node] += by
            node >>= 1

    for k in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[k])
        node = need + leaves
        while node and not count[node]:
            # Step to the next subtree on the right, or up until there is one.
            while node & 1:
                node >>= 1
            node = node + 1 if node else 0
        if node:
            while node < leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
            room = node - leaves
            sequence[k] = open_with[room].pop()
            change(room, -1)
        else:
            room, sequence[k] = capacity, used
            used += 1
        offset[k] = capacity - room
        if room > need:
            open_with[room - need].append(int(sequence[k]))
            change(room - need, 1)
    return sequence, offset


def place_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """(row_id, piece, sequence_id, offset) of every piece.

    A piece that fills a sequence is one by itself. The others are dealt evenly into groups of
    about ``GROUP_PIECES``, whatever the number of documents.
    """
    short = pieces.where(F.col("length") < length).select("row_id", "piece", "length")
    groups = short.count() // GROUP_PIECES + 1

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("row_id", "ascending"), ("piece", "ascending")])
        sequence, offset = best_fit(table["length"].to_numpy(), length)
        number = sequence * groups + table["pack"][0].as_py()
        return pa.table([table["row_id"], table["piece"], pa.array(number * 2), pa.array(offset)], ["row_id", "piece", "sequence_id", "offset"])

    pack_of = F.pmod(F.xxhash64("row_id"), F.lit(groups)).alias("pack")
    placed = short.select(pack_of, "*").groupBy("pack").applyInArrow(
        pack, "row_id long, piece int, sequence_id long, offset long"
    )
    return placed


def pack_documents(
    spark: SparkSession, docs: DataFrame, vocabulary_path: str | None = None, length: int = 1024, end_id: int = 2
) -> tuple[DataFrame, DataFrame]:
    """Tokenise ``docs`` and pack them into sequences of at most ``length`` tokens.

    Returns the written pieces with their token ids, and the place of every piece: sequence_id and
    offset, keyed by (row_id, piece). The ids are those of the byte-level BPE vocabulary of 50,257 tokens;
    an added token written out in a text, such as <|endoftext|>, is that one token. Each document ends with ``end_id``; a null or empty text is
    that token alone. Repeated rows are packed as often as they occur. ``vocabulary_path`` defaults
    to byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = materialize(token_pieces(docs, path, length, end_id), spark, "token-pieces")
    full = pieces.where(F.col("length") == length)
    return pieces, place_pieces(pieces, length).unionByName(
        full.select("row_id", "piece", (F.monotonically_increasing_id() * 2 + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    )
