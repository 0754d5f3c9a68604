"""Hash the words of whole Arrow text columns with NumPy.

``hash_blocks`` walks an Arrow string column in blocks of whole documents and gives, for every
word, a 64-bit hash: the words of a block are summed as polynomials over running totals, so the
cost per byte does not depend on how many words there are. No row is handled by Python alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
WHITE_SPACE = bytes([*range(0x09, 0x0E), 0x20])
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values; a bijection."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _byte_values(fold: bool) -> np.ndarray:
    """A random 64-bit value per byte; with ``fold``, A-Z count as a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    if fold:
        values[65:91] = values[97:123]
    return values


def _powers(base: int, n: int) -> np.ndarray:
    table = np.full(n, base, np.uint64)
    table[0] = 1
    return np.cumprod(table, dtype=np.uint64)


@dataclass
class WordBlock:
    """The words of consecutive rows ``first_row ... first_row + len(bounds) - 2``.

    Row ``k`` of the block owns the words ``bounds[k]:bounds[k + 1]``; ``starts`` and ``ends``
    are byte positions in ``data``, where row ``k`` begins at ``offsets[k]``.
    """

    first_row: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    totals: np.ndarray
    inverse: np.ndarray

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of other byte spans of the block, equal for equal bytes."""
        return mix((self.totals[ends] - self.totals[starts]) * self.inverse[starts])


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string column; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if offsets else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), at


def hash_blocks(column: pa.Array, separators: bytes = WHITE_SPACE, fold: bool = True) -> Iterator[WordBlock]:
    """Hash every word (a run of bytes outside ``separators``) of every row, block by block."""
    data, offsets = text_buffers(column)
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    values, row, rows = _byte_values(fold), 0, len(offsets) - 1
    length = max(BLOCK_BYTES, int(np.diff(offsets).max(initial=0))) + 1
    powers, inverse = _powers(_BASE, length), _powers(_BASE_INVERSE, length)
    while row < rows:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        last = min(last, rows)
        at = offsets[row : last + 1] - offsets[row]
        text = data[offsets[row] : offsets[last]]
        inside = np.zeros(len(text) + 2, bool)
        inside[1:-1] = is_word[text]
        first = inside[1:-1] & ~inside[:-2]
        final = inside[1:-1] & ~inside[2:]
        edges = at[1:-1]
        edges = edges[(edges > 0) & (edges < len(text))]
        first[edges] = inside[1:-1][edges]
        final[edges - 1] = inside[1:-1][edges - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(final) + 1
        totals = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(values[text] * powers[: len(text)], out=totals[1:])
        block = WordBlock(row, np.searchsorted(starts, at), starts, starts, ends, text, at, totals, inverse)
        block.hashes = block.span_hashes(starts, ends)
        yield block
        row = last


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words; of the whole sequence where it is shorter."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[k : len(hashes) - size + 1 + k]
    return mix(total)
