"""Words and word shingles of Arrow text columns as arrays of 64-bit hashes.

Texts are handled as UTF-8 bytes in small blocks, so memory does not
depend on how many rows a batch has. A word is a run of characters other than
space and the ASCII control characters from tab to carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Every task holds up to ten arrays with eight bytes for each byte of such a block.
BLOCK_BYTES = 1 << 18
PIECE_BYTES = 1 << 21

IS_WORD_BYTE = np.ones(256, dtype=bool)
IS_WORD_BYTE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_codes = np.random.default_rng(20260110).integers(1, 2**63, 256, dtype=np.uint64)
BYTE_CODES = _codes
LOWER_BYTE_CODES = _codes.copy()
LOWER_BYTE_CODES[ord("A") : ord("Z") + 1] = _codes[ord("a") : ord("z") + 1]

_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for at least n positions."""
    if len(_powers.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


class SpanHasher:
    """Hashes of any byte spans of one block, after a single pass over it."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = BYTE_CODES):
        up, self.down = _power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(codes[data] * up[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


@dataclass
class TextBlock:
    """Rows [first, last) of a column: their bytes, and where each text starts (one more entry than rows)."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def words(self, is_word_byte: np.ndarray = IS_WORD_BYTE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and the number of the first word of each row (one more entry than rows)."""
        inside = is_word_byte[self.data]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        before = np.concatenate([[False], inside[:-1]])
        before[edges] = False
        after = np.concatenate([inside[1:], [False]])
        after[edges - 1] = False
        starts = np.flatnonzero(inside & ~before)
        return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, self.offsets)


def small_batches(batches: Iterator[pa.RecordBatch], max_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about max_bytes, so that only a few are Python objects at a time."""
    for batch in batches:
        rows = max(batch.num_rows * max_bytes // max(batch.nbytes, 1), 1)
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The column in blocks of whole texts of about max_bytes; nulls are empty texts."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, places, values = column.buffers()
    offsets = np.frombuffer(places, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(values, dtype=np.uint8) if values is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextBlock(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each row, in order, and each row's place in them.

    ``first`` is as from ``TextBlock.words``. A row with fewer words, but not
    none, gives one hash of its whole sequence.
    """
    counts = np.diff(first)
    # Factors without a pattern: with evenly spaced ones, runs of a few repeated words have equal sums.
    factors = np.random.default_rng(size).integers(1, 2**63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    sums = np.zeros(len(words) + size, dtype=np.uint64)
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    for j in range(size):
        sums[: len(words)] += padded[j : j + len(words)] * factors[j]
    amounts = np.where(counts >= size, counts - size + 1, 0)
    short = np.flatnonzero((counts > 0) & (counts < size))
    amounts[short] = 1
    places = np.concatenate([[0], np.cumsum(amounts)])
    picks = np.arange(places[-1]) - np.repeat(places[:-1], amounts) + np.repeat(first[:-1], amounts)
    out = mix(sums[picks])
    for row in short:
        text = words[first[row] : first[row + 1]]
        out[places[row]] = hash((len(text), *text.tolist())) & (2**64 - 1)
    return out, places
