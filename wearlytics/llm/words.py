"""Words and word shingles of whole Arrow text columns, without a Python loop.

An Arrow string column already holds all texts as one byte buffer with
offsets.  Words are found on that buffer, and every word gets a 64-bit hash
from prefix sums, so a batch costs a few passes over its bytes however many
words it holds.  Batches are cut into pieces of bounded size first; one text
is never split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 21
PIECE_ROWS = 1 << 16
#: Bits of a shingle's id; the other bits of a 64-bit key number the texts of a piece.
ID_BITS = 46

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

def _powers(base: int, n: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64, from 0 to ``n``."""
    table = np.full(n + 1, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit hash over all of its bits."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def equal_groups(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An index of each distinct 64-bit hash, ascending by hash, and every item's group.

    Sorts the hashes with their positions in the low bits, which is several
    times as fast as an index sort.  That leaves 42 bits or more of each hash.
    """
    bits = len(key).bit_length()
    if bits > 22 or not len(key):
        return np.unique(key, return_index=True, return_inverse=True)[1:]
    low = np.uint64((1 << bits) - 1)
    order = np.sort((key & ~low) | np.arange(len(key), dtype=np.uint64))
    at = (order & low).astype(np.int64)
    order >>= np.uint64(bits)
    new = np.ones(len(key), bool)
    new[1:] = order[1:] != order[:-1]
    of = np.empty(len(key), np.int64)
    of[at] = np.cumsum(new) - 1
    return at[new], of


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and where each text starts and ends.

    A null text is empty.
    """
    if column.null_count:
        column = column.fill_null("")
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_binary())
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if len(column) == 0 or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[at[0]:at[-1]]
    return data, at - at[0]


def pieces(batches: Iterator[pa.RecordBatch], size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size`` bytes of text, or one row."""
    for batch in batches:
        at = text_bytes(batch.column("text"))[1]
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(at, at[first] + size, "right")) - 1
            last = min(max(last, first + 1), first + PIECE_ROWS, batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


class Spans:
    """Hashes of any spans of a byte array, from two passes over it."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self._total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * _powers(_BASE, len(data))[:-1], out=self._total[1:])
        self._shift = _powers(_BASE_INVERSE, len(data))

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of the bytes from each start to its end."""
        return mix((self._total[end] - self._total[start]) * self._shift[start])


class Words(Spans):
    """Words ``[^\\x20\\x09-\\x0D]+`` of each text of a column.

    ``start`` and ``end`` are byte positions in ``data``; ``first[i]`` to
    ``first[i + 1]`` are the words of text i; ``hash`` tells equal words.
    """

    def __init__(self, column: pa.Array, lower: bool = True):
        raw, self.at = text_bytes(column)
        super().__init__(_LOWER[raw] if lower else raw)
        n = len(raw)
        inside = ~_SPACE[raw]
        before = np.zeros(n + 1, bool)
        before[1:] = inside
        after = np.zeros(n + 1, bool)
        after[:n] = inside
        # A word ends with its text, even if the next text starts with a word.
        before[self.at] = False
        bounds = self.at[1:] - 1
        bounds = bounds[bounds >= 0]
        follows = after[1:].copy()
        follows[bounds] = False
        self.start = np.flatnonzero(inside & ~before[:n])
        self.end = np.flatnonzero(inside & ~follows) + 1
        self.first = np.searchsorted(self.start, self.at)
        self.hash = self.span_hash(self.start, self.end)

    def __len__(self) -> int:
        return len(self.start)

    @property
    def text_of(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.at) - 1), np.diff(self.first))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``width`` words from each start, and the starts.

        Only starts whose window stays inside one text are returned.
        """
        n = len(self.hash) - width + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        of = self.text_of
        starts = np.flatnonzero(of[:n] == of[width - 1:])
        out = np.zeros(len(starts), np.uint64)
        for i in range(width):
            out = out * np.uint64(0xD6E8FEB86659FD93) + self.hash[starts + i]
        return mix(out), starts


def distinct_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of shingle ids, ascending, and where each set starts.

    A text with fewer than ``width`` words has its whole word sequence as
    its one shingle; a text without words has an empty set.
    """
    value, starts = words.shingles(width)
    of = words.text_of[starts] if len(starts) else starts
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for i in range(width - 1):
            has = counts[short] > i
            at = np.minimum(words.first[short] + i, len(words.hash) - 1)
            whole = np.where(has, whole * np.uint64(0xD6E8FEB86659FD93) + words.hash[at], whole)
        value = np.concatenate([value, mix(whole + counts[short].astype(np.uint64))])
        of = np.concatenate([of, short])
    key = (of.astype(np.uint64) << np.uint64(ID_BITS)) | (value >> np.uint64(64 - ID_BITS))
    key = np.sort(key)
    key = key[np.diff(key, prepend=key[:1] + np.uint64(1)) != 0] if len(key) else key
    texts = np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(ID_BITS)
    ids = key & np.uint64((1 << ID_BITS) - 1)
    return ids.astype(np.int64), np.searchsorted(key, texts)
