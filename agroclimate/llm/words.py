"""Words of whole text columns as NumPy arrays, for code that runs inside Spark tasks.

A word is a run of bytes that a 256-entry table marks. All separators used here are ASCII, so the
UTF-8 bytes of other letters never split a word. A word is known by a 64-bit code of its bytes with
A-Z lower-cased; two different words share a code with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

# Words end at white space: the space and the control characters 9 to 13.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

# Words hold digits, letters and every character beyond ASCII.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes so that any of them can pick a bucket."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order, by one sort."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


def summed(keys: np.ndarray, counts: np.ndarray, *told: np.ndarray) -> tuple[np.ndarray, ...]:
    """The different keys in ascending order, the sum of the counts of each, and what else each key tells."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    sums = np.add.reduceat(counts[order], new) if len(keys) else counts
    return keys[new], sums, *(x[order[new]] for x in told)


_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = mixed(np.array([ord(chr(b).lower()) if b < 128 else b for b in range(256)], np.uint64) + _BASE)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_tables: dict[str, np.ndarray] = {}


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; they grow if a word or a row of values is longer than a block."""
    if not _tables or len(_tables["up"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        _tables.update(up=_powers(_BASE, size), down=_powers(_BASE_INVERSE, size))
    return _tables["up"], _tables["down"]


@dataclass
class Words:
    """The words of ``len(first) - 1`` texts; those of text ``i`` are ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def codes(self) -> np.ndarray:
        """The 64-bit code of every word, computed from running sums over blocks of text."""
        return self.prefix_codes(None)

    def prefix_codes(self, length: int | None) -> np.ndarray:
        """Codes of the first ``length`` bytes of every word, or of whole words."""
        out = np.empty(len(self.start), np.uint64)
        end = self.end if length is None else np.minimum(self.end, self.start + length)
        i = 0
        while i < len(out):
            base = self.start[i]
            j = max(i + 1, int(np.searchsorted(self.end, base + BLOCK_BYTES, "right")))
            block = self.data[base:self.end[j - 1]]
            up, down = power_tables(len(block) + 1)
            sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[block] * up[:len(block)], out=sums[1:])
            a, b = self.start[i:j] - base, end[i:j] - base
            out[i:j] = (sums[b] - sums[a]) * down[a]
            i = j
        return mixed(out)

    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string column; a null is an empty text."""
    texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Find the words of every text."""
    data, offsets = text_buffers(texts)
    inside = word_bytes[data]
    rows = offsets[:-1][np.diff(offsets) > 0]
    new = inside.copy()
    new[1:] &= ~inside[:-1]
    new[rows] = inside[rows]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    if len(data):
        ends = np.append(rows[1:], len(data)) - 1
        last[ends] = inside[ends]
    start = np.flatnonzero(new)
    return Words(data, offsets, start, np.flatnonzero(last) + 1, np.searchsorted(start, offsets))


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = 4 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, before + max_bytes, "right")))
            yield batch.slice(at, to - at)
            at = to


def forget(known: dict[str, bytes], new: Iterable[str], most: int, longest: int) -> None:
    """Keep what a task remembers of words small: drop the long ones among the new, and the older half beyond ``most``."""
    for word in [word for word in new if len(word) > longest]:
        del known[word]
    if len(known) > most:
        for word in list(islice(known, len(known) // 2)):
            del known[word]
