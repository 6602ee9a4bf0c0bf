"""Word hashes of whole Arrow batches of text, computed with numpy instead of a Python loop over words.

A word is a run of bytes that a 256-entry table marks as word bytes.  Equal words have equal 64-bit hashes in every
batch, task and run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MULTIPLIER = 0x9E3779B97F4A7C15
SEGMENT = 1 << 19

WHITE_SPACE = b" \t\n\r\x0b\x0c"


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_table(word_bytes: np.ndarray, fold_case: bool) -> np.ndarray:
    """A random value for each word byte and 0 for each separator; with ``fold_case`` A-Z share the values of a-z."""
    codes = np.arange(256)
    if fold_case:
        codes = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    values = mixed((codes.astype(np.uint64) + np.uint64(1)) * np.uint64(MULTIPLIER)) | np.uint64(1)
    return np.where(word_bytes, values, np.uint64(0))


#: Words split at ASCII white space, as stored.
SPACED = byte_table(~np.isin(np.arange(256), list(WHITE_SPACE)), fold_case=False)
#: Words of letters, digits and non-ASCII characters, A-Z lower-cased; punctuation separates.
FOLDED = byte_table(np.array([chr(i).isalnum() or i > 127 for i in range(256)]), fold_case=True)


class _Powers:
    """Powers of an odd multiplier and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            inverse = pow(MULTIPLIER, -1, 1 << 64)
            for name, base in (("up", MULTIPLIER), ("down", inverse)):
                steps = np.full(max(n, SEGMENT), base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow text column in one array, and where each text starts (one more entry than texts).
    A NULL text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    held = np.frombuffer(data, np.uint8)[starts[0]:starts[-1]] if data is not None else np.zeros(0, np.uint8)
    return held, starts - starts[0]


def slices(texts: pa.Array, size: int = SEGMENT) -> Iterator[pa.Array]:
    """``texts`` in slices of about ``size`` bytes, so that working memory depends on neither the batch nor its rows.
    A longer text is a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(int(np.searchsorted(ends, before + size, "right")), first + 1)
        yield texts.slice(first, last - first)
        first = last


def in_slices(function: Callable[[pa.Array], pa.Array]) -> Callable[[pa.Array], pa.Array]:
    """Apply a function of a text column slice by slice."""
    @wraps(function)
    def whole(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(part) for part in slices(texts)] or [function(texts)])

    return whole


@dataclass
class Words:
    hashes: np.ndarray  #: one uint64 for each word, in order
    starts: np.ndarray  #: the first word of each text, and at the end the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)


def _segments(table: np.ndarray, data: np.ndarray):
    """Cuts of ``data`` into pieces of about SEGMENT bytes that never split a word."""
    at = 0
    while at < len(data):
        end = min(at + SEGMENT, len(data))
        while end < len(data) and table[data[end]]:
            gap = np.flatnonzero(table[data[end:end + 4096]] == 0)
            end = min(end + (int(gap[0]) if len(gap) else 4096), len(data))
        yield at, end
        at = end


def hash_words(data: np.ndarray, starts: np.ndarray, table: np.ndarray) -> Words:
    """The words of every text.  No word crosses from one text into the next."""
    firsts, hashes = [], []
    for at, end in _segments(table, data):
        values = table[data[at:end]]
        inside = np.concatenate(([False], values != 0, [False]))
        begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        cuts = starts[np.searchsorted(starts, at, "left"):np.searchsorted(starts, end, "left")] - at
        begins[cuts] |= inside[1:-1][cuts]
        ends[cuts[cuts > 0] - 1] |= inside[1:-1][cuts[cuts > 0] - 1]
        first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        up, down = _Powers.get(end - at + 1)
        sums = np.zeros(end - at + 1, np.uint64)
        np.cumsum(values * up[:end - at], out=sums[1:])
        hashes.append(mixed((sums[last] - sums[first]) * down[first]))
        firsts.append(first + at)
    if not hashes:
        return Words(np.zeros(0, np.uint64), np.zeros(len(starts), np.int64))
    return Words(np.concatenate(hashes), np.searchsorted(np.concatenate(firsts), starts, "left"))


def shingles(words: Words, size: int) -> Words:
    """Hashes of every ``size`` consecutive words of each text; a text with fewer words, but not none, has one."""
    counts = words.counts
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    starts = np.concatenate(([0], np.cumsum(made)))
    at = np.arange(starts[-1]) + np.repeat(words.starts[:-1] - starts[:-1], made)
    length = np.repeat(np.minimum(counts, size), made)
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate((words.hashes, np.zeros(size, np.uint64)))
    for i in range(size):
        total = total * np.uint64(MULTIPLIER) + np.where(i < length, padded[at + i], np.uint64(0))
    return Words(mixed(total), starts)


def count_bytes(data: np.ndarray, starts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """How many bytes of each text a 256-entry boolean table marks."""
    found = np.flatnonzero(wanted[data])
    return np.diff(np.searchsorted(found, starts, "left"))
