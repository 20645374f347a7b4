"""Words of whole Arrow batches as numpy arrays, without a Python loop over words.

A batch's texts lie in one UTF-8 buffer.  Words, their 64-bit hashes and the
hashes of word windows come from prefix sums over that buffer, a block of half a
megabyte at a time, so memory doesn't grow with the batch.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_BYTES = 1 << 19
_MULTIPLIER = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def _flags(members: Callable[[int], bool]) -> np.ndarray:
    return np.array([members(b) for b in range(256)])


#: Bytes between words: ASCII white space, or all ASCII but letters and digits.
WHITE_SPACE = _flags(lambda b: b == 0x20 or 0x09 <= b <= 0x0D)
NOT_ALPHANUMERIC = _flags(lambda b: b < 0x80 and not chr(b).isalnum())
#: A-Z to a-z, all other bytes unchanged.
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)
#: A random 64-bit code of each byte.
BYTE_CODES = np.random.default_rng(20250101).integers(1, 1 << 64, 256, np.uint64, endpoint=False)
_powers = {_MULTIPLIER: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """The first n powers of base modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 64), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each pair, the same wherever the values stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers_of(_MULTIPLIER, len(values)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers_of(_INVERSE, len(values) + 1)[start])


def use_small_batches(docs: DataFrame, rows: int = 1000) -> None:
    """Have the session hand texts to Python so many at a time; a tenth of Spark's default, which suits short rows."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def flat_ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    return np.repeat(start - (np.cumsum(length) - length), length) + np.arange(length.sum())


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct 64-bit hash, and for each hash which of these it equals.

    Hashes are written to a table; those that find another one in their slot try again with other bits.
    """
    same_as, left, turn = np.empty(len(hashes), np.int64), np.arange(len(hashes)), 0
    bits = max(10, len(hashes).bit_length())
    table = np.zeros(1 << bits, np.int64)
    while len(left):
        own = hashes[left]
        slot = (mix(own + np.uint64(turn)) if turn else own) >> np.uint64(64 - bits)
        table[slot] = left
        winner = table[slot]
        equal = hashes[winner] == own
        same_as[left[equal]] = winner[equal]
        left, turn = left[~equal], turn + 1
    chosen = same_as == np.arange(len(hashes))
    return np.flatnonzero(chosen), (np.cumsum(chosen) - 1)[same_as]


@dataclass
class Words:
    """The words of some whole texts; bounds has where each text's words begin, and the end."""

    first: int
    raw: np.ndarray
    text_bounds: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        """Number of texts."""
        return len(self.bounds) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owner(self) -> np.ndarray:
        """The text of each word, counted from the block's first."""
        return np.repeat(np.arange(len(self)), self.counts())

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each window of size words that lies in one text."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        room = np.repeat(self.bounds[1:], self.counts())[:n]
        start = np.flatnonzero(np.arange(size, size + n) <= room)
        return start, range_hashes(self.hashes, start, start + size)


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins; null is an empty text."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), bounds


def release_memory() -> None:
    """Give freed memory back to the machine; Spark keeps Python workers waiting for more tasks with all that they hold."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of the first text, bytes, where texts begin in them) for runs of whole texts.

    A run has at most limit bytes, or is one longer text.
    """
    data, bounds = buffer_of(texts)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + limit, "right")) - 1)
        yield lo, data[bounds[lo] : bounds[hi]], bounds[lo : hi + 1] - bounds[lo]
        lo = hi
    release_memory()


def word_blocks(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, lower: bool = False, block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """The words of all texts, some whole texts at a time."""
    codes = BYTE_CODES[LOWER] if lower else BYTE_CODES
    for first, raw, text_bounds in text_blocks(texts, block_bytes):
        inside = ~separators[raw]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        cuts = text_bounds[(text_bounds > 0) & (text_bounds < len(raw))]
        begins[cuts] = inside[cuts]
        ends[cuts - 1] = inside[cuts - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        hashes = range_hashes(codes[raw], start, end) if len(start) else np.zeros(0, np.uint64)
        yield Words(first, raw, text_bounds, np.searchsorted(start, text_bounds), start, end, hashes)
