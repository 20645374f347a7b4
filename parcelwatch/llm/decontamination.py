"""Removal of documents that hold passages of benchmark items.

Each batch of training documents is a shard with a suffix array over its words.
Every window of the benchmark is looked up in it by binary search, which gives
all verbatim occurrences and where they are; adjoining ones of an item make up
its longest match at that place.  Only stretches of words that the benchmark
knows can match, so only their suffixes are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwatch.llm.text import NOT_ALPHANUMERIC, Words, flat_ranges, use_small_batches, word_blocks

MATCHES = "row long, doc_id long, n_words long, passages array<struct<start: long, n_words: long, item_id: string>>"


class ItemWindows:
    """The distinct windows of some benchmark items, as numbered words in order, with the items that have them."""

    def __init__(self, texts: pa.Array, window: int):
        windows: dict[tuple[int, ...], set[int]] = {}
        self.window = window
        for block in word_blocks(texts, NOT_ALPHANUMERIC, lower=True):
            for i in range(len(block)):
                words = tuple(block.hashes[block.bounds[i] : block.bounds[i + 1]].tolist())
                for at in range(max(1, len(words) - window + 1) if words else 0):
                    windows.setdefault(words[at : at + window], set()).add(block.first + i)
        self.vocabulary = np.unique(np.array([w for key in windows for w in key], np.uint64))
        self.owners = np.array([item for own in windows.values() for item in sorted(own)], np.int64)
        self.n_owners = np.array([len(own) for own in windows.values()], np.int64)
        self.lengths = np.array([len(key) for key in windows], np.int64)
        self.words = np.zeros((len(windows), window), np.int32)  # 0 fills up, words count from 1
        for i, key in enumerate(windows):
            self.words[i, : len(key)] = np.searchsorted(self.vocabulary, np.array(key, np.uint64)) + 1

    def find(self, block: Words) -> tuple[np.ndarray, np.ndarray]:
        """(first word, number of the window) of all occurrences in a block of texts."""
        n, none = len(block.hashes), np.zeros(0, np.int64)
        if not n or not len(self.words):
            return none, none
        at = np.minimum(np.searchsorted(self.vocabulary, block.hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == block.hashes
        text = np.concatenate([np.where(known, at + 1, 0), np.zeros(self.window, np.int64)]).astype(np.int32)
        # The length of the stretch of known words from each word on, within its text.
        stop = np.append(np.where(known, n, np.arange(n)), n)
        stretch = np.minimum.accumulate(stop[::-1])[::-1][:n]
        room = np.minimum(stretch, np.repeat(block.bounds[1:], block.counts())) - np.arange(n)
        suffixes = np.flatnonzero(room >= self.lengths.min())
        rows = text[suffixes[:, None] + np.arange(self.window)]
        rows[np.arange(self.window) >= room[suffixes][:, None]] = 0
        keys, wanted = _sortable(rows), _sortable(self.words)
        order = np.argsort(keys, kind="stable")  # the shard's suffix array
        keys, suffixes = keys[order], suffixes[order]
        last = self.words.copy()
        last[np.arange(self.window) >= self.lengths[:, None]] = np.iinfo(np.int32).max
        lo, hi = np.searchsorted(keys, wanted, "left"), np.searchsorted(keys, _sortable(last), "right")
        return suffixes[flat_ranges(lo, hi - lo)], np.repeat(np.arange(len(lo)), hi - lo)

    def passages(self, block: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(text, first word in it, number of words, item) of each longest match, by text and place."""
        start, which = self.find(block)
        n = self.n_owners[which]
        item = self.owners[flat_ranges((np.cumsum(self.n_owners) - self.n_owners)[which], n)]
        start, length = np.repeat(start, n), np.repeat(self.lengths[which], n)
        order = np.lexsort((start, item))
        start, length, item = start[order], length[order], item[order]
        text = np.searchsorted(block.bounds, start, "right") - 1
        # An item shorter than a window matches as a whole, each time for itself.
        joined = (np.diff(item) == 0) & (np.diff(text) == 0) & (np.diff(start) == 1) & (length[1:] == self.window)
        first = np.flatnonzero(np.append(True, ~joined)[: len(start)])
        last = np.append(first[1:], len(start))[: len(first)] - 1
        begin, size = start[first] - block.bounds[text[first]], start[last] + length[last] - start[first]
        order = np.lexsort((item[first], size, begin, text[first]))
        return text[first][order], begin[order], size[order], item[first][order]


def _sortable(rows: np.ndarray) -> np.ndarray:
    """Each row of numbers as one byte string that sorts as the row does."""
    rows = np.ascontiguousarray(rows.astype(">i4"))
    return rows.view(f"S{4 * rows.shape[1]}").ravel()


def _covered(passages: Column) -> Column:
    """The number of distinct words in passages that are sorted by their start."""
    zero = F.lit(0).cast("long")

    def add(so_far: Column, passage: Column) -> Column:
        end = passage["start"] + passage["n_words"]
        new = F.greatest(zero, end - F.greatest(so_far["end"], passage["start"]))
        return F.struct((so_far["total"] + new).alias("total"), F.greatest(so_far["end"], end).alias("end"))

    return F.aggregate(passages, F.struct(zero.alias("total"), zero.alias("end")), add, lambda done: done["total"])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 13, block_bytes: int = 32 << 20) -> DataFrame:
    """For each document its words, the words inside a benchmark window and the passages and items that these are from.

    A window is so many consecutive words of an item, or a whole shorter item.
    A passage is a longest stretch of a document all of whose windows stand in
    one item.  Returns doc_id, n_words, n_hit, items (item ids as sorted strings)
    and passages (start, counted in words from 0, n_words and item_id; by start).
    Null texts have no words; items with no words match nothing; rows that are
    repeated are judged each for itself.  Other columns are not read.

    block_bytes: so much benchmark text is held by a task at a time; a larger
    benchmark is taken in several blocks, each against all documents.
    """
    use_small_batches(docs)
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("item_id is not null and text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + size // block_bytes
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    docs = docs.withColumn("row", F.monotonically_increasing_id() if n_blocks > 1 else F.lit(0).cast("long"))
    found = []
    for k in range(n_blocks):
        held = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == k).toArrow()
        windows = docs.sparkSession.sparkContext.broadcast((held["item_id"].to_pylist(), held["text"].to_pylist()))

        def match(batches: Iterator[pa.RecordBatch], windows=windows) -> Iterator[pa.RecordBatch]:
            item_ids, texts = (pa.array(values, pa.string()) for values in windows.value)
            index = ItemWindows(texts, window)
            for batch in batches:
                n_words, parts = [np.zeros(0, np.int64)], [np.zeros((4, 0), np.int64)]
                for block in word_blocks(batch.column("text"), NOT_ALPHANUMERIC, lower=True):
                    n_words.append(block.counts())
                    parts.append(np.stack(index.passages(block)))
                    parts[-1][0] += block.first
                text, start, length, item = np.concatenate(parts, 1)
                passages = pa.StructArray.from_arrays([pa.array(start), pa.array(length), item_ids.take(pa.array(item))], ["start", "n_words", "item_id"])
                bounds = pa.array(np.searchsorted(text, np.arange(len(batch) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), pa.array(np.concatenate(n_words), pa.int64()), pa.ListArray.from_arrays(bounds, passages)], ["row", "doc_id", "n_words", "passages"])

        found.append(docs.mapInArrow(match, MATCHES))
    matches = found[0]
    if n_blocks > 1:
        matches = reduce(DataFrame.unionAll, found).groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("passages"))).alias("passages"))
    return matches.select("doc_id", "n_words", _covered(F.col("passages")).alias("n_hit"), F.array_sort(F.array_distinct("passages.item_id")).alias("items"), "passages")


def is_contaminated(n_hit: str = "n_hit", n_words: str = "n_words"):
    """At least a twentieth of the words stands in benchmark windows."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def items_digest(items: str = "items"):
    """SHA-256 of the comma-joined item ids."""
    return F.sha2(F.array_join(items, ",").cast("binary"), 256)


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """The documents without contaminated ones, in their own columns.

    Rows are told apart by their doc_id and text together, so those without a
    doc_id, or with one that other texts have too, are judged each for itself.
    """
    key = F.xxhash64(F.col("doc_id"), F.col("text"))
    bad = benchmark_matches(docs.select(key.alias("doc_id"), "text"), benchmark, window).where(is_contaminated())
    return docs.join(bad.select(F.col("doc_id").alias("_bad")).distinct(), key == F.col("_bad"), "left_anti")
