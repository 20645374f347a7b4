"""Removal of passages that occur more than once in a corpus.

A passage is a window of consecutive words.  Every window is represented by its
least hashed run of eight words, its anchor, which equal windows share; about
one word in fourteen begins an anchor.  Only windows whose anchor occurs again
are hashed whole and counted, so that few of all windows are shuffled.  What
anchors let through by chance is sorted out when counting.  Windows are told
apart by 64-bit hashes: among n counted ones, about n * n / 2**65 pairs are taken
for equal by mistake.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwatch.llm.filters import key_table, may_have
from parcelwatch.llm.text import WHITE_SPACE, Words, distinct, flat_ranges, mix, range_hashes, use_small_batches, word_blocks
from parcelwatch.session import fresh_dir

_ANCHOR = 8


def anchors(block: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and anchor of each window: the least hash of the runs of words in it."""
    start, runs = block.windows(_ANCHOR)
    span = window - _ANCHOR + 1
    at = np.full(len(block.hashes), np.iinfo(np.uint64).max)
    at[start] = mix(runs)
    least, width = at, 1
    while 2 * width <= span:
        least, width = np.minimum(least[: len(least) - width], least[width:]), 2 * width
    first = block.windows(window)[0]
    return first, np.minimum(least[first], least[first + span - width]) if len(first) else np.zeros(0, np.uint64)


def _begins(first: np.ndarray, anchor: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Where a new stretch of windows begins: windows that follow each other in a text and have the same anchor are one."""
    return np.append(True, (anchor[1:] != anchor[:-1]) | (np.diff(first) != 1) | (owner[first[1:]] != owner[first[:-1]]))[: len(first)]


def _count_anchors(window: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column("text"), WHITE_SPACE):
                first, anchor = anchors(block, window)
                if not len(first):
                    continue
                owner = block.owner()
                start, runs = block.windows(_ANCHOR)
                new = _begins(first, anchor, owner)
                # How often the anchor stands in its text: near itself it may belong to one stretch of windows.
                mark = lambda values, words: mix(values ^ mix(owner[words].astype(np.uint64)))
                _, which = distinct(np.concatenate([mark(mix(runs), start), mark(anchor[new], first[new])]))
                times = np.bincount(which[: len(runs)], minlength=which.max() + 1)[which[len(runs) :]]
                kept, which = distinct(anchor[new])
                yield pa.RecordBatch.from_arrays([pa.array((anchor[new][kept]).view(np.int64)), pa.array(np.bincount(which, times).astype(np.int64))], ["anchor", "times"])

    return count


def _text_key(block: Words) -> np.ndarray:
    """64 bits for the words of each text; 0 for texts without words."""
    if not len(block.hashes):
        return np.zeros(len(block), np.int64)
    return np.where(block.counts() > 0, range_hashes(block.hashes, block.bounds[:-1], block.bounds[1:]), 0).view(np.int64)


def _look_up(keys):
    @F.arrow_udf("struct<text_key long, may boolean, n_words long>")
    def look_up(texts: pa.Array) -> pa.Array:
        """A key that texts with the same words share, whether it may be among the given ones, and the number of words."""
        found = [(_text_key(block), block.counts()) for block in word_blocks(texts, WHITE_SPACE)]
        own, words = (np.concatenate([*(x[i] for x in found), np.zeros(0, np.int64)]) for i in (0, 1))
        return pa.StructArray.from_arrays([pa.array(own), pa.array(may_have(keys.value, own)), pa.array(words)], ["text_key", "may", "n_words"])

    return look_up.asNondeterministic()  # else Spark runs it once more for a filter on what it returns


def _cut(window: int):
    @F.arrow_udf("struct<text string, n_words long, n_removed long>")
    def cut(texts: pa.Array, stretches: pa.Array) -> pa.Array:
        """Each text without the words in the given stretches of windows; other words keep what follows them."""
        out, words, removed = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for block in word_blocks(texts, WHITE_SPACE):
            own = stretches.slice(block.first, len(block))
            lengths = own.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            start, count = (part.to_numpy(zero_copy_only=False) for part in own.flatten().flatten())
            first = start + np.repeat(block.bounds[:-1], lengths)
            edges = np.zeros(len(block.hashes) + 1, np.int64)
            np.add.at(edges, first, 1)
            np.add.at(edges, first + count - 1 + window, -1)
            gone = np.cumsum(edges)[:-1] > 0
            sizes = np.bincount(block.owner()[gone], minlength=len(block))
            raw = block.raw
            stop = np.minimum(np.append(block.start[1:], len(raw)), block.text_bounds[1:][block.owner()])[: len(gone)]
            keep = np.ones(len(raw), bool)
            keep[flat_ranges(block.start[gone], (stop - block.start)[gone])] = False
            ends = np.append(0, np.cumsum(keep))[block.text_bounds]
            data = raw[keep].tobytes()
            out += [data[a:b].decode() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            words.append(block.counts())
            removed.append(sizes)
        kept = pa.array([None if null else text for null, text in zip(texts.is_null().to_pylist(), out)], pa.string())
        return pa.StructArray.from_arrays([kept, pa.array(np.concatenate(words)), pa.array(np.concatenate(removed))], ["text", "n_words", "n_removed"])

    return cut.asNondeterministic()  # else Spark runs it once more for a filter on what it returns


def repeated_windows(docs: DataFrame, window: int = 35) -> DataFrame:
    """text_key and stretches (start, count): so many windows from word `start` on also occur elsewhere, in the text or in another one."""
    use_small_batches(docs)
    texts = docs.select(F.col("text").cast("string").alias("text"))
    again = texts.mapInArrow(_count_anchors(window), "anchor long, times long").groupBy("anchor").agg(F.sum("times").alias("times")).where("times > 1")
    shared = docs.sparkSession.sparkContext.broadcast(key_table(again, F.col("anchor")))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column("text"), WHITE_SPACE):
                first, anchor = anchors(block, window)
                known = may_have(shared.value, anchor)
                first, anchor = first[known], anchor[known]
                if len(first):
                    owner, hashes = block.owner(), range_hashes(block.hashes, first, first + window)
                    bounds = np.append(np.flatnonzero(_begins(first, anchor, owner)), len(first))
                    at, text = first[bounds[:-1]], owner[first[bounds[:-1]]]
                    columns = [range_hashes(hashes, bounds[:-1], bounds[1:]).view(np.int64), _text_key(block)[text], (at - block.bounds[text]).astype(np.int32), np.diff(bounds).astype(np.int32)]
                    windows = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns), windows], ["stretch", "text_key", "start", "count", "windows"])

    texts.mapInArrow(candidates, "stretch long, text_key long, start int, count int, windows array<long>").write.parquet(at := fresh_dir(docs.sparkSession, "windows"))
    stretches = docs.sparkSession.read.parquet(at)
    # Windows are compared once for each different stretch; a stretch that occurs again repeats all its windows.
    different = stretches.groupBy("stretch").agg(F.count("*").alias("times"), F.first("windows").alias("windows"))
    different.write.parquet(at := fresh_dir(docs.sparkSession, "stretches"))
    different = docs.sparkSession.read.parquet(at)
    whole = stretches.join(different.where("times > 1").select("stretch"), "stretch").select("text_key", "start", "count")
    single = different.select("stretch", "times", F.posexplode("windows").alias("place", "window"))
    twice = single.groupBy("window").agg(F.sum("times").alias("times")).where("times > 1").select("window")
    parts = single.where("times = 1").join(twice, "window").select("stretch", "place")
    parts = stretches.select("stretch", "text_key", "start").join(parts, "stretch").select("text_key", (F.col("start") + F.col("place")).alias("start"), F.lit(1).alias("count"))
    return whole.union(parts).distinct().groupBy("text_key").agg(F.collect_list(F.struct("start", "count")).alias("stretches"))


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """docs with the text that is left, and n_words and n_removed (of the text as it was).

    Every word is removed that stands in a window of `window` words which also
    begins at any other word of the corpus; windows are judged on the texts as
    they came.  So all copies of a passage go, and repeated rows lose all words
    of texts that are long enough.  Null texts stay null and have no words;
    columns named n_words and n_removed are replaced.
    """
    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    repeats = repeated_windows(docs, window)
    repeats.write.parquet(at := fresh_dir(docs.sparkSession, "repeats"))
    repeats = docs.sparkSession.read.parquet(at)
    # Only texts that may have repeats are dealt out to meet them; the others stay where they are read.
    known = docs.sparkSession.sparkContext.broadcast(key_table(repeats, F.col("text_key")))
    others = [c for c in names if c != "text"] or [F.lit(None).alias("_none")]
    texts = docs.select(F.struct(*others).alias("_row"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("_found", _look_up(known)("text")).select("_row", "text", "_found.*")
    dealt = texts.where("may").join(repeats, "text_key", "left").select("_row", _cut(window)("text", "stretches").alias("_cut")).select("_row", "_cut.*")
    whole = texts.where("not may").select("_row", "text", "n_words", F.lit(0).cast("long").alias("n_removed"))
    return dealt.union(whole).select(*((F.col("text") if c == "text" else F.col(f"_row.`{c}`")).alias(c) for c in names), "n_words", "n_removed")
