"""Scoring of documents by a byte-level language model (prediction by partial matching).

The model is a trie of byte contexts over running text: words in lower case, one
space after each, and a line feed at the end.  A byte is predicted from the five
bytes before it; where training never saw it after them, the model escapes to
four, then three and so on, and leaves out the bytes that the longer context had
(symbol exclusion).  A document's score adds up the code lengths of its bytes.

Strings of six bytes are counted over all texts, and all shorter contexts follow
from their counts.  From these, Spark works out what the last byte of every string
costs, one length after the other.  Every task holds the costs of the most frequent
strings; those of all others are joined to the texts that have them, so the
model has no bound and no task holds all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwatch.llm.text import LOWER, WHITE_SPACE, Words, distinct, flat_ranges, use_small_batches, word_blocks
from parcelwatch.session import fresh_dir

#: The word that stands for a document's end; no other word holds white space.
END = "\n"
#: Bytes of the longest context.
DEPTH = 5
#: Every task holds the costs of at most so many strings.
NODES = 1 << 21
_MASKS = [(1 << 8 * (k + 1)) - 1 for k in range(DEPTH + 1)]
BLOCKS = "block long, doc_ids array<long>, held_out array<boolean>, sizes array<long>, scores array<double>, tokens binary, words array<string>, trained array<long>, rare array<long>, rare_sizes array<long>, rare_uses binary"


def running_text(block: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the running texts with the DEPTH bytes before it, as one number, and where texts begin.

    Line feeds stand before a text.
    """
    lengths, texts = block.end - block.start + 1, len(block)
    before = np.append(0, np.cumsum(lengths))[block.bounds]  # bytes of earlier texts, without their ends
    data = np.full(before[-1] + texts * (DEPTH + 1), ord(END), np.int64)
    real = np.zeros(len(data), bool)
    shift = np.repeat(np.repeat(np.arange(1, texts + 1) * (DEPTH + 1) - 1, block.counts()), lengths)
    at = np.arange(before[-1]) + shift
    source = flat_ranges(block.start, lengths)
    data[at] = LOWER[block.raw[np.minimum(source, len(block.raw) - 1)]] if len(source) else 0
    data[at[np.cumsum(lengths) - 1]] = 0x20
    real[at] = True
    ends = before[1:] + np.arange(1, texts + 1) * (DEPTH + 1) - 1
    real[ends] = True
    codes = data.copy()
    for k in range(1, DEPTH + 1):
        codes[k:] |= data[:-k] << 8 * k
    return codes[real], before[:-1] + np.arange(texts)


def count_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """code of the strings in some megabytes of text at a time, how often they are used, and how often in training texts."""
    for batch in batches:
        held = batch.column("held").to_numpy(zero_copy_only=False).astype(bool)
        for out in (False, True):
            for block in word_blocks(batch.column("text").filter(pa.array(held == out)), WHITE_SPACE, block_bytes=1 << 20):
                codes, uses = np.unique(running_text(block)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(uses), pa.array(uses * (not out))], ["code", "uses", "count"])


def string_costs(texts: DataFrame) -> DataFrame:
    """code, uses and cost of every string: log10 of the probability of its last byte after the others.

    texts has text and held; only texts that aren't held out are learnt from.  At
    most 256 strings share a context, so no group of rows is large.
    """
    spark = texts.sparkSession
    counted = texts.select("text", "held").mapInArrow(count_strings, "code long, uses long, count long")
    counted.groupBy("code").agg(F.sum("uses").alias("uses"), F.sum("count").alias("count")).write.parquet(at := fresh_dir(spark, "strings"))
    strings, shorter = spark.read.parquet(at), None
    same_context, known = Window.partitionBy(F.shiftright("code", 8)), F.col("count") > 0
    for k, mask in enumerate(_MASKS):
        own = strings if k == DEPTH else strings.groupBy(F.col("code").bitwiseAND(F.lit(mask)).alias("code")).agg(F.sum("count").alias("count"))
        if shorter is None:
            own = own.withColumns({"less": F.lit(1 / 256), "escaped": F.lit(-np.log10(256).item())})
        else:
            own = own.withColumn("end", F.col("code").bitwiseAND(F.lit(_MASKS[k - 1]))).join(shorter, "end").drop("end")
        own = own.withColumns({
            "total": F.sum("count").over(same_context), "kinds": F.count(F.when(known, 1)).over(same_context),
            "left": F.greatest(1 - F.coalesce(F.sum(F.when(known, F.col("less"))).over(same_context), F.lit(0.0)), F.lit(1e-9))})
        everything = F.greatest(F.col("total") + F.col("kinds"), F.lit(1))  # 0 for a context that only held-out texts have
        likely = F.col("count") / everything
        escape = F.when(F.col("kinds") > 0, F.log10(F.col("kinds") / everything / F.col("left"))).otherwise(0.0)
        cost = F.when(known, F.log10(likely)).otherwise(escape + F.col("escaped"))
        shorter = own.select(F.col("code").alias("end"), likely.alias("less"), cost.alias("escaped"))
    # Sizes are powers of 2 ** (1/16), so that there are few, however often a string is used.
    own.select("code", "uses", cost.alias("cost"), F.floor(16 * F.log2("uses")).cast("int").alias("size")).write.parquet(at := fresh_dir(spark, "costs"))
    return spark.read.parquet(at)


def frequent_size(costs: DataFrame, nodes: int) -> int:
    """The least size of strings at which no more than so many are as large."""
    sizes = sorted(((row["size"], row["n"]) for row in costs.groupBy("size").agg(F.count("*").alias("n")).collect()), reverse=True)
    least, room = 1 << 30, nodes
    for size, n in sizes:
        if n > room:
            break
        least, room = size, room - n
    return least


def _look_up(codes: np.ndarray, known: np.ndarray, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each code is one of the known ones, which are sorted, and its cost or 0."""
    if not len(known):
        return np.zeros(len(codes), bool), np.zeros(len(codes))
    kinds = np.unique(codes)
    at = np.minimum(np.searchsorted(known, kinds), len(known) - 1)
    there = known[at] == kinds
    which = np.searchsorted(kinds, codes)
    return there[which], np.where(there, costs[at], 0)[which]


def _strings(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data)))


def _as_block(number: int, parts: list[Words], doc_ids: pa.Array, held: np.ndarray, scores: np.ndarray, rare_sizes: np.ndarray, rare: np.ndarray) -> pa.RecordBatch:
    """Some texts as numbers of words in a dictionary of their own; each text's last token is its end.

    So are the strings whose costs are still missing; rare_sizes has their number in each text.
    """
    counts = np.concatenate([part.counts() for part in parts])
    hashes = np.concatenate([part.hashes for part in parts])
    size = np.cumsum([0, *(len(part.raw) for part in parts)])
    start = np.concatenate([part.start + at for part, at in zip(parts, size)])
    length = np.concatenate([part.end - part.start for part in parts])
    first, which = distinct(hashes)
    text = LOWER[np.concatenate([part.raw for part in parts])]
    words = _strings(text[flat_ranges(start[first], length[first])], length[first])
    trained = np.bincount(which, np.repeat(~held, counts), len(first)).astype(np.int64)
    stops = np.cumsum(counts)
    tokens = np.insert(which, stops, len(first)).astype("<u4")
    one_list = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    columns = [pa.array([number], pa.int64()), *map(one_list, [doc_ids, pa.array(held), pa.array(counts + 1), pa.array(scores)]), pa.array([tokens.tobytes()], pa.binary())]
    columns += [one_list(pa.concat_arrays([words, pa.array([END])])), one_list(pa.array(np.append(trained, (~held).sum())))]
    strings, uses = np.unique(rare, return_inverse=True)
    columns += [one_list(pa.array(strings)), one_list(pa.array(rare_sizes)), pa.array([uses.astype("<u4").tobytes()], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in BLOCKS.split(", ")])


def text_dictionaries(texts: DataFrame, frequent, block_bytes: int = 8 << 20) -> DataFrame:
    """One row for about block_bytes of whole texts: their distinct words and how often training texts have these.

    frequent is a broadcast of sorted strings and their costs.  Scores are the sums
    of these costs; the row has all other strings as well.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, columns = TaskContext.get().partitionId() << 33, [], []
        whole = lambda: (pa.concat_arrays([c[0] for c in columns]), *(np.concatenate([c[i] for c in columns]) for i in (1, 2, 3, 4)))
        for batch in batches:
            for part in word_blocks(batch.column("text"), WHITE_SPACE, lower=True):
                codes, starts = running_text(part)
                known, costs = _look_up(codes, *frequent.value)
                parts.append(part)
                own = [batch.column(c).slice(part.first, len(part)) for c in ("doc_id", "held")]
                columns.append((own[0], own[1].to_numpy(zero_copy_only=False).astype(bool), np.add.reduceat(costs, starts), np.add.reduceat((~known).astype(np.int64), starts), codes[~known]))
                if sum(len(p.raw) for p in parts) >= block_bytes:
                    yield _as_block(number, parts, *whole())
                    number, parts, columns = number + 1, [], []
        if parts:
            yield _as_block(number, parts, *whole())

    return texts.mapInArrow(encode, BLOCKS)


def score_documents(docs: DataFrame, held_out: Column, nodes: int = NODES) -> DataFrame:
    """The log10 probability of every text, learnt from the texts for which held_out isn't true.

    Returns doc_id, held_out, n_tokens, n_known (tokens that training texts
    have), train_tokens, base_score (of a unigram model with one added to each
    count) and score (of this model).  A null or empty text is its end alone.
    Only doc_id, text and what held_out reads are used; repeated rows are scored
    and learnt each for itself; an empty table gives no rows.

    nodes: the most strings whose costs every task holds; it changes no result.
    """
    use_small_batches(docs)
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(held_out, F.lit(False)).alias("held"))
    costs = string_costs(texts)
    least = frequent_size(costs, nodes)
    held = costs.where(F.col("size") >= least).select("code", "cost").toArrow().sort_by("code")
    frequent = spark.sparkContext.broadcast(tuple(held[c].to_numpy() for c in ("code", "cost")))
    text_dictionaries(texts, frequent).write.parquet(kept := fresh_dir(spark, "texts"))
    entries = spark.read.parquet(kept).select("block", F.posexplode(F.arrays_zip("words", "trained")).alias("place", "entry")).select("block", "place", F.col("entry.words").alias("word"), F.col("entry.trained").alias("count"))
    entries.groupBy("word").agg(F.sum("count").alias("count")).where("count > 0").write.parquet(at := fresh_dir(spark, "words"))
    known = spark.read.parquet(at)
    tokens, kinds = (value or 0 for value in known.agg(F.sum("count"), F.count("*")).first())

    def add_up(texts: pa.Table, found: pa.Table) -> pa.Table:
        rows = texts.to_batches()[0]
        which = np.frombuffer(rows.column("tokens")[0].as_buffer(), "<u4")
        rare = np.frombuffer(rows.column("rare_uses")[0].as_buffer(), "<u4")
        words = which.max() + 1
        value = np.zeros(words + len(rare))
        places, values = (found[c].combine_chunks().flatten().to_numpy() for c in ("places", "values"))
        value[places] = values
        count = value[:words]
        sums = np.append(0, np.cumsum(value[words:][rare]))
        stops = np.cumsum(rows.column("rare_sizes").flatten().to_numpy())
        scores = rows.column("scores").flatten().to_numpy() + np.diff(sums[np.append(0, stops)])
        base = np.log10((count + 1) / (tokens + kinds + 1))
        sizes = rows.column("sizes").flatten().to_numpy()
        begins = np.cumsum(sizes) - sizes
        total = lambda values: np.add.reduceat(values[which], begins)
        columns = {name: rows.column(column).flatten() for name, column in (("doc_id", "doc_ids"), ("held_out", "held_out"))}
        return pa.table({"doc_id": columns["doc_id"], "held_out": columns["held_out"], "n_tokens": sizes, "n_known": total((count > 0).astype(np.int64)), "train_tokens": np.full(len(sizes), tokens), "base_score": total(base), "score": scores})

    # Counts and costs travel back as two arrays for each block, put together where the words are: a third of the bytes of single rows.
    found = entries.drop("count").join(known, "word").select("block", "place", F.col("count").cast("double").alias("value"))
    rare = spark.read.parquet(kept).select("block", F.size("words").alias("words"), F.posexplode("rare").alias("place", "code"))
    rare = rare.join(costs.where(F.col("size") < least), "code").select("block", (F.col("place") + F.col("words")).alias("place"), F.col("cost").alias("value"))
    found = found.unionByName(rare).groupBy("block").agg(F.collect_list("place").alias("places"), F.collect_list("value").alias("values"))
    texts = spark.read.parquet(kept).select("block", "doc_ids", "held_out", "sizes", "scores", "tokens", "rare_sizes", "rare_uses")
    return texts.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
