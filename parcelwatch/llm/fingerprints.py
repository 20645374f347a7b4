"""Groups of documents with nearly equal fingerprints (SimHash), by a generalised pigeonhole.

A fingerprint has 64 bits.  Each is set if it is set in over half the hashes of
the document's word shingles, so similar texts differ in few bits.

Fingerprints within d bits of each other are found through parts of their bits.
With m parts whose thresholds add up to d - m + 1, two such fingerprints differ
in some part by no more than its threshold; a part with threshold -1 isn't
looked at.  Bits that go together are put in one part, which makes other parts
more telling, and every fingerprint gets the thresholds that promise the fewest
candidates, by dynamic programming over counts of the parts' values.

Where very many fingerprints share a part's value, comparing them in pairs would
cost the square of their number.  These are linked through single bit flips
instead: two fingerprints within two bits of each other have a neighbour in
common that differs from each by one bit at most, and no value has more than 65
such neighbours.  So the work grows with the rows, whatever their distribution.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from parcelwatch.llm.near_duplicates import connected_components
from parcelwatch.llm.text import buffer_of, mix, use_small_batches
from parcelwatch.session import fresh_dir

BITS = 64
SEED = 42
#: The most bits in which linked fingerprints differ, and the parts that are needed to find them.
DISTANCE = 2
PARTS = DISTANCE + 1
#: A part's value that more fingerprints share is looked up by single bit flips.
CROWD = 64
#: Values are counted in 2**20 counters; values that share one only look more frequent than they are.
_COUNTER_BITS = 20
_BLOCK = 1 << 16


def fingerprint(text: bytes, size: int = 3) -> int:
    """The fingerprint of a UTF-8 text's shingles of `size` words; zero for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - size + 1)
    line = b" ".join(words)
    after = np.cumsum([len(word) + 1 for word in words])
    starts, ends = np.append(0, after[: shingles - 1]).tolist(), (after[-shingles:] - 1).tolist()
    ones = np.zeros(BITS, np.int64)
    for lo in range(0, shingles, _BLOCK):
        hashes = [xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts[lo : lo + _BLOCK], ends[lo : lo + _BLOCK])]
        ones += bits_of(np.array(hashes, np.uint64)).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > shingles, bitorder="little").view(np.uint64)[0])


def bits_of(values: np.ndarray) -> np.ndarray:
    """The bits of each 64-bit value, lowest first, (values, 64)."""
    return np.unpackbits(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _fingerprints(size: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = buffer_of(batch.column("text"))
            found = [fingerprint(data[a:b].tobytes(), size) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    return read


def _common_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many fingerprints have both bits of each pair."""
    both = np.zeros((BITS, BITS))
    for batch in batches:
        bits = bits_of(batch.column("fingerprint").to_numpy()).astype(np.float32)
        both += bits.T @ bits
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(both.astype(np.int64).ravel())], ["cell", "both"])


def group_bits(both: np.ndarray, total: int, parts: int = PARTS) -> list[np.ndarray]:
    """Parts of about equal size, each of bits that are set together or apart more than by chance."""
    share = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    alike = np.abs(both / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, found = list(range(BITS)), []
    for k in range(parts):
        part = [max(left, key=lambda bit: alike[bit, left].sum())]
        left.remove(part[0])
        while len(part) < (BITS + parts - 1 - k) // parts:
            part.append(max(left, key=lambda bit: alike[bit, part].sum()))
            left.remove(part[-1])
        found.append(np.sort(part))
    return found


def part_keys(values: np.ndarray, parts: list[np.ndarray]) -> np.ndarray:
    """The bits of each part as a number that also tells the part, (values, parts)."""
    bits = bits_of(values)
    return np.stack([bits[:, part] @ (1 << np.arange(len(part), dtype=np.int64)) + (k << 32) for k, part in enumerate(parts)], 1)


def _counter(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.uint64)) >> np.uint64(64 - _COUNTER_BITS)).astype(np.int64)


def _count_keys(parts: list[np.ndarray]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << _COUNTER_BITS, np.int64)
        for batch in batches:
            seen += np.bincount(_counter(part_keys(batch.column("fingerprint").to_numpy(), parts)).ravel(), minlength=len(seen))
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["counter", "seen"])

    return count


def thresholds(costs: np.ndarray, total: int) -> np.ndarray:
    """The cheapest thresholds of each row that add up to `total`, (rows, parts).

    costs: of threshold -1, 0, 1, ... in each part, (rows, parts, thresholds).
    """
    rows, parts, kinds = costs.shape
    sums = np.arange(-parts, parts * (kinds - 2) + 1)
    best = np.where(sums == 0, 0.0, np.inf) * np.ones((rows, 1))
    chosen = np.zeros((rows, parts, len(sums)), np.int64)
    for k in range(parts):
        options = np.full((kinds, rows, len(sums)), np.inf)
        for kind in range(kinds):
            step = kind - 1
            to, of = slice(max(step, 0), len(sums) + min(step, 0)), slice(max(-step, 0), len(sums) - max(step, 0))
            options[kind][:, to] = best[:, of] + costs[:, k, kind, None]
        chosen[:, k], best = options.argmin(0), options.min(0)
    at, found, every = np.full(rows, total + parts), np.zeros((rows, parts), np.int64), np.arange(rows)
    for k in reversed(range(parts)):
        found[:, k] = chosen[every, k, at] - 1
        at = at - found[:, k]
    return found


def _look_up(parts: list[np.ndarray], seen):
    """Rows (key, fingerprint, asks, holds): where a fingerprint looks for others, and where others find it.

    In a crowd, the keys are values one bit flip away, with neither asks nor holds.
    """
    flips = np.append(np.uint64(0), np.uint64(1) << np.arange(BITS, dtype=np.uint64))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                values = batch.column("fingerprint").slice(lo, 1000).to_numpy()
                own = part_keys(values, parts)
                near = [own[:, [k]] ^ (1 << np.arange(len(part))) for k, part in enumerate(parts)]
                found = seen.value[_counter(own)]
                found_near = [seen.value[_counter(keys)] for keys in near]
                costs = np.stack([np.zeros(found.shape), 1 + found, 1 + found + np.stack([(1 + x).sum(1) for x in found_near], 1)], 2)
                chosen = thresholds(costs, DISTANCE - len(parts) + 1)
                full = found > CROWD
                crowded = full.any(1)
                row, part = np.nonzero(~full)
                keys, rows, asks, holds = [own[row, part]], [row], [chosen[row, part] >= 0], [np.ones(len(row), bool)]
                for k in range(len(parts)):
                    wide = chosen[:, k] == 1
                    crowded |= wide & (found_near[k] > CROWD).any(1)
                    row, bit = np.nonzero(wide[:, None] & (found_near[k] > 0) & (found_near[k] <= CROWD))
                    keys, rows, asks, holds = [*keys, near[k][row, bit]], [*rows, row], [*asks, np.ones(len(row), bool)], [*holds, np.zeros(len(row), bool)]
                row = np.repeat(np.flatnonzero(crowded), len(flips))
                around = (values.view(np.uint64)[crowded][:, None] ^ flips).ravel().view(np.int64)
                none = np.zeros(len(row), bool)
                columns = np.concatenate([*keys, around]), values[np.concatenate([*rows, row])], np.concatenate([*asks, none]), np.concatenate([*holds, none])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["key", "fingerprint", "asks", "holds"])

    return look_up


def near_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links (key, other) that connect all fingerprints that differ in DISTANCE bits at most.

    distinct has each fingerprint once.  Only counters and sums of fixed size are sent to the driver.
    """
    spark = distinct.sparkSession
    values = distinct.select("fingerprint")
    cells = values.mapInArrow(_common_bits, "cell long, both long").groupBy("cell").agg(F.sum("both").alias("both")).toArrow()
    both = np.zeros(BITS * BITS)
    both[cells["cell"].to_numpy()] = cells["both"].to_numpy()
    parts = group_bits(both.reshape(BITS, BITS), values.count())
    counted = values.mapInArrow(_count_keys(parts), "counter long, seen long").groupBy("counter").agg(F.sum("seen").alias("seen")).toArrow()
    seen = np.zeros(1 << _COUNTER_BITS, np.int32)
    seen[counted["counter"].to_numpy()] = np.minimum(counted["seen"].to_numpy(), np.iinfo(np.int32).max)
    values.mapInArrow(_look_up(parts, spark.sparkContext.broadcast(seen)), "key long, fingerprint long, asks boolean, holds boolean").write.parquet(at := fresh_dir(spark, "lookups"))
    rows = spark.read.parquet(at)

    # Both sides look for all that are near them, so it is enough that the lesser one does.
    asking = rows.where("asks").select("key", "fingerprint")
    held = rows.where("holds").select("key", F.col("fingerprint").alias("other"))
    close = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= DISTANCE
    pairs = asking.join(held, "key").where((F.col("fingerprint") < F.col("other")) & close).select(F.col("fingerprint").alias("key"), "other")

    around = rows.where("not asks and not holds").groupBy("key").agg(F.collect_set("fingerprint").alias("near")).where("size(near) > 1")
    stars = around.select(F.array_min("near").alias("key"), F.explode("near").alias("other")).where("key != other")
    return pairs.union(stars).distinct()


def similar_fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of each row.

    component_id is the least doc_id of all documents that a chain of
    fingerprints connects, each within two bits of the next.  A text is
    lower-cased (A-Z) and cut at ASCII white space; one of fewer than `size`
    words is a single shingle.  Null and empty texts have fingerprint zero and
    are linked like any other.  Rows without a doc_id link others, but name no
    component; one without any doc_id has the id null.  Only doc_id and text are
    read; repeated rows stay; an empty table gives no rows.
    """
    spark = docs.sparkSession
    use_small_batches(docs)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts.mapInArrow(_fingerprints(size), "doc_id long, fingerprint long").write.parquet(at := fresh_dir(spark, "fingerprints"))
    signed = spark.read.parquet(at)
    signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).write.parquet(at := fresh_dir(spark, "distinct"))
    distinct = spark.read.parquet(at)

    groups = connected_components(near_fingerprints(distinct)).withColumnRenamed("key", "fingerprint")
    members = distinct.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    least = members.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = members.join(least, "group").select("fingerprint", "component_id")
    return signed.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
