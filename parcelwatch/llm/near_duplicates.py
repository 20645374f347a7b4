"""Groups of near-copies among documents, by weighted minwise hashing (BagMinHash).

A document is the multiset of its five-word shingles.  Each shingle owns a
Poisson process over the plane of time and weight; the weight axis is cut into
intervals of doubling length, each with a process of its own, so that a count
costs as many processes as it has binary digits.  The first point below a
shingle's count in each of the signature's slots is its value there.  Two
documents agree in a slot with the probability of their weighted Jaccard
similarity.

Documents that agree in a band of slots are candidates.  In every band each
member is first compared with the one that shares most bands with others, and
with the few next to it in the order of further slots.  This links most groups
at little cost.  Where a band's members are then still in different groups, all
pairs across groups that can be similar enough are found by their rarest
shingles: of these, near-copies always share one.  Candidates are verified
shingle by shingle, and groups are the connected components of links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelwatch.llm.filters import key_table, may_have
from parcelwatch.llm.text import WHITE_SPACE, Words, distinct, mix, range_hashes, use_small_batches, word_blocks
from parcelwatch.session import fresh_dir

SLOTS = 64
#: Slots of a short band, and how many of these a long band spans; there are as many long ones.
_BAND = 4
_LONG = 2
#: Shingles are counted in 2**20 counters, to know the rare ones.
_COUNTER_BITS = 20
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingles(block: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash, count) of each text's distinct shingles; a text of fewer words is one shingle."""
    start, hashes = block.windows(size)
    owner, counts = block.owner()[start], block.counts()
    short = np.flatnonzero((counts > 0) & (counts < size))
    owner = np.concatenate([owner, short])
    hashes = np.concatenate([hashes, range_hashes(block.hashes, block.bounds[:-1][short], block.bounds[1:][short])]) if len(short) else hashes
    first, which = distinct(mix(hashes ^ mix(owner.astype(np.uint64) + _GOLDEN)))
    return owner[first], hashes[first], np.bincount(which, minlength=len(first))


def signatures(owner: np.ndarray, hashes: np.ndarray, counts: np.ndarray, texts: int) -> np.ndarray:
    """The time of the first point in each slot, (texts, SLOTS); infinite for texts without shingles."""
    digits = np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64) + 1
    element = np.repeat(np.arange(len(owner)), digits)
    digit = np.arange(len(element)) - np.repeat(np.cumsum(digits) - digits, digits)
    below = np.where(digit > 0, 1 << np.maximum(digit - 1, 0), 0)  # intervals (0, 1], (1, 2], (2, 4], ...
    width = np.where(digit > 0, below, 1)
    key, limit, text = mix(hashes[element] + digit.astype(np.uint64) * _GOLDEN), counts[element], owner[element]
    found = np.full(texts * SLOTS, np.inf)
    time, turn = np.zeros(len(element)), np.zeros(1, np.uint64)
    while len(key):
        turn = turn + _GOLDEN
        point = mix(key + turn)
        time = time - np.log(((point >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / width
        other = mix(point)
        weight = below + 1 + (other >> np.uint64(16)).astype(np.int64) % width
        inside = weight <= limit
        np.minimum.at(found, text[inside] * SLOTS + (other[inside] % np.uint64(SLOTS)).astype(np.int64), time[inside])
        late = time >= found.reshape(texts, SLOTS).max(1)[text]
        key, limit, text, time, below, width = (x[~late] for x in (key, limit, text, time, below, width))
    return found.reshape(texts, SLOTS)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """A hash of each short band and each long one, (texts, bands)."""
    codes = mix(signature.view(np.uint64) + np.arange(SLOTS, dtype=np.uint64) * _GOLDEN).reshape(len(signature), -1, _BAND)
    short = mix(codes.sum(2))
    long = mix(sum(np.roll(short, -k, 1) * np.uint64(2 * k + 3) for k in range(_LONG)))
    return np.concatenate([short, long], 1).view(np.int64)


def sketch(signature: np.ndarray) -> np.ndarray:
    """A byte for each slot, enough to estimate similarity."""
    return (mix(signature.view(np.uint64)) >> np.uint64(56)).astype(np.uint8)


def text_keys(block: Words) -> list[bytes | None]:
    """128 bits that tell texts with different words apart; None for texts without words."""
    lo, hi = block.bounds[:-1], block.bounds[1:]
    if not len(block.hashes):
        return [None] * len(block)
    both = np.stack([range_hashes(block.hashes, lo, hi), range_hashes(mix(block.hashes), lo, hi)], 1)
    return [row.tobytes() if n else None for row, n in zip(both, hi - lo)]


def overlap(block: Words, size: int = 5) -> np.ndarray:
    """The weighted Jaccard similarity of each pair of neighbouring texts: first with second, third with fourth, ..."""
    owner, hashes, counts = shingles(block, size)
    first, which = distinct(mix(hashes ^ mix((owner // 2).astype(np.uint64) + _GOLDEN)))
    sides = np.zeros((2, len(first)), np.int64)
    sides[owner % 2, which] = counts
    pair = owner[first] // 2
    total = lambda x: np.bincount(pair, x, len(block) // 2)
    return total(sides.min(0)) / np.maximum(total(sides.max(0)), 1)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in word_blocks(batch.column("text"), WHITE_SPACE):
            found = signatures(*shingles(block), len(block))
            bands = band_keys(found)
            bounds = pa.array(np.arange(len(block) + 1) * bands.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(block.first, len(block)), pa.array(text_keys(block), pa.binary()), pa.ListArray.from_arrays(bounds, pa.array(bands.ravel())), pa.array([row.tobytes() for row in sketch(found)], pa.binary())],
                ["doc_id", "key", "bands", "sketch"],
            )


def _first_texts(wanted):
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """key and text of texts that may be wanted; of copies in one task only the first."""
        seen: set[bytes | None] = {None}
        for batch in batches:
            keys = [key for block in word_blocks(batch.column("text"), WHITE_SPACE) for key in text_keys(block)]
            may = may_have(wanted.value, np.array([int.from_bytes((key or bytes(8))[:8], "big") for key in keys], np.uint64))
            fresh = [i for i, key in enumerate(keys) if may[i] and key not in seen and not seen.add(key)]
            yield pa.RecordBatch.from_arrays([pa.array([keys[i] for i in fresh], pa.binary()), batch.column("text").take(pa.array(fresh, pa.int64()))], ["key", "text"])

    return select


def _count_shingles(wanted, size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << _COUNTER_BITS, np.int64)
        for batch in _first_texts(wanted)(batches):
            for block in word_blocks(batch.column("text"), WHITE_SPACE):
                seen += np.bincount(_counter(shingles(block, size)[1]), minlength=len(seen))
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["counter", "seen"])

    return count


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _COUNTER_BITS)).astype(np.int64)


def rarest(block: Words, seen: np.ndarray, similarity: float, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rarest shingles of each text, rarest first: (total of each text, how many of them are given, their hashes).

    A shingle that occurs n times counts as n different ones.  Of two texts that
    are similar enough, both have their rarest common shingle among these.
    """
    owner, hashes, counts = shingles(block, size)
    element = np.repeat(np.arange(len(owner)), counts)
    turn = np.arange(len(element)) - np.repeat(np.cumsum(counts) - counts, counts)
    single, text = mix(hashes[element] + turn.astype(np.uint64) * _GOLDEN), owner[element]
    order = np.lexsort((single, seen[_counter(hashes)][element], text))
    total = np.bincount(text, minlength=len(block))
    given = np.where(total > 0, total - np.ceil(similarity * total - 1e-6).astype(np.int64) + 1, 0).clip(0, total)
    place = np.arange(len(order)) - np.repeat(np.cumsum(total) - total, total)
    return total, given, single[order][place < np.repeat(given, total)]


def _rarest(wanted, seen, similarity: float, size: int):
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _first_texts(wanted)(batches):
            for block in word_blocks(batch.column("text"), WHITE_SPACE):
                total, given, found = rarest(block, seen.value, similarity, size)
                bounds = pa.array(np.append(0, np.cumsum(given)), pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(block.first, len(block)), pa.array(total), pa.ListArray.from_arrays(bounds, pa.array(found.view(np.int64)))], ["key", "total", "rare"])

    return select


def _alike(least: float):
    """Keep pairs whose sketches agree in at least this share of slots."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SLOTS) for c in ("sketch", "other_sketch")]
            yield batch.select(["key", "other"]).filter(pa.array((sides[0] == sides[1]).mean(1) >= least))

    return keep


def _verify(similarity: float, size: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                texts = [text for pair in zip(part.column("text").to_pylist(), part.column("other_text").to_pylist()) for text in pair]
                found = np.concatenate([overlap(block, size) for block in word_blocks(pa.array(texts, pa.large_string()), WHITE_SPACE, block_bytes=1 << 62)])
                yield part.select(["key", "other"]).filter(pa.array(found >= similarity))

    return keep


def _kept(rows: DataFrame, name: str) -> DataFrame:
    """rows, written to the shared folder and read again."""
    rows.write.parquet(at := fresh_dir(rows.sparkSession, name))
    return rows.sparkSession.read.parquet(at)


def _filter_of(keys: DataFrame):
    """For all tasks: a table that tells most texts that aren't among these keys."""
    first_half = F.conv(F.hex(F.substring("key", 1, 8)), 16, -10).cast("long")
    return keys.sparkSession.sparkContext.broadcast(key_table(keys, first_half))


def _links(docs: DataFrame, pairs: DataFrame, similarity: float, size: int) -> DataFrame:
    """The pairs whose texts are near-copies."""
    wanted = _filter_of(pairs.select("key").union(pairs.select("other")))
    held = _kept(docs.mapInArrow(_first_texts(wanted), "key binary, text string").dropDuplicates(["key"]), "candidates")
    other = held.select(F.col("key").alias("other"), F.col("text").alias("other_text"))
    return pairs.join(held, "key").join(other, "other").select("key", "other", "text", "other_text").mapInArrow(_verify(similarity, size), "key binary, other binary")


def pairs_across(docs: DataFrame, groups: DataFrame, similarity: float, size: int) -> DataFrame:
    """key and other of all texts in different groups that can be near-copies; groups has key and group (a number).

    The rarest common shingle of near-copies stands so early in both texts' order
    that enough others can follow; in the smaller text that is earlier still.
    """
    wanted = _filter_of(groups)
    found = docs.mapInArrow(_count_shingles(wanted, size), "counter long, seen long").groupBy("counter").agg(F.sum("seen").alias("seen")).toArrow()
    seen = np.zeros(1 << _COUNTER_BITS, np.int64)
    seen[found["counter"].to_numpy()] = found["seen"].to_numpy()
    seen = docs.sparkSession.sparkContext.broadcast(seen)
    texts = docs.mapInArrow(_rarest(wanted, seen, similarity, size), "key binary, total long, rare array<long>").dropDuplicates(["key"])
    share = similarity / (1 + similarity)
    rows = texts.join(groups, "key").select("key", "group", "total", F.posexplode("rare").alias("place", "shingle"))
    rows = _kept(rows.withColumn("early", F.expr(f"total - place >= {2 * share} * total - 1e-6")), "shingles")

    # Members of a shingle's largest group needn't meet each other.
    kinds = rows.groupBy("shingle", "group").agg(F.count("*").alias("members"), F.max("early").alias("early"))
    kinds = kinds.groupBy("shingle").agg(F.max(F.struct("members", "group")).alias("main"), F.count("*").alias("kinds"), F.max("early").alias("any"))
    rows = _kept(rows.join(kinds.where("kinds > 1 and any"), "shingle").select(*rows.columns, (F.col("group") == F.col("main.group")).alias("main")), "shingles")
    meet = F.expr(f"""a.shingle = b.shingle and a.group != b.group and (a.total < b.total or a.total = b.total and a.key < b.key)
        and least(a.total - a.place, b.total - b.place) >= {share} * (a.total + b.total) - 1e-6""")
    sides = ((rows.where("early and not main"), rows), (rows.where("early and main"), rows.where("not main")))
    first, second = (a.alias("a").join(b.alias("b"), meet).select("a.key", F.col("b.key").alias("other")) for a, b in sides)
    return _kept(first.union(second).distinct(), "pairs")


def connected_components(links: DataFrame) -> DataFrame:
    """key and group (the least key that it is connected with) from links between key and other.

    Every round ties all neighbours of a node to the least of them, first the
    greater ones, then the smaller ones, until nothing changes.
    """
    edges, before = _kept(links.select("key", "other").where("key != other"), "links"), None
    while True:
        both = edges.union(edges.select("other", "key")).distinct()
        least = both.groupBy("key").agg(F.min("other").alias("least")).withColumn("least", F.least("least", "key"))
        greater = both.join(least, "key").where("other > key").select(F.col("other").alias("key"), F.col("least").alias("other")).distinct()
        least = greater.groupBy("key").agg(F.min("other").alias("least"))
        smaller = greater.join(least, "key").where("other != least").select(F.col("other").alias("key"), F.col("least").alias("other"))
        edges = _kept(smaller.union(least).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("key", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select("key", F.col("other").alias("group"))
        before = now


def near_duplicates(docs: DataFrame, similarity: float = 0.8, size: int = 5, neighbours: int = 4, slack: float = 0.2) -> DataFrame:
    """doc_id and class_id of each row: the least doc_id of all documents that are connected by near-copies.

    Two texts are near-copies if the weighted Jaccard similarity of their
    multisets of `size`-word shingles is at least `similarity`; a shorter text is
    one shingle.  Texts that are null or have no word are a class of their own,
    with their doc_id.  Only doc_id and text are read; repeated rows are copies;
    an empty table gives no rows.

    neighbours: with how many next members of a band each one is compared at first.
    slack: of these candidates, those whose estimated similarity is lower by more than this aren't verified.
    """
    use_small_batches(docs)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = _kept(docs.mapInArrow(_sign, "doc_id long, key binary, bands array<long>, sketch binary"), "signatures")
    texts = signed.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    texts = _kept(texts, "texts")
    members = texts.select("key", F.posexplode("bands").alias("place", "band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    shared = members.join(sizes, "band")
    central = shared.groupBy("key").agg(F.sum("members").alias("central"))
    shared = _kept(shared.join(central.join(texts.select("key", "sketch"), "key"), "key"), "bands")

    hubs = shared.groupBy("band").agg(F.max(F.struct("central", "key", "sketch")).alias("hub"))
    to_hub = shared.join(hubs, "band").select("key", "sketch", F.col("hub.key").alias("other"), F.col("hub.sketch").alias("other_sketch"))
    # Very large bands are dealt out in parts; their hub holds them together.
    part = F.pmod(F.xxhash64("key"), F.ceil(F.col("members") / 10000))
    further = F.expr(f"substring(concat(sketch, sketch), {_BAND} * (place % {SLOTS // _BAND} + 1) + 1, {SLOTS // 2})")
    order = Window.partitionBy("band", "part").orderBy("further", "key")
    next_ones = F.array(*(F.lead(F.struct("key", "sketch"), k).over(order) for k in range(1, neighbours + 1)))
    to_next = shared.withColumns({"part": part, "further": further}).withColumn("nexts", next_ones).select("key", "sketch", F.explode("nexts").alias("next"))
    to_next = to_next.select("key", "sketch", F.col("next.key").alias("other"), F.col("next.sketch").alias("other_sketch"))
    pairs = to_hub.union(to_next).where("key != other").mapInArrow(_alike(similarity - slack), "key binary, other binary")
    pairs = _kept(pairs.select(F.least("key", "other").alias("key"), F.greatest("key", "other").alias("other")).distinct(), "pairs")

    # Bands whose members are still in different groups: there, all that can be near-copies are compared.
    grouped = connected_components(_links(docs, pairs, similarity, size))
    tagged = shared.select("key", "band").join(grouped, "key", "left").select("key", "band", F.xxhash64(F.coalesce("group", "key")).alias("group"))
    mixed = tagged.groupBy("band").agg(F.min("group").alias("least"), F.max("group").alias("greatest")).where("least != greatest")
    apart = _kept(tagged.join(mixed, "band").select("key", "group").distinct(), "apart")
    links = _links(docs, pairs_across(docs, apart, similarity, size), similarity, size)
    grouped = connected_components(grouped.select("key", F.col("group").alias("other")).union(links))

    groups = texts.select("key", "first_id").join(grouped, "key", "left").withColumn("group", F.coalesce("group", "key"))
    least = groups.groupBy("group").agg(F.min("first_id").alias("class_id"))
    classes = groups.join(least, "group").select("key", "class_id")
    return signed.select("doc_id", "key").join(classes, "key", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8, size: int = 5) -> DataFrame:
    """docs with one document of each class: the one with the least doc_id.

    Rows with equal doc_id and text are one document.  Rows without a doc_id
    stay, once for each text.
    """
    copies = near_duplicates(docs, similarity, size).where("doc_id != class_id").select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["_copy"], "left_anti").dropDuplicates(["doc_id", "text"])
