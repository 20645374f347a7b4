"""Repair of the structure of conversations at the least cost, by dynamic programming over a grammar.

A conversation is well formed if its roles are an optional system message and
then turns of user and assistant.  Messages can be kept, given another role or
deleted, and empty ones inserted.

Each message is one symbol for its role and fault.  The cheapest edits of a run of
symbols, from any state of a turn to any other, form a matrix; that of two runs in a
row is their product, where costs are added and the least one is taken.  Frequent
pairs of symbols become symbols of their own (Re-Pair), whose matrix is worked out
once and used wherever the pair occurs, in any conversation.  The edits themselves
are kept as ropes of their parts and written out only where they are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwatch.session import fresh_dir

ROLES = ("system", "user", "assistant")
FAULTS = ("none", "blank", "duplicate", "truncated")
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
#: ASCII white space, and the characters that end a sentence.
_SPACE = " \t\n\x0b\x0c\r"
_ENDS = ".!?"
#: States: nothing yet, after the system message, after a user's message, after a full turn; those that may be last.
_START, _SYSTEM, _USER, _TURN = range(4)
_LAST = (_START, _TURN)
#: State after a message of role s, u or a in each state.
_NEXT = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _TURN, (_TURN, "u"): _USER}
#: Where a symbol's letter begins; symbols stand for a role (the last one: any other) and a fault.
_FIRST = ord("A")
_PIECE = 4096

Rope = str | tuple
Matrix = list[list[tuple[int, Rope] | None]]


def written(rope: Rope) -> str:
    """The text that a rope of nested pairs stands for."""
    parts, open_ = [], [rope]
    while open_:
        part = open_.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            open_ += [part[1], part[0]]
    return "".join(parts)


def _better(one: tuple[int, Rope] | None, other: tuple[int, Rope]) -> tuple[int, Rope]:
    """The cheaper way; of equal ones the edits that come first in ASCII order."""
    if one is None or other[0] < one[0]:
        return other
    return other if other[0] == one[0] and written(other[1]) < written(one[1]) else one


def product(first: Matrix, second: Matrix) -> Matrix:
    """The cheapest ways through two runs of messages in a row."""
    found: Matrix = [[None] * 4 for _ in range(4)]
    for a in range(4):
        for b in range(4):
            if (left := first[a][b]) is not None:
                for c in range(4):
                    if (right := second[b][c]) is not None:
                        found[a][c] = _better(found[a][c], (left[0] + right[0], (left[1], right[1]) if left[1] and right[1] else left[1] or right[1]))
    return found


def _inserts() -> Matrix:
    """Ways without a message: inserting up to two."""
    one: Matrix = [[(0, "") if a == b else None for b in range(4)] for a in range(4)]
    for (state, role), after in _NEXT.items():
        if role != "s":
            one[state][after] = (COSTS[INSERT], INSERT)
    return product(one, one)


def message_matrix(symbol: int) -> Matrix:
    """The cheapest ways over one message, inserts before it included."""
    role, fault = "sua-"[symbol // len(FAULTS)], FAULTS[symbol % len(FAULTS)]
    more = TRUNCATED_COST if fault == "truncated" else 0
    edits: Matrix = [[(COSTS[DELETE], DELETE) if a == b else None for b in range(4)] for a in range(4)]
    if fault in ("none", "truncated"):
        for (state, needed), after in _NEXT.items():
            if needed == role:
                edits[state][after] = (COSTS[KEEP] + more, KEEP)
            elif needed != "s":
                edits[state][after] = (COSTS[REROLE] + more, REROLE)
    return product(_inserts(), edits)


def compress(sequences: list[np.ndarray], symbols: int, least: int = 4) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
    """The pair behind each new symbol, and the sequences in terms of old and new ones.

    As long as some pair of neighbours occurs `least` times or more, the most frequent one becomes a symbol.
    """
    rules: list[tuple[int, int]] = []
    line = np.concatenate([part for s in sequences for part in (s, [-1])]).astype(np.int64) if sequences else np.zeros(0, np.int64)
    while len(line) > 1:
        size = symbols + len(rules)
        pairs = np.where((line[:-1] >= 0) & (line[1:] >= 0), line[:-1] * size + line[1:], -1)
        values, counts = np.unique(pairs[pairs >= 0], return_counts=True)
        if not len(counts) or counts.max() < least:
            break
        pair = int(values[counts.argmax()])
        at = np.flatnonzero(pairs == pair)
        if pair // size == pair % size:  # of a run of one symbol, every other place
            begins = np.append(True, np.diff(at) > 1)
            run = np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
        line[at] = size
        line = np.delete(line, at + 1)
        rules.append((pair // size, pair % size))
    return rules, [part[part >= 0] for part in np.split(line, np.flatnonzero(line < 0) + 1)[: len(sequences)]]


def cheapest_edits(texts: list[str]) -> list[tuple[int, str]]:
    """Cost and edits of each sequence of symbols."""
    kinds = (len(ROLES) + 1) * len(FAULTS)
    rules, sequences = compress([np.frombuffer(text.encode(), np.uint8).astype(np.int64) - _FIRST for text in texts], kinds)
    matrices = [message_matrix(symbol) for symbol in range(kinds)]
    for left, right in rules:
        matrices.append(product(matrices[left], matrices[right]))
    inserts, found = _inserts(), []
    for sequence in sequences:
        parts = [*(matrices[symbol] for symbol in sequence), inserts]
        while len(parts) > 1:
            parts = [product(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        best = None
        for state in _LAST:
            if (way := parts[0][_START][state]) is not None:
                best = _better(best, way)
        found.append((best[0], written(best[1])))
    return found


def apply_edits(symbols: str, edits: str) -> tuple[list[int | None], list[str | None]]:
    """For each message of the repaired conversation: its place in the old one (None: inserted) and its new role (None: as it was)."""
    places, roles, state, at = [], [], _START, 0
    for edit in edits:
        if edit == DELETE:
            at += 1
            continue
        role = "sua-"[(ord(symbols[at]) - _FIRST) // len(FAULTS)] if edit == KEEP else "a" if state == _USER else "u"
        places.append(None if edit == INSERT else at)
        roles.append(None if edit == KEEP else {"u": "user", "a": "assistant"}[role])
        at += edit != INSERT
        state = _NEXT[state, role]
    return places, roles


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("symbols").to_pylist()
        found = cheapest_edits(texts)
        edited = [apply_edits(text, edits) for text, (_, edits) in zip(texts, found)]
        messages = pa.array([[{"place": p, "role": r} for p, r in zip(*x)] for x in edited], pa.list_(pa.struct([("place", pa.int64()), ("role", pa.string())])))
        yield pa.RecordBatch.from_arrays([batch.column("symbols"), pa.array([c for c, _ in found], pa.int64()), pa.array([e for _, e in found]), messages], ["symbols", "cost", "audit", "messages"])


def _symbol() -> Column:
    """The letter of a message's role and first fault."""
    body, initial = F.rtrim("text", F.lit(_SPACE)), F.substring("role", 1, 1)
    fault = F.when(body == "", 1).when(F.col("seen") > 1, 2).when(F.instr(F.lit(_ENDS), F.right(body, F.lit(1))) == 0, 3).otherwise(0)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return F.char(role * len(FAULTS) + fault + _FIRST)


def _count_of(fault: str) -> Column:
    letters = "".join(chr(_FIRST + role * len(FAULTS) + FAULTS.index(fault)) for role in range(len(ROLES) + 1))
    return F.length(F.regexp_replace("symbols", f"[^{letters}]", "")).cast("long")


def _illegal() -> Column:
    """Neighbours other than system-user, user-assistant and assistant-user."""
    roles = F.translate("symbols", "".join(chr(_FIRST + i) for i in range(16)), "ssssuuuuaaaa----")
    pairs = F.length(F.regexp_replace(roles, "(?<=s)u|(?<=u)a|(?<=a)u", ""))
    return F.greatest(pairs - 1, F.lit(0)).cast("long")


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and how it is mended, and the mended messages.

    Messages are taken by turn, null first; those of one turn by role and text.
    A null role or text is one space.  A message's first fault counts: blank
    text, a duplicate of an earlier message, or an end without `.`, `!` or `?`.

    The first table has conv_id, gaps (turns that are missing between the first
    and the last), blank, duplicate, truncated and illegal (neighbours in the
    wrong order), cost and audit (the edits' initials).  The second has conv_id,
    place (from 0), role and text.  Messages without a conv_id are one
    conversation.  Other columns aren't read; an empty table gives none.

    A conversation's audit is one value, so its messages count in a task's
    memory with one byte each; texts are only sorted and joined.
    """
    spark = conversations.sparkSession
    rows = conversations.select(F.col("conv_id").cast("string").alias("conv"), "conv_id", F.col("turn").cast("long"), *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    rows = rows.withColumn("conv", F.coalesce(F.concat(F.lit("="), "conv"), F.lit("")))
    seen = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy(F.asc_nulls_first("turn")))
    rows = rows.withColumn("seen", seen).withColumn("symbol", _symbol())
    place = F.row_number().over(Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "role", "text", "seen")) - 1
    rows.withColumn("place", place.cast("long")).drop("seen").write.parquet(at := fresh_dir(spark, "messages"))
    rows = spark.read.parquet(at)

    in_order = lambda piece, value: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(piece, value))), lambda x: x[value]), "")
    pieces = rows.groupBy("conv", F.floor(F.col("place") / _PIECE).alias("piece")).agg(in_order("place", "symbol").alias("symbols"))
    pieces = pieces.groupBy("conv").agg(in_order("piece", "symbols").alias("symbols"))
    turns = rows.groupBy("conv").agg(F.first("conv_id").alias("conv_id"), F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    pieces.join(turns, "conv").write.parquet(at := fresh_dir(spark, "symbols"))
    found = spark.read.parquet(at)
    found.select("symbols").distinct().mapInArrow(_solve, "symbols string, cost long, audit string, messages array<struct<place: long, role: string>>").write.parquet(at := fresh_dir(spark, "edits"))
    solved = spark.read.parquet(at)

    counts = [_count_of(fault).alias(fault) for fault in FAULTS[1:]]
    report = found.join(solved, "symbols").select("conv_id", "gaps", *counts, _illegal().alias("illegal"), "cost", "audit")
    edited = found.join(solved, "symbols").select("conv", "conv_id", F.posexplode("messages").alias("at", "message"))
    edited = edited.select("conv", "conv_id", "at", F.col("message.place").alias("place"), F.col("message.role").alias("new_role"))
    kept = edited.where("place is not null").join(rows.select("conv", "place", "role", "text"), ["conv", "place"])
    kept = kept.select("conv_id", F.col("at").cast("long").alias("place"), F.coalesce("new_role", "role").alias("role"), "text")
    inserted = edited.where("place is null").select("conv_id", F.col("at").cast("long").alias("place"), F.col("new_role").alias("role"), F.lit("").alias("text"))
    return report, kept.union(inserted)
