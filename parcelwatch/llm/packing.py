"""Packing of tokenised documents into training sequences of a fixed length.

Bounded-space online packing: each task keeps a fixed number of open windows.
A document's full windows are cut off first; its rest goes to the open window
it fills best.  When none has room, the fullest is emitted; a gap in it that is
worth a cut is filled with the beginning of the rest.  At the end of a task the
open windows are merged, and what remains is emitted in lengths that are powers
of two, which need no padding.  No shuffle is needed, and a task holds one
batch of documents and its open windows.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwatch.llm.text import BLOCK_BYTES, BYTE_CODES, WHITE_SPACE, distinct, flat_ranges, range_hashes, text_blocks, use_small_batches

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
#: How a text is split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The special token of the 50k byte-pair vocabulary, which its rank file leaves out.
SPECIAL = {"<|endoftext|>": 50256}
#: First bytes of the white space characters outside ASCII.
_SPACE_LEADS = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
_LETTERS = np.array([b < 0x80 and chr(b).isalpha() for b in range(256)])
_MARKS = np.array([0x20 < b < 0x7F and not chr(b).isalnum() for b in range(256)])
#: Sequences that one task can number.
_TASK_ROOM = 1 << 33


def load_encoding(ranks_path: str) -> tiktoken.Encoding:
    """A byte-pair vocabulary from lines of a base64 token and its id, without special tokens."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(number) for token, number in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_pairs", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _maybe_space(raw: np.ndarray) -> np.ndarray:
    """Bytes that are white space or may belong to a white space character outside ASCII."""
    found = WHITE_SPACE[raw]
    lead = np.flatnonzero(_SPACE_LEADS[raw])
    for k in range(3):
        found[np.minimum(lead + k, len(raw) - 1)] = True
    return found


def encode_texts(encoding: tiktoken.Encoding, texts: pa.Array, block_bytes: int = 4 << 20) -> Iterator[np.ndarray]:
    """The ids of each text; null is an empty text.

    Texts are cut before single spaces between visible characters, which no
    token crosses.  Of a block's pieces each distinct one is encoded once.
    """
    sizes = np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)])
    for _, raw, bounds in text_blocks(texts, block_bytes):
        starts, ends, hashes, spaced = _pieces(raw, bounds)
        first, which = distinct(hashes)
        data, spaced = raw.tobytes(), spaced[first]
        counts, begins, ids, total = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64), [], 0
        at = first[spaced]
        if len(at):  # one text of pieces that begin with a space
            joined = b"".join([data[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            ids.append(encoding.encode_to_numpy(joined.decode(), disallowed_special=()))
            stops = np.searchsorted(np.cumsum(sizes[ids[0]]), np.cumsum(ends[at] - starts[at]), "right")
            counts[spaced], begins[spaced], total = np.diff(stops, prepend=0), np.append(0, stops[:-1]), len(ids[0])
        for k in np.flatnonzero(~spaced).tolist():
            ids.append(encoding.encode_to_numpy(data[starts[first[k]] : ends[first[k]]].decode(), disallowed_special=()))
            counts[k], begins[k], total = len(ids[-1]), total, total + len(ids[-1])
        out = np.concatenate([*ids, np.zeros(0, np.uint32)])[flat_ranges(begins[which], counts[which])]
        stops = np.append(0, np.cumsum(counts[which]))[np.searchsorted(starts, bounds)]
        yield from (out[a:b] for a, b in zip(stops[:-1].tolist(), stops[1:].tolist()))


def encode_with_special(encoding: tiktoken.Encoding, texts: pa.Array, special: dict[str, int]) -> Iterator[np.ndarray]:
    """As encode_texts, but special tokens that stand in a text are one id each, and what lies between them is encoded for itself."""
    mark = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or "(?!)")
    has = pc.match_substring_regex(texts, mark.pattern).fill_null(False) if special else pa.array([False] * len(texts))
    if not pc.any(has).as_py():
        yield from encode_texts(encoding, texts)
        return
    parts = [mark.split(text) if own else [text] for text, own in zip(texts.to_pylist(), has.to_pylist())]
    ids = encode_texts(encoding, pa.array([part for own in parts for part in own], texts.type))
    for text, own in zip(texts.to_pylist(), parts):
        between = mark.findall(text) if len(own) > 1 else []
        found = [next(ids)]
        for token in between:
            found += [np.array([special[token]], np.uint32), next(ids)]
        yield np.concatenate(found)


def _pieces(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and hash of pieces that no token crosses, whatever stands around them.

    The last array tells the pieces that begin with a space before a visible
    character and end with one; these keep their tokens when put together.
    """
    found, lo = [], 0
    while lo < len(bounds) - 1:
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + BLOCK_BYTES, "right")) - 1)
        part, at = raw[bounds[lo] : bounds[hi]], bounds[lo:hi] - bounds[lo]
        if len(part):
            odd, letter = _maybe_space(part), _LETTERS[part]
            cut = np.zeros(len(part), bool)
            cut[1:-1] = (part[1:-1] == 0x20) & ~odd[:-2] & ~odd[2:]
            cut[1:] |= _MARKS[part[1:]] & letter[:-1]
            cut[2:] |= letter[2:] & (part[1:-1] == 0x0A) & ~odd[:-2]
            cut[at[at < len(part)]] = True
            begin = np.flatnonzero(cut)
            end = np.append(begin[1:], len(part))
            spaced = (part[begin] == 0x20) & ~odd[np.minimum(begin + 1, len(part) - 1)] & ~odd[end - 1]
            found.append((begin + bounds[lo], end + bounds[lo], range_hashes(BYTE_CODES[part], begin, end), spaced))
        lo = hi
    none = np.zeros(0, np.int64)
    return tuple(map(np.concatenate, zip(*found))) if found else (none, none, none.astype(np.uint64), none > 0)


class Packer:
    """Open windows of one task; finished ones are handed out as rows."""

    def __init__(self, size: int, open_windows: int, cut_gap: int, first_id: int):
        self.size, self.most, self.cut_gap = size, open_windows, cut_gap
        self.ids = count(first_id)
        self.open: list[tuple[int, list[tuple]]] = []
        self.rows: list[tuple] = []

    def _emit(self, pieces: list[tuple]) -> None:
        sequence, offset = next(self.ids), 0
        for doc, start, total, ids in pieces:
            self.rows.append((doc, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, sequence, offset))
            offset += len(ids)

    def add(self, doc: int, ids: np.ndarray) -> None:
        total, full = len(ids), len(ids) - len(ids) % self.size
        for start in range(0, full, self.size):
            self._emit([(doc, start, total, ids[start : start + self.size])])
        if full < total:
            self._place((doc, full, total, ids[full:]))

    def _place(self, piece: tuple) -> None:
        doc, start, total, ids = piece
        fits = [(used, i) for i, (used, _) in enumerate(self.open) if used + len(ids) <= self.size]
        if not fits and len(self.open) == self.most:
            used, pieces = self.open.pop(max(range(self.most), key=lambda i: self.open[i][0]))
            if (gap := self.size - used) >= self.cut_gap:
                pieces.append((doc, start, total, ids[:gap]))
                start, ids = start + gap, ids[gap:]
            self._emit(pieces)
            fits = [(used, i) for i, (used, _) in enumerate(self.open) if used + len(ids) <= self.size]
        piece = (doc, start, total, ids)
        if not fits:
            self.open.append((len(ids), [piece]))
            return
        used, i = max(fits)
        pieces = [*self.open[i][1], piece]
        if used + len(ids) == self.size:
            self.open.pop(i)
            self._emit(pieces)
        else:
            self.open[i] = (used + len(ids), pieces)

    def finish(self) -> None:
        """Merge the open windows into full ones, and the last rest into powers of two."""
        pieces = [piece for _, window in self.open for piece in window]
        left, self.open = sum(len(piece[3]) for piece in pieces), []
        while left:
            room = length = self.size if left >= self.size else 1 << (left.bit_length() - 1)
            window = []
            while room:
                doc, start, total, ids = pieces.pop(0)
                window.append((doc, start, total, ids[:room]))
                if len(ids) > room:
                    pieces.insert(0, (doc, start + room, total, ids[room:]))
                room -= min(room, len(ids))
            self._emit(window)
            left -= length

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 7
        self.rows = []
        names = [field.split()[0] for field in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names)


def pack_documents(docs: DataFrame, ranks_path: str, size: int = 1024, open_windows: int = 64, end_id: int = 0, cut_gap: int = 16, batch_texts: int = 2048, special: dict[str, int] | None = None) -> DataFrame:
    """One row per piece of a document: where it begins in the document and in which sequence it stands.

    Each id, the end id after every document included, is in exactly one piece.
    Only doc_id and text are read.  A null or empty text is its end id alone;
    repeated rows are packed each for itself; a null doc_id stays null; an
    empty table gives no rows.  Sequences shorter than size that aren't a power
    of two long are meant to be padded by the reader.

    ranks_path: the vocabulary, a file that every executor can open (see load_encoding).
    cut_gap: the smallest gap for which a document is cut once more.
    special: ids of tokens that a text may spell out, by default that of SPECIAL.
    """
    special = SPECIAL if special is None else special

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, end = load_encoding(ranks_path), np.uint32(end_id)
        packer = Packer(size, open_windows, cut_gap, TaskContext.get().partitionId() * _TASK_ROOM)
        for batch in batches:
            for lo in range(0, batch.num_rows, batch_texts):
                doc_ids, texts = batch.slice(lo, batch_texts).columns
                for doc, ids in zip(doc_ids.to_pylist(), encode_with_special(encoding, texts, special)):
                    packer.add(doc, np.append(ids, end))
                yield packer.take()
        packer.finish()
        yield packer.take()

    use_small_batches(docs)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)
