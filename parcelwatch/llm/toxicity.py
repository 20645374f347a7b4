"""Toxicity of documents by a small recurrent network over words.

Each word is described by how strongly it and its character n-grams point to
toxic documents.  A bidirectional gated recurrent network with attention
pooling reads overlapping windows of words; a document is as toxic as its worst
window.  The network is trained here, with numpy, on a bounded sample of
labelled documents; scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwatch.llm.samples import bounded_sample
from parcelwatch.llm.text import BYTE_CODES, LOWER, NOT_ALPHANUMERIC, Words, distinct, range_hashes, use_small_batches, word_blocks

#: Lengths in bytes of the character n-grams that describe a word beside itself.
GRAMS = (4, 5, 6)
_BITS = 18
_INPUTS = 2 + len(GRAMS)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _BITS)).astype(np.int64)


def _grams(block: Words, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(place in words, slot) of the character n-grams of the given words; a word's first n-gram differs from the same one further on."""
    start, room = block.start[words], np.maximum(block.end[words] - block.start[words] - size + 1, 0)
    owner = np.repeat(np.arange(len(words)), room)
    at = np.repeat(start - (np.cumsum(room) - room), room) + np.arange(room.sum())
    hashes = range_hashes(BYTE_CODES[LOWER[block.raw]], at, at + size)
    hashes[at == start[owner]] ^= np.uint64(0x5555555555555555)
    return owner, _slots(hashes)


@dataclass
class Evidence:
    """How much more frequent words and n-grams are in toxic documents, as logarithms in hashed tables."""

    counts: np.ndarray = field(default_factory=lambda: np.zeros((1 + len(GRAMS), 2, 1 << _BITS), np.float32))
    documents: np.ndarray = field(default_factory=lambda: np.zeros(2))
    tables: np.ndarray | None = None

    def learn(self, block: Words, labels: np.ndarray) -> None:
        """Count in how many documents of each label every feature stands."""
        owner = block.owner()
        np.add.at(self.documents, labels, 1)
        for k in range(1 + len(GRAMS)):
            if k:
                word, slot = _grams(block, np.arange(len(owner)), GRAMS[k - 1])
                doc = owner[word]
            else:
                doc, slot = owner, _slots(block.hashes)
            once = np.unique(doc << _BITS | slot)
            np.add.at(self.counts[k], (labels[once >> _BITS], once & ((1 << _BITS) - 1)), 1)

    def close(self, prior: float = 2.0) -> Evidence:
        scale = max(1.0, self.documents.min()) / np.maximum(self.documents, 1)
        clean, toxic = (self.counts[:, label] * np.float32(scale[label]) + np.float32(prior) for label in (0, 1))
        self.tables = np.log(toxic / clean)
        return self

    def describe(self, block: Words) -> tuple[np.ndarray, np.ndarray]:
        """The inputs of each distinct word of a block, and which of these each word is."""
        first, which = distinct(block.hashes)
        inputs = np.zeros((len(first), _INPUTS), np.float32)
        inputs[:, 0] = self.tables[0][_slots(block.hashes[first])]
        for k, size in enumerate(GRAMS, 1):
            word, slot = _grams(block, first, size)
            if len(word):
                begins = np.flatnonzero(np.diff(word, prepend=-1))
                inputs[word[begins], k] = np.maximum.reduceat(self.tables[k][slot], begins)
        inputs[:, -1] = np.minimum(block.end[first] - block.start[first], 20) / 20
        return inputs, which


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """Two gated recurrent layers, one for each direction, with attention over their states."""

    def __init__(self, units: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        shapes = {"x": (2, _INPUTS, 3 * units), "h": (2, units, 3 * units), "b": (2, 1, 3 * units), "u": (2 * units, units), "v": (units,), "w": (2 * units,), "c": (1,)}
        self.units = units
        self.p = {k: (rng.normal(0, 0.4, s) * (k not in "bc")).astype(np.float32) for k, s in shapes.items()}

    def states(self, gates: np.ndarray, keep: list | None = None) -> np.ndarray:
        """gates: inputs of both directions in reading order, (2, words, windows, 3 units).  Returns (words, windows, 2 units)."""
        n, p = self.units, self.p
        h = np.zeros((2, gates.shape[2], n), np.float32)
        out = np.empty((gates.shape[1], gates.shape[2], 2 * n), np.float32)
        for t in range(gates.shape[1]):
            back = h @ p["h"]
            zr = _sigmoid(gates[:, t, :, : 2 * n] + back[..., : 2 * n])
            z, r = zr[..., :n], zr[..., n:]
            new = np.tanh(gates[:, t, :, 2 * n :] + r * back[..., 2 * n :])
            if keep is not None:
                keep.append((h, z, r, new, back[..., 2 * n :]))
            h = new + z * (h - new)
            out[t, :, :n], out[-1 - t, :, n:] = h
        return out

    def pool(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Logit of each window, with what the way back needs."""
        seen = np.tanh(states @ self.p["u"])
        weight = np.exp(seen @ self.p["v"])
        weight /= weight.sum(0)
        pooled = np.einsum("tb,tbk->bk", weight, states)
        return pooled @ self.p["w"] + self.p["c"], seen, weight, pooled

    def gates(self, inputs: np.ndarray) -> np.ndarray:
        """inputs: (words, windows, inputs)."""
        return np.stack([inputs @ self.p["x"][0], inputs[::-1] @ self.p["x"][1]]) + self.p["b"][:, None]

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self.pool(self.states(self.gates(inputs)))[0]

    def gradients(self, inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Of the weighted logistic loss of some windows."""
        p, n, keep = self.p, self.units, []
        states = self.states(self.gates(inputs), keep)
        logit, seen, weight, pooled = self.pool(states)
        d = (_sigmoid(logit) - labels) * weights
        g = {"w": pooled.T @ d, "c": d.sum(keepdims=True)}
        d_pooled = d[:, None] * p["w"]
        d_weight = np.einsum("bk,tbk->tb", d_pooled, states)
        d_score = weight * (d_weight - (weight * d_weight).sum(0))
        g["v"] = np.einsum("tb,tbk->k", d_score, seen)
        d_seen = d_score[..., None] * p["v"] * (1 - seen**2)
        g["u"] = np.einsum("tbi,tbj->ij", states, d_seen)
        d_states = weight[..., None] * d_pooled + d_seen @ p["u"].T
        g["x"], g["h"], g["b"] = (np.zeros_like(p[k]) for k in "xhb")
        both, d_h = np.stack([inputs, inputs[::-1]]), np.zeros((2, inputs.shape[1], n), np.float32)
        for t in reversed(range(len(inputs))):
            h, z, r, new, back = keep[t]
            d_h = d_h + np.stack([d_states[t, :, :n], d_states[-1 - t, :, n:]])
            d_new = d_h * (1 - z) * (1 - new**2)
            d_z, d_r = d_h * (h - new) * z * (1 - z), d_new * back * r * (1 - r)
            d_gates = np.concatenate([d_z, d_r, d_new], -1)
            d_back = np.concatenate([d_z, d_r, d_new * r], -1)
            g["x"] += both[:, t].transpose(0, 2, 1) @ d_gates
            g["b"] += d_gates.sum(1, keepdims=True)
            g["h"] += h.transpose(0, 2, 1) @ d_back
            d_h = d_h * z + d_back @ p["h"].transpose(0, 2, 1)
        return g

    def train(self, inputs: np.ndarray, labels: np.ndarray, moments: dict, rng: np.random.Generator, rate: float = 0.01, steps: int = 30) -> None:
        """One pass over windows (words, windows, inputs), both labels weighing the same, by Adam."""
        share = max(labels.mean(), 1e-6)
        weights = np.where(labels > 0, 0.5 / share, 0.5 / max(1 - share, 1e-6)).astype(np.float32)
        order, batch = rng.permutation(len(labels)), min(128, max(8, len(labels) // steps))
        for lo in range(0, len(order), batch):
            rows = order[lo : lo + batch]
            moments["n"] = moments.get("n", 0) + 1
            for k, g in self.gradients(inputs[:, rows], labels[rows], weights[rows] / len(rows)).items():
                m, v = moments.get(k, (0, 0))
                m, v = moments[k] = (0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g**2)
                self.p[k] -= (rate * (m / (1 - 0.9 ** moments["n"])) / (np.sqrt(v / (1 - 0.99 ** moments["n"])) + 1e-7)).astype(np.float32)


@dataclass
class ToxicityModel:
    evidence: Evidence
    network: Network
    window: int

    def windows(self, block: Words) -> tuple[np.ndarray, np.ndarray]:
        """(text, first word) of windows that begin every half window; every text with a word has one."""
        step = self.window // 2
        n = np.maximum(-(-(block.counts() - step) // step), block.counts() > 0)
        doc = np.repeat(np.arange(len(block)), n)
        return doc, block.bounds[:-1][doc] + step * (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))

    def places(self, block: Words, doc: np.ndarray, first: np.ndarray, nothing: int) -> np.ndarray:
        """The words of each window, (words, windows); `nothing` stands after a text's end."""
        at = first + np.arange(self.window)[:, None]
        return np.where(at < block.bounds[1:][doc], at, nothing)

    def score_block(self, block: Words, batch: int = 2048) -> np.ndarray:
        """The toxicity of each text, from 0 to 1; that of a text without words is 0."""
        worst = np.full(len(block), -np.inf, np.float32)
        if len(block.hashes):
            inputs, which = self.evidence.describe(block)
            gates = np.concatenate([inputs, np.zeros((1, _INPUTS), np.float32)]) @ self.network.p["x"] + self.network.p["b"]
            which = np.append(which, len(inputs))
            doc, first = self.windows(block)
            for lo in range(0, len(doc), batch):
                words = which[self.places(block, doc[lo : lo + batch], first[lo : lo + batch], len(which) - 1)]
                states = self.network.states(np.stack([gates[0][words], gates[1][words[::-1]]]))
                np.maximum.at(worst, doc[lo : lo + batch], self.network.pool(states)[0])
        return _sigmoid(worst.astype(np.float64))


def train_model(texts: pa.Array, labels: np.ndarray, window: int = 24, units: int = 6, passes: int = 12, seed: int = 7) -> ToxicityModel:
    """A model from texts and their 0/1 labels.

    The evidence that the network sees in training comes from the other half of
    the texts, so that it learns how far evidence can be trusted.  Each text
    takes part with the window that the network finds worst so far.
    """
    labels, halves = np.asarray(labels, np.int64), [Evidence(), Evidence()]
    blocks = [(b, labels[b.first : b.first + len(b)]) for b in word_blocks(texts, NOT_ALPHANUMERIC, lower=True, block_bytes=1 << 16)]
    total = Evidence()
    for k, (block, own) in enumerate(blocks):
        halves[k % 2].learn(block, own)
    total.counts, total.documents = halves[0].counts + halves[1].counts, halves[0].documents + halves[1].documents
    if len(blocks) < 2:
        halves = [total, total]
    for half in halves:
        half.close()
    model = ToxicityModel(total.close(4.0 if len(blocks) > 1 else 2.0), Network(units, seed), window)
    seen = []
    for k, (block, own) in enumerate(blocks):
        if len(block.hashes):
            inputs, which = halves[1 - k % 2].describe(block)
            inputs = np.concatenate([inputs[which], np.zeros((1, _INPUTS), np.float32)])
            doc, first = model.windows(block)
            seen.append((inputs, model.places(block, doc, first, len(inputs) - 1), doc, own))
    rng, moments = np.random.default_rng(seed), {}
    for turn in range(passes if seen else 0):
        chosen, target = [], []
        for inputs, places, doc, own in seen:
            worth = model.network.logits(inputs[places]) if turn else inputs[places][..., :-1].max((0, 2))
            order = np.lexsort((-worth, doc))
            best = order[np.diff(doc[order], prepend=-1) > 0]
            some = rng.integers(0, len(doc), len(best))
            some = some[own[doc[some]] == 0]
            best = np.concatenate([best, some])
            chosen.append(inputs[places[:, best]])
            target.append(own[doc[best]])
        model.network.train(np.concatenate(chosen, 1), np.concatenate(target).astype(np.float32), moments, rng)
    return model


def fit_toxicity(labelled: DataFrame, sample_rows: int = 1500) -> ToxicityModel:
    """A model from rows of text and toxic (0 or 1), of which about sample_rows of each label are used.

    Rows with another or no label, or without text, are left out.
    """
    rows = labelled.select(F.col("text").cast("string").alias("text"), F.col("toxic").cast("int").alias("toxic"))
    table = bounded_sample(rows.where("text is not null and toxic in (0, 1)"), "toxic", sample_rows)
    return train_model(table["text"].combine_chunks(), table["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of each row; null texts and texts without words get 0.

    Only doc_id and text are read, repeated rows are scored each for itself,
    and an empty table gives no rows.
    """
    use_small_batches(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score_block(block) for block in word_blocks(batch.column("text"), NOT_ALPHANUMERIC, lower=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate([*scores, np.zeros(0)]))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")
