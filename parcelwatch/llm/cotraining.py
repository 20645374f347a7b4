"""Quality of documents by co-training.

Two classifiers look at different sides of a document: one at its text, one at
its metadata.  Each round, both name unlabelled documents of which they are
sure; these teach the other one.  At the end, the calibrated views are combined
into one score for every document.

Texts are read once: both views' features are written as a small table, over
which Spark looks for the surest documents each round and gives the final scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwatch.llm.samples import bounded_sample
from parcelwatch.llm.text import WHITE_SPACE, distinct, mix, use_small_batches, word_blocks
from parcelwatch.session import fresh_dir

_META_SLOTS = 64
_CLASSES = [lambda c: c.isupper(), lambda c: c.islower(), lambda c: c.isdigit(), lambda c: c == "\n", lambda c: c in "|", lambda c: c in "!?", lambda c: c in ".,;:", lambda c: c.isprintable() and not c.isalnum() and c not in " |!?.,;:", lambda c: ord(c) >= 0x80]
_KIND = np.array([[bool(f(chr(b))) if b < 0x80 or k == len(_CLASSES) - 1 else False for k, f in enumerate(_CLASSES)] for b in range(256)])

_TEXT_FEATURES = len(_CLASSES) + 5


def text_view(texts: pa.Array) -> np.ndarray:
    """Surface features of each text: kinds of characters, lengths and how often words repeat."""
    rows = [np.zeros((0, _TEXT_FEATURES))]
    for block in word_blocks(texts, WHITE_SPACE):
        counts, size = block.counts(), np.maximum(np.diff(block.text_bounds), 1)
        share = lambda n: n / np.maximum(counts, 1)
        features = []
        for k in range(len(_CLASSES)):
            total = np.append(0, np.cumsum(_KIND[block.raw, k]))
            features.append(np.sqrt((total[block.text_bounds[1:]] - total[block.text_bounds[:-1]]) / size))
        owner = block.owner()
        different = np.bincount(owner[distinct(mix(block.hashes + mix(owner.astype(np.uint64))))[0]], minlength=len(block))
        same = np.bincount(owner[1:][block.hashes[1:] == block.hashes[:-1]], minlength=len(block)) if len(owner) else np.zeros(len(block))
        start, hashes = block.windows(4)
        runs = np.bincount(owner[start[distinct(mix(hashes + mix(owner[start].astype(np.uint64))))[0]]], minlength=len(block)) if len(start) else np.zeros(len(block))
        features += [np.log1p(counts), share(different), share(same), np.where(counts > 3, runs / np.maximum(counts - 3, 1), 1), np.minimum(share(size), 30) / 30]
        rows.append(np.stack(features, 1))
    return np.concatenate(rows)


def metadata_view(columns: list[str], length: str | None) -> Column:
    """Hashed slots of the given columns' values, then the logarithm of a length column."""
    slots = [F.pmod(F.xxhash64(F.lit(c), F.col(c).cast("string")), F.lit(_META_SLOTS)).cast("double") for c in columns]
    return F.array(*slots, F.log1p(F.greatest(F.coalesce(F.col(length).cast("double"), F.lit(0.0)), F.lit(0.0))) if length else F.lit(0.0))


def _spread(meta: np.ndarray) -> np.ndarray:
    """One column for each slot, and the length with its square."""
    out = np.zeros((len(meta), _META_SLOTS + 2))
    for k in range(meta.shape[1] - 1):
        np.add.at(out, (np.arange(len(meta)), meta[:, k].astype(np.int64)), 1)
    out[:, -2], out[:, -1] = meta[:, -1], meta[:, -1] ** 2 / 10
    return out


@dataclass
class Logistic:
    """Ridge logistic regression on standardised features and, for few features, their products."""

    pairs: bool
    mean: np.ndarray | float = 0.0
    scale: np.ndarray | float = 1.0
    weights: np.ndarray | None = None

    def _inputs(self, x: np.ndarray) -> np.ndarray:
        x = np.clip((x - self.mean) / self.scale, -6, 6)
        if self.pairs:
            i, j = np.triu_indices(x.shape[1])
            x = np.concatenate([x, x[:, i] * x[:, j] / 3], 1)
        return np.concatenate([x, np.ones((len(x), 1))], 1)

    def fit(self, x: np.ndarray, y: np.ndarray, ridge: float = 3.0, steps: int = 12) -> Logistic:
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-3
        inputs, self.weights = self._inputs(x), None
        w = np.zeros(inputs.shape[1])
        for _ in range(steps):  # Newton's method
            p = 1 / (1 + np.exp(-np.clip(inputs @ w, -30, 30)))
            curve = (inputs * (p * (1 - p) + 1e-6)[:, None]).T @ inputs + ridge * np.eye(len(w))
            w = w - np.linalg.solve(curve, inputs.T @ (p - y) + ridge * w)
        self.weights = w
        return self

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self._inputs(x) @ self.weights, -30, 30)


@dataclass
class QualityModel:
    text: Logistic
    meta: Logistic
    combined: Logistic | None = None

    def views(self, features: np.ndarray) -> np.ndarray:
        """What each view makes of the documents, as log odds of a good one."""
        return np.stack([self.text.logit(features[:, :_TEXT_FEATURES]), self.meta.logit(_spread(features[:, _TEXT_FEATURES:]))], 1)

    def score(self, features: np.ndarray) -> np.ndarray:
        """How likely each document is a good one; the last fit calibrates both views together."""
        return 1 / (1 + np.exp(-self.combined.logit(self.views(features))))


def _matrix(features: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1).astype(np.float64) if len(features) else np.zeros((0, 1))


def describe(docs: DataFrame, columns: list[str], length: str | None = None) -> DataFrame:
    """doc_id and the features of both views for each row; null texts count as empty ones, null metadata as a value."""
    use_small_batches(docs)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                both = np.concatenate([text_view(batch.column("text")), _matrix(batch.column("meta"))], 1).astype(np.float32)
                bounds = pa.array(np.arange(len(both) + 1) * both.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(bounds, pa.array(both.ravel()))], ["doc_id", "features"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), metadata_view(columns, length).alias("meta"))
    return rows.mapInArrow(features, "doc_id long, features array<float>")


def _surest(pool: DataFrame, model: QualityModel, most: int, sure: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each view, the features and labels of up to `most` documents of each label that it is surest of.

    All documents of the pool are scored.  Each task keeps its own surest ones
    only, so that few rows are shuffled and at most 4 * most reach the caller.
    """
    shared = pool.sparkSession.sparkContext.broadcast(model)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[int, tuple[np.ndarray, ...]] = {}
        for batch in batches:
            x = _matrix(batch.column("features"))
            if not len(x):
                continue
            order = x @ np.cos(np.arange(x.shape[1]))  # settles ties alike, wherever a row stands
            for k, logit in enumerate(shared.value.views(x).T):
                for value in (0, 1):
                    trust = 1 / (1 + np.exp(-logit if value else logit))
                    rows = (trust[trust >= sure], order[trust >= sure], x[trust >= sure])
                    rows = tuple(map(np.concatenate, zip(kept[2 * k + value], rows))) if 2 * k + value in kept else rows
                    chosen = np.lexsort((rows[1], -rows[0]))[:most]
                    kept[2 * k + value] = tuple(part[chosen] for part in rows)
        for kind, (trust, order, x) in kept.items():
            bounds = pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32())
            lists = pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.float32).ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), kind, np.int32)), pa.array(trust), pa.array(order), lists], ["kind", "trust", "tie", "features"])

    found = pool.select("features").mapInArrow(best, "kind int, trust double, tie double, features array<float>")
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.desc("trust"), "tie"))
    table = found.withColumn("place", place).where(F.col("place") <= most).select("kind", "features").toArrow().combine_chunks()
    if not len(table):
        return [(None, np.zeros(0))] * 2
    kind, x = table["kind"].to_numpy(), _matrix(table["features"].combine_chunks())
    return [(x[kind // 2 == view], kind[kind // 2 == view] % 2) for view in (0, 1)]


def fit_quality(described: DataFrame, sample_rows: int = 4000, rounds: int = 4, exchange: int = 200, sure: float = 0.95) -> QualityModel | None:
    """A model from the features of documents with a `label` of 1 (good), 0 (bad) or anything else (unknown).

    About sample_rows labelled rows of each kind are used; a fifth of them only
    calibrates.  Each round both views score all unlabelled documents.  The ones
    that a view is surest of teach the other: `exchange` of each label in the
    first round, as many more in each later one, if it is at least `sure` of them.
    Without labels of both kinds there is no model.
    """
    known = F.coalesce(F.col("label").isin(0, 1), F.lit(False))
    table = bounded_sample(described.where(known).select("doc_id", "features", F.col("label").cast("int").alias("label")), "label", sample_rows)
    labels = table["label"].to_numpy()
    if len(np.unique(labels)) < 2:
        return None
    x = _matrix(table["features"].combine_chunks())
    held = np.arange(len(x)) % 5 == 4
    if len(np.unique(labels[held])) < 2 or len(np.unique(labels[~held])) < 2:
        held = np.ones(len(x), bool)
    own = ~held if not held.all() else held
    pool, given = described.where(~known), [(None, np.zeros(0))] * 2
    for turn in range(rounds + 1):
        models = []
        for view, (more, guessed) in enumerate(given[::-1]):  # each learns from the other one's
            rows = np.concatenate([x[own], more]) if len(guessed) else x[own]
            side = _spread(rows[:, _TEXT_FEATURES:]) if view else rows[:, :_TEXT_FEATURES]
            models.append(Logistic(not view).fit(side, np.concatenate([labels[own], guessed])))
        model = QualityModel(*models)
        if turn < rounds:
            given = _surest(pool, model, exchange * (turn + 1), sure)
    model.combined = Logistic(False).fit(model.views(x[held]), labels[held], ridge=0.1)
    return model


def score_quality(described: DataFrame, model: QualityModel | None) -> DataFrame:
    """doc_id and quality_score (0 to 1) of each row of features; without a model every document gets 0.5."""
    if model is None:
        return described.select("doc_id", F.lit(0.5).alias("quality_score"))
    shared = described.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.score(_matrix(batch.column("features"))))], ["doc_id", "quality_score"])

    return described.select("doc_id", "features").mapInArrow(score, "doc_id long, quality_score double")


def judge_quality(docs: DataFrame, labels: DataFrame, columns: list[str], length: str | None = None, label: str = "quality") -> DataFrame:
    """doc_id and quality_score of every row of docs, learnt from the labels of some doc_ids.

    columns and length name the metadata that the second view sees.  Null texts
    count as empty ones; repeated rows are scored each for itself; of
    contradicting labels the highest counts.
    """
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    spark, at = docs.sparkSession, fresh_dir(docs.sparkSession, "quality-features")
    describe(docs, columns, length).join(known, "doc_id", "left").write.parquet(at)
    described = spark.read.parquet(at)
    return score_quality(described, fit_quality(described))
