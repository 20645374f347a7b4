"""Language identification with a string kernel.

The kernel of two texts is the share of byte n-grams, of one to three bytes,
that both have.  A few labelled texts serve as landmarks (Nyström's method):
every text is described by its kernel with each landmark, and ridge regression
of each language against the rest predicts from that.  Scoring multiplies
matrices for hundreds of texts at a time and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwatch.llm.samples import bounded_sample
from parcelwatch.llm.text import text_blocks, use_small_batches

#: Lower case for A-Z; all other ASCII but a-z counts as a space.
_FOLD = np.array([b | 32 if b < 0x80 and chr(b).isalpha() else b if b >= 0x80 else 32 for b in range(256)], np.int32)
_LONGEST = 3
_ROWS = 256
_STRIDE = 1 << 17


def _codes(raw: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, code) of all n-grams, some of them at a time; codes of different lengths differ."""
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
    for lo in range(0, len(raw), _STRIDE):  # a long text needs no more memory than a short one
        part = slice(lo, lo + _STRIDE + _LONGEST - 1)
        owner, byte = text[part], _FOLD[raw[part]]
        code = byte
        yield owner, code
        for size in range(2, _LONGEST + 1):
            code = code[:-1] << 8 | byte[size - 1 :]
            inside = owner[size - 1 :] == owner[: len(code)]
            yield owner[: len(code)][inside], code[inside] + (1 << 8 * (size - 1) if size < _LONGEST else 0)


@dataclass
class LanguageModel:
    languages: list[str]
    columns: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    def presence(self, raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Which of the landmarks' n-grams each text has, scaled to length 1."""
        width = self.landmarks.shape[1] + 1
        found = np.zeros((len(bounds) - 1) * width, np.float32)
        for owner, code in _codes(raw, bounds):
            found[owner * width + self.columns[code]] = 1
        found = found.reshape(-1, width)[:, :-1]
        return found / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The best language of each text, by its number, and its response from 0 to 1."""
        best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
        for lo in range(0, len(texts), _ROWS):
            for _, raw, bounds in text_blocks(texts.slice(lo, _ROWS)):
                response = self.presence(raw, bounds) @ self.landmarks.T @ self.weights
                best.append(response.argmax(1))
                score.append(np.clip(response.max(1), 0, 1).astype(np.float64))
        return np.concatenate(best), np.concatenate(score)


def train_model(texts: pa.Array, labels: list[str], landmarks: int = 96, ridge: float = 1e-4) -> LanguageModel:
    """Landmarks are taken from all languages in turn, so that rare ones have theirs."""
    languages, number = np.unique(np.array(labels, object).astype(str), return_inverse=True)
    order = np.argsort(number, kind="stable")
    turn = np.arange(len(order)) - np.searchsorted(number[order], number[order])
    chosen = np.sort(order[np.lexsort((number[order], turn))][:landmarks])
    # Codes of three bytes whose first is 0 or 1 never occur in folded text: shorter n-grams use them.
    known, marks = np.zeros(1 << 8 * _LONGEST, bool), texts.take(pa.array(chosen))
    for _, raw, bounds in text_blocks(marks):
        for _, code in _codes(raw, bounds):
            known[code] = True
    columns = np.where(known, np.cumsum(known) - 1, known.sum()).astype(np.int16 if known.sum() < 1 << 15 else np.int32)
    model = LanguageModel(languages.tolist(), columns, np.zeros((0, int(known.sum())), np.float32), np.zeros((0, len(languages)), np.float32))
    rows = lambda part: np.concatenate([model.presence(raw, bounds) for lo in range(0, len(part), _ROWS) for _, raw, bounds in text_blocks(part.slice(lo, _ROWS))])
    model.landmarks = rows(marks)
    kernel = np.concatenate([rows(texts.slice(lo, _ROWS)) @ model.landmarks.T for lo in range(0, len(texts), _ROWS)]).astype(np.float64)
    among = (model.landmarks @ model.landmarks.T).astype(np.float64)
    target = (number[:, None] == np.arange(len(languages))).astype(np.float64)
    penalty = ridge * len(texts) * (among + 1e-6 * np.eye(len(among)))
    model.weights = np.linalg.solve(kernel.T @ kernel + penalty, kernel.T @ target).astype(np.float32)
    return model


def fit_language(labelled: DataFrame, sample_rows: int = 600, landmarks: int = 96) -> LanguageModel | None:
    """A model from rows of text and lang, of which about sample_rows of each language are used.

    Rows without text or lang are left out; without any other row there is no model.
    """
    rows = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    table = bounded_sample(rows.where("lang is not null and text != ''"), "lang", sample_rows)
    return train_model(table["text"].combine_chunks(), table["lang"].to_pylist(), landmarks) if table.num_rows else None


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """docs with lang_pred and score (0 to 1); `und` and 0 for texts that are null or have no letter.

    Repeated rows are judged each for itself, and columns named lang_pred or
    score are replaced.  Without a model every text is `und`.
    """
    use_small_batches(docs)
    names, shared = [c for c in docs.columns if c not in ("lang_pred", "score")], docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<best int, score double>")
    def judge(texts: pa.Array) -> pa.Array:
        best, score = shared.value.predict(texts)
        return pa.StructArray.from_arrays([pa.array(best.astype(np.int32)), pa.array(score)], ["best", "score"])

    has_letter = F.col(text).cast("string").rlike(r"\p{L}")
    if model is None:
        return docs.select(*names, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    found = docs.select(*names, judge(F.when(has_letter, F.col(text).cast("string"))).alias("_found"), F.coalesce(has_letter, F.lit(False)).alias("_letter"))
    language = F.get(F.array(*map(F.lit, model.languages)), F.col("_found.best"))
    return found.select(*names, F.when(F.col("_letter"), language).otherwise("und").alias("lang_pred"), F.when(F.col("_letter"), F.col("_found.score")).otherwise(0.0).alias("score"))
