"""Whitening of embeddings, with equal vectors counted instead of repeated.

Entries are first made whole numbers (a fixed-point grid), so that equal vectors
are found exactly and their sums carry no rounding.  Each distinct vector then
takes part once, weighted by how often it occurs: in the covariance, which is a
product of matrices in every task whose results Spark adds up, and in the
projection, whose result is joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwatch.session import fresh_dir

#: A vector's entry c becomes floor(STEPS * c) + ORIGIN.
STEPS = 64
ORIGIN = 1_000_000
#: Components whose variance is a smaller share of the largest one are rounding errors.
_LEAST = 1e-12


@dataclass
class Moments:
    """Number, sums and covariance of weighted vectors; the sums of whole numbers are exact."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([float(s) / self.n for s in self.sums])


def _matrix(vectors: pa.Array, kind: type) -> np.ndarray:
    """Vectors of equal length, stored as bytes, as rows."""
    return np.frombuffer(b"".join(vectors.to_pylist()), kind).reshape(len(vectors), -1)


def _sums(kind: type):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = batch.column("weight").to_numpy() @ _matrix(batch.column("vector"), kind)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "total"])

    return add


def _products(mean: np.ndarray, kind: type):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = _matrix(batch.column("vector"), kind) - mean
            total += (centred * batch.column("weight").to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "total"])

    return add


def moments(distinct: DataFrame, kind: type = np.int64) -> Moments:
    """Moments of `vector` (bytes of numbers of one kind) under `weight`; centred before they are multiplied."""
    sql = "long" if kind is np.int64 else "double"
    exact = F.sum(F.col("total").cast("decimal(38,0)")) if kind is np.int64 else F.sum("total")
    n = distinct.agg(F.sum("weight")).first()[0] or 0
    sums = distinct.mapInArrow(_sums(kind), f"cell long, total {sql}").groupBy("cell").agg(exact).orderBy("cell").collect()
    found = Moments(n, np.array([int(s) if kind is np.int64 else s for _, s in sums], object), np.zeros((len(sums), len(sums))))
    cells = distinct.mapInArrow(_products(found.mean, kind), "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    found.covariance.ravel()[cells["cell"].to_numpy()] = cells["total"].to_numpy() / max(n, 1)
    return found


def _on_grid(column: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Row number in the batch's order and the bytes of its vector on the grid; faulty vectors are left out."""
        for batch in batches:
            vectors = batch.column(column)
            lengths = vectors.value_lengths().fill_null(0).to_numpy()
            entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            owner = np.repeat(np.arange(len(vectors)), lengths)
            whole = (np.bincount(owner[~np.isfinite(entries)], minlength=len(vectors)) == 0) & (lengths > 0)
            steps = np.floor(STEPS * np.where(np.isfinite(entries), entries, 0)).clip(-(2.0**40), 2.0**40).astype(np.int64) + ORIGIN
            bounds = np.append(0, np.cumsum(lengths))
            rows = np.flatnonzero(whole)
            grid = pa.array([steps[bounds[i] : bounds[i + 1]].tobytes() for i in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(rows)), grid], ["vec_id", "vector"])

    return read


def _whiten(found: Moments, to_components: np.ndarray):
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), np.int64)
            white = (vectors - found.mean) @ to_components
            # n * x - S exceeds 64 bits on large tables, so it is formed from Python's unbounded numbers there.
            small = found.n * int(np.abs(vectors).max()) < 1 << 62 and float(np.abs(found.n * (vectors - found.mean)).max()) ** 2 * vectors.shape[1] < 2.0**62
            apart = found.n * (vectors if small else vectors.astype(object)) - (found.sums.astype(np.int64) if small else found.sums)
            deviation = [int(d) if d < 1 << 63 else None for d in (apart * apart).sum(1)]
            yield pa.RecordBatch.from_arrays([batch.column("vector"), batch.column("weight"), pa.array(deviation, pa.int64()), pa.array([row.tobytes() for row in white], pa.binary())], ["vector", "weight", "deviation", "white"])

    return project


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        white = _matrix(batch.column("white"), np.float64)
        bounds = pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("deviation"), pa.ListArray.from_arrays(bounds, pa.array(white.ravel()))], ["vec_id", "deviation", "whitened"])


def whiten(embeddings: DataFrame, column: str = "embedding", components: int = 32) -> tuple[DataFrame, dict]:
    """Each row's vec_id, deviation and whitened vector, and figures of the fit.

    Rows whose vector is null, empty, or holds null or non-finite entries are
    left out; so are vectors of another length than most (the greater length of
    a tie).  All others are fitted and returned, equal ones and those without a
    vec_id too.  whitened has at most `components` entries, one for each
    principal component by falling variance; components without variance are
    left out, so that a table of equal vectors gives empty ones.  deviation is
    the exact sum of squares of n * x - S, n rows having the sums S, or null if
    it doesn't fit a long.  Entries beyond 2**34 in size count as that much.  Only vec_id and the vectors are read.  An empty
    table gives no rows.

    The figures: n, explained (share of each component in the variance) and
    identity_error (largest entry of the whitened vectors' covariance minus the
    identity).
    """
    spark = embeddings.sparkSession
    vectors = embeddings.select(F.col("vec_id").cast("long"), F.col(column).cast("array<double>").alias(column))
    rows = vectors.mapInArrow(_on_grid(column), "vec_id long, vector binary")
    rows.groupBy("vector").agg(F.count("*").alias("weight")).write.parquet(at := fresh_dir(spark, "vectors"))
    distinct = spark.read.parquet(at)
    length = distinct.groupBy(F.length("vector").alias("length")).agg(F.sum("weight").alias("n")).agg(F.max(F.struct("n", "length")).length).first()[0]
    distinct = distinct.where(F.length("vector") == (length or 0))

    found = moments(distinct)
    values, directions = np.linalg.eigh(found.covariance)
    order = np.argsort(-values)[:components]
    order = order[values[order] > _LEAST * max(values.max(initial=0), _LEAST)]
    to_components = directions[:, order] / np.sqrt(values[order])
    distinct.mapInArrow(_whiten(found, to_components), "vector binary, weight long, deviation long, white binary").write.parquet(at := fresh_dir(spark, "whitened"))
    white = spark.read.parquet(at)
    error = np.abs(moments(white.select("weight", F.col("white").alias("vector")), np.float64).covariance - np.eye(len(order))).max(initial=0) if len(order) else 0.0
    figures = {"n": found.n, "explained": (values[order] / max(np.trace(found.covariance), _LEAST)).tolist(), "identity_error": float(error)}
    return rows.join(white.drop("weight"), "vector").select("vec_id", "deviation", "white").mapInArrow(_unpack, "vec_id long, deviation long, whitened array<double>"), figures
