"""Bounded samples of labelled rows that models are trained on."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLOTS = 1 << 30


def remainder(key: str, divisor: int) -> Column:
    """crc32 of a key's text, modulo divisor; null for a null key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def _share(rows: DataFrame, label: str, most: int) -> Column:
    """A condition that about `most` rows of each label meet at most, by the hash of all their values."""
    share = F.lit(0)
    for value, n in rows.groupBy(label).count().collect():
        share = F.when(F.col(label) == value, int(_SLOTS * min(1.0, most / n))).otherwise(share)
    return F.pmod(F.xxhash64(*rows.columns), F.lit(_SLOTS)) < share


def bounded_sample(rows: DataFrame, label: str, most: int) -> pa.Table:
    """About `most` rows of each label at most, whole.

    The choice depends on the rows alone, not on how they are partitioned.
    """
    return rows.where(_share(rows, label, most)).orderBy(F.xxhash64(*rows.columns)).toArrow()


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """docs with their label, for about `most` doc_ids of each label at most.

    Only these doc_ids are sent to the documents, so that no text is shuffled.
    A document with contradicting labels gets the highest; those without any are
    left out.
    """
    known = labels.groupBy("doc_id").agg(F.max(label).cast("int").alias(label))
    ids = docs.select("doc_id").distinct().join(known, "doc_id")
    return docs.drop(label).join(F.broadcast(ids.where(_share(ids, label, most))), "doc_id")
