"""Joins on keys that may hold NULL as a value of their own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join where NULL matches NULL (``<=>``), returning one copy of each key column.

    Spark plans ``<=>`` keys as ordinary hash or sort-merge join keys, so
    this costs the same as a plain equi-join.
    """
    renamed = right.select(*[right[k].alias(f"_r_{k}") for k in keys],
                           *[right[c] for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])
