"""Row validation with a quarantine side output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_valid(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (good, bad); ``rules`` are (reason, condition-that-makes-a-row-bad).

    The bad frame carries a ``reason`` column naming the first broken rule.
    A NULL condition counts as not broken.  Both frames come from one
    projection, so Spark evaluates the rules once per row.
    """
    reason = None
    for name, bad in rules:
        cond = F.coalesce(bad, F.lit(False))
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    tagged = df.withColumn("_reason", reason if reason is not None else F.lit(None).cast("string"))
    good = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad
