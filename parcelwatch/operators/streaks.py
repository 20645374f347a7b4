"""Gaps and islands: maximal runs of periods a fixed step apart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def streaks(df: DataFrame, key_cols: Sequence[str], date_col: str, step_days: int = 7,
            value_col: str | None = None) -> DataFrame:
    """Maximal runs of ``date_col`` values exactly ``step_days`` apart, per key.

    Repeated (key, date) rows count once.  Returns key columns plus
    ``streak_start``, ``streak_end``, ``length`` and, when ``value_col`` is
    given, ``max_value`` over the run.  Each key's dates are numbered in
    order; date - step x number is constant inside a run.  The window holds
    one key's distinct periods only, so a busy key stays small.
    """
    k = list(key_cols)
    aggs = [F.lit(1).alias("_one")]
    if value_col:
        aggs = [F.max(value_col).alias("_v")]
    periods = df.groupBy(*k, date_col).agg(*aggs)
    order = Window.partitionBy(*k).orderBy(date_col)
    runs = periods.withColumn(
        "_island", F.date_sub(F.col(date_col), (F.row_number().over(order) * step_days).cast("int"))
    )
    out = [
        F.min(date_col).alias("streak_start"),
        F.max(date_col).alias("streak_end"),
        F.count(F.lit(1)).cast("int").alias("length"),
    ]
    if value_col:
        out.append(F.max("_v").alias("max_value"))
    return runs.groupBy(*k, "_island").agg(*out).drop("_island")
