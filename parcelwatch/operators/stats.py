"""Exact order statistics without gathering a group into one buffer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str, out_col: str) -> DataFrame:
    """Exact median of ``value_col`` per group (mean of the two middle values when even).

    NULL values are ignored; returns one row per group with a value.
    """
    values = df.select(*group_cols, F.lit("").alias("_m"), F.col(value_col).cast("double").alias("_v"))
    return exact_quantiles(values, group_cols, "_m", "_v", {out_col: 0.5}).select(*group_cols, out_col)


def exact_quantiles(values: DataFrame, group_cols: Sequence[str], measure_col: str, value_col: str,
                    names: dict[str, float]) -> DataFrame:
    """Exact quantiles of several measures per group, linear between neighbours, from one histogram.

    ``percentile`` would hold every value of a group in one aggregation buffer.
    Here values are first counted, combined map-side, and ranks are found on the
    counts, whose number is that of the distinct values, not of the rows.

    ``values`` has one row per value with the name of its measure.  For n sorted
    non-null values, the quantile at share q is the value at position q x (n - 1)
    counted from 0.  Returns one row per group and measure with the number of
    values as ``n`` and a column for each name; a group without values of a
    measure has no row for it.
    """
    g = [*group_cols, measure_col]
    hist = values.where(F.col(value_col).isNotNull()).groupBy(*g, value_col).agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*g).orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("_c").over(upto)).withColumn("_n", F.sum("_c").over(Window.partitionBy(*g)))

    def at(position):
        return F.max(F.when((F.col("_cum") - F.col("_c") <= position) & (position < F.col("_cum")), F.col(value_col)))

    def quantile(share: float):
        place = F.lit(float(share)) * (F.col("_n") - 1)
        low, high, part = at(F.floor(place)), at(F.ceil(place)), F.max(place - F.floor(place))
        return low + part * (high - low)

    return hist.groupBy(*g).agg(F.max("_n").alias("n"), *[quantile(share).alias(name) for name, share in names.items()])
