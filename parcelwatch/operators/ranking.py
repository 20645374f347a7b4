"""Ranking operators: newest row per key, dominant value, global running totals."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelwatch.session import work_dir


def newest_per_key(df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_cols`` (compared in order).

    Written as ``max(struct(order..., row...))``, an ordinary aggregate that
    Spark combines map-side, so a key with very many rows never has to be
    sorted or gathered in one task.  Remaining ties go to the greatest value
    of the other columns, which keeps the result deterministic.
    """
    k = list(key_cols)
    rest = [c for c in df.columns if c not in k and c not in order_cols]
    packed = F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in rest])
    best = df.groupBy(*k).agg(F.max(packed).alias("_best"))
    return best.select(*k, *[F.col(f"_best.{c}").alias(c) for c in list(order_cols) + rest])


def dominant_value(df: DataFrame, group_cols: Sequence[str], value_col: str, out_col: str,
                   only: Column | None = None) -> DataFrame:
    """Per group, the value on most rows; ties go to the smallest non-null value; NULL is a value.

    ``only`` restricts the counted rows by a condition instead of a filter
    (so the input plan stays shareable with other branches); groups with no
    such row are left out.  Counts per (group, value) are combined map-side
    first, so the window only ranks one group's distinct values, never its rows.
    """
    g = list(group_cols)
    counted = F.count(F.lit(1)) if only is None else F.count(F.when(only, F.lit(1)))
    counts = df.groupBy(*g, value_col).agg(counted.alias("_c")).where(F.col("_c") > 0)
    # Largest count first, then the smallest value (a NULL value loses ties).
    order = Window.partitionBy(*g).orderBy(F.col("_c").desc(), F.col(value_col).asc_nulls_last())
    ranked = counts.withColumn("_r", F.row_number().over(order))
    return ranked.where(F.col("_r") == 1).select(*g, F.col(value_col).alias(out_col))


def running_total(df: DataFrame, order_cols: Sequence[Column], value_col: str, out_col: str,
                  count_col: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """Running sum of ``value_col`` over one global order, computed in parallel.

    A window without ``partitionBy`` would move every row into one task.
    Here rows are range-partitioned on the order (sampled boundaries, like
    ``orderBy``), each partition computes its local running sum in one
    Arrow-batched pass, and a per-partition offset (one row per partition,
    so its size is bounded by the partition count) is added afterwards.
    ``order_cols`` must define a total order.  ``count_col``, when given,
    receives the running row count (1-based position in the order).
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    work_dir(spark)
    # Boundaries are sampled, so the ranges are dealt out once and kept: both uses below see the same ones.
    ranged = df.repartitionByRange(n, *order_cols).withColumn("_part", F.spark_partition_id()).checkpoint()

    totals = (
        ranged.groupBy("_part")
        .agg(F.sum(value_col).alias("_ptotal"), F.count(F.lit(1)).alias("_pcount"))
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_ptotal").over(before), F.lit(0)).alias("_off"),
        F.coalesce(F.sum("_pcount").over(before), F.lit(0)).alias("_coff"),
    )

    out_schema = T.StructType(
        ranged.schema.fields
        + [
            T.StructField("_local", T.LongType() if _is_integral(ranged, value_col) else T.DoubleType()),
            T.StructField("_lcount", T.LongType()),
        ]
    )

    def local_sums(batches):
        carry, count = 0, 0
        for pdf in batches:
            vals = pdf[value_col].fillna(0)
            pdf = pdf.assign(
                _local=vals.cumsum() + carry,
                _lcount=pd.Series(range(count + 1, count + len(pdf) + 1), index=pdf.index, dtype="int64"),
            )
            if len(pdf):
                carry = pdf["_local"].iloc[-1]
                count += len(pdf)
            yield pdf

    local = ranged.sortWithinPartitions("_part", *order_cols).mapInPandas(local_sums, out_schema)
    joined = local.join(F.broadcast(offsets), "_part")
    result = joined.withColumn(out_col, F.col("_local") + F.col("_off"))
    if count_col:
        result = result.withColumn(count_col, F.col("_lcount") + F.col("_coff"))
    return result.drop("_local", "_lcount", "_part", "_off", "_coff")


def _is_integral(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType))
