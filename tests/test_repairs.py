"""Late events, reruns after corrected input, repeated source rows and sampled ranges."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parcelwatch.operators import running_total
from parcelwatch.session import read_if_exists

from builders import table


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_running_total_with_further_columns(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(200000).select("id", (F.col("id") % 7).alias("v"), F.repeat(F.lit("x"), F.col("id").cast("int") % 50).alias("note"))
        out = running_total(rows, [F.col("id")], "v", "total", count_col="position")
        wrong = out.where((F.col("position") != F.col("id") + 1) | (F.col("total") != F.expr("(id div 7) * 21 + (id % 7) * (id % 7 + 1) div 2")))
        assert wrong.count() == 0 and out.count() == 200000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def _edges(spark, ds, ventures):
    rows = [("SHOP1", f"d_{v}", "device", ds, v) for v in ventures]
    return spark.createDataFrame(rows, "seller_shop_id string, connection_key string, connection_type string, ds string, venture string")


def test_only_a_missing_table_counts_as_missing(spark, tmp_path):
    assert read_if_exists(spark, str(tmp_path / "none"), "a int") is None
    with pytest.raises(Exception):
        read_if_exists(spark, "nosuchfs://host/table", "a int")
