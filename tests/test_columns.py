"""Column expressions on hand-made edge rows."""

import datetime as dt

from pyspark.sql import functions as F

from parcelwatch.config import DEFAULT_CONFIG as CFG
from parcelwatch.functions import (
    arbitrage_zone, day_range, max_dimension, parcel_stage, pct, price_bucket_label, price_bucket_no, ratio,
    region_flag, zone_no,
)


def test_max_dimension_follows_comparison_chain(spark):
    rows = [(None, 5, 9), (9, 5, None), (3, 7, 2), (4, 4, 4), (10, 2, 30)]
    df = spark.createDataFrame(rows, "package_height int, package_width int, package_length bigint")
    got = [r[0] for r in df.select(max_dimension()).collect()]
    # A NULL side makes every comparison unknown, so the chain falls to the length.
    assert got == [9, None, 7, 4, 30]


def test_price_buckets_edges_and_null(spark):
    prices = [0.0999, 0.10, 0.25, 0.49, 1.0, 4.99, 5.00, None]
    df = spark.createDataFrame([(p,) for p in prices], "p double")
    got = df.select(price_bucket_no(F.col("p"), CFG).alias("b")).collect()
    assert [r.b for r in got] == [1, 2, 3, 3, 5, 6, 7, 7]
    label = df.select(price_bucket_label(price_bucket_no(F.col("p"), CFG), CFG)).first()[0]
    assert label == "Bucket 1: Below 0.10 USD"


def test_zones_exact_multiples_go_to_lower_zone(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (3.01,), (None,)], "r double")
    got = df.select(arbitrage_zone(zone_no(F.col("r"), CFG), CFG)).collect()
    assert [r[0] for r in got] == [
        "No Arbitrage (<1x)", "Arbitrage Zone (1x to 2x)", "High Arbitrage (2x to 3x)",
        "Extreme Arbitrage (>3x)", "No Arbitrage (<1x)",
    ]


def test_stage_and_region_flag(spark):
    ts = dt.datetime(2026, 1, 1)
    df = spark.createDataFrame(
        [(None, None, 1, 1), (ts, None, 1, 2), (ts, ts, None, 2)],
        "ready_to_ship_date timestamp_ntz, delivery_date timestamp_ntz, seller_region_id int, shipping_region_id int",
    )
    got = df.select(parcel_stage().alias("s"), region_flag().alias("f")).collect()
    assert [r.s for r in got] == ["Pre-RTS", "Post-RTS Pre-Delivery", "Delivered"]
    assert [r.f for r in got] == ["REGION_MATCH", "REGION_MISMATCH", "REGION_MISMATCH"]


def test_ratio_rounds_half_up_and_guards_zero(spark):
    df = spark.createDataFrame([(23, 40), (501, 250), (1, 0), (29, 200)], "a long, b long")
    got = df.select(ratio(F.col("a"), F.col("b")).alias("r"), pct(F.col("a"), F.col("b")).alias("p")).collect()
    assert [r.r for r in got] == [0.58, 2.0, None, 0.15]
    assert [r.p for r in got] == [57.5, 200.4, None, 14.5]


def test_day_range_is_pushed_to_parquet(spark, tmp_path):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 5),)], "t timestamp_ntz")
    df.write.parquet(str(tmp_path / "t"))
    q = spark.read.parquet(str(tmp_path / "t")).where(day_range("t", dt.date(2026, 1, 1), dt.date(2026, 1, 1)))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(t," in plan and "LessThan(t," in plan
    assert q.count() == 1
