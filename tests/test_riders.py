"""Rider-seller pairs on built rows: repeated lines, stale parcel snapshots, NULL riders, ties at half."""

import datetime as dt
import os

from parcelwatch import jobs
from parcelwatch.plans import sellers
from parcelwatch.plans.reference_sql import reference_sql

from builders import lines, parcels
from compare import assert_same, duckdb_frame

AS_OF = dt.date(2026, 4, 1)


def test_rider_seller_pairs_on_built_rows(spark):
    def line(seller, order, tracking, item):
        return dict(seller_id=seller, order_number=order, tracking_number=tracking, line_item_id=item)

    line_rows = [
        line(1, 10, "T1", 1), line(1, 10, "T1", 1),  # the same line delivered twice
        line(1, 11, "T2", 2), line(1, 11, "T2", 3),  # two items in one parcel
        line(1, 12, "T3", 4), line(1, 13, "T4", 5),
        line(2, 20, "T5", 6), line(2, 21, "T6", 7),
        line(3, 30, "T7", 8),
        line(4, 40, "T8", 9), line(4, 41, "T9", 10),
    ]

    def parcel(order, tracking, rider, ds="20260401"):
        return dict(order_reference_number=order, tracking_number=tracking, last_mile_courier_id=rider, ds=ds)

    parcel_rows = [
        parcel(10, "T1", "R1"), parcel(10, "T1", "R9", ds="20260301"),  # an older snapshot is ignored
        parcel(11, "T2", "R1"), parcel(12, "T3", "R1"), parcel(13, "T4", "R2"),
        parcel(20, "T5", "R3"), parcel(21, "T6", "R4"),
        parcel(30, "T7", "R1"),
        parcel(40, "T8", None), parcel(41, "T9", "R5"),
    ]
    scores = spark.createDataFrame(
        [("MARKET_CODE_1", 1, "a", "2026-03", 5), ("MARKET_CODE_1", 1, "b", "2026-03", 4),
         ("MARKET_CODE_1", 2, "a", "2026-03", 4), ("MARKET_CODE_1", 3, "a", "2026-03", 3),
         ("MARKET_CODE_1", 4, "a", "2026-03", 4)],
        "venture string, seller_id bigint, shop_account_name string, month string, fraud_score int",
    )
    out = sellers.rider_seller_pairs(lines(spark, line_rows), parcels(spark, parcel_rows), scores, AS_OF)
    got = sorted(tuple(r) for r in out.collect())
    assert got == [
        ("MARKET_CODE_1", "2026-03", 1, "R1", 3, 4, 2, 75.0, 5),
        ("MARKET_CODE_1", "2026-03", 2, "R3", 1, 2, 2, 50.0, 4),
        ("MARKET_CODE_1", "2026-03", 2, "R4", 1, 2, 2, 50.0, 4),
        ("MARKET_CODE_1", "2026-03", 4, "R5", 1, 2, 1, 50.0, 4),
    ]
    stricter = sellers.rider_seller_pairs(lines(spark, line_rows), parcels(spark, parcel_rows), scores, AS_OF,
                                          min_score=5, min_share_pct=80.0)
    assert stricter.count() == 0


def test_rider_seller_pairs_match_reference_sql_where_pairs_exist(spark, data_root):
    # The smaller tables hold no rider with half of a flagged seller-month's parcels.
    tables = os.path.join(data_root, "sf0.1")
    got = jobs.rider_seller_pairs(spark, tables).toPandas()
    assert len(got) > 0
    assert_same(got, duckdb_frame(tables, reference_sql()["rider_seller_pairs"]))
