"""Properties the reports must keep on any input: shares add up, bounds hold, counts reconcile.

Each check runs on the regular tables and on the copy with nulls, repeated
rows and repeated keys.
"""

import os

import pytest
from pyspark.sql import functions as F

from parcelwatch import jobs
from parcelwatch.config import DEFAULT_CONFIG
from parcelwatch.plans import sellers


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _share_sums(df, keys, col):
    return df.groupBy(*keys).agg(F.sum(col).alias("total")).collect()


def test_price_bucket_shares_add_to_100_per_month_and_region(spark, tables):
    sums = _share_sums(jobs.price_bucket_share(spark, tables), ["month", "delivery_region"], "pct_of_total_packages")
    assert sums
    # Seven buckets, each rounded to 2 decimals.
    assert all(abs(r.total - 100) <= 7 * 0.005 + 1e-9 for r in sums)


def test_commission_zone_shares_add_to_100_per_month_and_region(spark, tables):
    sums = _share_sums(jobs.commission_zone_summary(spark, tables), ["month", "delivery_region"], "pct_of_packages")
    assert sums
    assert all(abs(r.total - 100) <= 4 * 0.005 + 1e-9 for r in sums)


def test_partner_shares_add_to_100(spark, tables):
    df = jobs.partner_distribution(spark, tables)
    rows = df.collect()
    assert rows
    assert abs(sum(r.share_pct for r in rows) - 100) <= len(rows) * 0.005 + 1e-9


def test_region_flags_cover_every_parcel(spark, tables):
    # A parcel with lines of both flags counts under both, so the shares add to at least 100.
    df = jobs.region_match_share(spark, tables)
    assert df.where((F.col("share_pct") > 100) | (F.col("share_pct") <= 0)).count() == 0
    sums = _share_sums(df, ["venture", "month"], "share_pct")
    assert sums
    assert all(r.total >= 100 - 2 * 0.005 - 1e-9 for r in sums)


def test_retention_stays_within_the_cohort(spark, tables):
    df = jobs.device_month_retention(spark, tables)
    assert df.count() > 0
    bad = df.where(
        (F.col("devices_retained") < 0)
        | (F.col("devices_retained") > F.col("devices_in_month"))
        | ~F.col("retention_pct").between(0, 100)
    )
    assert bad.count() == 0


def test_daily_partner_parcels_within_total(spark, tables):
    df = jobs.daily_parcel_trend(spark, tables)
    assert df.count() > 0
    bad = df.where((F.col("partner_packages") > F.col("total_packages")) | ~F.col("partner_share_pct").between(0, 100))
    assert bad.count() == 0


def test_subsidy_coverage_bounds(spark, tables):
    df = jobs.subsidy_match_coverage(spark, tables)
    assert df.count() > 0
    bad = df.where((F.col("lines_with_subsidy") > F.col("lines")) | ~F.col("coverage_pct").between(0, 100))
    assert bad.count() == 0


def test_shadow_run_confusion_counts_add_up(spark, tables):
    r = jobs.rule_shadow_run(spark, tables).collect()[0]
    assert r.true_blocks + r.false_blocks + r.missed + r.true_passes == r.labelled_orders
    assert r.labelled_orders > 0


def test_concentration_order_is_complete_and_cumulative(spark, tables):
    rows = jobs.seller_concentration(spark, tables).orderBy("seller_order").collect()
    assert rows
    assert [r.seller_order for r in rows] == list(range(1, len(rows) + 1))
    running = 0.0
    for prev, cur in zip([None, *rows], rows):
        running += cur.share_pct
        assert cur.cumulative_share_pct == pytest.approx(running, abs=0.01)
        if prev is not None:
            assert cur.packages <= prev.packages
            assert cur.rank >= prev.rank
    assert rows[-1].cumulative_share_pct == pytest.approx(100, abs=0.01)


def test_scores_are_the_sum_of_flags_and_classes_follow(spark, tables):
    df = jobs.seller_fraud_scores(spark, tables)
    assert df.count() > 0
    total = sum((F.col(c) for c in sellers.FLAG_COLUMNS), F.lit(0))
    expected_class = (
        F.when(F.col("fraud_score") >= DEFAULT_CONFIG.high_confidence_score, "HIGH CONFIDENCE FRAUD")
        .when(F.col("fraud_score") >= DEFAULT_CONFIG.investigate_score, "INVESTIGATE")
        .otherwise("NORMAL")
    )
    bad = df.where(
        (F.col("fraud_score") != total)
        | ~F.col("fraud_score").between(0, 8)
        | (F.col("fraud_class") != expected_class)
    )
    assert bad.count() == 0
