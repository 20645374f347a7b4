"""Reports without reference SQL, checked against brute-force pandas versions or their exact counterparts."""

import datetime as dt
import math

import pandas as pd
from pyspark.sql import functions as F

from parcelwatch import jobs
from parcelwatch.config import DEFAULT_CONFIG as CFG
from parcelwatch.operators import dominant_value
from parcelwatch.plans import enforcement, sellers
from parcelwatch.plans.lines import window_start
from parcelwatch.sources import Tables

from compare import assert_same


def test_region_month_matrix_matches_summed_trend(spark, sf01):
    trend = jobs.regional_volume_trend(spark, sf01).toPandas()
    matrix = jobs.region_month_matrix(spark, sf01).toPandas()
    months = [c for c in matrix.columns if c != "delivery_region"]
    assert months == sorted(months) and len(months) >= 15
    expected = trend.groupby("delivery_region", dropna=False)["total_packages"].sum()
    assert len(matrix) == len(expected)
    for _, row in matrix.iterrows():
        region = row["delivery_region"]
        cells = trend[trend.delivery_region.isna()] if pd.isna(region) else trend[trend.delivery_region == region]
        per_month = cells.groupby("month")["total_packages"].sum()
        for m in months:
            want = per_month.get(m)
            got = row[m]
            assert (pd.isna(got) and want is None) or got == want, (region, m, got, want)


def test_approx_daily_trend_stays_within_sketch_error(spark, sf01):
    exact = {r.day: r for r in jobs.daily_parcel_trend(spark, sf01).collect()}
    approx = {r.day: r for r in jobs.approx_daily_parcel_trend(spark, sf01).collect()}
    assert approx.keys() == exact.keys() and exact
    for day, e in exact.items():
        a = approx[day]
        # Relative standard error 1 %: allow three of them, plus one parcel.
        assert abs(a.total_packages - e.total_packages) <= 0.03 * e.total_packages + 1, day
        assert abs(a.partner_packages - e.partner_packages) <= 0.03 * e.partner_packages + 1, day


def _lower_median(values):
    v = sorted(x for x in values if not pd.isna(x))
    return v[math.ceil(len(v) / 2) - 1] if v else None


def _exact_median(values):
    v = sorted(x for x in values if not pd.isna(x))
    if not v:
        return None
    n = len(v)
    return (v[(n - 1) // 2] + v[n // 2]) / 2


def test_calibration_medians_against_brute_force(spark, sf01):
    t = Tables(spark, sf01)
    a = jobs.default_as_of(t)
    keys = ["venture", "seller_id", "shop_account_name", "month"]
    scores = sellers.seller_fraud_scores(t.order_lines, t.parcels, a).toPandas()
    lines = sellers.scoring_lines(t.order_lines, window_start(a, CFG.base_days), a - dt.timedelta(days=1), CFG,
                                  "month")
    group = dominant_value(lines, keys, "category_level2_name", "group_value",
                           only=F.col("payment_method").isNotNull()).toPandas()
    rows = scores.merge(group, on=keys, how="left")
    per_group = {}
    for (venture, value), g in rows.groupby(["venture", "group_value"], dropna=False):
        per_group[(venture, None if pd.isna(value) else value)] = g
    exact = jobs.threshold_calibration(spark, sf01).toPandas()
    approx = jobs.approx_threshold_calibration(spark, sf01).toPandas()
    assert len(exact) == len(approx) == len(per_group)
    for frame, median in ((exact, _exact_median), (approx, _lower_median)):
        for _, r in frame.iterrows():
            g = per_group[(r.venture, None if pd.isna(r.group_value) else r.group_value)]
            assert r.sellers == len(g)
            for col in ("packages_per_order", "packages_per_courier"):
                want, got = median(g[col]), r[f"median_{col}"]
                assert (want is None and pd.isna(got)) or abs(got - want) < 1e-9, (r.venture, r.group_value, col)


def test_history_merge_keeps_old_weeks_and_replaces_recomputed_ones(spark, sf01, tmp_path):
    t = Tables(spark, sf01)
    a = jobs.default_as_of(t)
    earlier = a - dt.timedelta(days=7)
    keys = ["venture", "seller_id", "iso_year", "iso_week"]

    def run_rows(day):
        weekly = sellers.seller_weekly_monitor(t.order_lines, t.parcels, day, None, CFG)
        return enforcement.weekly_history_rows(weekly, day).toPandas()

    first, second = run_rows(earlier), run_rows(a)
    old_only = first.merge(second[keys], on=keys, how="left", indicator=True)
    old_only = old_only[old_only["_merge"] == "left_only"].drop(columns="_merge")
    expected = pd.concat([second, old_only], ignore_index=True)
    assert len(old_only) and len(second)

    path = str(tmp_path / "history")
    got = jobs.seller_flag_history_merge(spark, sf01, history_path=path).toPandas()
    assert_same(got, expected[got.columns])
    again = enforcement.seller_flag_history_merge(
        spark, path, sellers.seller_weekly_monitor(t.order_lines, t.parcels, a, None, CFG), a
    ).toPandas()
    assert_same(again, expected[got.columns])
