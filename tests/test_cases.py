"""Reports for decisions about sellers, on small tables with boundary days, ties and missing values."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from parcelwatch import jobs
from parcelwatch.operators import exact_quantiles
from parcelwatch.plans import cases, economics, enforcement

from builders import lines, parcels, table

AS_OF = dt.date(2026, 4, 1)  # a Wednesday; the last full week began on 23 March


def test_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(1)
    made = {("x", "a"): rng.normal(size=501).round(1), ("x", "b"): [3.0], (None, "a"): [1.0, 2.0], ("y", "a"): [7.0] * 9 + [8.0]}
    rows = [(g, m, float(v)) for (g, m), values in made.items() for v in values] + [("x", "a", None), ("z", "a", None)]
    names = {"least": 0.0, "low": 0.05, "middle": 0.5, "high": 0.95, "most": 1.0}
    got = {(r.g, r.m): tuple(r)[2:] for r in exact_quantiles(spark.createDataFrame(rows, "g string, m string, v double"), ["g"], "m", "v", names).collect()}
    assert set(got) == set(made)
    assert all(np.allclose(got[key], [len(values), *np.quantile(values, list(names.values()))]) for key, values in made.items())


def test_escalations_watch_the_latest_case_in_range(spark):
    day = lambda d, hour=9: dt.datetime(2026, 3, d, hour)
    streak = lambda seller, start, end, weeks: ("M", seller, dt.date(2026, 3, start), dt.date(2026, 3, end), weeks, 5)
    running = spark.createDataFrame([streak(1, 9, 23, 3), streak(2, 9, 16, 2), streak(3, 16, 30, 3), streak(4, 16, 23, 2), streak(5, 16, 23, 2)],
                                    "venture string, seller_id long, streak_start date, streak_end date, weeks int, max_score int")
    case = lambda case_id, seller, at: dict(case_id=case_id, seller_id=seller, action="warning", enforced_at=at)
    known = table(spark, "enforcements", [
        case(1, 1, day(16)), case(2, 1, day(22, 23)), case(3, 1, day(23)),  # no week of the streak starts after the 23rd
        case(4, 3, day(8)), case(5, 3, day(8)), case(6, 3, dt.datetime(2026, 4, 1)),  # a tie; one on the day itself is too late
        case(7, 4, dt.datetime(2025, 12, 16)), case(8, 5, dt.datetime(2025, 12, 15)),  # 90 days before the first week, and 91, or 98 for the next
    ])
    got = {r.seller_id: (r.prior_cases, r.watch_case_id, r.accelerated) for r in enforcement.weekly_escalations(running, known, AS_OF).collect()}
    assert got == {1: (3, 2, True), 3: (2, 5, True), 4: (1, 7, True), 5: (1, None, False)}
    assert [enforcement.last_full_week(dt.date(2026, 3, d)).day for d in (29, 30, 31)] == [16, 23, 23]


def test_minimum_price_keeps_parcels_with_a_dear_or_unpriced_item(spark):
    item = lambda parcel, price, seller=1, **more: dict(tracking_number=parcel, order_number=1, paid_price=price, seller_id=seller, line_item_id=f"{parcel}{price}{seller}", delivery_partner_name="3PL_PARTNER", **more)
    rows = [item("a", 0.05), item("a", 0.05), item("a", 0.2, 2), item("b", 0.25), item("c", 0.01), item("c", None), item("d", 9.0, 3), item("e", 0.01, exchange_rate=50.0), item(None, 0.01)]
    got = economics.minimum_price_effect(lines(spark, rows), AS_OF, [1.0, 0.25, 0.1, 0.25]).orderBy("threshold_usd").collect()
    assert [(r.threshold_usd, r.packages, r.packages_lost, r.sellers_affected, r.commission_saved_usd) for r in got] == [(0.1, 5, 0, 0, 0.0), (0.25, 5, 1, 2, 0.25), (1.0, 5, 3, 2, 0.75)]


def test_case_files_keep_sellers_without_profile_or_links(spark, sf01):
    scores = jobs.seller_fraud_scores(spark, sf01)
    flagged = {r.seller_id for r in scores.where("fraud_score >= 4").collect()}
    empty = lambda name: table(spark, name, [])
    leakage = spark.createDataFrame([], "venture string, seller_id long, month string, leakage_usd double")
    links = spark.createDataFrame([], "seller_shop_id string, buyer_account_id long, link_types array<string>, link_type_count int")
    bare = cases.seller_case_files(scores, leakage, empty("seller_profiles"), links, empty("enforcements"), AS_OF).collect()
    assert {r.seller_id for r in bare} == flagged
    assert {(r.seller_shop_id, r.linked_buyers, tuple(r.link_types), r.strongest_link, r.prior_cases, r.leakage_usd) for r in bare} == {(None, 0, (), 0, 0, 0.0)}
    full = jobs.seller_case_files(spark, sf01)
    assert full.count() == len(flagged) and full.where("seller_shop_id is null").count() == 0
    total = scores.where("fraud_score >= 4").agg(F.sum("total_packages")).first()[0]
    assert full.agg(F.sum("packages")).first()[0] == total
