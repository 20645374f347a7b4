"""Jobs on a few made-up rows whose results follow from their definitions."""

import datetime as dt

import pytest

from parcelwatch.plans import base, enforcement, retention, rule

from builders import lines, parcels, table

AS_OF = dt.date(2026, 4, 1)
NOON = dt.datetime(2026, 3, 10, 12)
RISKY = "HIGH_RISK_REGION"


def cheap_order(order=1, items=11, buyer=1, seller=1, at=NOON, **more):
    return [dict(order_number=order, line_item_id=f"{order}-{i}", buyer_id=buyer, seller_id=seller, tracking_number=f"{order}p{i % 3}", paid_price=0.5,
                 shipping_sub_region_name=RISKY, fulfillment_create_date=at, **more) for i in range(items)]


@pytest.mark.parametrize("change, blocked", [
    ({}, True), ({"items": 10}, False), ({"seller": 2}, False), ({"seller": 3}, False), ({"seller": 9}, False),
    ({"exchange_rate": 2.0}, False), ({"exchange_rate": 1.9}, True), ({"exchange_rate": None}, False),
])
def test_discount_rule_needs_every_condition(spark, change, blocked):
    """Sellers 2 and 3 are exempt, 9 is unknown; a mean price of 1 USD is not below the threshold."""
    profiles = table(spark, "seller_profiles", [dict(seller_id=i, seller_type=kind) for i, kind in enumerate(("Standard", "Flagship", "Certified"), 1)])
    found = rule.discount_rule_decisions(lines(spark, cheap_order(**change)), table(spark, "checkouts", []), profiles).collect()
    assert [(r.order_number, r.packages, r.block_shipping_discount, r.seller_type_missing) for r in found] == [(1, 3, blocked, change.get("seller") == 9)]


def test_discount_rule_spares_later_orders_and_other_regions(spark):
    profiles = table(spark, "seller_profiles", [dict(seller_id=1, seller_type="Standard")])
    rows = cheap_order(1) + cheap_order(2, at=NOON + dt.timedelta(hours=1)) + cheap_order(0, buyer=2) + cheap_order(3, buyer=2)
    away = cheap_order(4, buyer=3)
    for row in away[:6]:
        row["shipping_sub_region_name"] = "R1"
    found = rule.discount_rule_decisions(lines(spark, rows + away + rows), table(spark, "checkouts", []), profiles).collect()
    assert {r.order_number: r.block_shipping_discount for r in found} == {1: True, 2: False, 0: True, 3: False, 4: False}


def test_newest_label_wins_and_abusive_breaks_ties(spark):
    at = lambda order, abusive, hour: dict(order_number=order, is_abusive=abusive, label_source="a", labeled_at=NOON.replace(hour=hour))
    made = table(spark, "order_labels", [at(1, 1, 8), at(1, 0, 9), at(2, 0, 9), at(2, 1, 9), at(3, 0, 1), at(3, 0, 1)])
    got = {r.order_number: (r.is_abusive, r.label_count, r.conflicting) for r in rule.latest_order_labels(made).collect()}
    assert got == {1: (0, 2, True), 2: (1, 2, True), 3: (0, 2, False)}


def test_base_dataset_joins_device_subsidy_and_parcel_once(spark):
    row = dict(order_number=1, line_item_id="1-1", tracking_number="p", seller_id=5, actual_gmv=10.0, exchange_rate=0.5, seller_region_id=2, ready_to_ship_date=NOON)
    rows = [row, row, dict(row, line_item_id="1-2"), dict(row, order_number=2, line_item_id="2-1"), dict(row, line_item_id="1-3", category_level2_name="Seller Tools")]
    event = dict(order_id=1, ds="2026031013", created_at=NOON, buyer_account_id=1, buyer_device_id="d", venture="MARKET_CODE_1")
    paid = dict(line_item_id="1-1", ds="20260401", order_number=1, venture="MARKET_CODE_1", exchange_rate=0.5, platform_discount_total=4.0)
    made = (lines(spark, rows), table(spark, "checkouts", [event, event]), table(spark, "subsidies", [paid, paid]), parcels(spark, [dict(tracking_number="p", order_reference_number=1, package_height=9)]))
    got = base.base_order_dataset(*made, AS_OF).collect()
    assert [(r.line_item_id, r.buyer_device_id, r.gmv_usd, r.total_platform_discount_usd, r.max_package_dimension_cm) for r in got] == [("1-1", "d", 5.0, 2.0, 9)]
    assert (got[0].seller_buyer_region_flag, got[0].package_stage) == ("REGION_MATCH", "Post-RTS Pre-Delivery")
    assert {r.line_item_id for r in base.base_order_dataset(*made, AS_OF, subsidy_join="left").collect()} == {"1-1", "1-2"}


def test_devices_retained_and_repeat_baskets(spark):
    """Device a orders item 7 in January, February and March, b in January only; a checkout is delivered twice."""
    days = {1: (1, "a"), 2: (2, "a"), 3: (3, "a"), 4: (1, "b")}
    rows = [dict(order_number=o, line_item_id=f"{o}", buyer_id=o, sku_id=7, delivery_partner_name="3PL_PARTNER", shipping_sub_region_name=RISKY, fulfillment_create_date=dt.datetime(2026, m, 5)) for o, (m, _) in days.items()]
    events = table(spark, "checkouts", [dict(order_id=o, buyer_account_id=o, buyer_device_id=d, ds="2026030512", created_at=NOON) for o, (_, d) in days.items()] * 2)
    got = {r.cohort_month: (r.devices_in_month, r.devices_retained, r.retention_pct, r.is_complete) for r in retention.device_month_retention(lines(spark, rows), events, AS_OF).collect()}
    assert got == {"2026-01": (2, 1, 50.0, True), "2026-02": (1, 1, 100.0, True), "2026-03": (1, 0, 0.0, False)}
    runs = {(r.device, r.month): (r.lines, r.repeat_of_previous, r.run_months) for r in retention.repeat_baskets(lines(spark, rows), events, AS_OF).collect()}
    assert runs == {("a", "2026-01"): (1, False, 1), ("a", "2026-02"): (1, True, 2), ("a", "2026-03"): (1, True, 3), ("b", "2026-01"): (1, False, 1)}


def test_interception_and_penalties_of_flagged_sellers(spark):
    scores = spark.createDataFrame([("M", 1, "2026-03", 4), ("M", 2, "2026-03", 3)], "venture string, seller_id long, month string, fraud_score int")
    item = lambda n, parcel, order=1, seller=1, **more: dict(order_number=order, line_item_id=f"{order}-{n}", tracking_number=parcel, seller_id=seller, **more)
    ready, done = dict(ready_to_ship_date=NOON), dict(ready_to_ship_date=NOON, delivery_date=NOON)
    rows = [item(1, "a"), item(2, "b", **ready), item(3, "b", **done), item(4, "c", **ready), item(1, "d", order=2), item(1, "e", order=3, seller=2), item(4, "c", **ready)]
    made = lines(spark, rows)
    got = {r.tracking_number: r.stage for r in enforcement.interception_candidates(made, scores, AS_OF).collect()}
    assert got == {"a": "Pre-RTS", "c": "Post-RTS Pre-Delivery", "d": "Pre-RTS"}
    penalty = enforcement.seller_penalty_base(made, scores, dt.date(2026, 3, 1), dt.date(2026, 3, 31), 0.25).collect()
    assert [(r.seller_id, r.split_items, r.penalty_usd, r.parcels, r.commission_paid_usd) for r in penalty] == [(1, 4, 1.0, 4, 1.0)]


def test_watchlist_clearance_and_savings(spark):
    week = lambda seller, month, day, score=5: ("M", seller, dt.date(2026, month, day), score)
    weekly = spark.createDataFrame([week(1, 2, 2), week(1, 2, 16), week(2, 2, 23), week(3, 3, 9, 3), week(4, 2, 16)], "venture string, seller_id long, week_start date, fraud_score int")
    cases = table(spark, "enforcements", [dict(case_id=i, seller_id=i, action="warning", enforced_at=dt.datetime(2026, 2, 2, 9)) for i in (1, 2, 3)])
    got = {r.case_id: (r.recurred, r.first_recurrence, r.watch_open) for r in enforcement.watchlist_recurrence(cases, weekly, AS_OF, watch_days=20).collect()}
    assert got == {1: (True, dt.date(2026, 2, 16), False), 2: (False, None, False), 3: (False, None, False)}
    clear = {r.seller_id: (r.clear_on, r.cleared) for r in enforcement.flag_clearance(weekly, AS_OF).collect()}
    assert clear == {1: (dt.date(2026, 3, 25), True), 2: (AS_OF, True), 4: (dt.date(2026, 3, 25), True)}

    # The second week after the case of 20 March isn't over on 1 April.
    start = table(spark, "enforcements", [dict(case_id=1, seller_id=1, action="warning", enforced_at=dt.datetime(2026, 3, 20))])
    sold = [dict(seller_id=1, tracking_number=f"{day}-{i}", fulfillment_create_date=dt.datetime(2026, 3, day)) for day, n in ((7, 4), (14, 6), (21, 2), (28, 1)) for i in range(n)]
    effect = enforcement.enforcement_volume_effect(start, lines(spark, sold + sold), 2)
    assert [r.packages for r in effect.orderBy("offset").collect()] == [4, 6, 2, 1]
    saved = enforcement.enforcement_commission_saved(effect, AS_OF).first()
    assert (saved.packages_before, saved.packages_after, saved.weeks_after, saved.parcels_avoided, saved.commission_saved_usd) == (10, 2, 1, 3.0, 0.75)
