"""Seller signals on boundary values, on built rows."""

import datetime as dt

from parcelwatch.plans import sellers

from builders import lines, parcels

AS_OF = dt.date(2026, 4, 1)


def _line(seller, order, tracking, item, **kw):
    return dict(seller_id=seller, order_number=order, tracking_number=tracking, line_item_id=item, **kw)


def _score(spark, line_rows, parcel_rows):
    out = sellers.seller_fraud_scores(lines(spark, line_rows), parcels(spark, parcel_rows), AS_OF)
    return {r.seller_id: r for r in out.collect()}


def test_packages_per_order_rounds_before_the_test(spark):
    # 501 parcels over 250 orders = 2.004, rounded to 2.00: the split signal stays off.
    rows = [_line(1, 1000 + i // 2, f"T{i}", f"L{i}") for i in range(500)] + [_line(1, 1000, "T500", "L500")]
    got = _score(spark, rows, [])[1]
    assert got.total_orders == 250 and got.total_packages == 501
    assert got.packages_per_order == 2.0 and got.flag_split_packaging == 0


def test_boundaries_of_consolidation_dimension_and_share(spark):
    # Seller 2: 6 items in 5 parcels = 1.2 items per parcel, which fires (<= 1.2).
    rows = [_line(2, 1, "A", "a1"), _line(2, 1, "A", "a2")] + [_line(2, 1 + i, f"B{i}", f"b{i}") for i in range(4)]
    # Seller 6: sides 10 and 30 (one line each) average 20; seller 7: exactly 30; seller 8: 31.
    rows += [_line(6, 60, "S10", "s1"), _line(6, 61, "S30", "s2"), _line(7, 70, "T30", "t1"), _line(8, 80, "U31", "u1")]
    # Seller 9: exactly half of the parcels with the partner (50 % does not fire).
    rows += [_line(9, 90, "V1", "v1", delivery_partner_name="3PL_PARTNER"), _line(9, 91, "V2", "v2")]
    ps = [dict(order_reference_number=o, tracking_number=t, package_height=h, package_width=1, package_length=1)
          for o, t, h in [(60, "S10", 10), (61, "S30", 30), (70, "T30", 30), (80, "U31", 31)]]
    got = _score(spark, rows, ps)
    assert got[2].items_per_package == 1.2 and got[2].flag_no_consolidation == 1
    assert got[6].avg_max_dimension_cm == 20.0 and got[6].flag_small_dimension == 1
    assert got[7].flag_small_dimension == 1 and got[8].flag_small_dimension == 0
    assert got[9].partner_package_share_pct == 50.0 and got[9].flag_high_partner_share == 0


def test_physical_means_weight_each_line(spark):
    # The parcel metrics are means over lines joined to parcels: a two-line parcel counts twice.
    rows = [_line(10, 1, "A", "a1"), _line(10, 1, "A", "a2"), _line(10, 2, "B", "b1")]
    ps = [dict(order_reference_number=1, tracking_number="A", package_height=10, package_width=1, package_length=1),
          dict(order_reference_number=2, tracking_number="B", package_height=40, package_width=1, package_length=1)]
    assert _score(spark, rows, ps)[10].avg_max_dimension_cm == 20.0


def test_seller_without_parcel_rows_scores_zero_on_physical_signals(spark):
    rows = [_line(3, 1, "X", "x1", paid_price=0.1)]
    got = _score(spark, rows, [])[3]
    assert got.avg_max_dimension_cm is None and got.avg_package_weight_kg is None
    assert (got.flag_low_weight, got.flag_small_dimension, got.flag_high_packages_per_courier) == (0, 0, 0)
    assert got.flag_below_arbitrage == 1
    assert got.fraud_score == sum(getattr(got, c) for c in sellers.FLAG_COLUMNS)


def test_repeated_rows_and_stale_snapshot_change_nothing(spark):
    base = [_line(4, 1, "P", "p1", paid_price=1.0), _line(4, 1, "Q", "q1", paid_price=3.0)]
    noisy = base + [base[0], dict(base[1], ds="20260325", paid_price=100.0)]
    assert _score(spark, noisy, [])[4] == _score(spark, base, [])[4]
    assert _score(spark, base, [])[4].avg_paid_price_usd == 2.0


def test_weekly_iso_year_over_new_year(spark):
    rows = [_line(5, 1, "W", "w1", fulfillment_create_date=dt.datetime(2025, 12, 30, 8))]
    wk = sellers.seller_weekly_monitor(lines(spark, rows), parcels(spark, []), dt.date(2026, 1, 10), weeks=4).first()
    assert (wk.iso_year, wk.iso_week, wk.week_start) == (2026, 1, dt.date(2025, 12, 29))
