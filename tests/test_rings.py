"""Connected shops against a plain union of sets, on long chains, crowded devices and the given tables."""

import datetime as dt
import os

import pytest
from parcelwatch.operators import connected_components
from parcelwatch.plans import rings

from builders import table

MONDAY = dt.date(2026, 3, 30)
NOON = dt.datetime(2026, 3, 20, 12)


def unions(ties):
    """All groups of values that a list of pairs connects."""
    group = {}
    for a, b in ties:
        one, other = group.setdefault(a, {a}), group.setdefault(b, {b})
        if one is not other:
            one |= other
            group.update(dict.fromkeys(other, one))
    return group


@pytest.mark.parametrize("ties", [
    [(i, i + 1) for i in range(700)],
    [(0, i) for i in range(1, 900)] + [(1000, 1001), (1001, 1000), (1002, 1002)],
    [(i * 37 % 500, i * 91 % 500 + 500) for i in range(0, 900, 3)],
])
def test_components_equal_a_union_of_sets(spark, ties):
    got = connected_components(spark.createDataFrame(ties + [(None, 5)], "a long, b long"), "a", "b").collect()
    assert {(r.node, r.component) for r in got} == {(x, min(g)) for x, g in unions(ties).items()} and len(got) == len(unions(ties))


def test_relatives_of_sanctioned_shops(spark):
    """Made-up logins and checkouts: shops 1 to 3 hang together through buyer 7, shop 4 stands alone."""
    accounts = table(spark, "seller_accounts", [dict(user_id=100 + i, ds="20260330", seller_shop_id=f"SHOP{i}") for i in range(1, 5)])
    login = lambda user, device: dict(user_id=user, ds="2026032012", login_at=NOON, venture_code=" market_code_1", device_fingerprint=device)
    logins = table(spark, "device_logins", [login(101, "a"), login(102, "b"), login(103, "b"), login(104, "c")])
    event = lambda order, device: dict(order_id=order, ds="2026032012", created_at=NOON, buyer_account_id=7, device_fingerprint=device, venture_code="MARKET_CODE_1")
    checkouts = table(spark, "checkouts", [event(1, "a"), event(2, "b"), event(2, "b")])
    found = rings.coordinated_seller_rings(logins, accounts, checkouts, MONDAY)
    assert {tuple(r)[1:] for r in found.collect()} == {("SHOP1", "SHOP1", 3, 1, 2), ("SHOP2", "SHOP1", 3, 1, 2), ("SHOP3", "SHOP1", 3, 1, 2), ("SHOP4", "SHOP4", 1, 0, 1)}

    profiles = table(spark, "seller_profiles", [dict(seller_id=i, seller_shop_id=f"SHOP{i}", registered_at=dt.datetime(2026, i, 1)) for i in (1, 2, 4)])
    case = lambda case_id, seller, day: dict(case_id=case_id, seller_id=seller, action="warning", enforced_at=day)
    early, late = dt.datetime(2026, 1, 15), dt.datetime(2026, 3, 30, 23, 59)
    cases = table(spark, "enforcements", [case(1, 1, early), case(2, 1, late), case(3, 2, late), case(4, 4, early), case(5, 3, early), case(6, 2, dt.datetime(2026, 3, 31))])
    got = {r.seller_shop_id: tuple(r)[3:] for r in rings.sanctioned_seller_relatives(found, profiles, cases, MONDAY).collect()}
    # relatives with cases, their cases, the earliest of these, own cases, registration, opened after
    assert got == {
        "SHOP1": (1, 1, late, 2, dt.datetime(2026, 1, 1), False),
        "SHOP2": (1, 2, early, 1, dt.datetime(2026, 2, 1), True),
        "SHOP3": (2, 3, early, 0, None, False),
    }
