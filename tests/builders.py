"""Small hand-built tables with the stored schemas; every column not given is NULL."""

from __future__ import annotations

import datetime as dt

from parcelwatch.sources import SCHEMAS

LINE_DEFAULTS = dict(
    ds="20260401", venture="MARKET_CODE_1", is_fulfilled=1, payment_method="CARD", exchange_rate=1.0,
    paid_price=1.0, delivery_partner_name="OWN_FLEET", shipping_sub_region_name="R1", seller_region_id=1,
    shipping_region_id=2, category_level2_name="Toys", shop_account_name="shop", buyer_id=1,
    fulfillment_create_date=dt.datetime(2026, 3, 10, 12),
)
PARCEL_DEFAULTS = dict(ds="20260401", venture="MARKET_CODE_1", package_height=5, package_width=5, package_length=5,
                       package_weight_kg=1.0, last_mile_courier_id="C1")


def table(spark, name: str, rows: list[dict], defaults: dict | None = None):
    schema = SCHEMAS[name]
    full = []
    for r in rows:
        d = dict(defaults or {})
        d.update(r)
        full.append(tuple(d.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def lines(spark, rows):
    return table(spark, "order_lines", rows, LINE_DEFAULTS)


def parcels(spark, rows):
    return table(spark, "parcels", rows, PARCEL_DEFAULTS)
