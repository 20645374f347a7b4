"""Rings: seller shops tied together through shared devices and buyer accounts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwatch.config import DEFAULT_CONFIG, Config
from parcelwatch.functions import ts_lit
from parcelwatch.operators import connected_components
from parcelwatch.plans.links import buyer_device_profile, seller_device_set


def _node(kind: str, key: str) -> Column:
    """A name for a shop, buyer or device of one market; shops come first in text order."""
    return F.concat_ws("\n", "venture", F.lit(kind), F.col(key).cast("string"))


def coordinated_seller_rings(device_logins: DataFrame, seller_accounts: DataFrame, checkouts: DataFrame,
                             bizdate: dt.date, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Every shop with a device in the link window, and the ring it belongs to.

    Shops and buyers are tied to the devices that they used, per market; a ring
    is all that hangs together, however long the chain.  It is named after its
    least shop.  A crowded device has one tie for each shop and buyer, not one
    for each pair of them.
    """
    shops = seller_device_set(device_logins, seller_accounts, bizdate, cfg).where(F.col("venture").isNotNull())
    buyers = buyer_device_profile(checkouts, bizdate, cfg).where(F.col("venture").isNotNull() & F.col("buyer_account_id").isNotNull())
    device = _node("device", "device_fingerprint").alias("device")
    ties = shops.select(_node("1-shop", "seller_shop_id").alias("node"), device).union(buyers.select(_node("buyer", "buyer_account_id"), device))
    parts = F.split("node", "\n", 3)
    members = connected_components(ties, "node", "device").select("component", parts[0].alias("venture"), parts[1].alias("kind"), parts[2].alias("id"))

    def count(kind: str) -> Column:
        return F.count(F.when(F.col("kind") == kind, 1))

    rings = members.groupBy("component").agg(
        F.min(F.when(F.col("kind") == "1-shop", F.col("id"))).alias("ring_id"), count("1-shop").alias("ring_shops"),
        count("buyer").alias("ring_buyers"), count("device").alias("ring_devices"),
    )
    return members.where("kind = '1-shop'").join(rings, "component").select(
        "venture", F.col("id").alias("seller_shop_id"), "ring_id", "ring_shops", "ring_buyers", "ring_devices"
    )


def sanctioned_seller_relatives(rings: DataFrame, seller_profiles: DataFrame, enforcements: DataFrame,
                                bizdate: dt.date) -> DataFrame:
    """Shops whose ring has another shop with an enforcement case, and whether they opened after it.

    A ring's cases are summed up once; of the earliest one, the two first shops
    are kept, so that each shop finds the earliest case that isn't its own.
    """
    shop_of = seller_profiles.where(F.col("seller_shop_id").isNotNull()).select("seller_id", "seller_shop_id", "registered_at").distinct()
    until = ts_lit(bizdate + dt.timedelta(days=1))
    cases = enforcements.where(F.col("enforced_at") < until).select("case_id", "seller_id", "enforced_at").distinct()
    own = cases.join(shop_of, "seller_id").groupBy("seller_shop_id").agg(
        F.count_distinct("case_id").alias("own_cases"), F.min("enforced_at").alias("own_first"))
    shops = rings.join(own, "seller_shop_id", "left").join(
        shop_of.groupBy("seller_shop_id").agg(F.min("registered_at").alias("registered_at")), "seller_shop_id", "left")
    keys = ["venture", "ring_id"]
    first = F.struct("own_first", "seller_shop_id")
    accused = shops.where(F.col("own_cases") > 0).select(*keys, "own_cases", first.alias("first"))
    ring = accused.groupBy(*keys).agg(F.count("*").alias("shops"), F.sum("own_cases").alias("cases"), F.min("first").alias("first"))
    second = accused.join(ring.select(*keys, F.col("first").alias("least")), keys).where("first != least").groupBy(*keys).agg(F.min("first").alias("second"))
    found = shops.join(ring.join(second, keys, "left"), keys).withColumn("mine", (F.coalesce("own_cases", F.lit(0)) > 0).cast("int"))
    earliest = F.when(F.col("first.seller_shop_id") == F.col("seller_shop_id"), F.col("second.own_first")).otherwise(F.col("first.own_first"))
    found = found.where(F.col("shops") > F.col("mine")).withColumn("first_enforced_at", earliest)
    own_cases = F.coalesce("own_cases", F.lit(0)).cast("long")
    return found.select(
        "venture", "seller_shop_id", "ring_id", (F.col("shops") - F.col("mine")).alias("relative_shops"),
        (F.col("cases") - own_cases).alias("relative_cases"), "first_enforced_at", own_cases.alias("own_cases"), "registered_at",
        F.coalesce(F.col("registered_at") > F.col("first_enforced_at"), F.lit(False)).alias("opened_after"),
    )
