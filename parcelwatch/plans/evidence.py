"""The order history of flagged sellers, line by line, as evidence for an investigation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwatch.functions import MONEY, parcel_stage, usd
from parcelwatch.plans.lines import current_lines
from parcelwatch.sources import latest_snapshot

SUBSIDIES = ("platform_discount_total", "platform_shipping_discount", "partner_shipping_discount", "seller_shipping_discount", "platform_collectible_discount")


def seller_devices(device_logins: DataFrame, seller_accounts: DataFrame, seller_profiles: DataFrame) -> DataFrame:
    """(seller_id, device) for every device on which staff of the seller's shop ever logged in."""
    used = device_logins.where(F.col("device_fingerprint").isNotNull()).select("user_id", F.col("device_fingerprint").alias("device")).distinct()
    staff = seller_accounts.select("user_id", "seller_shop_id").distinct()
    shops = seller_profiles.select("seller_id", "seller_shop_id").distinct()
    return shops.join(staff, "seller_shop_id").join(used, "user_id").select("seller_id", "device").distinct()


def seller_evidence_lines(order_lines: DataFrame, parcels: DataFrame, subsidies: DataFrame, checkouts: DataFrame,
                          own_devices: DataFrame, sellers: DataFrame) -> DataFrame:
    """Every current line of the given sellers with its parcel, rider, subsidy and the buyer's devices.

    ``own_devices`` is the result of ``seller_devices``, ``sellers`` has a seller_id
    column.  All dates, markets and statuses count; a missing match removes no
    line.  The other tables are cut down to these sellers' orders before anything
    else is done with them.
    """
    lines = current_lines(order_lines).join(sellers.select("seller_id").distinct(), "seller_id", "left_semi").select(
        "seller_id", "line_item_id", "order_number", "tracking_number", "venture", "buyer_id", "fulfillment_create_date",
        parcel_stage().alias("stage"), usd("paid_price").alias("item_price_usd")).distinct()
    carried = latest_snapshot(parcels).select("venture", F.col("order_reference_number").alias("order_number"), "tracking_number",
                                              "last_mile_courier_id", "last_mile_hub_id", "package_weight_kg").distinct()
    amount = sum((F.coalesce(usd(c), F.lit(0.0)).cast(MONEY) for c in SUBSIDIES), F.lit(0).cast(MONEY))
    paid = latest_snapshot(subsidies).distinct().select("order_number", "line_item_id", amount.alias("subsidy"))

    orders = lines.select("order_number", "buyer_id", "seller_id").distinct()
    events = checkouts.where(F.col("device_fingerprint").isNotNull()).select(
        F.col("order_id").alias("order_number"), F.col("buyer_account_id").alias("buyer_id"), F.col("device_fingerprint").alias("device")).distinct()
    seen = orders.join(events, ["order_number", "buyer_id"]).join(own_devices.withColumn("own", F.lit(True)), ["seller_id", "device"], "left")
    seen = seen.groupBy("order_number", "buyer_id", "seller_id").agg(F.array_sort(F.collect_set("device")).alias("devices"), F.max("own").alias("own"))
    found = lines.join(carried, ["venture", "order_number", "tracking_number"], "left").join(paid, ["order_number", "line_item_id"], "left")
    return found.join(seen, ["order_number", "buyer_id", "seller_id"], "left").select(
        "seller_id", "line_item_id", "order_number", "tracking_number", "venture", "buyer_id", "fulfillment_create_date", "stage", "item_price_usd",
        "last_mile_courier_id", "last_mile_hub_id", "package_weight_kg", F.coalesce("subsidy", F.lit(0)).cast("double").alias("subsidy_usd"),
        F.coalesce("devices", F.array().cast("array<string>")).alias("devices"), F.coalesce("own", F.lit(False)).alias("on_seller_device"))


def store_by_seller(evidence: DataFrame, path: str) -> DataFrame:
    """Store the lines in the order of their sellers, so that one seller's are read alone.

    A filter on seller_id then opens only the files and row groups whose
    statistics have it; a seller with very many lines spans several files.
    """
    order = ["seller_id", "fulfillment_create_date", "line_item_id"]
    evidence.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)
    return evidence.sparkSession.read.parquet(path)
