"""Commission economics: parcel value against the fixed per-parcel commission.

When the commission paid for a parcel exceeds the value of the goods in it,
splitting an order into more parcels is profitable in itself.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelwatch.config import DEFAULT_CONFIG, Config
from parcelwatch.functions import MONEY, arbitrage_zone, money_avg, month_text, pct, ratio, usd, zone_no
from parcelwatch.plans.lines import current_parcels, partner_region_lines, scoped_lines


def parcel_max_dimension(parcels: DataFrame) -> DataFrame:
    """Largest side of each parcel of the current snapshot, by the original comparison chain."""
    return current_parcels(parcels.distinct()).select(
        "tracking_number", "venture", "order_reference_number", "max_package_dimension_cm",
        "package_weight_kg", "chargeable_weight_kg",
    )


def parcel_commission_economics(order_lines: DataFrame, parcels: DataFrame, as_of: dt.date,
                                commission_usd: float | None = None, cfg: Config = DEFAULT_CONFIG,
                                pinned: bool = True) -> DataFrame:
    """Per parcel of the high-risk 3PL flow: item value in USD, commission ratio and zone.

    ``pinned=False`` joins every parcel snapshot and keeps repeated line
    rows, as the original report did (a parcel with two snapshot rows then
    doubles its value).
    """
    rate = cfg.commission_usd if commission_usd is None else commission_usd
    cols = ["venture", "order_number", "tracking_number", "seller_id", "shop_account_name",
            "fulfillment_create_date", "line_item_id", "paid_price", "exchange_rate"]
    lines = partner_region_lines(order_lines, as_of, cfg.economics_days, cfg).select(*cols)
    if pinned:
        lines = lines.dropDuplicates()
    p = current_parcels(parcels, pinned=pinned).select(
        "venture", F.col("order_reference_number").alias("order_number"), "tracking_number",
        "package_weight_kg", "chargeable_weight_kg",
    )
    j = lines.join(p, ["venture", "order_number", "tracking_number"], "left").withColumn(
        "month", month_text("fulfillment_create_date")
    )
    keys = ["venture", "order_number", "tracking_number", "seller_id", "shop_account_name", "month"]
    agg = j.groupBy(*keys).agg(
        F.sum(usd("paid_price").cast(MONEY)).alias("_value"),
        F.countDistinct("line_item_id").alias("items_in_package"),
        money_avg(F.col("package_weight_kg")).cast("double").alias("avg_weight_kg"),
        money_avg(F.col("chargeable_weight_kg")).cast("double").alias("avg_chargeable_weight_kg"),
    )
    raw_ratio = F.lit(float(rate)) / F.nullif(F.col("_value").cast("double"), F.lit(0.0))
    return agg.select(
        *keys,
        F.col("_value").cast("double").alias("total_item_value_usd"),
        "items_in_package",
        F.round(F.col("_value") / F.nullif(F.col("items_in_package"), F.lit(0)), 4).cast("double").alias(
            "avg_item_value_usd"
        ),
        "avg_weight_kg", "avg_chargeable_weight_kg",
        F.round(raw_ratio, 2).alias("arbitrage_ratio"),
        zone_no(raw_ratio, cfg).alias("zone_no"),
    ).withColumn("arbitrage_zone", arbitrage_zone(F.col("zone_no"), cfg))


def commission_zone_summary(economics: DataFrame, commission_usd: float | None = None,
                            cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per month, sub-region and zone: parcels, value, commission, net, mean ratio and share."""
    rate = cfg.commission_usd if commission_usd is None else commission_usd
    e = economics.withColumn("delivery_region", F.lit(cfg.high_risk_region))
    agg = e.groupBy("month", "delivery_region", "zone_no", "arbitrage_zone").agg(
        F.count(F.lit(1)).alias("package_count"),
        F.sum(F.col("total_item_value_usd").cast(MONEY)).alias("_value"),
        F.avg("arbitrage_ratio").alias("_ratio"),
    )
    commission = F.col("package_count").cast(MONEY) * F.lit(rate).cast(MONEY)
    month_total = F.sum("package_count").over(Window.partitionBy("month", "delivery_region"))
    return agg.select(
        "month", "delivery_region", "zone_no", "arbitrage_zone", "package_count",
        F.round(F.col("_value"), 2).cast("double").alias("total_item_value_usd"),
        F.round(commission, 2).cast("double").alias("total_commission_usd"),
        F.round(commission - F.col("_value"), 2).cast("double").alias("net_commission_over_value_usd"),
        F.round(F.col("_ratio"), 2).alias("avg_arbitrage_ratio"),
        pct(F.col("package_count"), month_total).alias("pct_of_packages"),
    )


def minimum_price_effect(order_lines: DataFrame, as_of: dt.date, thresholds_usd: Sequence[float] | None = None,
                         commission_usd: float | None = None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """What a minimum item price would save: parcels, commission and sellers losing it at each threshold, per market.

    A parcel loses its commission at every threshold above its dearest item, so
    each parcel, and each seller by its first such parcel, is counted once at
    the lowest one; sums up to each threshold give the rest.  An item without a
    price keeps its parcel's commission.
    """
    rate = cfg.commission_usd if commission_usd is None else commission_usd
    steps = sorted({float(t) for t in (cfg.price_bucket_edges if thresholds_usd is None else thresholds_usd)})
    lines = scoped_lines(order_lines, as_of, cfg.economics_days, cfg).where(
        (F.col("delivery_partner_name") == cfg.partner) & F.col("tracking_number").isNotNull())
    price = F.coalesce(usd("paid_price"), F.lit(float("inf")))
    parcels = lines.groupBy("venture", "order_number", "tracking_number").agg(
        F.max(price).alias("dearest"), F.collect_set("seller_id").alias("sellers"))
    # Number of thresholds at which the parcel keeps its commission: where losses begin.
    step = sum((F.when(F.col("dearest") >= t, 1).otherwise(0) for t in steps), F.lit(0))
    parcels = parcels.select("venture", "sellers", step.alias("step"))
    sellers = parcels.select("venture", "step", F.explode("sellers").alias("seller_id")).groupBy("venture", "seller_id").agg(F.min("step").alias("step"))
    none = F.lit(0).cast("long")
    counts = parcels.groupBy("venture", "step").agg(F.count("*").alias("parcels"), none.alias("sellers")).union(
        sellers.groupBy("venture", "step").agg(none.alias("parcels"), F.count("*").alias("sellers")))
    upto = lambda column, k: F.sum(F.when(F.col("step") <= k, F.col(column)).otherwise(0))
    rows = [F.struct(F.lit(t).alias("threshold_usd"), upto("parcels", k).alias("packages_lost"), upto("sellers", k).alias("sellers_affected"))
            for k, t in enumerate(steps)]
    markets = counts.groupBy("venture").agg(F.sum("parcels").alias("packages"), F.array(*rows).alias("rows"))
    lost = F.col("row.packages_lost")
    return markets.select("venture", "packages", F.explode("rows").alias("row")).select(
        "venture", "row.threshold_usd", "packages", "row.packages_lost", pct(lost, F.col("packages"), None).alias("lost_pct"),
        (lost * F.lit(float(rate))).alias("commission_saved_usd"), "row.sellers_affected")
