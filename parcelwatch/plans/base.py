"""The base order dataset and the data checks around it.

The base dataset is the line-level fact every analysis starts from: current
order lines joined with the buyer's checkout device, the line's subsidy and
the parcel's physical attributes, converted to USD, with the seller/buyer
region-match flag and the parcel's processing stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwatch.config import DEFAULT_CONFIG, Config
from parcelwatch.functions import money_sum, month_text, parcel_stage, pct, region_flag, usd
from parcelwatch.plans.lines import current_lines, current_parcels, scoped_lines, window_start
from parcelwatch.sources import ds_prefix_between, in_markets, latest_snapshot, split_valid

CURRENT_LINE_COLUMNS = [
    "line_item_id", "order_number", "tracking_number", "venture", "seller_id", "buyer_id",
    "fulfillment_create_date", "paid_price", "exchange_rate", "in_scope",
]


def current_order_lines(order_lines: DataFrame, cfg: Config = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame]:
    """Validated lines of the newest snapshot: (good, quarantined).

    Bad rows lack a key, a market or a creation time, carry a non-positive
    or missing exchange rate, or a negative price; they are returned with a
    ``reason``.  Good rows are de-duplicated as whole rows and get
    ``in_scope`` (studied market, fulfilled and paid).
    """
    snap = current_lines(order_lines)
    rules = [(f"{c} is null", F.col(c).isNull()) for c in
             ("line_item_id", "order_number", "seller_id", "buyer_id", "venture", "fulfillment_create_date")]
    rules += [
        ("exchange_rate missing or not positive", F.col("exchange_rate").isNull() | (F.col("exchange_rate") <= 0)),
        ("paid_price negative", F.col("paid_price") < 0),
    ]
    good, bad = split_valid(snap, rules)
    good = good.dropDuplicates().withColumn(
        "in_scope",
        F.coalesce(
            in_markets(cfg) & (F.col("is_fulfilled") == 1) & F.col("payment_method").isNotNull(), F.lit(False)
        ),
    )
    return good, bad


def base_lines(order_lines: DataFrame, as_of: dt.date, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """In-scope lines of the 91-day window without internal or missing categories."""
    return scoped_lines(order_lines, as_of, cfg.base_days, cfg, categories=True)


def base_order_dataset(order_lines: DataFrame, checkouts: DataFrame, subsidies: DataFrame, parcels: DataFrame,
                       as_of: dt.date, cfg: Config = DEFAULT_CONFIG, subsidy_join: str = "inner") -> DataFrame:
    """Line-level fact with device, subsidy and parcel attributes: one row per line, checkout device and address.

    Lines join the checkout of the same buyer and order (checkouts that
    arrived in the window), their subsidy row (``subsidy_join='left'`` keeps
    lines without one) and, optionally, their parcel.  Rows that a source
    delivered twice count once; a line's subsidy rows are added up.
    """
    end = as_of - dt.timedelta(days=1)
    t = base_lines(order_lines, as_of, cfg).select(
        F.date_format("fulfillment_create_date", "yyyy-MM-dd").alias("fulfillment_date"),
        F.weekofyear("fulfillment_create_date").alias("fulfillment_week"),
        F.weekofyear("delivery_date").alias("delivery_week"),
        F.date_format("delivery_date", "yyyy-MM-dd").alias("delivery_date"),
        "ready_to_ship_date", "venture", "seller_id", "shop_account_name", "seller_region_id", "buyer_id",
        "order_number", "line_item_id", "tracking_number", "sku_id", "product_sku", "product_name",
        "deepest_category_name", "payment_method", "delivery_partner_name", "shipping_region_id",
        "billing_region_id", "shipping_region_name", "billing_region_name", "shipping_sub_region_name",
        "shipping_address", "exchange_rate",
        usd("actual_gmv").alias("gmv_usd"),
        usd("paid_amount").alias("paid_amount_usd"),
        usd("paid_price").alias("paid_price_usd"),
        usd("list_price").alias("list_price_usd"),
        usd("shipping_fee_total").alias("shipping_fee_usd"),
        region_flag().alias("seller_buyer_region_flag"),
        parcel_stage().alias("package_stage"),
    ).distinct()
    c = checkouts.where(
        ds_prefix_between(window_start(as_of, cfg.base_days), end) & in_markets(cfg)
    ).select(
        F.col("buyer_account_id").alias("buyer_id"), F.col("order_id").alias("order_number"),
        "buyer_device_id", "ip_address",
    ).distinct()
    s = latest_snapshot(subsidies).distinct().groupBy("order_number", "line_item_id").agg(
        money_sum(usd("platform_discount_total")).alias("platform_discount_usd"),
        money_sum(usd("platform_shipping_discount")).alias("platform_shipping_discount_usd"),
    )
    p = current_parcels(parcels).select(
        "venture", F.col("order_reference_number").alias("order_number"), "tracking_number",
        "last_mile_courier_id", "last_mile_courier_name", "last_mile_hub_id", "last_mile_hub_name",
        "max_package_dimension_cm", "package_weight_kg", "chargeable_weight_kg",
    ).distinct()
    joined = (
        t.join(c, ["buyer_id", "order_number"], "inner")
        .join(s, ["order_number", "line_item_id"], subsidy_join)
        .join(p, ["venture", "order_number", "tracking_number"], "left")
    )
    return joined.withColumns({
        "total_gmv_usd": F.col("gmv_usd"), "total_shipping_fee_usd": F.col("shipping_fee_usd"),
        "total_platform_discount_usd": F.col("platform_discount_usd"),
        "total_platform_shipping_discount_usd": F.col("platform_shipping_discount_usd"),
    }).drop("platform_discount_usd", "platform_shipping_discount_usd")


def parcel_stage_counts(order_lines: DataFrame, as_of: dt.date, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Parcels and lines per market, month and processing stage."""
    lines = base_lines(order_lines, as_of, cfg).select(
        "venture", month_text("fulfillment_create_date").alias("month"), parcel_stage().alias("stage"),
        "tracking_number", "line_item_id",
    )
    return lines.groupBy("venture", "month", "stage").agg(
        F.countDistinct("tracking_number").alias("packages"),
        F.countDistinct("line_item_id").alias("lines"),
    )


def region_match_share(order_lines: DataFrame, as_of: dt.date, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Parcels shipped inside versus outside the seller's region, per market and month."""
    lines = base_lines(order_lines, as_of, cfg).select(
        "venture", month_text("fulfillment_create_date").alias("month"), region_flag().alias("region_flag"),
        "tracking_number", "order_number",
    )
    per_flag = lines.groupBy("venture", "month", "region_flag").agg(
        F.countDistinct("tracking_number").alias("packages"),
        F.countDistinct("order_number").alias("orders"),
    )
    totals = lines.groupBy("venture", "month").agg(F.countDistinct("tracking_number").alias("_all"))
    return per_flag.join(totals, ["venture", "month"]).select(
        "venture", "month", "region_flag", "packages", "orders",
        pct(F.col("packages"), F.col("_all")).alias("share_pct"),
    )


def subsidy_cost_by_month(order_lines: DataFrame, subsidies: DataFrame, as_of: dt.date,
                          cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Discount and shipping subsidy cost in USD per market, month and sub-region.

    Subsidy amounts are first summed per line key, so each line meets one
    subsidy row and its GMV is counted once; lines without a subsidy count
    with zero subsidy.
    """
    lines = (
        base_lines(order_lines, as_of, cfg)
        .select("venture", "fulfillment_create_date", "shipping_sub_region_name", "order_number",
                "line_item_id", "actual_gmv", "exchange_rate")
        .dropDuplicates()
        .select("venture", month_text("fulfillment_create_date").alias("month"), "shipping_sub_region_name",
                "order_number", "line_item_id", usd("actual_gmv").alias("_gmv"))
    )
    amounts = {
        "platform_discount_usd": "platform_discount_total",
        "platform_shipping_discount_usd": "platform_shipping_discount",
        "partner_shipping_discount_usd": "partner_shipping_discount",
        "seller_shipping_discount_usd": "seller_shipping_discount",
        "collectible_discount_usd": "platform_collectible_discount",
    }
    s = (
        latest_snapshot(subsidies)
        .dropDuplicates()
        .groupBy("order_number", "line_item_id")
        .agg(*[F.sum(F.coalesce(usd(src), F.lit(0.0)).cast("decimal(28,10)")).alias(f"_{name}")
               for name, src in amounts.items()])
    )
    joined = lines.join(s, ["order_number", "line_item_id"], "left")
    return joined.groupBy("venture", "month", "shipping_sub_region_name").agg(
        F.countDistinct("line_item_id").alias("lines"),
        money_sum(F.col("_gmv")).alias("gmv_usd"),
        *[F.coalesce(F.sum(f"_{name}"), F.lit(0)).cast("double").alias(name) for name in amounts],
    )


def subsidy_match_coverage(order_lines: DataFrame, subsidies: DataFrame, as_of: dt.date,
                           cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Share of in-scope lines that have a subsidy row (the base dataset drops the rest)."""
    lines = base_lines(order_lines, as_of, cfg).select(
        "venture", month_text("fulfillment_create_date").alias("month"), "order_number", "line_item_id"
    ).distinct()
    snap = latest_snapshot(subsidies)
    s = snap.groupBy("order_number", "line_item_id").agg(
        F.countDistinct(F.xxhash64(*[F.col(c) for c in snap.columns])).alias("_rows")
    )
    joined = lines.join(s, ["order_number", "line_item_id"], "left")
    agg = joined.groupBy("venture", "month").agg(
        F.countDistinct("line_item_id").alias("lines"),
        F.countDistinct(F.when(F.col("_rows") >= 1, F.col("line_item_id"))).alias("lines_with_subsidy"),
        F.countDistinct(F.when(F.col("_rows") > 1, F.col("line_item_id"))).alias("lines_with_two_subsidies"),
    )
    return agg.withColumn("coverage_pct", pct(F.col("lines_with_subsidy"), F.col("lines")))


def checkout_order_coverage(order_lines: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Orders without a checkout event, orders checked out on two devices, and orphan checkouts.

    Per market and fulfilment month of the current lines.  One extra row
    with NULL market and month counts checkout orders that have no line.
    """
    lines = current_lines(order_lines).select(
        "venture", month_text("fulfillment_create_date").alias("month"), "order_number", "buyer_id"
    ).distinct()
    c = checkouts.select(
        F.col("order_id").alias("order_number"), F.col("buyer_account_id").alias("buyer_id"), "device_fingerprint"
    ).distinct()
    c = c.withColumn("_hit", F.lit(True))
    per_order = (
        lines.join(c, ["order_number", "buyer_id"], "left")
        .groupBy("venture", "month", "order_number")
        .agg(F.max("_hit").alias("_has"), F.countDistinct("device_fingerprint").alias("_devices"))
    )
    agg = per_order.groupBy("venture", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("_has").isNull(), 1)).alias("orders_without_checkout"),
        F.count(F.when(F.col("_devices") > 1, 1)).alias("orders_with_two_devices"),
    )
    agg = agg.withColumn("missing_pct", pct(F.col("orders_without_checkout"), F.col("orders")))
    orphans = (
        checkouts.select(F.col("order_id").alias("order_number"), "device_fingerprint")
        .join(lines.select("order_number"), "order_number", "left_anti")
        .groupBy("order_number")
        .agg(F.countDistinct("device_fingerprint").alias("_devices"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.lit(0).cast("long").alias("orders_without_checkout"),
            F.count(F.when(F.col("_devices") > 1, 1)).alias("orders_with_two_devices"),
        )
        .where(F.col("orders") > 0)
        .select(
            F.lit(None).cast("string").alias("venture"), F.lit(None).cast("string").alias("month"),
            "orders", "orders_without_checkout", "orders_with_two_devices",
            F.lit(0.0).alias("missing_pct"),
        )
    )
    return agg.unionByName(orphans)
