"""Reports on flagged sellers for the people who decide about them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwatch.config import DEFAULT_CONFIG, Config
from parcelwatch.functions import MONEY, month_text, pct, ratio, usd
from parcelwatch.operators import dominant_value, exact_quantiles, null_safe_join
from parcelwatch.plans.economics import parcel_max_dimension
from parcelwatch.plans.lines import current_lines, scoped_lines, window_start
from parcelwatch.plans.sellers import FLAG_COLUMNS, flagged_seller_months, flagged_sellers, fraud_class, scoring_lines
from parcelwatch.sources import in_markets, latest_snapshot


def seller_case_files(scores: DataFrame, leakage: DataFrame, seller_profiles: DataFrame, link_summary: DataFrame,
                      enforcements: DataFrame, as_of: dt.date, min_score: int | None = None,
                      cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """One report per flagged seller: signals, volume, leakage, links to buyers and earlier cases.

    ``leakage`` is the result of ``seller_leakage_estimate``, ``link_summary``
    that of ``seller_buyer_link_summary``.  Everything is summed up per seller or
    shop before it is joined, and a missing profile, link or case removes no seller.
    """
    min_score = cfg.investigate_score if min_score is None else min_score
    hits = scores.where(F.col("fraud_score") >= min_score)
    fired = F.array_compact(F.array(*[F.when(F.col(c) == 1, F.lit(c)) for c in FLAG_COLUMNS]))
    report = hits.groupBy("seller_id").agg(
        F.max("fraud_score").alias("max_score"), F.array_sort(F.collect_set("month")).alias("months"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(fired)))).alias("signals"), F.sum("total_packages").alias("packages"))
    leaked = leakage.join(flagged_seller_months(scores, min_score), ["venture", "seller_id", "month"], "left_semi").groupBy("seller_id").agg(
        F.sum(F.col("leakage_usd").cast(MONEY)).cast("double").alias("leakage_usd"))
    shops = seller_profiles.groupBy("seller_id").agg(F.min("seller_shop_id").alias("seller_shop_id"))
    linked = link_summary.groupBy("seller_shop_id").agg(
        F.count_distinct("buyer_account_id").alias("linked_buyers"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("link_types")))).alias("link_types"),
        F.max("link_type_count").alias("strongest_link"))
    cases = enforcements.where(F.to_date("enforced_at") < F.lit(as_of)).groupBy("seller_id").agg(F.count_distinct("case_id").alias("prior_cases"))
    found = report.join(leaked, "seller_id", "left").join(shops, "seller_id", "left").join(linked, "seller_shop_id", "left").join(cases, "seller_id", "left")
    return found.select(
        "seller_id", "seller_shop_id", fraud_class(F.col("max_score"), cfg).alias("fraud_class"), "max_score", "months", "signals", "packages",
        F.coalesce("leakage_usd", F.lit(0.0)).alias("leakage_usd"), F.coalesce("linked_buyers", F.lit(0)).alias("linked_buyers"),
        F.coalesce("link_types", F.array().cast("array<string>")).alias("link_types"), F.coalesce("strongest_link", F.lit(0)).alias("strongest_link"),
        F.coalesce("prior_cases", F.lit(0)).alias("prior_cases"))


def hub_package_concentration(order_lines: DataFrame, parcels: DataFrame, scores: DataFrame, as_of: dt.date,
                              min_score: int | None = None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Parcels per last-mile hub, delivery partner and month, and how many are those of flagged sellers."""
    min_score = cfg.investigate_score if min_score is None else min_score
    lines = scoped_lines(order_lines, as_of, cfg.base_days, cfg, paid=False).select(
        "venture", "order_number", "tracking_number", "seller_id", month_text("fulfillment_create_date").alias("month"))
    carried = latest_snapshot(parcels).select(
        "venture", F.col("order_reference_number").alias("order_number"), "tracking_number", "last_mile_hub_id", "partner_name", "last_mile_courier_id")
    flagged = flagged_sellers(scores, min_score).withColumn("flagged", F.lit(True))
    joined = lines.join(carried, ["venture", "order_number", "tracking_number"]).join(flagged, "seller_id", "left")
    of_flagged = lambda column: F.count_distinct(F.when(F.col("flagged"), F.col(column)))
    # A flagged package has a flagged line, so its riders are those of such lines.
    out = joined.groupBy("venture", "last_mile_hub_id", "partner_name", "month").agg(
        F.count_distinct("tracking_number").alias("packages"), of_flagged("tracking_number").alias("flagged_packages"),
        of_flagged("seller_id").alias("flagged_sellers"), of_flagged("last_mile_courier_id").alias("flagged_riders"))
    return out.withColumn("flagged_share_pct", pct(F.col("flagged_packages"), F.col("packages"), None))


def seller_pattern_groups(order_lines: DataFrame, scores: DataFrame, as_of: dt.date, min_score: int | None = None,
                          cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Flagged sellers that show the same signals in the same sub-region and month, two or more together."""
    min_score = cfg.investigate_score if min_score is None else min_score
    keys = ["venture", "seller_id", "shop_account_name", "month"]
    lines = scoring_lines(order_lines, window_start(as_of, cfg.base_days), as_of - dt.timedelta(days=1), cfg, "month")
    lines = lines.where(F.col("payment_method").isNotNull() & F.col("shipping_sub_region_name").isNotNull())
    region = dominant_value(lines.select(*keys, "line_item_id", "shipping_sub_region_name").distinct(), keys, "shipping_sub_region_name", "main_region")
    rows = null_safe_join(scores, region, keys, "left").withColumn("signal_pattern", F.concat(*[F.col(c).cast("string") for c in FLAG_COLUMNS]))
    place = ["venture", "month", "main_region"]
    whole = rows.groupBy(*place).agg(F.sum("total_packages").alias("whole"))
    groups = rows.where(F.col("fraud_score") >= min_score).groupBy(*place, "signal_pattern").agg(
        F.array_sort(F.collect_set("seller_id")).alias("seller_ids"), F.sum("total_packages").alias("packages"))
    groups = groups.withColumn("sellers", F.size("seller_ids").cast("long")).where("sellers >= 2")
    return null_safe_join(groups, whole, place).select(
        *place, "signal_pattern", "sellers", "seller_ids", "packages", pct(F.col("packages"), F.col("whole"), None).alias("volume_share_pct"))


def abusive_order_subsidies(order_lines: DataFrame, scores: DataFrame, subsidies: DataFrame, as_of: dt.date,
                            min_score: int | None = None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Shipping subsidies drawn by the orders of flagged sellers against those of all others, per market and month."""
    min_score = cfg.investigate_score if min_score is None else min_score
    lines = scoring_lines(order_lines, window_start(as_of, cfg.base_days), as_of - dt.timedelta(days=1), cfg, "month").where(F.col("payment_method").isNotNull())
    flagged = flagged_seller_months(scores, min_score).withColumn("flagged", F.lit(True))
    parts = ("platform_shipping_discount", "partner_shipping_discount", "seller_shipping_discount")
    whole = sum((F.coalesce(c, F.lit(0.0)) for c in parts), F.lit(0.0))
    paid = latest_snapshot(subsidies).distinct().select("order_number", "line_item_id", F.coalesce(usd(whole), F.lit(0.0)).cast(MONEY).alias("subsidy"))
    rows = lines.select("venture", "month", "seller_id", "order_number", "line_item_id").distinct().join(flagged, ["venture", "seller_id", "month"], "left")
    rows = rows.withColumn("flagged", F.coalesce("flagged", F.lit(False))).join(paid, ["order_number", "line_item_id"], "left")
    keys = ["venture", "month", "flagged"]
    orders = rows.groupBy(*keys, "order_number").agg(F.coalesce(F.sum("subsidy"), F.lit(0)).alias("subsidy"))
    out = orders.groupBy(*keys).agg(F.count("*").alias("orders"), F.count(F.when(F.col("subsidy") > 0, 1)).alias("subsidised_orders"),
                                    F.sum("subsidy").cast("double").alias("shipping_subsidy_usd"))
    return out.withColumn("subsidy_per_order_usd", ratio(F.col("shipping_subsidy_usd"), F.col("orders"), None))


def parcel_threshold_calibration(order_lines: DataFrame, parcels: DataFrame, labels: DataFrame,
                                 cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Quantiles of weight, size and item price of abusive and genuine parcels per market and category.

    ``labels`` has one row per order, as ``latest_order_labels`` gives them.  A
    parcel counts once in each group it has lines in, a line once for its price.
    """
    keys = ["venture", "category_level2_name", "abusive"]
    lines = current_lines(order_lines).where(in_markets(cfg) & (F.col("is_fulfilled") == 1)).join(
        labels.select("order_number", (F.col("is_abusive") == 1).alias("abusive")), "order_number")
    carried = lines.select(*keys, "order_number", "tracking_number").distinct()
    sizes = parcel_max_dimension(parcels).withColumnRenamed("order_reference_number", "order_number")
    measured = carried.join(sizes, ["venture", "order_number", "tracking_number"])
    value = lambda name, column: F.struct(F.lit(name).alias("measure"), F.col(column).cast("double").alias("value"))
    values = measured.select(*keys, F.explode(F.array(value("weight_kg", "package_weight_kg"), value("dimension_cm", "max_package_dimension_cm"))).alias("v"))
    prices = lines.select(*keys, "line_item_id", usd("paid_price").alias("price")).distinct().select(*keys, value("price_usd", "price").alias("v"))
    names = {"p5": 0.05, "p50": 0.5, "p95": 0.95}
    found = exact_quantiles(values.union(prices).select(*keys, "v.*"), keys, "measure", "value", names)
    wide = found.groupBy(*keys).agg(*[F.max(F.when(F.col("measure") == m, F.col(p))).alias(f"{m}_{p}") for m in ("weight_kg", "dimension_cm", "price_usd") for p in names])
    return null_safe_join(carried.groupBy(*keys).agg(F.count_distinct("tracking_number").alias("packages")), wide, keys, "left")
