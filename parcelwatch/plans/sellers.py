"""Seller scoring and the reports built on it.

A seller is scored per period (calendar month or ISO week) on eight binary
signals of split packaging: many parcels per order, one item per parcel,
light and small parcels, cheap items, heavy use of the 3PL partner, many
parcels per rider and intra-region shipping.  The score (0-8) decides the
class: NORMAL, INVESTIGATE or HIGH CONFIDENCE FRAUD.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwatch.config import DEFAULT_CONFIG, Config
from parcelwatch.functions import day_range, money_avg, month_text, ratio, pct, week_start
from parcelwatch.operators import dominant_value, exact_quantiles, null_safe_join
from parcelwatch.plans.lines import current_parcels, scoped_lines, window_start
from parcelwatch.sources import latest_snapshot

LINE_COLUMNS = [
    "venture", "seller_id", "shop_account_name", "fulfillment_create_date", "tracking_number",
    "order_number", "line_item_id", "buyer_id", "paid_price", "exchange_rate", "delivery_partner_name",
    "seller_region_id", "shipping_region_id", "payment_method", "shipping_sub_region_name",
    "category_level2_name",
]


def _period_cols(period: str) -> list[Column]:
    ts = F.col("fulfillment_create_date")
    if period == "month":
        return [month_text(ts).alias("month")]
    if period == "week":
        ws = week_start(ts)
        return [
            F.year(F.date_add(ws, 3)).alias("iso_year"),
            F.weekofyear(ts).alias("iso_week"),
            ws.alias("week_start"),
        ]
    raise ValueError(f"unknown period {period!r}")


def period_keys(period: str) -> list[str]:
    return ["month"] if period == "month" else ["iso_year", "iso_week", "week_start"]


def scoring_lines(order_lines: DataFrame, start: dt.date, end: dt.date, cfg: Config, period: str) -> DataFrame:
    """Newest-snapshot lines of the studied markets, fulfilled, dated in [start, end].

    Exact repeated rows are removed on the columns the scoring reads, so a
    line delivered twice changes neither counts nor means.
    """
    lines = (
        latest_snapshot(order_lines)
        .where(F.col("venture").isin(*cfg.markets) & (F.col("is_fulfilled") == 1))
        .where(day_range("fulfillment_create_date", start, end))
        .select(*LINE_COLUMNS)
        .dropDuplicates()
    )
    return lines.select("*", *_period_cols(period))


def package_metrics(lines: DataFrame, cfg: Config, period: str, region_spread: bool = False) -> DataFrame:
    """Counts and ratios per (venture, seller, shop name, period) over paid lines.

    "Paid" is a condition inside each aggregate rather than a filter, so
    this branch reads exactly the same de-duplicated lines as the parcel
    metrics and Spark reuses one scan and one shuffle for both.  Groups
    without a paid line are dropped after the aggregation.
    """
    keys = ["venture", "seller_id", "shop_account_name", *period_keys(period)]
    paid = F.col("payment_method").isNotNull()

    def when_paid(c: Column, extra: Column | None = None) -> Column:
        return F.when(paid & extra if extra is not None else paid, c)

    tracking = F.col("tracking_number")
    m = lines.groupBy(*keys).agg(
        F.count(when_paid(F.lit(1))).alias("_paid_lines"),
        F.countDistinct(when_paid(tracking)).alias("total_packages"),
        F.countDistinct(when_paid(F.col("order_number"))).alias("total_orders"),
        F.countDistinct(when_paid(F.col("line_item_id"))).alias("total_items"),
        F.countDistinct(when_paid(F.col("buyer_id"))).alias("unique_buyers"),
        F.round(money_avg(when_paid(F.col("paid_price") * F.col("exchange_rate"))), 4).cast("double").alias(
            "avg_paid_price_usd"),
        F.countDistinct(when_paid(tracking, F.col("delivery_partner_name") == cfg.partner)).alias("partner_packages"),
        F.countDistinct(when_paid(tracking, F.col("seller_region_id") == F.col("shipping_region_id"))).alias(
            "intra_packages"),
    ).where(F.col("_paid_lines") > 0)
    m = m.select(
        *keys,
        "total_packages",
        "total_orders",
        "total_items",
        "unique_buyers",
        ratio(F.col("total_packages"), F.col("total_orders")).alias("packages_per_order"),
        ratio(F.col("total_items"), F.col("total_packages")).alias("items_per_package"),
        "avg_paid_price_usd",
        pct(F.col("partner_packages"), F.col("total_packages")).alias("partner_package_share_pct"),
        pct(F.col("intra_packages"), F.col("total_packages")).alias("intra_region_share_pct"),
    )
    if region_spread:
        per_region = lines.groupBy(*keys, "shipping_sub_region_name").agg(
            F.count(when_paid(F.lit(1))).alias("_n"), F.countDistinct(when_paid(tracking)).alias("_p")
        ).where(F.col("_n") > 0)
        spread = per_region.groupBy(*keys).agg(F.round(F.avg("_p"), 2).alias("avg_packages_per_region"))
        # Null-safe: a NULL shop name is a key value of its own.
        m = null_safe_join(m, spread, keys, "left")
    return m


def logistics_metrics(lines: DataFrame, parcels: DataFrame, period: str, by_venture: bool = False) -> DataFrame:
    """Physical parcel metrics per (seller, period), from lines joined to the current parcels.

    With ``by_venture`` the metrics are also split by market and use paid
    lines only; otherwise markets are mixed and payment is ignored.
    """
    p = current_parcels(parcels).select(
        "venture", F.col("order_reference_number").alias("order_number"), "tracking_number",
        "max_package_dimension_cm", "package_weight_kg", "last_mile_courier_id",
    )
    src = lines.where(F.col("payment_method").isNotNull()) if by_venture else lines
    # The parcel keys are never NULL, so a null-safe join matches the same rows; unlike a plain
    # equi-join it infers no IS NOT NULL filters below the de-duplication, which keeps this
    # branch identical to the package metrics' input and lets Spark reuse one scan and shuffle.
    joined = null_safe_join(src, p, ["venture", "order_number", "tracking_number"], "inner")
    keys = (["venture"] if by_venture else []) + ["seller_id", *period_keys(period)]
    return joined.groupBy(*keys).agg(
        F.round(F.avg("max_package_dimension_cm"), 2).alias("avg_max_dimension_cm"),
        F.round(money_avg(F.col("package_weight_kg")), 4).cast("double").alias("avg_package_weight_kg"),
        ratio(F.countDistinct("tracking_number"), F.countDistinct("last_mile_courier_id")).alias(
            "packages_per_courier"
        ),
    )


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def fraud_class(score: Column, cfg: Config) -> Column:
    """The class of a score."""
    return (F.when(score >= cfg.high_confidence_score, "HIGH CONFIDENCE FRAUD")
            .when(score >= cfg.investigate_score, "INVESTIGATE").otherwise("NORMAL"))


def add_signals(df: DataFrame, cfg: Config) -> DataFrame:
    """Eight 0/1 signals on the rounded metrics (NULL gives 0), the score and the class."""
    flags = {
        "flag_split_packaging": F.col("packages_per_order") > cfg.split_packages_per_order,
        "flag_no_consolidation": F.col("items_per_package") <= cfg.no_consolidation_items_per_package,
        "flag_low_weight": F.col("avg_package_weight_kg") < cfg.low_weight_kg,
        "flag_small_dimension": F.col("avg_max_dimension_cm").between(
            cfg.small_dimension_min_cm, cfg.small_dimension_max_cm
        ),
        "flag_below_arbitrage": F.col("avg_paid_price_usd") < cfg.arbitrage_price_usd,
        "flag_high_partner_share": F.col("partner_package_share_pct") > cfg.partner_share_pct,
        "flag_high_packages_per_courier": F.col("packages_per_courier") > cfg.packages_per_courier,
        "flag_geographic_concentration": F.col("intra_region_share_pct") > cfg.intra_region_share_pct,
    }
    out = df.select("*", *[_flag(c).alias(n) for n, c in flags.items()])
    score = sum((F.col(n) for n in flags), F.lit(0)).cast("int")
    out = out.withColumn("fraud_score", score)
    return out.withColumn("fraud_class", fraud_class(F.col("fraud_score"), cfg))


SCORE_COLUMNS = [
    "total_packages", "total_orders", "total_items", "unique_buyers", "packages_per_order",
    "items_per_package", "avg_paid_price_usd", "partner_package_share_pct", "intra_region_share_pct",
    "avg_max_dimension_cm", "avg_package_weight_kg", "packages_per_courier",
]
FLAG_COLUMNS = [
    "flag_split_packaging", "flag_no_consolidation", "flag_low_weight", "flag_small_dimension",
    "flag_below_arbitrage", "flag_high_partner_share", "flag_high_packages_per_courier",
    "flag_geographic_concentration",
]


def score_sellers(order_lines: DataFrame, parcels: DataFrame, start: dt.date, end: dt.date,
                  cfg: Config = DEFAULT_CONFIG, period: str = "month", by_venture: bool = False,
                  region_spread: bool = False) -> DataFrame:
    """Seller metrics, signals, score and class per (venture, seller, shop name, period)."""
    lines = scoring_lines(order_lines, start, end, cfg, period)
    pm = package_metrics(lines, cfg, period, region_spread)
    lm = logistics_metrics(lines, parcels, period, by_venture)
    join_keys = (["venture"] if by_venture else []) + ["seller_id", *period_keys(period)]
    # Null-safe for the same reason as the parcel join: the keys are never NULL, and no filter
    # is inferred into the parcel branch.
    scored = add_signals(null_safe_join(pm, lm, join_keys, "left"), cfg)
    keys = ["venture", "seller_id", "shop_account_name", *period_keys(period)]
    extra = ["avg_packages_per_region"] if region_spread else []
    return scored.select(*keys, *SCORE_COLUMNS, *extra, *FLAG_COLUMNS, "fraud_score", "fraud_class")


def seller_fraud_scores(order_lines: DataFrame, parcels: DataFrame, as_of: dt.date,
                        cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Monthly seller scores over the 91 days before ``as_of``."""
    return score_sellers(order_lines, parcels, window_start(as_of, cfg.base_days), as_of - dt.timedelta(days=1), cfg)


def seller_scores_by_venture(order_lines: DataFrame, parcels: DataFrame, as_of: dt.date,
                             cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Monthly scores whose parcel metrics are split by market and use paid lines only."""
    s = score_sellers(order_lines, parcels, window_start(as_of, cfg.base_days), as_of - dt.timedelta(days=1),
                      cfg, by_venture=True)
    return s.select("venture", "seller_id", "shop_account_name", "month", "total_packages",
                    "avg_max_dimension_cm", "avg_package_weight_kg", "packages_per_courier",
                    "fraud_score", "fraud_class")


def seller_weekly_monitor(order_lines: DataFrame, parcels: DataFrame, as_of: dt.date, weeks: int | None = None,
                          cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Seller scores per ISO week over the last ``weeks`` weeks, with parcels per sub-region."""
    weeks = cfg.monitor_weeks if weeks is None else weeks
    s = score_sellers(order_lines, parcels, as_of - dt.timedelta(days=7 * weeks), as_of - dt.timedelta(days=1),
                      cfg, period="week", region_spread=True)
    return s.select("venture", "seller_id", "shop_account_name", "iso_year", "iso_week", "week_start",
                    *SCORE_COLUMNS, "avg_packages_per_region", "fraud_score", "fraud_class")


def top_risk_sellers(scores: DataFrame, k: int = 100) -> DataFrame:
    """The k highest-risk seller-months: score, then parcels, then key order.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each task keeps
    its own top k, so only k rows per task travel; the rank is numbered on
    those k rows.
    """
    order = [F.col("fraud_score").desc(), F.col("total_packages").desc(), F.col("venture").asc(),
             F.col("seller_id").asc(), F.col("month").asc(), F.col("shop_account_name").asc()]
    top = scores.orderBy(*order).limit(k)
    from pyspark.sql import Window

    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "venture", "seller_id", "shop_account_name", "month", "total_packages", "fraud_score", "fraud_class",
    )


def flagged_seller_months(scores: DataFrame, min_score: int) -> DataFrame:
    return scores.where(F.col("fraud_score") >= min_score).select("venture", "seller_id", "month").distinct()


def flagged_sellers(scores: DataFrame, min_score: int) -> DataFrame:
    return scores.where(F.col("fraud_score") >= min_score).select("seller_id").distinct()


def flagged_shops(scores: DataFrame, seller_profiles: DataFrame, min_score: int) -> DataFrame:
    """Shop ids of sellers scoring at least ``min_score`` in some period."""
    return seller_profiles.join(flagged_sellers(scores, min_score), "seller_id", "left_semi").select(
        "seller_shop_id"
    ).where(F.col("seller_shop_id").isNotNull()).distinct()


def threshold_calibration(order_lines: DataFrame, parcels: DataFrame, as_of: dt.date, by: str = "category",
                          cfg: Config = DEFAULT_CONFIG, approx: bool = False) -> DataFrame:
    """Medians of packages per order and per courier by market and dominant category or sub-region.

    Each seller-month joins the group named on most of its paid lines.  The
    exact medians come from a value histogram (``exact_quantiles``); with
    ``approx`` they come from ``percentile_approx``, a mergeable sketch.
    """
    col = {"category": "category_level2_name", "region": "shipping_sub_region_name"}[by]
    start, end = window_start(as_of, cfg.base_days), as_of - dt.timedelta(days=1)
    lines = scoring_lines(order_lines, start, end, cfg, "month")
    keys = ["venture", "seller_id", "shop_account_name", "month"]
    group = dominant_value(lines, keys, col, "group_value", only=F.col("payment_method").isNotNull())
    scores = seller_fraud_scores(order_lines, parcels, as_of, cfg)
    rows = null_safe_join(scores, group, keys, "left").select(
        "venture", "group_value", "packages_per_order", "packages_per_courier"
    )
    gk, measures = ["venture", "group_value"], ["packages_per_order", "packages_per_courier"]
    if approx:
        return rows.groupBy(*gk).agg(F.count("*").alias("sellers"), *[
            F.percentile_approx(m, 0.5, 10000).cast("double").alias(f"median_{m}") for m in measures])
    # One histogram for both medians and, with a value that every row has, for the number of rows.
    value = lambda name, v: F.struct(F.lit(name).alias("measure"), v.cast("double").alias("value"))
    values = rows.select(*gk, F.inline(F.array(value("rows", F.lit(0)), *[value(m, F.col(m)) for m in measures])))
    found = exact_quantiles(values, gk, "measure", "value", {"median": 0.5})
    return found.groupBy(*gk).agg(F.max(F.when(F.col("measure") == "rows", F.col("n"))).alias("sellers"), *[
        F.max(F.when(F.col("measure") == m, F.col("median"))).alias(f"median_{m}") for m in measures])


def region_overlap_share(order_lines: DataFrame, scores: DataFrame, as_of: dt.date, min_score: int | None = None,
                         cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Share of flagged seller-months' orders shipped inside the seller's own region."""
    min_score = cfg.investigate_score if min_score is None else min_score
    start, end = window_start(as_of, cfg.base_days), as_of - dt.timedelta(days=1)
    lines = scoring_lines(order_lines, start, end, cfg, "month")
    # Null-safe semi join and "paid" as a condition keep the line input identical to the scoring's.
    flagged = null_safe_join(lines, flagged_seller_months(scores, min_score), ["venture", "seller_id", "month"],
                             "left_semi")
    paid = F.col("payment_method").isNotNull()
    agg = flagged.groupBy("venture", "month").agg(
        F.countDistinct(F.when(paid, F.col("order_number"))).alias("flagged_orders"),
        F.countDistinct(
            F.when(paid & (F.col("seller_region_id") == F.col("shipping_region_id")), F.col("order_number"))
        ).alias("overlap_orders"),
    ).where(F.col("flagged_orders") > 0)
    return agg.withColumn("overlap_share_pct", pct(F.col("overlap_orders"), F.col("flagged_orders")))


def new_seller_pattern_watch(scores: DataFrame, seller_profiles: DataFrame, as_of: dt.date,
                             new_days: int | None = None, min_score: int | None = None,
                             cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Sellers registered in the last ``new_days`` days already scoring at or above ``min_score``."""
    new_days = cfg.new_seller_days if new_days is None else new_days
    min_score = cfg.investigate_score if min_score is None else min_score
    hits = scores.where(F.col("fraud_score") >= min_score)
    # Several shop names of one seller-month collapse to the highest score.
    best = hits.groupBy("venture", "seller_id", "month").agg(
        F.max(F.struct("fraud_score", "total_packages", "fraud_class")).alias("_b")
    )
    prof = seller_profiles.where(
        day_range("registered_at", as_of - dt.timedelta(days=new_days), as_of - dt.timedelta(days=1))
    ).select("seller_id", "registered_at", "seller_type")
    return best.join(prof, "seller_id", "inner").select(
        "venture", "seller_id", "month",
        F.col("_b.fraud_score").alias("fraud_score"),
        F.col("_b.fraud_class").alias("fraud_class"),
        "registered_at", "seller_type",
        F.datediff(F.lit(as_of), F.to_date("registered_at")).cast("int").alias("days_since_registration"),
    )


def rider_package_concentration(order_lines: DataFrame, parcels: DataFrame, scores: DataFrame, as_of: dt.date,
                                min_score: int | None = None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Parcels per last-mile rider and month, and the share belonging to flagged sellers."""
    min_score = cfg.investigate_score if min_score is None else min_score
    lines = scoped_lines(order_lines, as_of, cfg.base_days, cfg, paid=False).select(
        "venture", "order_number", "tracking_number", "seller_id", month_text("fulfillment_create_date").alias("month")
    )
    p = latest_snapshot(parcels).select(
        "venture", F.col("order_reference_number").alias("order_number"), "tracking_number", "last_mile_courier_id"
    ).where(F.col("last_mile_courier_id").isNotNull())
    flagged = flagged_sellers(scores, min_score).withColumn("_flagged", F.lit(True))
    joined = lines.join(p, ["venture", "order_number", "tracking_number"], "inner").join(flagged, "seller_id", "left")
    agg = joined.groupBy("venture", "last_mile_courier_id", "month").agg(
        F.countDistinct("tracking_number").alias("packages"),
        F.countDistinct(F.when(F.col("_flagged"), F.col("tracking_number"))).alias("flagged_packages"),
        F.countDistinct("seller_id").alias("sellers"),
    )
    return agg.select(
        "venture", "last_mile_courier_id", "month", "packages", "flagged_packages",
        pct(F.col("flagged_packages"), F.col("packages")).alias("flagged_share_pct"), "sellers",
    )


def rider_seller_pairs(order_lines: DataFrame, parcels: DataFrame, scores: DataFrame, as_of: dt.date,
                       min_score: int | None = None, min_share_pct: float | None = None,
                       cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Flagged seller-months in which one last-mile rider carries at least ``min_share_pct`` of the parcels.

    Per (seller-month, rider) and per seller-month the parcels are exact
    distinct counts combined map-side, so a seller holding a large part of
    all parcels is never gathered in one task.  The test is exact on the
    counts (``pair x 100 >= seller x share``); the reported share is rounded.
    """
    min_score = cfg.investigate_score if min_score is None else min_score
    min_share = cfg.rider_pair_share_pct if min_share_pct is None else min_share_pct
    keys = ["venture", "month", "seller_id"]
    lines = scoped_lines(order_lines, as_of, cfg.base_days, cfg, paid=False).select(
        "venture", "order_number", "tracking_number", "seller_id", month_text("fulfillment_create_date").alias("month")
    )
    p = latest_snapshot(parcels).select(
        "venture", F.col("order_reference_number").alias("order_number"), "tracking_number", "last_mile_courier_id"
    )
    flagged = scores.where(F.col("fraud_score") >= min_score).groupBy(*keys).agg(
        F.max("fraud_score").alias("fraud_score")
    )
    carried = lines.join(flagged.select(*keys), keys, "left_semi").join(
        p, ["venture", "order_number", "tracking_number"], "left"
    )
    pair = carried.where(F.col("last_mile_courier_id").isNotNull()).groupBy(*keys, "last_mile_courier_id").agg(F.countDistinct("tracking_number").alias("pair_packages"))
    total = carried.groupBy(*keys).agg(
        F.countDistinct("tracking_number").alias("seller_packages"),
        F.countDistinct("last_mile_courier_id").alias("riders"),
    )
    out = pair.join(total, keys).where(F.col("pair_packages") * 100 >= F.col("seller_packages") * F.lit(min_share))
    return out.join(flagged, keys).select(
        *keys, "last_mile_courier_id", "pair_packages", "seller_packages", "riders",
        pct(F.col("pair_packages"), F.col("seller_packages")).alias("share_pct"), "fraud_score",
    )
