"""The shipping-discount blocking rule: order features, decisions, shadow runs and coverage.

The rule blocks the shipping discount of an order whose items are cheap on
average, with many cheap items, placed by a new buyer with a seller that is
neither Flagship nor Certified, shipping into the high-risk sub-region.
The same column expression decides batch and streaming orders.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelwatch.config import DEFAULT_CONFIG, Config
from parcelwatch.functions import MONEY, pct, ts_lit, usd
from parcelwatch.operators import dominant_value, newest_per_key
from parcelwatch.plans.lines import current_lines

DECISION_COLUMNS = ["order_number", "order_ts", "buyer_id", "seller_id", "packages", "block_shipping_discount",
                    "seller_type_missing"]


def order_summary(lines: DataFrame, threshold_usd: float | Sequence[float]) -> DataFrame:
    """Per order: first line time, buyer, seller, mean USD item price, cheap items, parcels.

    ``threshold_usd`` may be a list; ``items_below_threshold`` is then an
    array with one count per threshold, all counted in one pass.
    """
    price = usd("paid_price")
    many = not isinstance(threshold_usd, (int, float))
    if many:
        cheap = F.array(*[F.count(F.when(price < F.lit(float(t)), 1)) for t in threshold_usd])
    else:
        cheap = F.count(F.when(price < F.lit(float(threshold_usd)), 1))
    return lines.groupBy("order_number").agg(
        F.min("fulfillment_create_date").alias("order_ts"),
        F.min("buyer_id").alias("buyer_id"),
        F.min("seller_id").alias("seller_id"),
        F.avg(price.cast(MONEY)).cast("double").alias("average_item_price_usd"),
        cheap.alias("items_below_threshold"),
        F.countDistinct("tracking_number").alias("packages"),
    )


def buyer_type(orders: DataFrame, cfg: Config) -> DataFrame:
    """'New Buyer' for each buyer's first order by (order_ts, order_number), else 'Repeat Buyer'.

    The first order per buyer is an aggregate (``min`` of a struct), which
    Spark combines map-side, so a buyer with very many orders is never
    sorted in one task.
    """
    first = orders.groupBy("buyer_id").agg(F.min(F.struct("order_ts", "order_number")).alias("_first"))
    j = orders.join(first, "buyer_id", "left")
    is_first = (F.col("_first.order_ts") == F.col("order_ts")) & (F.col("_first.order_number") == F.col("order_number"))
    return j.withColumn(
        "buyer_type", F.when(is_first, F.lit(cfg.rule_new_buyer_label)).otherwise(F.lit(cfg.rule_repeat_buyer_label))
    ).drop("_first")


def rule_lines(order_lines: DataFrame) -> DataFrame:
    cols = ["order_number", "line_item_id", "fulfillment_create_date", "buyer_id", "seller_id", "paid_price",
            "exchange_rate", "tracking_number", "shipping_sub_region_name"]
    return current_lines(order_lines).select(*cols).dropDuplicates()


def order_rule_features(order_lines: DataFrame, checkouts: DataFrame, seller_profiles: DataFrame,
                        threshold_usd: float | Sequence[float] | None = None,
                        cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Order-level rule inputs for every order of the current snapshot (all markets and statuses)."""
    threshold_usd = cfg.rule_threshold_usd if threshold_usd is None else threshold_usd
    lines = rule_lines(order_lines)
    orders = order_summary(lines, threshold_usd)
    region = dominant_value(lines, ["order_number"], "shipping_sub_region_name", "shipping_region")
    profiles = seller_profiles.select("seller_id", "seller_type").dropDuplicates(["seller_id"])
    has = checkouts.select(F.col("order_id").alias("order_number")).distinct().withColumn("has_checkout", F.lit(True))
    out = (
        buyer_type(orders, cfg)
        .join(region, "order_number", "left")
        .join(profiles, "seller_id", "left")
        .join(has, "order_number", "left")
    )
    return out.select(
        "order_number", "order_ts", "buyer_id", "seller_id", "average_item_price_usd", "items_below_threshold",
        "packages", "shipping_region", "buyer_type", "seller_type",
        F.coalesce(F.col("has_checkout"), F.lit(False)).alias("has_checkout"),
    )


def block_rule(cfg: Config = DEFAULT_CONFIG, threshold_usd: Column | float | None = None,
               min_cheap_items: Column | int | None = None, high_risk_region: str | None = None,
               cheap_col: str = "items_below_threshold") -> Column:
    """True exactly when every condition of the rule holds; any NULL input gives False."""
    thr = F.lit(cfg.rule_threshold_usd if threshold_usd is None else threshold_usd) \
        if not isinstance(threshold_usd, Column) else threshold_usd
    mn = F.lit(cfg.rule_min_cheap_items if min_cheap_items is None else min_cheap_items) \
        if not isinstance(min_cheap_items, Column) else min_cheap_items
    region = cfg.high_risk_region if high_risk_region is None else high_risk_region
    cond = (
        (F.col("average_item_price_usd") < thr)
        & (F.col(cheap_col) > mn)
        & (F.col("buyer_type") == cfg.rule_new_buyer_label)
        & F.col("seller_type").isNotNull()
        & ~F.col("seller_type").isin(*cfg.rule_exempt_seller_types)
        & (F.col("shipping_region") == region)
    )
    return F.coalesce(cond, F.lit(False))


def apply_rule(features: DataFrame, cfg: Config = DEFAULT_CONFIG, threshold_usd: float | None = None,
               min_cheap_items: int | None = None, high_risk_region: str | None = None) -> DataFrame:
    """Decisions for order features (batch or stream): one row in, one decision out."""
    return features.select(
        "order_number", "order_ts", "buyer_id", "seller_id", "packages",
        block_rule(cfg, threshold_usd, min_cheap_items, high_risk_region).alias("block_shipping_discount"),
        F.col("seller_type").isNull().alias("seller_type_missing"),
    )


def discount_rule_decisions(order_lines: DataFrame, checkouts: DataFrame, seller_profiles: DataFrame,
                            cfg: Config = DEFAULT_CONFIG, threshold_usd: float | None = None,
                            min_cheap_items: int | None = None, high_risk_region: str | None = None) -> DataFrame:
    features = order_rule_features(order_lines, checkouts, seller_profiles, threshold_usd, cfg)
    return apply_rule(features, cfg, threshold_usd, min_cheap_items, high_risk_region)


def latest_order_labels(order_labels: DataFrame) -> DataFrame:
    """One label per order: newest ``labeled_at`` wins, an abusive label wins a tie."""
    newest = newest_per_key(order_labels.select("order_number", "labeled_at", "is_abusive", "label_source"),
                            ["order_number"], ["labeled_at", "is_abusive"])
    stats = order_labels.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("label_count"),
        (F.min("is_abusive") != F.max("is_abusive")).alias("conflicting"),
    )
    return newest.join(stats, "order_number").select(
        "order_number", "is_abusive", "label_source", "labeled_at", "label_count", "conflicting"
    )


def _confusion() -> list[Column]:
    b, a = F.col("block_shipping_discount"), F.col("is_abusive") == 1
    return [
        F.count(F.lit(1)).alias("labelled_orders"),
        F.count(F.when(b & a, 1)).alias("true_blocks"),
        F.count(F.when(b & ~a, 1)).alias("false_blocks"),
        F.count(F.when(~b & a, 1)).alias("missed"),
        F.count(F.when(~b & ~a, 1)).alias("true_passes"),
    ]


def _rates(df: DataFrame) -> DataFrame:
    tb, fb, mi, tp = (F.col(c) for c in ("true_blocks", "false_blocks", "missed", "true_passes"))
    return df.withColumn("recall_pct", pct(tb, tb + mi)) \
        .withColumn("false_positive_pct", pct(fb, tb + fb)) \
        .withColumn("genuine_block_pct", pct(fb, fb + tp))


def rule_shadow_run(decisions: DataFrame, labels: DataFrame, from_ts: dt.datetime | None = None,
                    to_ts: dt.datetime | None = None) -> DataFrame:
    """Confusion counts and rates of the rule on labelled orders with order_ts in [from_ts, to_ts)."""
    d = decisions
    if from_ts is not None:
        d = d.where(F.col("order_ts") >= ts_lit(from_ts))
    if to_ts is not None:
        d = d.where(F.col("order_ts") < ts_lit(to_ts))
    j = d.join(labels.select("order_number", "is_abusive"), "order_number", "inner")
    return _rates(j.agg(*_confusion()))


def rule_threshold_sweep(order_lines: DataFrame, checkouts: DataFrame, seller_profiles: DataFrame,
                         order_labels: DataFrame, thresholds: Sequence[float], min_items: Sequence[int],
                         cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """The shadow run for every (threshold, minimum cheap items) pair of two parameter lists.

    Cheap-item counts for all thresholds come from one pass over the lines;
    each labelled order is then evaluated once per pair of the grid.
    """
    ts = sorted(set(float(t) for t in thresholds))
    ms = sorted(set(int(m) for m in min_items))
    spark: SparkSession = order_lines.sparkSession
    features = order_rule_features(order_lines, checkouts, seller_profiles, ts, cfg)
    labelled = features.join(latest_order_labels(order_labels).select("order_number", "is_abusive"),
                             "order_number", "inner")
    grid = F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(t).alias("threshold_usd"), F.lit(m).alias("min_cheap_items"))
        for i, t in enumerate(ts) for m in ms
    ]))
    g = labelled.select("*", grid.alias("_g")).select(
        "*", F.col("_g.threshold_usd").alias("threshold_usd"), F.col("_g.min_cheap_items").alias("min_cheap_items"),
        F.element_at("items_below_threshold", F.col("_g.i") + 1).alias("_cheap"),
    )
    g = g.withColumn("block_shipping_discount",
                     block_rule(cfg, F.col("threshold_usd"), F.col("min_cheap_items"), cheap_col="_cheap"))
    counts = g.groupBy("threshold_usd", "min_cheap_items").agg(*_confusion())
    pairs = spark.createDataFrame(
        [(t, m) for t in ts for m in ms],
        T.StructType([T.StructField("threshold_usd", T.DoubleType()), T.StructField("min_cheap_items", T.IntegerType())]),
    )
    out = pairs.join(counts, ["threshold_usd", "min_cheap_items"], "left").fillna(
        0, ["labelled_orders", "true_blocks", "false_blocks", "missed", "true_passes"]
    )
    return _rates(out)


def rule_decision_log_clean(rule_decisions: DataFrame) -> DataFrame:
    """The decision log with decisions logged twice collapsed, plus ``reversed`` and ``decision_day``."""
    d = rule_decisions.dropDuplicates(["decision_id"])
    return d.select(
        "decision_id", "order_number", "buyer_id", "seller_id", "decided_at",
        F.to_date("decided_at").alias("decision_day"), "rule_version", "blocked", "packages",
        F.col("reversed_at").isNotNull().alias("reversed"), "reversed_at",
    )


def rule_coverage_daily(clean: DataFrame, commission_usd: float | None = None,
                        cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per day: orders blocked, buyers affected, parcels blocked, saving and reversal rate."""
    rate = cfg.commission_usd if commission_usd is None else commission_usd
    b = clean.where(F.col("blocked"))
    agg = b.groupBy("decision_day").agg(
        F.countDistinct("order_number").alias("orders_blocked"),
        F.countDistinct("buyer_id").alias("buyers_affected"),
        F.sum("packages").cast("long").alias("packages_blocked"),
        F.count(F.when(F.col("reversed"), 1)).alias("reversed_blocks"),
        F.count(F.lit(1)).alias("_decisions"),
    )
    return agg.select(
        "decision_day", "orders_blocked", "buyers_affected", "packages_blocked",
        (F.col("packages_blocked") * F.lit(float(rate))).alias("estimated_saving_usd"),
        "reversed_blocks", pct(F.col("reversed_blocks"), F.col("_decisions")).alias("false_positive_pct"),
    )


def rule_engine_audit(decisions: DataFrame, log: DataFrame, go_live: dt.date | None = None) -> DataFrame:
    """Agreeing, differing and missing decisions of the risk engine, per order day and rule version.

    ``decisions`` is what the rule says, ``log`` the engine's clean decision log;
    an order's newest entry there counts, on whatever day.  Without ``go_live``,
    the day of the log's first decision is taken; an empty log gives no rows.
    """
    start = log.select(F.min("decision_day")).scalar() if go_live is None else F.lit(go_live)
    orders = decisions.select("order_number", F.to_date("order_ts").alias("order_day"), F.col("block_shipping_discount").alias("rule")).where(F.col("order_day") >= start)
    newest = log.groupBy("order_number").agg(F.max(F.struct("decided_at", "decision_id", "rule_version", "blocked")).alias("engine"))
    both = orders.join(newest, "order_number", "left").select("order_day", "rule", F.col("engine.rule_version").alias("rule_version"), F.col("engine.blocked").alias("engine"))
    count = lambda condition: F.count(F.when(condition, 1))
    rule, engine = F.col("rule"), F.col("engine")
    out = both.groupBy("order_day", "rule_version").agg(
        F.count("*").alias("orders"), count(rule == engine).alias("agreed"), count(engine & ~rule).alias("engine_only"),
        count(rule & ~engine).alias("rule_only"), count(engine.isNull()).alias("undecided"))
    differing = F.col("engine_only") + F.col("rule_only")
    return out.withColumn("mismatch_pct", pct(differing, F.col("orders") - F.col("undecided"), None))
