"""Buyer-device retention and repeat baskets in the high-risk sub-region.

Genuine buyers rarely order from the same device in the same small region
month after month (5-20 % retention); devices that keep coming back point
to accounts farmed by a seller.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwatch.config import DEFAULT_CONFIG, Config
from parcelwatch.functions import pct
from parcelwatch.plans.lines import partner_region_lines


def _month_index(c: Column) -> Column:
    return (F.year(c) * 12 + F.month(c) - 1).cast("int")


def _month_text(idx: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"))


def device_lines(order_lines: DataFrame, checkouts: DataFrame, as_of: dt.date, cfg: Config) -> DataFrame:
    """High-risk 3PL lines with the checkout device of the same buyer and order (NULL devices dropped).

    A redelivered checkout repeats its lines; callers count distinct values, so the
    checkout log isn't shuffled for a distinct of its own.
    """
    lines = partner_region_lines(order_lines, as_of, cfg.retention_days, cfg).select(
        "buyer_id", "order_number", "line_item_id", "sku_id",
        _month_index(F.col("fulfillment_create_date")).alias("m"),
    )
    c = checkouts.where(F.col("buyer_device_id").isNotNull()).select(
        F.col("buyer_account_id").alias("buyer_id"), F.col("order_id").alias("order_number"),
        F.col("buyer_device_id").alias("device"),
    )
    return lines.join(c, ["buyer_id", "order_number"], "inner")


def device_months(order_lines: DataFrame, checkouts: DataFrame, as_of: dt.date, cfg: Config) -> DataFrame:
    """Distinct (device, month index) with ``retained`` = the device is seen the next month.

    ``lead`` over the device's own distinct months replaces a self join;
    after the distinct, a device has at most one row per month, so even a
    device shared by very many orders is a handful of rows.
    """
    dm = device_lines(order_lines, checkouts, as_of, cfg).select("device", "m").distinct()
    nxt = F.lead("m").over(Window.partitionBy("device").orderBy("m"))
    return dm.withColumn("retained", F.coalesce(nxt == F.col("m") + 1, F.lit(False)))


def _label(share: Column, cfg: Config) -> Column:
    return (
        F.when(share > cfg.retention_investigate_pct, "HIGH RETENTION - INVESTIGATE")
        .when(share > cfg.retention_above_baseline_pct, "ABOVE BASELINE")
        .otherwise("NORMAL")
    )


def device_month_retention(order_lines: DataFrame, checkouts: DataFrame, as_of: dt.date,
                           cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per cohort month: devices, devices seen again next month, share and label.

    The last month of the window is marked incomplete: its next month is
    not observed yet.
    """
    dm = device_months(order_lines, checkouts, as_of, cfg)
    agg = dm.groupBy("m").agg(
        F.count(F.lit(1)).alias("devices_in_month"),
        F.count(F.when(F.col("retained"), 1)).alias("devices_retained"),
    )
    last = _month_index(F.lit(as_of - dt.timedelta(days=1)))
    share = pct(F.col("devices_retained"), F.col("devices_in_month"), None)
    return agg.select(
        _month_text(F.col("m")).alias("cohort_month"), "devices_in_month", "devices_retained",
        F.round(share, 2).alias("retention_pct"), _label(share, cfg).alias("retention_flag"),
        (F.col("m") != last).alias("is_complete"),
    )


def device_month_retention_as_written(order_lines: DataFrame, checkouts: DataFrame, as_of: dt.date,
                                      cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Retention grouped by (cohort month, next month or NULL), as the original report grouped it.

    Each row is therefore 100 % (next month present) or 0 % (absent).
    """
    dm = device_months(order_lines, checkouts, as_of, cfg)
    dm = dm.withColumn("n", F.when(F.col("retained"), F.col("m") + 1))
    agg = dm.groupBy("m", "n").agg(
        F.countDistinct("device").alias("devices_in_month_t"),
        F.countDistinct(F.when(F.col("n").isNotNull(), F.col("device"))).alias("devices_retained"),
    )
    share = pct(F.col("devices_retained"), F.col("devices_in_month_t"), None)
    return agg.select(
        _month_text(F.col("m")).alias("cohort_month"),
        F.when(F.col("n").isNotNull(), _month_text(F.col("n"))).alias("next_month"),
        "devices_in_month_t", "devices_retained",
        F.round(share, 2).alias("retention_pct"), _label(share, cfg).alias("retention_flag"),
    )


def repeat_baskets(order_lines: DataFrame, checkouts: DataFrame, as_of: dt.date,
                   cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per device, item and month: lines, orders, repeat of last month and run length in months."""
    dl = device_lines(order_lines, checkouts, as_of, cfg)
    per = dl.groupBy("device", "sku_id", "m").agg(
        F.countDistinct("line_item_id").alias("lines"),
        F.countDistinct("order_number").alias("orders"),
    )
    w = Window.partitionBy("device", "sku_id").orderBy("m")
    per = per.withColumn("_prev", F.lag("m").over(w)).withColumn("_rn", F.row_number().over(w))
    per = per.withColumn("_island", F.col("m") - F.col("_rn"))
    run = F.row_number().over(Window.partitionBy("device", "sku_id", "_island").orderBy("m"))
    return per.select(
        "device", "sku_id", _month_text(F.col("m")).alias("month"), "lines", "orders",
        F.coalesce(F.col("_prev") == F.col("m") - 1, F.lit(False)).alias("repeat_of_previous"),
        run.cast("int").alias("run_months"),
    )
