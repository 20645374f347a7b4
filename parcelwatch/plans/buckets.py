"""Item-price buckets of the abused partner and sub-region."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelwatch.config import DEFAULT_CONFIG, Config
from parcelwatch.functions import money_avg, month_text, pct, price_bucket_label, price_bucket_no, usd
from parcelwatch.plans.lines import partner_region_lines


def price_bucket_share(order_lines: DataFrame, as_of: dt.date, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Monthly parcels per USD item-price bucket and the bucket's share of the month's parcels.

    A parcel with items in two buckets counts in both, and the share's
    denominator is the sum over buckets of the month and region (markets
    merged), taken with a window over the aggregated rows (at most seven
    per month and region).
    """
    lines = partner_region_lines(order_lines, as_of, cfg.trend_days, cfg).select(
        month_text("fulfillment_create_date").alias("month"),
        F.col("shipping_sub_region_name").alias("delivery_region"),
        usd("paid_price").alias("_p"), "tracking_number", "order_number", "seller_id",
    )
    lines = lines.withColumn("bucket_no", price_bucket_no(F.col("_p"), cfg))
    agg = lines.groupBy("month", "delivery_region", "bucket_no").agg(
        F.countDistinct("tracking_number").alias("package_count"),
        F.countDistinct("order_number").alias("order_count"),
        F.countDistinct("seller_id").alias("seller_count"),
        F.round(money_avg(F.col("_p")), 4).cast("double").alias("avg_item_price_usd"),
    )
    month_total = F.sum("package_count").over(Window.partitionBy("month", "delivery_region"))
    return agg.select(
        "month", "delivery_region", "bucket_no",
        price_bucket_label(F.col("bucket_no"), cfg).alias("price_bucket"),
        "package_count", "order_count", "seller_count", "avg_item_price_usd",
        pct(F.col("package_count"), month_total).alias("pct_of_total_packages"),
    )
