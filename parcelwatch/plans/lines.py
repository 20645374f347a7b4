"""Line selections shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwatch.config import Config
from parcelwatch.functions import day_range, max_dimension
from parcelwatch.sources import in_markets, in_scope, latest_snapshot


def window_start(as_of: dt.date, days: int) -> dt.date:
    return as_of - dt.timedelta(days=days)


def current_lines(order_lines: DataFrame) -> DataFrame:
    """Lines of the newest snapshot."""
    return latest_snapshot(order_lines)


def scoped_lines(order_lines: DataFrame, as_of: dt.date, days: int, cfg: Config,
                 paid: bool = True, categories: bool = False) -> DataFrame:
    """Newest-snapshot lines of the studied markets, fulfilled, dated in [as_of-days, as_of-1].

    ``paid`` adds ``payment_method IS NOT NULL``; ``categories`` drops lines
    of internal categories and lines without a category.
    """
    cond = in_scope(cfg) if paid else (in_markets(cfg) & (F.col("is_fulfilled") == 1))
    cond = cond & day_range("fulfillment_create_date", window_start(as_of, days), as_of - dt.timedelta(days=1))
    if categories:
        cond = cond & F.col("category_level2_name").isNotNull() & ~F.col("category_level2_name").isin(
            *cfg.excluded_categories
        )
    return current_lines(order_lines).where(cond)


def partner_region_lines(order_lines: DataFrame, as_of: dt.date, days: int, cfg: Config) -> DataFrame:
    """Scoped paid lines of the 3PL partner in the high-risk sub-region."""
    return scoped_lines(order_lines, as_of, days, cfg).where(
        (F.col("delivery_partner_name") == cfg.partner) & (F.col("shipping_sub_region_name") == cfg.high_risk_region)
    )


def current_parcels(parcels: DataFrame, pinned: bool = True) -> DataFrame:
    """Parcel rows of the newest snapshot (all snapshots when not pinned), with the max side."""
    p = latest_snapshot(parcels) if pinned else parcels
    return p.withColumn("max_package_dimension_cm", max_dimension())
