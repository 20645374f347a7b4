"""Orders placed on a device of the very seller who sells them, found as checkouts and lines arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwatch.config import DEFAULT_CONFIG, Config
from parcelwatch.functions import as_date
from parcelwatch.plans.links import seller_device_set
from parcelwatch.streaming.common import event_time

MATCH_COLUMNS = ["order_number", "seller_id", "buyer_id", "device_fingerprint", "seller_shop_id"]


def weekly_device_sets(device_logins: DataFrame, seller_accounts: DataFrame, cfg: Config = DEFAULT_CONFIG) -> tuple[list[str], DataFrame]:
    """The dates of all user-to-shop snapshots, and the devices of each shop as of each of them."""
    dates = [row.ds for row in seller_accounts.select("ds").distinct().orderBy("ds").collect()]
    sets = None
    for ds in dates:
        found = seller_device_set(device_logins, seller_accounts, as_date(ds), cfg)
        found = found.select(F.lit(ds).alias("bizdate"), "seller_shop_id", "device_fingerprint", "venture")
        sets = found if sets is None else sets.union(found)
    return dates, sets


def self_dealing_stream(checkouts: DataFrame, lines: DataFrame, seller_profiles: DataFrame, dates: list[str], device_sets: DataFrame,
                        apart: dt.timedelta = dt.timedelta(hours=24), late_days: int = 10) -> DataFrame:
    """Matches of a checkout with a line of its order whose shop used the same device.

    The two streams may run apart: whichever side comes first waits for the
    other.  A line is forgotten once no checkout can match it any more, which
    follows from the greatest distance in time and from how late a checkout may
    arrive.  The shop's devices are those of the last snapshot before the
    checkout arrived.  Repeated rows give repeated matches.
    """
    day = F.substring("ds", 1, 8)
    known = F.array_max(F.filter(F.array(*map(F.lit, dates)), lambda ds: ds < day))
    on_time = F.datediff(F.try_to_date(day, "yyyyMMdd"), F.to_date("created_at")) <= late_days
    c = checkouts.where(on_time & F.col("device_fingerprint").isNotNull()).select(
        "order_id", "buyer_account_id", "device_fingerprint", F.upper(F.trim("venture_code")).alias("venture"), known.alias("bizdate"),
        event_time("created_at").alias("checked_out")).withWatermark("checked_out", f"{late_days + 1} days")
    n = lines.select("order_number", "buyer_id", "seller_id", event_time("fulfillment_create_date").alias("created")).withWatermark("created", "1 day")
    span = F.expr(f"INTERVAL {int(apart.total_seconds())} SECONDS")
    near = (F.col("created") >= F.col("checked_out") - span) & (F.col("created") <= F.col("checked_out") + span)
    pairs = c.join(n, (F.col("order_id") == F.col("order_number")) & (F.col("buyer_account_id") == F.col("buyer_id")) & near)
    shops = seller_profiles.select("seller_id", "seller_shop_id").distinct()
    return pairs.join(shops, "seller_id").join(device_sets, ["bizdate", "seller_shop_id", "device_fingerprint", "venture"]).select(*MATCH_COLUMNS)
