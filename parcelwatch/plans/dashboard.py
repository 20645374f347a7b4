"""The weekly refresh of the monitoring dashboard's datasets."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwatch.sources import DatedStore

#: The column that tells the time of a dataset's rows.
PERIODS = {"daily_parcel_trend": "day", "seller_weekly_monitor": "week_start", "rule_coverage_daily": "decision_day"}


def refresh(store: DatedStore, datasets: Mapping[str, DataFrame], as_of: dt.date, drop_pct: float = 50.0) -> DataFrame:
    """Publish all datasets of one date together and compare their row counts with the run before.

    Returns one row per dataset.  A run that fails publishes none of them, and a
    repeated one replaces the datasets of its own date only.
    """
    ds = as_of.strftime("%Y%m%d")
    store.publish(ds, datasets)
    reports = []
    for name, rows in datasets.items():
        runs = store.partitions(name).where(F.col("ds") <= ds).groupBy("ds").agg(F.sum("row_count").alias("rows"))
        count, previous = (runs.where(c).agg(F.max_by("rows", "ds")).scalar() for c in (F.col("ds") == ds, F.col("ds") < ds))
        period = F.max(PERIODS[name]).cast("date") if name in PERIODS else F.max(F.lit(None).cast("date"))
        reports.append(store.read(name, rows.schema, [ds]).agg(period.alias("latest_period")).select(
            F.lit(name).alias("dataset"), F.lit(as_of).alias("as_of"), F.coalesce(count, F.lit(0)).alias("row_count"),
            F.coalesce(previous, F.lit(0)).alias("previous_count"), "latest_period"))
    report = reports[0]
    for other in reports[1:]:
        report = report.union(other)
    falling = F.col("row_count") < F.col("previous_count") * (1 - drop_pct / 100)
    return report.withColumn("status", F.when(F.col("row_count") == 0, "EMPTY").when(falling, "DROP").otherwise("OK"))
