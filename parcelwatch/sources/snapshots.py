"""Snapshot and event-log access patterns.

* Snapshot tables (order_lines, subsidies, parcels) hold a full or partial
  copy per ``ds``; readers keep the newest ``ds``.  The newest value is a
  scalar subquery, which Spark pushes into the Parquet scan (and into
  partition pruning when the table is partitioned by ``ds``).
* Event logs (checkouts, device_logins) carry the arrival hour in ``ds``
  (``yyyymmddhh``); readers take a range on its first eight characters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwatch.config import Config


def latest_snapshot(df: DataFrame, col: str = "ds") -> DataFrame:
    """Rows of the greatest ``col`` value."""
    return df.where(F.col(col) == df.select(F.max(col)).scalar())


def latest_snapshot_date(df: DataFrame, col: str = "ds") -> dt.date | None:
    """Date of the newest snapshot (first eight characters of ``ds``).

    One small aggregate over a single column; used to default the as-of
    date of a run to the day the current snapshot was taken.
    """
    v = df.select(F.max(col)).first()[0]
    if v is None:
        return None
    s = str(v)[:8]
    return dt.date(int(s[:4]), int(s[4:6]), int(s[6:8]))


def ds_prefix_between(start: dt.date, end_inclusive: dt.date, col: str = "ds") -> Column:
    """First eight characters of ``ds`` between two dates (inclusive), as text.

    ``yyyymmdd`` text sorts like the date, so the range is written on the raw
    column: ``ds >= start`` and ``ds < day after end``, which Parquet and
    partition pruning can use.
    """
    lo = start.strftime("%Y%m%d")
    hi = (end_inclusive + dt.timedelta(days=1)).strftime("%Y%m%d")
    return (F.col(col) >= F.lit(lo)) & (F.col(col) < F.lit(hi))


def in_markets(cfg: Config, col: str = "venture") -> Column:
    """Venture exactly one of the studied market codes."""
    return F.col(col).isin(*cfg.markets)


def in_scope(cfg: Config) -> Column:
    """Studied market, fulfilled and paid: the common line filter of the jobs."""
    return in_markets(cfg) & (F.col("is_fulfilled") == 1) & F.col("payment_method").isNotNull()
