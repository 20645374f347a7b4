"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
it stays inside whole-stage code generation.  Rounding follows the decimal
text of the value, half up, which is what Spark's ``round`` does on doubles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelwatch.config import Config

__all__ = [
    "MONEY",
    "arbitrage_zone",
    "as_date",
    "date_lit",
    "day_range",
    "max_dimension",
    "money",
    "money_avg",
    "money_sum",
    "month_text",
    "parcel_stage",
    "pct",
    "price_bucket_label",
    "price_bucket_no",
    "ratio",
    "region_flag",
    "ts_lit",
    "usd",
    "week_start",
    "zone_no",
]

# Money is summed as a decimal so that totals do not depend on row order.
MONEY = "decimal(28,10)"


def date_lit(d: dt.date) -> Column:
    """A DATE literal."""
    return F.lit(d)


def ts_lit(d: dt.date | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal for midnight of ``d`` (or the given instant)."""
    if not isinstance(d, dt.datetime):
        d = dt.datetime(d.year, d.month, d.day)
    return F.expr(f"TIMESTAMP_NTZ '{d.isoformat(sep=' ')}'")


def as_date(d) -> dt.date:
    """Accept a date, a datetime or ISO / yyyymmdd text."""
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    s = str(d).strip()
    if len(s) == 8 and s.isdigit():
        return dt.date(int(s[:4]), int(s[4:6]), int(s[6:]))
    return dt.date.fromisoformat(s[:10])


def day_range(ts: str | Column, start: dt.date, end_inclusive: dt.date) -> Column:
    """``date(ts)`` in [start, end_inclusive], written on the raw timestamp.

    Comparing the raw column with literals lets Parquet skip row groups; a
    predicate on ``to_date(ts)`` or formatted text would not be pushed down.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= ts_lit(start)) & (c < ts_lit(end_inclusive + dt.timedelta(days=1)))


def month_text(ts: str | Column) -> Column:
    """'yyyy-MM' of a timestamp or date."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM")


def week_start(ts: str | Column) -> Column:
    """Monday of the ISO week holding ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("week", c).cast("date")


def usd(amount: str | Column, rate: str | Column = "exchange_rate") -> Column:
    """Local-currency amount converted to USD by multiplication."""
    a = F.col(amount) if isinstance(amount, str) else amount
    r = F.col(rate) if isinstance(rate, str) else rate
    return a * r


def money(c: Column) -> Column:
    return c.cast(MONEY)


def money_sum(c: Column) -> Column:
    """Order-independent sum of a double money column, returned as double."""
    return F.sum(money(c)).cast("double")


def money_avg(c: Column) -> Column:
    """Order-independent mean of a double money column (decimal, unrounded)."""
    return F.avg(money(c))


def ratio(num: Column, den: Column, digits: int | None = 2) -> Column:
    """num / den as double, NULL when den is 0 or NULL, rounded half up."""
    r = num.cast("double") / F.nullif(den.cast("double"), F.lit(0.0))
    return F.round(r, digits) if digits is not None else r


def pct(num: Column, den: Column, digits: int | None = 2) -> Column:
    """num x 100 / den as double, NULL when den is 0 or NULL, rounded half up.

    ``num * 100`` is exact and the division is correctly rounded, so a share
    that is exactly on a half rounds up like the decimal value would.
    """
    r = num.cast("double") * F.lit(100.0) / F.nullif(den.cast("double"), F.lit(0.0))
    return F.round(r, digits) if digits is not None else r


def max_dimension(h: str = "package_height", w: str = "package_width", l: str = "package_length") -> Column:
    """Largest parcel side by the comparison chain h, then w, else l.

    A comparison with NULL is not true, so a missing side falls through to
    ``l`` (which may itself be NULL).  This is deliberately not ``greatest``,
    which would skip NULLs.
    """
    hc, wc, lc = F.col(h).cast("bigint"), F.col(w).cast("bigint"), F.col(l).cast("bigint")
    return (
        F.when((hc >= wc) & (hc >= lc), hc)
        .when((wc >= hc) & (wc >= lc), wc)
        .otherwise(lc)
    )


def region_flag(seller_region: str = "seller_region_id", ship_region: str = "shipping_region_id") -> Column:
    """REGION_MATCH when the seller ships inside its own region; NULL sides mismatch."""
    return F.when(F.col(seller_region) == F.col(ship_region), "REGION_MATCH").otherwise("REGION_MISMATCH")


def parcel_stage(ready: str = "ready_to_ship_date", delivered: str = "delivery_date") -> Column:
    """Processing stage of a line from its ready-to-ship and delivery dates."""
    return (
        F.when(F.col(ready).isNull(), "Pre-RTS")
        .when(F.col(delivered).isNull(), "Post-RTS Pre-Delivery")
        .otherwise("Delivered")
    )


def price_bucket_no(price_usd: Column, cfg: Config) -> Column:
    """1..6 for the first upper edge the price is below, else 7 (also for NULL)."""
    expr = None
    for i, edge in enumerate(cfg.price_bucket_edges, start=1):
        cond = price_usd < F.lit(edge)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(cfg.price_bucket_edges) + 1)).cast("int")


def price_bucket_label(bucket_no: Column, cfg: Config) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in cfg.price_bucket_labels]), bucket_no)


def zone_no(ratio_col: Column, cfg: Config) -> Column:
    """1..3 when the ratio exceeds 3x, 2x, 1x; 4 otherwise (NULL included)."""
    expr = None
    for i, bound in enumerate(cfg.zone_lower_bounds, start=1):
        cond = ratio_col > F.lit(bound)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(cfg.zone_lower_bounds) + 1)).cast("int")


def arbitrage_zone(zone: Column, cfg: Config) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in cfg.zone_labels]), zone)
