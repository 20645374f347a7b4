"""Runnable jobs: each takes a Spark session and the folder holding the tables.

These are the entry points a scheduler or a notebook calls.  Each reads the
tables it needs from ``tables_dir`` (``<tables_dir>/<name>.parquet``), runs
one analysis and returns a DataFrame with the documented columns.  The as-of
date defaults to the date of the newest order-line snapshot, and the link
job's business date to the Monday of that week, so a run reproduces the
report as of the current snapshot.  Jobs that write tables (links, seller
history) write under the session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.config import DEFAULT_CONFIG, Config
from parcelwatch.functions import as_date
from parcelwatch.plans import anomalies, base, buckets, cases, dashboard, economics, enforcement, evidence, links, retention, review, rings, rule, sellers, trend
from parcelwatch.session import fresh_dir
from parcelwatch.sources import DatedStore, Tables, latest_snapshot_date


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def default_as_of(tables: Tables) -> dt.date:
    """The date of the newest order-line snapshot."""
    d = latest_snapshot_date(tables.order_lines)
    if d is None:
        raise ValueError("order_lines is empty: pass as_of explicitly")
    return d


def _as_of(tables: Tables, as_of) -> dt.date:
    return as_date(as_of) if as_of is not None else default_as_of(tables)


def default_bizdate(tables: Tables, as_of=None) -> dt.date:
    """Monday of the week holding the as-of date: the weekly link job's business date."""
    d = _as_of(tables, as_of)
    return d - dt.timedelta(days=d.weekday())


# ---------------------------------------------------------------- base dataset and data checks

def current_order_lines(spark, tables_dir, quarantine_path: str | None = None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """The valid lines of the newest snapshot; bad ones are stored in the quarantine, each with its reason."""
    good, bad = base.current_order_lines(_t(spark, tables_dir).order_lines, cfg)
    bad.write.parquet(quarantine_path or fresh_dir(spark, "order-lines-quarantine"))
    return good.select(*base.CURRENT_LINE_COLUMNS)


def current_order_lines_quarantine(spark, tables_dir, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    _good, bad = base.current_order_lines(_t(spark, tables_dir).order_lines, cfg)
    return bad


def base_order_dataset(spark, tables_dir, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    return base.base_order_dataset(t.order_lines, t.checkouts, t.subsidies, t.parcels, _as_of(t, as_of), cfg)


def parcel_stage_counts(spark, tables_dir, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    return base.parcel_stage_counts(t.order_lines, _as_of(t, as_of), cfg)


def region_match_share(spark, tables_dir, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    return base.region_match_share(t.order_lines, _as_of(t, as_of), cfg)


def subsidy_cost_by_month(spark, tables_dir, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    return base.subsidy_cost_by_month(t.order_lines, t.subsidies, _as_of(t, as_of), cfg)


def subsidy_match_coverage(spark, tables_dir, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    return base.subsidy_match_coverage(t.order_lines, t.subsidies, _as_of(t, as_of), cfg)


def checkout_order_coverage(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return base.checkout_order_coverage(t.order_lines, t.checkouts)


# ---------------------------------------------------------------- trends and dashboards

def regional_volume_trend(spark, tables_dir, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    return trend.regional_volume_trend(t.order_lines, _as_of(t, as_of), cfg)


def region_month_matrix(spark, tables_dir, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Parcels per sub-region (rows) and month (columns) over the trend window.

    The month list is derived from the window, so the pivot needs no extra
    pass over the data to find its columns.
    """
    t = _t(spark, tables_dir)
    a = _as_of(t, as_of)
    first = a - dt.timedelta(days=cfg.trend_days)
    months, y, m = [], first.year, first.month
    while (y, m) <= ((a - dt.timedelta(days=1)).year, (a - dt.timedelta(days=1)).month):
        months.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return trend.region_month_matrix(trend.regional_volume_trend(t.order_lines, a, cfg), months)


def leakage_estimate(spark, tables_dir, as_of=None, commission_usd=None, profit_shortfall_usd=None,
                     cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    tr = trend.regional_volume_trend(t.order_lines, _as_of(t, as_of), cfg)
    return trend.leakage_estimate(tr, commission_usd, profit_shortfall_usd, cfg)


def seller_leakage_estimate(spark, tables_dir, as_of=None, commission_usd=None,
                            cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    return trend.seller_leakage_estimate(t.order_lines, _as_of(t, as_of), commission_usd, cfg)


def daily_parcel_trend(spark, tables_dir, as_of=None, days=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    return trend.daily_parcel_trend(t.order_lines, _as_of(t, as_of), days, cfg)


def approx_daily_parcel_trend(spark, tables_dir, as_of=None, days=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    return trend.daily_parcel_trend(t.order_lines, _as_of(t, as_of), days, cfg, approx=True)


def partner_distribution(spark, tables_dir, as_of=None, days=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    return trend.partner_distribution(t.order_lines, _as_of(t, as_of), days, cfg)


def seller_concentration(spark, tables_dir, as_of=None, days=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    return trend.seller_concentration(t.order_lines, _as_of(t, as_of), days, cfg)


def price_bucket_share(spark, tables_dir, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    return buckets.price_bucket_share(t.order_lines, _as_of(t, as_of), cfg)


def dashboard_refresh(spark, tables_dir, as_of=None, runs: int = 2, store_path: str | None = None,
                      cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Build and publish the dashboard's datasets, all or none, and check their row counts.

    The last ``runs`` weekly dates up to as_of are run, so that a new store has
    something to compare with; a scheduled run on its own store needs one.
    """
    t = _t(spark, tables_dir)
    last = _as_of(t, as_of)
    store, report = DatedStore(spark, store_path or fresh_dir(spark, "dashboard")), None
    for week in reversed(range(runs)):
        day = last - dt.timedelta(days=7 * week)
        coverage = rule.rule_coverage_daily(rule.rule_decision_log_clean(t.rule_decisions), None, cfg)
        report = dashboard.refresh(store, {
            "daily_parcel_trend": trend.daily_parcel_trend(t.order_lines, day, None, cfg),
            "partner_distribution": trend.partner_distribution(t.order_lines, day, None, cfg),
            "seller_weekly_monitor": _weekly(t, day, None, cfg).orderBy(F.desc("fraud_score")),
            "rule_coverage_daily": coverage.where(F.col("decision_day") < F.lit(day)),
        }, day)
    return report


# ---------------------------------------------------------------- abnormal volumes

def anomaly_windows(spark, tables_dir, as_of=None, commission_usd=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    return anomalies.anomaly_windows(t.order_lines, _as_of(t, as_of), commission_usd, cfg)


def split_packaging_share(spark, tables_dir, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    return anomalies.split_packaging_share(t.order_lines, _as_of(t, as_of), cfg)


def volume_surge_drivers(spark, tables_dir, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    return anomalies.volume_surge_drivers(t.order_lines, _as_of(t, as_of), cfg)


def delivery_cost_trend(spark, tables_dir, as_of=None, commission_usd=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    return anomalies.delivery_cost_trend(t.order_lines, t.subsidies, _as_of(t, as_of), commission_usd, cfg)


# ---------------------------------------------------------------- devices

def device_month_retention(spark, tables_dir, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    return retention.device_month_retention(t.order_lines, t.checkouts, _as_of(t, as_of), cfg)


def device_month_retention_as_written(spark, tables_dir, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    return retention.device_month_retention_as_written(t.order_lines, t.checkouts, _as_of(t, as_of), cfg)


def repeat_baskets(spark, tables_dir, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    return retention.repeat_baskets(t.order_lines, t.checkouts, _as_of(t, as_of), cfg)


# ---------------------------------------------------------------- sellers

def _scores(t: Tables, as_of: dt.date, cfg: Config) -> DataFrame:
    return sellers.seller_fraud_scores(t.order_lines, t.parcels, as_of, cfg)


def seller_fraud_scores(spark, tables_dir, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    return _scores(t, _as_of(t, as_of), cfg)


def seller_scores_by_venture(spark, tables_dir, as_of=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    return sellers.seller_scores_by_venture(t.order_lines, t.parcels, _as_of(t, as_of), cfg)


def seller_weekly_monitor(spark, tables_dir, as_of=None, weeks=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    return sellers.seller_weekly_monitor(t.order_lines, t.parcels, _as_of(t, as_of), weeks, cfg)


def top_risk_sellers(spark, tables_dir, as_of=None, k: int = 100, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    return sellers.top_risk_sellers(_scores(t, _as_of(t, as_of), cfg), k)


def threshold_calibration(spark, tables_dir, as_of=None, by: str = "category",
                          cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    return sellers.threshold_calibration(t.order_lines, t.parcels, _as_of(t, as_of), by, cfg)


def approx_threshold_calibration(spark, tables_dir, as_of=None, by: str = "category",
                                 cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    return sellers.threshold_calibration(t.order_lines, t.parcels, _as_of(t, as_of), by, cfg, approx=True)


def region_overlap_share(spark, tables_dir, as_of=None, min_score=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    a = _as_of(t, as_of)
    return sellers.region_overlap_share(t.order_lines, _scores(t, a, cfg), a, min_score, cfg)


def new_seller_pattern_watch(spark, tables_dir, as_of=None, new_days=None, min_score=None,
                             cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    a = _as_of(t, as_of)
    return sellers.new_seller_pattern_watch(_scores(t, a, cfg), t.seller_profiles, a, new_days, min_score, cfg)


def rider_package_concentration(spark, tables_dir, as_of=None, min_score=None,
                                cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    a = _as_of(t, as_of)
    return sellers.rider_package_concentration(t.order_lines, t.parcels, _scores(t, a, cfg), a, min_score, cfg)



def rider_seller_pairs(spark, tables_dir, as_of=None, min_score=None, min_share_pct=None,
                       cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Riders carrying at least half (by default) of a flagged seller-month's parcels."""
    t = _t(spark, tables_dir)
    a = _as_of(t, as_of)
    return sellers.rider_seller_pairs(t.order_lines, t.parcels, _scores(t, a, cfg), a, min_score, min_share_pct, cfg)



def hub_package_concentration(spark, tables_dir, as_of=None, min_score=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    a = _as_of(t, as_of)
    return cases.hub_package_concentration(t.order_lines, t.parcels, _scores(t, a, cfg), a, min_score, cfg)


def seller_pattern_groups(spark, tables_dir, as_of=None, min_score=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    a = _as_of(t, as_of)
    return cases.seller_pattern_groups(t.order_lines, _scores(t, a, cfg), a, min_score, cfg)


def abusive_order_subsidies(spark, tables_dir, as_of=None, min_score=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    a = _as_of(t, as_of)
    return cases.abusive_order_subsidies(t.order_lines, _scores(t, a, cfg), t.subsidies, a, min_score, cfg)


def seller_case_files(spark, tables_dir, as_of=None, min_score=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """The case file of each flagged seller; links to buyers are those of the 30 days before as_of."""
    t = _t(spark, tables_dir)
    a = _as_of(t, as_of)
    linked = links.seller_buyer_link_summary(t.device_logins, t.seller_accounts, t.checkouts, a, cfg)
    leakage = trend.seller_leakage_estimate(t.order_lines, a, None, cfg)
    return cases.seller_case_files(_scores(t, a, cfg), leakage, t.seller_profiles, linked, t.enforcements, a, min_score, cfg)


def seller_evidence_lines(spark, tables_dir, as_of=None, min_score=None, out_path: str | None = None,
                          cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Store and return the order history of every flagged seller, in the order of sellers."""
    t = _t(spark, tables_dir)
    min_score = cfg.investigate_score if min_score is None else min_score
    flagged = sellers.flagged_sellers(_scores(t, _as_of(t, as_of), cfg), min_score)
    devices = evidence.seller_devices(t.device_logins, t.seller_accounts, t.seller_profiles)
    lines = evidence.seller_evidence_lines(t.order_lines, t.parcels, t.subsidies, t.checkouts, devices, flagged)
    return evidence.store_by_seller(lines, out_path or fresh_dir(spark, "evidence"))


def parcel_threshold_calibration(spark, tables_dir, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    return cases.parcel_threshold_calibration(t.order_lines, t.parcels, rule.latest_order_labels(t.order_labels), cfg)


# ---------------------------------------------------------------- parcels and economics

def parcel_max_dimension(spark, tables_dir) -> DataFrame:
    return economics.parcel_max_dimension(_t(spark, tables_dir).parcels)


ECONOMICS_COLUMNS = ["venture", "order_number", "tracking_number", "seller_id", "shop_account_name", "month",
                     "total_item_value_usd", "items_in_package", "avg_item_value_usd", "avg_weight_kg",
                     "avg_chargeable_weight_kg", "arbitrage_ratio", "arbitrage_zone"]


def parcel_commission_economics(spark, tables_dir, as_of=None, commission_usd=None,
                                cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    e = economics.parcel_commission_economics(t.order_lines, t.parcels, _as_of(t, as_of), commission_usd, cfg)
    return e.select(*ECONOMICS_COLUMNS)


def commission_zone_summary(spark, tables_dir, as_of=None, commission_usd=None,
                            cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    e = economics.parcel_commission_economics(t.order_lines, t.parcels, _as_of(t, as_of), commission_usd, cfg)
    return economics.commission_zone_summary(e, commission_usd, cfg)


def commission_economics_unpinned(spark, tables_dir, as_of=None, commission_usd=None,
                                  cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    e = economics.parcel_commission_economics(t.order_lines, t.parcels, _as_of(t, as_of), commission_usd, cfg,
                                              pinned=False)
    return economics.commission_zone_summary(e, commission_usd, cfg)


def minimum_price_effect(spark, tables_dir, as_of=None, thresholds_usd=None, commission_usd=None,
                         cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    return economics.minimum_price_effect(t.order_lines, _as_of(t, as_of), thresholds_usd, commission_usd, cfg)


# ---------------------------------------------------------------- enforcement

def _weekly(t: Tables, as_of: dt.date, weeks, cfg: Config) -> DataFrame:
    return sellers.seller_weekly_monitor(t.order_lines, t.parcels, as_of, weeks, cfg)


def consecutive_week_flags(spark, tables_dir, as_of=None, weeks=None, min_score=None, k=None,
                           cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    return enforcement.consecutive_week_flags(_weekly(t, _as_of(t, as_of), weeks, cfg), min_score, k, cfg)


def weekly_escalations(spark, tables_dir, as_of=None, weeks=None, min_score=None, k=None, watch_days=None,
                       cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """The weekly hand-over: sellers whose streak of flagged weeks still runs."""
    t = _t(spark, tables_dir)
    a = _as_of(t, as_of)
    running = enforcement.consecutive_week_flags(_weekly(t, a, weeks, cfg), min_score, k, cfg)
    return enforcement.weekly_escalations(running, t.enforcements, a, watch_days, cfg)


def interception_candidates(spark, tables_dir, as_of=None, min_score=None, commission_usd=None,
                            cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    a = _as_of(t, as_of)
    return enforcement.interception_candidates(t.order_lines, _scores(t, a, cfg), a, min_score, commission_usd, cfg)


def watchlist_recurrence(spark, tables_dir, as_of=None, weeks=None, min_score=None, watch_days=None,
                         cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    a = _as_of(t, as_of)
    return enforcement.watchlist_recurrence(t.enforcements, _weekly(t, a, weeks, cfg), a, min_score, watch_days, cfg)


def flag_clearance(spark, tables_dir, as_of=None, weeks=None, min_score=None, quiet_days=None,
                   cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    a = _as_of(t, as_of)
    return enforcement.flag_clearance(_weekly(t, a, weeks, cfg), a, min_score, quiet_days, cfg)


def seller_penalty_base(spark, tables_dir, as_of=None, window_start=None, window_end=None,
                        penalty_per_item_usd: float = 0.25, commission_usd=None, min_score=None,
                        cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Defaults: the abuse window is the scoring window (91 days before as_of)."""
    t = _t(spark, tables_dir)
    a = _as_of(t, as_of)
    ws = as_date(window_start) if window_start else a - dt.timedelta(days=cfg.base_days)
    we = as_date(window_end) if window_end else a - dt.timedelta(days=1)
    return enforcement.seller_penalty_base(t.order_lines, _scores(t, a, cfg), ws, we, penalty_per_item_usd,
                                           commission_usd, min_score, cfg)


def enforcement_volume_effect(spark, tables_dir, span_weeks: int = 8) -> DataFrame:
    t = _t(spark, tables_dir)
    return enforcement.enforcement_volume_effect(t.enforcements, t.order_lines, span_weeks)


def enforcement_commission_saved(spark, tables_dir, as_of=None, span_weeks: int = 8, commission_usd=None,
                                 cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per enforcement case: parcels and commission avoided in the full weeks since, against the weeks before."""
    effect = enforcement_volume_effect(spark, tables_dir, span_weeks)
    return enforcement.enforcement_commission_saved(effect, _as_of(_t(spark, tables_dir), as_of), commission_usd, cfg)


def seller_flag_history_merge(spark, tables_dir, as_of=None, runs: int = 2, history_path: str | None = None,
                              cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Run the weekly history merge for the last ``runs`` weekly run dates up to as_of.

    Without ``history_path`` the history starts empty in a fresh folder of
    the work folder; each run inserts new weeks and replaces recomputed ones.
    """
    t = _t(spark, tables_dir)
    a = _as_of(t, as_of)
    path = history_path or fresh_dir(spark, "seller-history")
    out = None
    for i in reversed(range(runs)):
        run_day = a - dt.timedelta(days=7 * i)
        out = enforcement.seller_flag_history_merge(spark, path, _weekly(t, run_day, None, cfg), run_day)
    return out


# ---------------------------------------------------------------- links

def seller_device_set(spark, tables_dir, bizdate=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    b = as_date(bizdate) if bizdate else default_bizdate(t)
    return links.seller_device_set(t.device_logins, t.seller_accounts, b, cfg)


def buyer_device_profile(spark, tables_dir, bizdate=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    b = as_date(bizdate) if bizdate else default_bizdate(t)
    return links.buyer_device_profile(t.checkouts, b, cfg)


def _edges(t: Tables, b: dt.date, cfg: Config) -> DataFrame:
    return links.seller_buyer_link_edges(t.device_logins, t.seller_accounts, t.checkouts, b, cfg)


def seller_buyer_link_etl(spark, tables_dir, bizdate=None, table_path: str | None = None,
                          cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Build and write one ``ds`` partition of the link table; return that partition as written."""
    t = _t(spark, tables_dir)
    b = as_date(bizdate) if bizdate else default_bizdate(t)
    path = table_path or fresh_dir(spark, "links")
    links.write_links(_edges(t, b, cfg), path, b)
    return links.read_links(spark, path, [b.strftime("%Y%m%d")])


def seller_buyer_links_as_written(spark, tables_dir, bizdate=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    b = as_date(bizdate) if bizdate else default_bizdate(t)
    return links.seller_buyer_links_as_written(t.device_logins, t.seller_accounts, t.checkouts, b, cfg)


def seller_buyer_link_summary(spark, tables_dir, bizdate=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    b = as_date(bizdate) if bizdate else default_bizdate(t)
    return links.seller_buyer_link_summary(t.device_logins, t.seller_accounts, t.checkouts, b, cfg)


def crowded_devices(spark, tables_dir, bizdate=None, cap=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    b = as_date(bizdate) if bizdate else default_bizdate(t)
    return links.crowded_devices(t.device_logins, t.seller_accounts, t.checkouts, b, cap, cfg)



def multi_shop_buyers(spark, tables_dir, bizdate=None, as_of=None, min_score=None, min_shops=None,
                      cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Buyers sharing devices with staff of two or more (by default) flagged shops in the link window."""
    t = _t(spark, tables_dir)
    a = _as_of(t, as_of)
    b = as_date(bizdate) if bizdate else default_bizdate(t, a)
    min_score = cfg.investigate_score if min_score is None else min_score
    shops = sellers.flagged_shops(_scores(t, a, cfg), t.seller_profiles, min_score)
    return links.multi_shop_buyers(t.device_logins, t.seller_accounts, t.checkouts, shops, b, min_shops, cfg)


def _newest_accounts(t: Tables) -> dt.date:
    return latest_snapshot_date(t.seller_accounts)


def coordinated_seller_rings(spark, tables_dir, bizdate=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Rings of shops as of the newest user-to-shop snapshot, or another date."""
    t = _t(spark, tables_dir)
    b = as_date(bizdate) if bizdate else _newest_accounts(t)
    return rings.coordinated_seller_rings(t.device_logins, t.seller_accounts, t.checkouts, b, cfg)


def sanctioned_seller_relatives(spark, tables_dir, bizdate=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Shops in one ring with a sanctioned one, as of the newest user-to-shop snapshot, or another date."""
    t = _t(spark, tables_dir)
    b = as_date(bizdate) if bizdate else _newest_accounts(t)
    found = rings.coordinated_seller_rings(t.device_logins, t.seller_accounts, t.checkouts, b, cfg)
    return rings.sanctioned_seller_relatives(found, t.seller_profiles, t.enforcements, b)


def _weekly_bizdates(t: Tables, bizdate, count: int) -> list[dt.date]:
    last = as_date(bizdate) if bizdate else default_bizdate(t)
    return [last - dt.timedelta(days=7 * i) for i in reversed(range(count))]


def link_load_validation(spark, tables_dir, bizdate=None, loads: int = 4, table_path: str | None = None,
                         drop_pct=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Load ``loads`` consecutive weekly partitions up to ``bizdate``, then validate every load."""
    t = _t(spark, tables_dir)
    path = table_path or fresh_dir(spark, "links")
    for b in _weekly_bizdates(t, bizdate, loads):
        links.write_links(_edges(t, b, cfg), path, b)
    return links.link_load_validation(links.link_partitions(spark, path), drop_pct, cfg)


def expired_link_partitions(spark, tables_dir, bizdate=None, loads: int = 4, table_path: str | None = None,
                            as_of=None, lifetime_days=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Load ``loads`` weekly partitions up to ``bizdate`` and list those past the lifetime at as_of."""
    t = _t(spark, tables_dir)
    path = table_path or fresh_dir(spark, "links")
    dates = _weekly_bizdates(t, bizdate, loads)
    for b in dates:
        links.write_links(_edges(t, b, cfg), path, b)
    a = as_date(as_of) if as_of else dates[-1]
    return links.expired_link_partitions(links.link_partitions(spark, path), a, lifetime_days, cfg)


def weekly_link_refresh(spark, tables_dir, bizdate=None, table_path: str | None = None, attempts: int = 3,
                        cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """The scheduled weekly run: build, write (retrying up to ``attempts`` times), validate, list expired.

    New edges are published once all are written, so an attempt that failed
    leaves the table as it was and the next attempt gives the same result.  Returns one row per market of the new partition.
    """
    t = _t(spark, tables_dir)
    b = as_date(bizdate) if bizdate else default_bizdate(t)
    path = table_path or fresh_dir(spark, "links")
    edges = _edges(t, b, cfg)
    for attempt in range(1, attempts + 1):
        try:
            links.write_links(edges, path, b)
            break
        except Exception:
            if attempt == attempts:
                raise
    table = links.link_partitions(spark, path)
    ds = b.strftime("%Y%m%d")
    checked = links.link_load_validation(table, None, cfg).where(F.col("ds") == ds)
    expired = links.expired_link_partitions(table, b, None, cfg).count()
    return checked.select("ds", "venture", "row_count", "status", F.lit(expired).cast("long").alias("expired"))


# ---------------------------------------------------------------- discount rule

def order_rule_features(spark, tables_dir, threshold_usd=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    return rule.order_rule_features(t.order_lines, t.checkouts, t.seller_profiles, threshold_usd, cfg)


def discount_rule_decisions(spark, tables_dir, threshold_usd=None, min_cheap_items=None, high_risk_region=None,
                            cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    return rule.discount_rule_decisions(t.order_lines, t.checkouts, t.seller_profiles, cfg, threshold_usd,
                                        min_cheap_items, high_risk_region)


def latest_order_labels(spark, tables_dir) -> DataFrame:
    return rule.latest_order_labels(_t(spark, tables_dir).order_labels)


def rule_shadow_run(spark, tables_dir, threshold_usd=None, min_cheap_items=None, high_risk_region=None,
                    from_ts=None, to_ts=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    d = rule.discount_rule_decisions(t.order_lines, t.checkouts, t.seller_profiles, cfg, threshold_usd,
                                     min_cheap_items, high_risk_region)
    return rule.rule_shadow_run(d, rule.latest_order_labels(t.order_labels), from_ts, to_ts)


def rule_threshold_sweep(spark, tables_dir, thresholds=(0.5, 1.0, 2.0), min_items=(2, 5, 10),
                         cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    return rule.rule_threshold_sweep(t.order_lines, t.checkouts, t.seller_profiles, t.order_labels,
                                     list(thresholds), list(min_items), cfg)


def rule_decision_log_clean(spark, tables_dir) -> DataFrame:
    return rule.rule_decision_log_clean(_t(spark, tables_dir).rule_decisions)


def rule_coverage_daily(spark, tables_dir, commission_usd=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    t = _t(spark, tables_dir)
    return rule.rule_coverage_daily(rule.rule_decision_log_clean(t.rule_decisions), commission_usd, cfg)


def rule_engine_audit(spark, tables_dir, go_live=None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """The engine's logged decisions against what the rule says about the same orders."""
    t = _t(spark, tables_dir)
    decisions = rule.discount_rule_decisions(t.order_lines, t.checkouts, t.seller_profiles, cfg)
    return rule.rule_engine_audit(decisions, rule.rule_decision_log_clean(t.rule_decisions), as_date(go_live) if go_live else None)


def order_review_queue(spark, tables_dir, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Orders without a label, the likeliest abuse first."""
    t = _t(spark, tables_dir)
    features = rule.order_rule_features(t.order_lines, t.checkouts, t.seller_profiles, None, cfg)
    return review.order_review_queue(review.order_evidence(features, t.order_lines, t.parcels, cfg), rule.latest_order_labels(t.order_labels))
