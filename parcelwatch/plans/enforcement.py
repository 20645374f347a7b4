"""Escalation, interception, watchlist and penalties for flagged sellers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelwatch.config import DEFAULT_CONFIG, Config
from parcelwatch.functions import day_range, parcel_stage, ratio
from parcelwatch.operators import streaks
from parcelwatch.plans.lines import current_lines, window_start
from parcelwatch.plans.sellers import flagged_sellers, fraud_class
from parcelwatch.session import read_if_exists, work_dir

HISTORY_COLUMNS = ["venture", "seller_id", "iso_year", "iso_week", "week_start", "total_packages", "fraud_score",
                   "fraud_class", "updated_as_of"]


def flagged_weeks(weekly: DataFrame, min_score: int) -> DataFrame:
    """(venture, seller, week_start, score) of weekly rows at or above ``min_score``."""
    return weekly.where(F.col("fraud_score") >= min_score).select("venture", "seller_id", "week_start", "fraud_score")


def consecutive_week_flags(weekly: DataFrame, min_score: int | None = None, k: int | None = None,
                           cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Runs of at least ``k`` consecutive flagged weeks per market and seller (any shop name)."""
    min_score = cfg.investigate_score if min_score is None else min_score
    k = cfg.streak_weeks if k is None else k
    s = streaks(flagged_weeks(weekly, min_score), ["venture", "seller_id"], "week_start", 7, "fraud_score")
    return s.where(F.col("length") >= k).select(
        "venture", "seller_id", "streak_start", "streak_end", F.col("length").alias("weeks"),
        F.col("max_value").cast("int").alias("max_score"),
    )


def last_full_week(as_of: dt.date) -> dt.date:
    """Monday of the latest ISO week that ended before ``as_of``."""
    return as_of - dt.timedelta(days=as_of.isoweekday() + 6)


def weekly_escalations(streaks_: DataFrame, enforcements: DataFrame, as_of: dt.date, watch_days: int | None = None,
                       cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Sellers whose streak of flagged weeks still runs, and whether one of their cases is being watched.

    ``streaks_`` is the result of ``consecutive_week_flags``.  A case is watched
    if some week of the streak starts after the day of enforcement and at most
    ``watch_days`` days after it; the latest such case is named.  The first week
    that starts after a day follows from the streak's start, so streaks meet a
    seller's cases, not weeks.
    """
    watch_days = cfg.watch_days if watch_days is None else watch_days
    week = F.lit(last_full_week(as_of))
    running = streaks_.where((F.col("streak_start") <= week) & (F.col("streak_end") >= week))
    cases = enforcements.select("case_id", "seller_id", "enforced_at", F.to_date("enforced_at").alias("day")).where(F.col("day") < F.lit(as_of)).distinct()
    weeks_before = F.greatest(F.lit(0), F.floor(F.datediff("day", "streak_start") / 7) + 1)
    next_week = F.date_add("streak_start", (weeks_before * 7).cast("int"))
    watched = (next_week <= F.col("streak_end")) & (F.datediff(next_week, F.col("day")) <= watch_days)
    found = running.join(cases, "seller_id").groupBy("venture", "seller_id").agg(
        F.count_distinct("case_id").alias("prior_cases"),
        F.max(F.when(watched, F.struct("enforced_at", "case_id"))).getField("case_id").alias("watch_case_id"))
    return running.join(found, ["venture", "seller_id"], "left").select(
        "venture", "seller_id", "streak_start", F.col("weeks").alias("streak_weeks"), "max_score", fraud_class(F.col("max_score"), cfg).alias("fraud_class"),
        F.coalesce("prior_cases", F.lit(0)).alias("prior_cases"), "watch_case_id", F.col("watch_case_id").isNotNull().alias("accelerated"))


def interception_candidates(order_lines: DataFrame, scores: DataFrame, as_of: dt.date,
                            min_score: int | None = None, commission_usd: float | None = None,
                            cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Parcels of flagged sellers with no delivered line: operations may still stop them."""
    min_score = cfg.investigate_score if min_score is None else min_score
    rate = cfg.commission_usd if commission_usd is None else commission_usd
    lines = current_lines(order_lines).where(
        (F.col("is_fulfilled") == 1)
        & day_range("fulfillment_create_date", window_start(as_of, cfg.base_days), as_of - dt.timedelta(days=1))
    ).join(flagged_sellers(scores, min_score), "seller_id", "left_semi")
    staged = lines.select("venture", "order_number", "tracking_number", "seller_id", parcel_stage().alias("stage"))
    per = staged.groupBy("venture", "order_number", "tracking_number").agg(
        F.min("seller_id").alias("seller_id"),
        F.max((F.col("stage") == "Delivered").cast("int")).alias("_delivered"),
        F.max((F.col("stage") == "Post-RTS Pre-Delivery").cast("int")).alias("_post"),
    )
    return per.where(F.col("_delivered") == 0).select(
        "venture", "order_number", "tracking_number", "seller_id",
        F.when(F.col("_post") == 1, "Post-RTS Pre-Delivery").otherwise("Pre-RTS").alias("stage"),
        F.lit(float(rate)).alias("saving_usd"),
    )


def watchlist_recurrence(enforcements: DataFrame, weekly: DataFrame, as_of: dt.date, min_score: int | None = None,
                         watch_days: int | None = None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per enforcement case: did a flagged week of the seller start inside the watch period?

    The range condition rides on an equi-join by seller; each seller has
    only its flagged weeks on the right side.
    """
    min_score = cfg.investigate_score if min_score is None else min_score
    watch_days = cfg.watch_days if watch_days is None else watch_days
    cases = enforcements.select("case_id", "seller_id", F.to_date("enforced_at").alias("watch_start")).distinct()
    cases = cases.withColumn("watch_end", F.date_add("watch_start", watch_days))
    weeks = flagged_weeks(weekly, min_score).select("seller_id", "week_start").distinct()
    hits = cases.join(weeks, "seller_id", "inner").where(
        (F.col("week_start") > F.col("watch_start")) & (F.col("week_start") <= F.col("watch_end"))
    ).groupBy("case_id").agg(F.min("week_start").alias("first_recurrence"))
    return cases.join(hits, "case_id", "left").select(
        "case_id", "seller_id", "watch_start", "watch_end",
        F.col("first_recurrence").isNotNull().alias("recurred"), "first_recurrence",
        (F.col("watch_end") > F.lit(as_of)).alias("watch_open"),
    )


def flag_clearance(weekly: DataFrame, as_of: dt.date, min_score: int | None = None, quiet_days: int | None = None,
                   cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Sellers whose last flagged week ended ``quiet_days`` ago or more can be unflagged."""
    min_score = cfg.investigate_score if min_score is None else min_score
    quiet_days = cfg.quiet_days if quiet_days is None else quiet_days
    last = flagged_weeks(weekly, min_score).groupBy("seller_id").agg(F.max("week_start").alias("last_flagged_week"))
    clear_on = F.date_add("last_flagged_week", 7 + quiet_days)
    return last.select("seller_id", "last_flagged_week", clear_on.alias("clear_on"),
                       (clear_on <= F.lit(as_of)).alias("cleared"))


def seller_penalty_base(order_lines: DataFrame, scores: DataFrame, window_start_day: dt.date,
                        window_end_day: dt.date, penalty_per_item_usd: float, commission_usd: float | None = None,
                        min_score: int | None = None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per flagged seller: items in split orders (penalty base) and commission paid in the window."""
    min_score = cfg.investigate_score if min_score is None else min_score
    rate = cfg.commission_usd if commission_usd is None else commission_usd
    lines = current_lines(order_lines).where(
        F.col("venture").isin(*cfg.markets) & (F.col("is_fulfilled") == 1)
        & day_range("fulfillment_create_date", window_start_day, window_end_day)
    ).join(flagged_sellers(scores, min_score), "seller_id", "left_semi").select(
        "venture", "seller_id", "order_number", "line_item_id", "tracking_number"
    )
    split = lines.groupBy("order_number").agg(F.countDistinct("tracking_number").alias("_parcels")).where(
        F.col("_parcels") > 1
    ).select("order_number", F.lit(True).alias("_split"))
    j = lines.join(split, "order_number", "left")
    agg = j.groupBy("venture", "seller_id").agg(
        F.countDistinct(F.when(F.col("_split"), F.col("line_item_id"))).alias("split_items"),
        F.countDistinct("tracking_number").alias("parcels"),
    )
    return agg.select(
        "venture", "seller_id", "split_items",
        (F.col("split_items") * F.lit(float(penalty_per_item_usd))).alias("penalty_usd"), "parcels",
        (F.col("parcels") * F.lit(float(rate))).alias("commission_paid_usd"),
    )


def enforcement_volume_effect(enforcements: DataFrame, order_lines: DataFrame, span_weeks: int = 8) -> DataFrame:
    """Weekly parcels of each enforced seller for ``span_weeks`` weeks before and after enforcement.

    Each line is placed in its case's 7-day span by date arithmetic, so the
    join is a plain equi-join on seller; every (case, offset) appears, with
    0 parcels when there are none.
    """
    cases = enforcements.select("case_id", "seller_id", F.to_date("enforced_at").alias("_start")).distinct()
    lines = current_lines(order_lines).where(F.col("is_fulfilled") == 1).select(
        "seller_id", F.to_date("fulfillment_create_date").alias("_day"), "tracking_number"
    )
    j = lines.join(cases, "seller_id", "inner").withColumn(
        "offset", F.floor(F.datediff("_day", "_start") / 7).cast("int")
    ).where((F.col("offset") >= -span_weeks) & (F.col("offset") < span_weeks))
    counts = j.groupBy("case_id", "offset").agg(F.countDistinct("tracking_number").alias("packages"))
    grid = cases.select("case_id", "seller_id", "_start",
                        F.explode(F.sequence(F.lit(-span_weeks), F.lit(span_weeks - 1))).alias("offset"))
    return grid.join(counts, ["case_id", "offset"], "left").select(
        "case_id", "seller_id", "offset", F.date_add("_start", F.col("offset") * 7).alias("week_start"),
        F.coalesce(F.col("packages"), F.lit(0)).alias("packages"),
    )


def enforcement_commission_saved(volume_effect: DataFrame, as_of: dt.date, commission_usd: float | None = None,
                                 cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Commission no longer paid after each enforcement, from its weekly before/after parcels.

    ``volume_effect`` is the result of ``enforcement_volume_effect``.  Only weeks
    that ended by ``as_of`` count, since a week yet to come has no parcels
    either.  The parcels avoided are these weeks after enforcement times the
    drop of the weekly mean, never below zero.
    """
    rate = cfg.commission_usd if commission_usd is None else commission_usd
    before = F.col("offset") < 0
    seen = volume_effect.where(F.date_add("week_start", 7) <= F.lit(as_of))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("packages"))), F.lit(0)).cast("long")
    per_case = seen.groupBy("case_id", "seller_id").agg(
        total(before).alias("packages_before"), total(~before).alias("packages_after"),
        F.count(F.when(before, 1)).alias("weeks_before"), F.count(F.when(~before, 1)).alias("weeks_after"))
    mean = lambda side: ratio(F.col(f"packages_{side}"), F.col(f"weeks_{side}"), None)
    avoided = F.greatest(F.lit(0.0), mean("before") * F.col("weeks_after") - F.col("packages_after"))
    return per_case.select(
        "case_id", "seller_id", "packages_before", "packages_after", "weeks_after", mean("before").alias("avg_weekly_before"),
        mean("after").alias("avg_weekly_after"), avoided.alias("parcels_avoided"), (avoided * F.lit(float(rate))).alias("commission_saved_usd"))


def weekly_history_rows(weekly: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per (venture, seller, ISO week): the shop-name row with the most parcels."""
    order = Window.partitionBy("venture", "seller_id", "iso_year", "iso_week").orderBy(
        F.col("total_packages").desc(), F.col("shop_account_name").asc()
    )
    best = weekly.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
    return best.select(*HISTORY_COLUMNS[:-1], F.lit(as_of).alias("updated_as_of"))


def merge_history(old: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert by (venture, seller, ISO year, ISO week): new rows replace, old-only rows stay."""
    keys = ["venture", "seller_id", "iso_year", "iso_week"]
    kept = old.select(*HISTORY_COLUMNS).join(new.select(*keys), keys, "left_anti")
    return kept.unionByName(new.select(*HISTORY_COLUMNS))


def history_schema() -> str:
    return ("venture string, seller_id bigint, iso_year int, iso_week int, week_start date, total_packages bigint, "
            "fraud_score int, fraud_class string, updated_as_of date")


def seller_flag_history_merge(spark: SparkSession, history_path: str, weekly: DataFrame, as_of: dt.date) -> DataFrame:
    """Merge one weekly run into the stored history table and return the table.

    Only the ISO weeks the run recomputed are rewritten (dynamic overwrite
    of ``week_start`` partitions).  The merged rows of those weeks are
    checkpointed first, so the write does not read the files it replaces;
    rerunning the same ``as_of`` rewrites the same rows.
    """
    work_dir(spark)  # the checkpoint below goes to the shared work folder
    new = weekly_history_rows(weekly, as_of).checkpoint()
    old = read_if_exists(spark, history_path, history_schema())
    if old is None:  # the first run
        old = spark.createDataFrame([], history_schema())
    touched = new.select("week_start").distinct()
    old_touched = old.join(touched, "week_start", "left_semi")
    merged = merge_history(old_touched, new).checkpoint()
    (merged.select(*HISTORY_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("week_start").parquet(history_path))
    return spark.read.schema(history_schema()).parquet(history_path).select(*HISTORY_COLUMNS)
