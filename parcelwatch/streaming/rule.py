"""The discount rule and its coverage dashboard on streams."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelwatch.config import DEFAULT_CONFIG, Config
from parcelwatch.functions import ts_lit
from parcelwatch.operators import dominant_value
from parcelwatch.plans import rule
from parcelwatch.session import read_if_exists
from parcelwatch.streaming.common import event_time


def decision_stream(orders: DataFrame, seller_profiles: DataFrame, cfg: Config = DEFAULT_CONFIG,
                    threshold_usd: float | None = None, min_cheap_items: int | None = None,
                    high_risk_region: str | None = None, redelivery_window: str = "1 day") -> DataFrame:
    """Decisions for a stream of complete orders (order-level rule inputs).

    An order delivered twice within ``redelivery_window`` of event time is
    decided once.  The seller type comes from the static profile table
    (stream-static join), so the same ``block_rule`` decides as in batch.
    """
    o = orders.drop("seller_type").withColumn("_ts", event_time("order_ts")).withWatermark("_ts", redelivery_window)
    o = o.dropDuplicatesWithinWatermark(["order_number"]).drop("_ts")
    profiles = seller_profiles.select("seller_id", "seller_type").dropDuplicates(["seller_id"])
    with_type = o.join(profiles, "seller_id", "left")
    return rule.apply_rule(with_type, cfg, threshold_usd, min_cheap_items, high_risk_region)


def coverage_batch_writer(log_path: str, coverage_path: str, commission_usd: float | None = None,
                          cfg: Config = DEFAULT_CONFIG):
    """A ``foreachBatch`` function keeping the daily rule coverage table current.

    Each micro-batch appends its decisions to a log partitioned by day,
    then recomputes the days it touched from that log with the batch
    ``rule_coverage_daily`` (which collapses decisions logged twice) and
    replaces just those day partitions.  Replaying a batch after a restart
    therefore leaves the same table.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark: SparkSession = batch.sparkSession
        clean = rule.rule_decision_log_clean(batch)
        if clean.isEmpty():
            return
        clean.write.mode("append").partitionBy("decision_day").parquet(log_path)
        days = [r[0] for r in clean.select("decision_day").distinct().collect()]
        log = spark.read.parquet(log_path).where(F.col("decision_day").isin(days))
        cov = rule.rule_coverage_daily(rule.rule_decision_log_clean(log.drop("decision_day", "reversed")),
                                       commission_usd, cfg)
        (cov.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("decision_day").parquet(coverage_path))

    return write


LINE_SCHEMA = ("order_number long, line_item_id string, fulfillment_create_date timestamp_ntz, buyer_id long, seller_id long, "
               "paid_price double, exchange_rate double, tracking_number string, shipping_sub_region_name string")
_LINE_COLUMNS = [column.split()[0] for column in LINE_SCHEMA.split(", ")]


def _lines_without_order(spark: SparkSession, number: int, now: dt.datetime | None = None) -> DataFrame:
    """So many lines that tell nothing but the time."""
    value = lambda name: ts_lit(now) if now and name == "fulfillment_create_date" else F.lit(None)
    return spark.range(number).select(*[value(name).cast(kind).alias(name) for name, kind in (column.split() for column in LINE_SCHEMA.split(", "))])


def rule_from_lines_writer(out_dir: str, seller_profiles: DataFrame, lateness: dt.timedelta = dt.timedelta(minutes=10),
                           remember: dt.timedelta = dt.timedelta(days=10), cfg: Config = DEFAULT_CONFIG,
                           threshold_usd: float | None = None, min_cheap_items: int | None = None,
                           high_risk_region: str | None = None):
    """A ``foreachBatch`` function deciding the orders that close with each micro-batch of lines, by the batch rule.

    An order closes once the stream has passed its last line by ``lateness``.  A
    line that comes later is late, however new it is itself, so no order is
    decided twice; exact repeats count once.  Lines of open orders wait in a
    table of two partitions, which the batches overwrite in turn; a line without
    an order keeps the stream's time there.  The numbers of closed orders are
    looked up for ``remember`` longer than ``lateness``, and lines older than that are late.

    The buyer type needs the buyer's first order so far: a table with one row per
    buyer, and another only if an earlier order closes after a later one.  Late
    lines are written beside the decisions, so their number is exact however
    long the stream runs.  All tables are written as partitions of a batch with
    dynamic overwrite, so a batch replayed after a restart rewrites the same rows.
    """
    threshold = cfg.rule_threshold_usd if threshold_usd is None else threshold_usd
    profiles = seller_profiles.select("seller_id", "seller_type").dropDuplicates(["seller_id"])
    time = F.col("fulfillment_create_date")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark: SparkSession = batch.sparkSession

        def store(rows: DataFrame, name: str, **partition: int) -> None:
            (column, value), = (partition or {"batch_id": batch_id}).items()
            (rows.withColumn(column, F.lit(value)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(f"{out_dir}/{name}"))

        def earlier(name: str, schema: str) -> DataFrame | None:
            found = read_if_exists(spark, f"{out_dir}/{name}", f"{schema}, batch_id int")
            return None if found is None else found.where(F.col("batch_id") < batch_id)

        waiting = read_if_exists(spark, f"{out_dir}/open_lines/turn={(batch_id + 1) % 2}", LINE_SCHEMA) if batch_id else None
        waiting = _lines_without_order(spark, 0) if waiting is None else waiting
        before = waiting.select(F.max(time)).first()[0]
        arrived = batch.select(*_LINE_COLUMNS)
        now = max((t for t in (before, arrived.select(F.max(time)).first()[0]) if t is not None), default=None)
        arrived = arrived.where("order_number is not null")
        if before is not None:
            oldest = ts_lit(before - lateness - remember)
            closed = earlier("closed_orders", "order_number long, last_line timestamp_ntz")
            if closed is not None:
                closed = closed.where(F.col("last_line") >= oldest).select("order_number", F.lit(True).alias("closed")).distinct()
                arrived = arrived.join(closed, "order_number", "left")
            else:
                arrived = arrived.withColumn("closed", F.lit(False))
            arrived = arrived.withColumn("late", F.coalesce("closed", F.lit(False)) | F.coalesce(time < oldest, F.lit(False)))
            store(arrived.where("late").select(*_LINE_COLUMNS), "late_lines")
            arrived = arrived.where("not late").select(*_LINE_COLUMNS)
        lines = arrived.unionByName(waiting.where("order_number is not null")).repartition("order_number").distinct()
        lines = lines.withColumn("last_line", F.max(time).over(Window.partitionBy("order_number"))).persist()
        try:
            is_open = F.coalesce(F.col("last_line") + F.lit(lateness) > ts_lit(now), F.lit(False)) if now else F.lit(False)
            store(lines.where(is_open).drop("last_line").unionByName(_lines_without_order(spark, 1, now)), "open_lines", turn=batch_id % 2)
            closing = lines.where(~is_open)
            if closing.isEmpty():
                return
            region = dominant_value(closing, ["order_number"], "shipping_sub_region_name", "shipping_region")
            orders = rule.order_summary(closing, threshold).join(region, "order_number", "left").persist()
            key = F.struct("order_ts", "order_number")
            first = orders.groupBy("buyer_id").agg(F.min(key).alias("first"))
            known = earlier("first_orders", _ddl(first))
            if known is not None:
                first = first.join(known.groupBy("buyer_id").agg(F.min("first").alias("known")), "buyer_id", "left")
            else:
                first = first.withColumn("known", F.lit(None).cast(first.schema["first"].dataType))
            typed = orders.join(first, "buyer_id", "left").withColumn(
                "buyer_type", F.when(key == F.least("first", "known"), F.lit(cfg.rule_new_buyer_label)).otherwise(F.lit(cfg.rule_repeat_buyer_label)))
            store(rule.apply_rule(typed.join(profiles, "seller_id", "left"), cfg, threshold_usd, min_cheap_items, high_risk_region), "decisions")
            store(first.where("known is null or first < known").select("buyer_id", "first"), "first_orders")
            store(closing.select("order_number", "last_line").distinct(), "closed_orders")
            orders.unpersist()
        finally:
            lines.unpersist()

    return write


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
