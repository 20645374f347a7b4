"""Landing event logs continuously: validate, quarantine, drop redeliveries, partition by arrival hour.

Exact redeliveries carry the same arrival hour (``ds``), so each micro-batch
is compared with what has landed in the hours that it touches.  No row is too
late to land, a replayed batch adds nothing, and the stream keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelwatch.session import read_if_exists
from parcelwatch.sources import split_valid

CHECKOUT_COLUMNS = ["order_id", "ds", "created_at", "buyer_account_id", "buyer_device_id", "device_fingerprint",
                    "buyer_email", "ip_address", "shipping_phone_number", "venture", "venture_code"]
LOGIN_COLUMNS = ["user_id", "ds", "login_at", "venture_code", "device_fingerprint", "app_version"]


def _arrival_hour_ok() -> F.Column:
    ds = F.col("ds")
    return (F.length(ds) == 10) & ds.rlike("^[0-9]{10}$") & F.try_to_timestamp(ds, F.lit("yyyyMMddHH")).isNotNull()


def _split(stream: DataFrame, required: list[str]) -> tuple[DataFrame, DataFrame]:
    rules = [(f"{c} is null", F.col(c).isNull()) for c in required]
    rules.append(("ds is not a yyyymmddhh hour", ~F.coalesce(_arrival_hour_ok(), F.lit(False))))
    return split_valid(stream, rules)


def checkout_ingest(stream: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(landed rows, quarantined rows) of a checkout event stream.

    Landed rows get ``arrival_date`` (date of the arrival hour) and ``late``
    (arrived more than one day after ``created_at``).
    """
    good, bad = _split(stream.select(*CHECKOUT_COLUMNS), ["order_id", "buyer_account_id", "created_at"])
    arrival = F.to_date(F.substring("ds", 1, 8), "yyyyMMdd")
    landed = good.withColumn("arrival_date", arrival).withColumn(
        "late", arrival > F.date_add(F.to_date("created_at"), 1)
    )
    return landed, bad


def login_ingest(stream: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(landed rows, quarantined rows) of an app login stream; ``venture`` is the folded market code."""
    good, bad = _split(stream.select(*LOGIN_COLUMNS), ["user_id", "login_at"])
    landed = good.withColumn("venture", F.upper(F.trim(F.col("venture_code"))))
    return landed, bad


def landing_writer(table_path: str):
    """A ``foreachBatch`` function that appends the rows of a micro-batch which haven't landed yet.

    The rows of an hour are brought together first, so that each hour gets one
    file and not one from every task; only a very large hour is split.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        landed = read_if_exists(batch.sparkSession, table_path, batch.schema)
        if landed is not None:
            # A batch touches few hours; as literals they leave all other partitions unread.
            hours = [row.ds for row in batch.select("ds").distinct().collect()]
            batch = batch.subtract(landed.where(F.col("ds").isin(hours)).select(batch.columns))
        batch.distinct().hint("rebalance", "ds").write.mode("append").partitionBy("ds").parquet(table_path)

    return land


def start_ingest(landed: DataFrame, bad: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                 available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the two queries: the table partitioned by ``ds``, and the quarantine."""
    def start(writer, name):
        writer = writer.option("checkpointLocation", f"{checkpoint}/{name}").outputMode("append")
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()

    quarantine = bad.writeStream.format("parquet").option("path", quarantine_path)
    return start(landed.writeStream.foreachBatch(landing_writer(table_path)), "landed"), start(quarantine, "quarantine")
