"""Session settings the jobs are tuned for, and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Settings the jobs assume; all are standard Spark SQL options.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "parcelwatch", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings (the web UI stays off).

    In local mode, shuffles have 8 partitions unless told otherwise; on a cluster
    the number is Spark's own or that of its configuration, and adaptive
    execution joins small ones.
    """
    b = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions or master.startswith("local"):
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions or 8)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and Spark runs in local mode, a fresh folder is
    created and registered; on a cluster an unset value is an error, since a
    machine-local folder would not be shared by the executors.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if d:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(d)
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="parcelwatch-")
    spark.conf.set("spark.checkpoint.dir", d)
    sc.setCheckpointDir(d)
    return d


def read_if_exists(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The Parquet table at a path, or None if there is none; any other fault is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused sub-folder of the work folder for one run; Spark creates it on first write."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
