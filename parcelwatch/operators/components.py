"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwatch.session import fresh_dir


def connected_components(links: DataFrame, one: str, other: str) -> DataFrame:
    """(node, component) of every node on a link, the component being its least node.

    In turns, every node hands its greater neighbours, and then its smaller ones,
    to the least node it knows, until each component is a star around its least
    node.  That takes about the logarithm of the longest chain in rounds, never its
    length.  Each round is written to the shared work folder, so a lost executor
    costs one round.  Links with a NULL end are left out.
    """
    spark = links.sparkSession

    def kept(rows: DataFrame) -> DataFrame:
        rows.write.parquet(at := fresh_dir(spark, "components"))
        return spark.read.parquet(at)

    edges = kept(links.select(F.col(one).alias("a"), F.col(other).alias("b")).where("a is not null and b is not null").distinct())
    loops, before = edges.where("a = b").select("a"), None
    while True:
        both = edges.union(edges.select("b", "a")).distinct()
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("least", "a"))
        far = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = far.groupBy("a").agg(F.min("b").alias("least"))
        near = far.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = kept(near.union(least).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("a")).union(loops.join(edges, "a", "left_anti")).distinct()
    return edges.union(roots.select("a", F.col("a").alias("b"))).toDF("node", "component")
