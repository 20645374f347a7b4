"""Which orders analysts should review next, learned from those that they have labelled."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwatch.config import DEFAULT_CONFIG, Config
from parcelwatch.functions import money_avg
from parcelwatch.operators import running_total
from parcelwatch.plans.lines import current_lines, current_parcels
from parcelwatch.session import fresh_dir


def order_evidence(features: DataFrame, order_lines: DataFrame, parcels: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Numbers about each order of ``order_rule_features``: its own, those of its parcels and those of its seller.

    A missing value is -1, which a tree can tell from all others.
    """
    lines = current_lines(order_lines).select("order_number", "line_item_id", "seller_id", "tracking_number", "venture", "delivery_partner_name",
                                              "seller_region_id", "shipping_region_id").distinct()
    sizes = current_parcels(parcels).select("venture", F.col("order_reference_number").alias("order_number"), "tracking_number",
                                            "package_weight_kg", "max_package_dimension_cm").distinct()
    share = lambda condition: F.avg(F.coalesce(condition, F.lit(False)).cast("int"))
    per_order = lines.join(sizes, ["venture", "order_number", "tracking_number"], "left").groupBy("order_number").agg(
        F.count_distinct("line_item_id").alias("items"), money_avg(F.col("package_weight_kg")).cast("double").alias("weight"),
        F.avg("max_package_dimension_cm").alias("dimension"), share(F.col("delivery_partner_name") == cfg.partner).alias("partner"),
        share(F.col("seller_region_id") == F.col("shipping_region_id")).alias("same_region"))
    orders = features.join(per_order, "order_number", "left")
    sellers = orders.groupBy("seller_id").agg(
        F.count("*").alias("seller_orders"), F.avg("packages").alias("seller_packages"), F.avg("items").alias("seller_items"),
        F.avg(F.col("average_item_price_usd").cast("decimal(28,10)")).cast("double").alias("seller_price"))
    kinds = {
        "high_risk": F.col("shipping_region") == cfg.high_risk_region, "new_buyer": F.col("buyer_type") == cfg.rule_new_buyer_label,
        "exempt_seller": F.col("seller_type").isin(*cfg.rule_exempt_seller_types), "checkout": F.col("has_checkout"),
    }
    numbers = ["average_item_price_usd", "items_below_threshold", "packages", "items", "weight", "dimension", "partner", "same_region",
               "seller_orders", "seller_packages", "seller_items", "seller_price"]
    known = orders.join(sellers, "seller_id", "left").select(
        "order_number", *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in numbers],
        *[F.coalesce(c.cast("double"), F.lit(-1.0)).alias(name) for name, c in kinds.items()])
    return VectorAssembler(inputCols=[*numbers, *kinds], outputCol="evidence").transform(known).select("order_number", "evidence")


def order_review_queue(evidence: DataFrame, labels: DataFrame) -> DataFrame:
    """Unlabelled orders with their probability of abuse and their rank, the likeliest first.

    Boosted trees are trained on all labelled orders.  Without labels of both
    kinds there is nothing to learn, and all orders get the same probability.
    The evidence is stored once, since training, scoring and ranking each read it.
    """
    spark = evidence.sparkSession
    marked = evidence.join(labels.select("order_number", F.col("is_abusive").cast("double").alias("label")), "order_number", "left")
    marked.write.parquet(at := fresh_dir(spark, "evidence"))
    marked = spark.read.schema(marked.schema).parquet(at)
    known, open_ = marked.where("label is not null"), marked.where("label is null").drop("label")
    kinds = [row.label for row in known.select("label").distinct().collect()]
    if len(kinds) == 2:
        model = GBTClassifier(featuresCol="evidence", labelCol="label", maxIter=20, maxDepth=4, stepSize=0.2, seed=1).fit(known)
        scored = model.transform(open_).select("order_number", vector_to_array("probability")[1].alias("abuse_probability"))
    else:
        scored = open_.select("order_number", F.lit(kinds[0] if kinds else 0.5).alias("abuse_probability"))
    ranked = running_total(scored.withColumn("one", F.lit(1)), [F.desc("abuse_probability"), F.asc("order_number")], "one", "total", count_col="review_rank")
    return ranked.select("order_number", "abuse_probability", "review_rank")
