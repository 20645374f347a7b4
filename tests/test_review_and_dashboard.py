"""The review queue on held-out labels, and the dashboard's refresh run by run."""

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from parcelwatch import jobs
from parcelwatch.plans import dashboard, review, rule
from parcelwatch.sources import Tables


def test_abusive_orders_rank_before_genuine_ones(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.1")
    features = rule.order_rule_features(t.order_lines, t.checkouts, t.seller_profiles)
    evidence = review.order_evidence(features, t.order_lines, t.parcels).persist()
    labels = rule.latest_order_labels(t.order_labels).persist()
    queue = review.order_review_queue(evidence, labels.where("order_number % 5 != 0"))
    held_out = queue.join(labels.where("order_number % 5 = 0"), "order_number").select("abuse_probability", "is_abusive").toPandas()
    abusive, genuine = (held_out.abuse_probability[held_out.is_abusive == k].to_numpy() for k in (1, 0))
    assert min(len(abusive), len(genuine)) >= 50
    ahead = np.sign(abusive[:, None] - genuine).mean() / 2 + 0.5
    assert ahead >= 0.85, ahead
    ranks = queue.orderBy("review_rank").toPandas()
    assert ranks.review_rank.tolist() == list(range(1, len(ranks) + 1)) and ranks.abuse_probability.is_monotonic_decreasing
    same = review.order_review_queue(evidence, labels.where("is_abusive = 1"))
    assert same.select("abuse_probability").distinct().count() == 1


def test_evidence_is_gathered_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def noted(number):
        seen.add(1)
        return float(number % 7)

    numbers = spark.range(200).select(F.col("id").alias("order_number"), noted("id").alias("number"))
    evidence = VectorAssembler(inputCols=["number"], outputCol="evidence").transform(numbers).select("order_number", "evidence")
    labels = spark.range(0, 200, 2).select(F.col("id").alias("order_number"), (F.col("id") % 7 > 3).cast("int").alias("is_abusive"))
    assert review.order_review_queue(evidence, labels).count() == 100 and seen.value == 200


def test_dashboard_of_given_tables(spark, sf01):
    got = {r.dataset: r for r in jobs.dashboard_refresh(spark, sf01).collect()}
    trend, coverage = jobs.daily_parcel_trend(spark, sf01), jobs.rule_coverage_daily(spark, sf01)
    assert got["daily_parcel_trend"].row_count == trend.count()
    assert got["rule_coverage_daily"].previous_count == coverage.where("decision_day < date'2026-03-25'").count()
    assert got["seller_weekly_monitor"].latest_period == dt.date(2026, 3, 30) and {r.status for r in got.values()} <= {"OK", "DROP"}
