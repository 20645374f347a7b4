"""Operators against brute-force versions on small built rows, odd rows included."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from parcelwatch.operators import dominant_value, exact_median, newest_per_key, running_total, streaks


def test_exact_median_matches_numpy(spark):
    rnd = random.Random(7)
    rows = []
    for g in range(6):
        n = rnd.randint(1, 40)
        rows += [(g, rnd.choice([None, round(rnd.uniform(0, 5), 2), 1.0])) for _ in range(n)]
    rows += [(99, None)]  # a group with no value at all
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: r.m for r in exact_median(df, ["g"], "v", "m").collect()}
    for g in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == g and v is not None]
        if vals:
            assert abs(got[g] - float(np.median(vals))) < 1e-12
        else:
            assert g not in got


def test_streaks_cross_new_year_and_repeats(spark):
    d = dt.date
    rows = [("A", 1, d(2025, 12, 15), 4), ("A", 1, d(2025, 12, 22), 6), ("A", 1, d(2025, 12, 22), 5),
            ("A", 1, d(2025, 12, 29), 4), ("A", 1, d(2026, 1, 12), 7), ("B", 2, d(2026, 1, 5), 4)]
    df = spark.createDataFrame(rows, "v string, s int, w date, score int")
    got = sorted((r.v, r.streak_start, r.streak_end, r.length, r.max_value)
                 for r in streaks(df, ["v", "s"], "w", 7, "score").collect())
    assert got == [
        ("A", d(2025, 12, 15), d(2025, 12, 29), 3, 6),
        ("A", d(2026, 1, 12), d(2026, 1, 12), 1, 7),
        ("B", d(2026, 1, 5), d(2026, 1, 5), 1, 4),
    ]


def test_running_total_matches_sorted_cumsum(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice([1, 1, 2, 5, 40])) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(7)
    out = running_total(df, [F.col("v").desc(), F.col("k").asc()], "v", "cum", count_col="pos", num_partitions=5)
    got = {r.k: (r.cum, r.pos) for r in out.collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    cum = 0
    for pos, (k, v) in enumerate(ordered, start=1):
        cum += v
        assert got[k] == (cum, pos)


def test_newest_per_key_and_dominant_value(spark):
    t = dt.datetime
    rows = [(1, t(2026, 1, 1), 0, "a"), (1, t(2026, 1, 2), 0, "b"), (1, t(2026, 1, 2), 1, "c"),
            (2, t(2026, 1, 1), 0, "d")]
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz, flag int, src string")
    got = {r.k: (r.flag, r.src) for r in newest_per_key(df, ["k"], ["ts", "flag"]).collect()}
    assert got == {1: (1, "c"), 2: (0, "d")}

    vals = spark.createDataFrame([(1, "x"), (1, "y"), (1, "y"), (1, "x"), (2, None), (2, None), (2, "z")],
                                 "g int, v string")
    got = {r.g: r.d for r in dominant_value(vals, ["g"], "v", "d").collect()}
    assert got == {1: "x", 2: None}
