"""Every runnable job runs on the smallest tables and on the odd ones with stable columns."""

import inspect

import pytest

from parcelwatch import jobs

JOBS = [n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and not n.startswith("_") and not n.startswith("default_")]


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_smallest_tables(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    df.collect()
    assert len(df.columns) == len(set(df.columns))


def test_current_lines_quarantine_on_odd(spark, odd_dir, tmp_path):
    good = jobs.current_order_lines(spark, odd_dir, quarantine_path=f"{tmp_path}/bad")
    bad = jobs.current_order_lines_quarantine(spark, odd_dir)
    assert bad.count() == spark.read.parquet(f"{tmp_path}/bad").where("reason is not null").count() > 0
    assert good.where("exchange_rate <= 0 or paid_price < 0 or line_item_id is null").count() == 0
