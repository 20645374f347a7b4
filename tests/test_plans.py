"""Physical plans: filters reach the Parquet scan and no Python runs per row."""

from parcelwatch import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_seller_scores_push_snapshot_and_date_range_into_the_scan(spark, sf001):
    plan = _plan(jobs.seller_fraud_scores(spark, sf001))
    assert "EqualTo(ds,ScalarSubquery" in plan
    assert "GreaterThanOrEqual(fulfillment_create_date," in plan and "LessThan(fulfillment_create_date," in plan
    assert "In(venture, [MARKET_CODE_1,MARKET_CODE_2,MARKET_CODE_3])" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_trend_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.regional_volume_trend(spark, sf001))
    assert "product_name" not in plan and "shipping_address" not in plan


def test_link_ranges_are_pushed_on_the_arrival_hour(spark, sf001):
    plan = _plan(jobs.seller_buyer_links_as_written(spark, sf001))
    assert "GreaterThanOrEqual(ds," in plan and "LessThan(ds," in plan


def test_seller_scores_share_one_deduplicated_line_shuffle(spark, sf001):
    df = jobs.seller_fraud_scores(spark, sf001)
    df.collect()
    assert "ReusedExchange" in _plan(df)
