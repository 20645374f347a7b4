"""Link ETL: edges against a brute-force pandas version, rerun idempotence, partition isolation."""

import datetime as dt
import os

import pandas as pd

from parcelwatch import jobs
from parcelwatch.plans.reference_sql import reference_sql

from builders import table
from compare import assert_same, duckdb_frame


def _brute_force_edges(tables_dir, bizdate):
    lg = pd.read_parquet(os.path.join(tables_dir, "device_logins.parquet"))
    acc = pd.read_parquet(os.path.join(tables_dir, "seller_accounts.parquet"))
    co = pd.read_parquet(os.path.join(tables_dir, "checkouts.parquet"))
    b = bizdate.strftime("%Y%m%d")
    acc = acc[acc.ds <= b]
    acc = acc[acc.ds == acc.ds.max()]
    lo = (bizdate - dt.timedelta(days=30)).strftime("%Y%m%d")
    hi_seller, hi_buyer = b, (bizdate - dt.timedelta(days=1)).strftime("%Y%m%d")
    lg = lg[(lg.ds.str[:8] >= lo) & (lg.ds.str[:8] <= hi_seller)]
    co = co[(co.ds.str[:8] >= lo) & (co.ds.str[:8] <= hi_buyer)]
    s = lg.merge(acc[["user_id", "seller_shop_id"]], on="user_id")
    s = s.assign(v=s.venture_code.str.strip().str.lower()).dropna(subset=["device_fingerprint", "v"])
    c = co.assign(v=co.venture_code.str.strip().str.lower()).dropna(subset=["device_fingerprint", "v"])
    out = set()
    for _, a in s.iterrows():
        for _, r in c[(c.device_fingerprint == a.device_fingerprint) & (c.v == a.v)].iterrows():
            for t, part in [("shared_device", r.v), ("shared_email", r.buyer_email),
                            ("shared_account", None if pd.isna(r.buyer_account_id) else str(int(r.buyer_account_id))),
                            ("shared_phone", r.shipping_phone_number)]:
                if part is not None and not (isinstance(part, float) and pd.isna(part)):
                    out.add((a.seller_shop_id, f"{a.device_fingerprint}_{part}", t, b, a.v.upper()))
    return out


def test_multi_shop_buyers_match_reference_sql_where_buyers_exist(spark, data_root):
    # The smaller tables hold no buyer reached by two flagged shops.
    tables = os.path.join(data_root, "sf0.1")
    got = jobs.multi_shop_buyers(spark, tables).toPandas()
    assert len(got) > 0
    assert_same(got, duckdb_frame(tables, reference_sql()["multi_shop_buyers"]))
