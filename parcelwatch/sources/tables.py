"""Table layout and the schemas the jobs rely on.

Tables are Parquet.  ``Tables`` maps a table name to a path under one base
folder; by default ``<base>/<name>.parquet`` (a file or a folder of files,
possibly partitioned by ``ds``).  Each read is checked against the expected
column types, so a changed upstream type fails loudly instead of silently
changing results.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS = T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Columns and types each table must provide (extra columns are allowed).
SCHEMAS: dict[str, T.StructType] = {
    "order_lines": _schema(
        ("line_item_id", S), ("ds", S), ("order_number", L), ("tracking_number", S), ("venture", S),
        ("seller_id", L), ("shop_account_name", S), ("seller_region_id", I), ("buyer_id", L),
        ("sku_id", L), ("product_sku", S), ("product_name", S), ("category_level2_name", S),
        ("deepest_category_name", S), ("fulfillment_create_date", TS), ("ready_to_ship_date", TS),
        ("delivery_date", TS), ("payment_method", S), ("delivery_partner_name", S),
        ("shipping_region_id", I), ("billing_region_id", I), ("shipping_region_name", S),
        ("billing_region_name", S), ("shipping_sub_region_name", S), ("shipping_address", S),
        ("exchange_rate", D), ("actual_gmv", D), ("paid_amount", D), ("list_price", D),
        ("paid_price", D), ("shipping_fee_total", D), ("item_delivery_status", S), ("is_fulfilled", I),
    ),
    "checkouts": _schema(
        ("order_id", L), ("ds", S), ("created_at", TS), ("buyer_account_id", L), ("buyer_device_id", S),
        ("device_fingerprint", S), ("buyer_email", S), ("ip_address", S), ("shipping_phone_number", S),
        ("venture", S), ("venture_code", S),
    ),
    "subsidies": _schema(
        ("line_item_id", S), ("ds", S), ("order_number", L), ("venture", S), ("voucher_name", S),
        ("collectible_discount_name", S), ("exchange_rate", D), ("platform_discount_total", D),
        ("platform_shipping_discount", D), ("partner_shipping_discount", D),
        ("seller_shipping_discount", D), ("platform_collectible_discount", D),
    ),
    "parcels": _schema(
        ("tracking_number", S), ("ds", S), ("order_reference_number", L), ("venture", S),
        ("first_mile_courier_id", S), ("first_mile_courier_name", S), ("last_mile_courier_id", S),
        ("last_mile_courier_name", S), ("last_mile_hub_id", S), ("last_mile_hub_name", S),
        ("package_height", I), ("package_width", I), ("package_length", L), ("package_height_cm", I),
        ("package_width_cm", I), ("package_length_cm", L), ("package_weight_kg", D),
        ("chargeable_weight_kg", D), ("payment_type", S), ("delivery_type", S), ("partner_name", S),
        ("origin_hub_name", S),
    ),
    "device_logins": _schema(
        ("user_id", L), ("ds", S), ("login_at", TS), ("venture_code", S), ("device_fingerprint", S),
        ("app_version", S),
    ),
    "seller_accounts": _schema(("user_id", L), ("ds", S), ("seller_shop_id", S), ("role", S)),
    "seller_profiles": _schema(
        ("seller_id", L), ("seller_shop_id", S), ("shop_account_name", S), ("seller_type", S),
        ("venture", S), ("seller_region_id", I), ("registered_at", TS),
    ),
    "rule_decisions": _schema(
        ("decision_id", L), ("order_number", L), ("buyer_id", L), ("seller_id", L), ("decided_at", TS),
        ("rule_version", S), ("blocked", B), ("packages", I), ("reversed_at", TS), ("review_note", S),
    ),
    "order_labels": _schema(("order_number", L), ("is_abusive", I), ("label_source", S), ("labeled_at", TS)),
    "enforcements": _schema(
        ("case_id", L), ("seller_id", L), ("action", S), ("enforced_at", TS), ("lifted_at", TS),
        ("reason", S),
    ),
}


class SchemaMismatch(ValueError):
    """A table lacks an expected column or stores it with another type."""


def check_schema(df: DataFrame, expected: T.StructType, table: str = "table") -> DataFrame:
    """Raise ``SchemaMismatch`` unless every expected column exists with its type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in expected.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df


class Tables:
    """Resolves table names to paths and reads them with a schema check."""

    def __init__(self, spark: SparkSession, base: str, paths: Mapping[str, str] | None = None,
                 pattern: str = "{base}/{name}.parquet"):
        self.spark = spark
        self.base = base.rstrip("/")
        self.paths = dict(paths or {})
        self.pattern = pattern

    def path(self, name: str) -> str:
        return self.paths.get(name) or self.pattern.format(base=self.base, name=name)

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        if name in SCHEMAS:
            check_schema(df, SCHEMAS[name], name)
        return df

    def schema(self, name: str) -> T.StructType:
        """Schema of the stored table (for streaming reads, which need one up front)."""
        return self.spark.read.parquet(self.path(name)).schema

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name)
        raise AttributeError(name)
