"""Reading the marketplace tables: layout, schemas, snapshots, validation."""

from parcelwatch.sources.tables import SCHEMAS, SchemaMismatch, Tables, check_schema
from parcelwatch.sources.snapshots import (
    in_markets,
    in_scope,
    latest_snapshot,
    latest_snapshot_date,
    ds_prefix_between,
)
from parcelwatch.sources.quality import split_valid

__all__ = [
    "SCHEMAS",
    "SchemaMismatch",
    "Tables",
    "check_schema",
    "ds_prefix_between",
    "in_markets",
    "in_scope",
    "latest_snapshot",
    "latest_snapshot_date",
    "split_valid",
]
