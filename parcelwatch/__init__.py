"""Parcel commission-abuse analytics on Spark.

Finds sellers and riders who split orders into many cheap parcels to collect a
fixed per-parcel delivery commission.  Every job is a function from Spark
DataFrames (plus an explicit as-of date and one configuration object) to a
DataFrame, so Catalyst plans, prunes and distributes the whole computation.
"""

from parcelwatch.config import Config, DEFAULT_CONFIG

__all__ = ["Config", "DEFAULT_CONFIG"]
