"""Column expressions shared by the jobs (all built-in Spark functions)."""

from parcelwatch.functions.columns import *
