"""Reusable relational operators that Spark has no single built-in for."""

from parcelwatch.operators.components import connected_components
from parcelwatch.operators.joins import null_safe_join
from parcelwatch.operators.ranking import dominant_value, newest_per_key, running_total
from parcelwatch.operators.stats import exact_median, exact_quantiles
from parcelwatch.operators.streaks import streaks

__all__ = ["connected_components", "dominant_value", "exact_median", "exact_quantiles", "newest_per_key", "null_safe_join", "running_total", "streaks"]
