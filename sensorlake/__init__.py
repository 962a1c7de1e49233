"""sensorlake: Spark-native analytics for daily sensor time series.

The package cleans long-format sensor readings, reshapes them into a
per-sensor daily feature table (daily maxima, lags, deltas, rolling means,
health streaks, monthly statistics and lifetime profiles), checks that
table's quality, serves it (catalog, history, summary) and explores it
(filter, search, sort, page, export).  Every operator is a function from
DataFrame to DataFrame built from Spark's own expressions, so Catalyst plans
and distributes the work.
"""

from sensorlake.spec import DEFAULT_SPEC, FeatureSpec

__all__ = ["DEFAULT_SPEC", "FeatureSpec"]
