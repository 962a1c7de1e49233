"""Column roles, metric list and tunables shared by every operator."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

# Canonical parameter names of the readings, one column family per name.
# Sorted, so every family lists its metrics in the same order.
DEFAULT_METRICS = (
    "Current",
    "Humidity",
    "Noise",
    "Offset",
    "Pressure",
    "Temperature",
    "Vibration",
    "Voltage",
)

# Metrics shown by the serving layer, in display order (Voltage is not served).
SERVED_METRICS = (
    "Temperature",
    "Humidity",
    "Pressure",
    "Vibration",
    "Noise",
    "Current",
    "Offset",
)

# Day formats accepted in the reading-date text, tried in this order.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy.MM.dd", "yyyy/MM/dd")

# Canonical status values; anything else becomes UNKNOWN.
GOOD, BAD, UNKNOWN = "GOOD", "BAD", "UNKNOWN"

# Monthly statistics attached to each daily row, in column order.
MONTHLY_STATS = ("avg", "std", "min", "max", "pct_bad", "count")

# Lifetime profile columns, in column order.
PROFILE_COLUMNS = (
    "total_readings",
    "total_bad",
    "total_pct_bad",
    "first_seen_date",
    "last_seen_date",
    "distinct_locations",
    "distinct_parameters",
    "days_active",
)

FIXED_COLUMNS = (
    "sensor_id",
    "ts_date",
    "ts_month",
    "location",
    "any_bad",
    "good_streak_days",
    "bad_cum",
) + PROFILE_COLUMNS

_NAME_OK = re.compile(r"^[a-z][a-z0-9_]*$")


@dataclass(frozen=True)
class FeatureSpec:
    """What the feature table is built from.

    metrics: canonical parameter names, one column family each.  Column names
        are the lower-cased names; they must be plain identifiers and must not
        collide with each other or with fixed columns.
    rolling_rows: size of the rolling-mean frame in daily rows (not days).
    page_size: rows per dashboard page.
    history_default / history_max: default and largest history size.
    """

    metrics: tuple[str, ...] = DEFAULT_METRICS
    rolling_rows: int = 7
    page_size: int = 100
    history_default: int = 1000
    history_max: int = 10_000
    served_metrics: tuple[str, ...] = field(default=SERVED_METRICS)

    def __post_init__(self) -> None:
        names = [m.lower() for m in self.metrics]
        if len(set(names)) != len(names):
            raise ValueError(f"metric names collide after lower-casing: {self.metrics}")
        for n in names:
            if not _NAME_OK.match(n):
                raise ValueError(f"metric name {n!r} is not a plain identifier")
            if n in FIXED_COLUMNS:
                raise ValueError(f"metric name {n!r} collides with a fixed column")
        if self.rolling_rows < 1:
            raise ValueError("rolling_rows must be at least 1")

    @property
    def metric_columns(self) -> tuple[str, ...]:
        return tuple(m.lower() for m in self.metrics)

    def with_metrics(self, metrics) -> "FeatureSpec":
        return FeatureSpec(
            metrics=tuple(sorted(set(metrics))),
            rolling_rows=self.rolling_rows,
            page_size=self.page_size,
            history_default=self.history_default,
            history_max=self.history_max,
            served_metrics=self.served_metrics,
        )


DEFAULT_SPEC = FeatureSpec()
