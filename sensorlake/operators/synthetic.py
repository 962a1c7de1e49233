"""Seeded synthetic readings, generated in parallel by Spark.

Every random draw is a hash of (seed, row id, purpose), so the rows depend
only on the seed and the parameters, never on partitioning or executor
count.  Each draw picks a sensor, a day and a location and emits one
reading per parameter with a uniform value in the parameter's usual range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The ten generated locations, in the generator's order.
LOCATIONS = (
    "Hungary",
    "Germany",
    "France",
    "Italy",
    "Spain",
    "Poland",
    "Netherlands",
    "Belgium",
    "Austria",
    "Czech Republic",
)
# Parameters of one draw, in emission order.
PARAMETERS = ("Offset", "Noise", "Temperature", "Pressure", "Humidity", "Vibration", "Voltage", "Current")
DEFAULT_RANGE = (0.0, 100.0)
BAD_SHARE = 0.03
_LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TWO_53 = float(1 << 53)


def _uniform(seed: int, *salt) -> Column:
    """Uniform double in [0, 1) from a 64-bit hash of (seed, salt...)."""
    h = F.xxhash64(F.lit(seed), *salt)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_TWO_53)


def _sensor_name(seed: int, idx: Column) -> Column:
    """'sensor_' + 3 letters + 4 digits; the digits encode the index, so the
    names of different indexes never collide."""
    letters = [
        F.substring(F.lit(_LETTERS), (F.pmod(F.xxhash64(F.lit(seed), F.lit("letter"), idx, F.lit(j)), F.lit(52)) + 1).cast("int"), 1)
        for j in range(3)
    ]
    digits = F.lpad((idx * 100 + F.pmod(F.xxhash64(F.lit(seed), F.lit("digits"), idx), F.lit(100))).cast("string"), 4, "0")
    return F.concat(F.lit("sensor_"), *letters, digits)


def parameter_ranges(specs: DataFrame | None) -> dict[str, tuple[float, float]]:
    """(gen_min, gen_max) per parameter from parameter_specs (a small fixed
    table; more than 10,000 rows is rejected)."""
    if specs is None:
        return {}
    rows = specs.select("parameter", "gen_min", "gen_max").limit(10_001).collect()
    if len(rows) > 10_000:
        raise ValueError("parameter_specs has more than 10,000 rows")
    return {r["parameter"]: (float(r["gen_min"]), float(r["gen_max"])) for r in rows if r["parameter"]}


def synthetic_readings(
    spark: SparkSession,
    specs: DataFrame | None = None,
    num_rows: int = 100_000,
    seed: int = 42,
    start: str = "2024-01-01",
    end: str = "2025-11-14",
    n_sensors: int = 100,
) -> DataFrame:
    """(num_rows div 8) draws with replacement of (sensor, day, location),
    eight readings per draw (one per parameter): value uniform in the
    parameter's gen_min..gen_max at 2 decimals; status 'Bad' with
    probability 0.03, else 'Good'.  Columns: sensor_id, reading_date
    (yyyy-MM-dd text), location, parameter, value, status."""
    if not 1 <= n_sensors <= 100:
        raise ValueError("n_sensors must be between 1 and 100 (4-digit ids)")
    ranges = parameter_ranges(specs)
    n_days = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 1
    draws = spark.range(num_rows // 8).select(
        F.col("id"),
        F.floor(_uniform(seed, F.lit("sensor"), F.col("id")) * n_sensors).cast("long").alias("sensor_idx"),
        F.date_add(F.lit(start).cast("date"), F.floor(_uniform(seed, F.lit("day"), F.col("id")) * n_days).cast("int")).alias("day"),
        F.element_at(
            F.array(*[F.lit(x) for x in LOCATIONS]),
            (F.floor(_uniform(seed, F.lit("location"), F.col("id")) * len(LOCATIONS)) + 1).cast("int"),
        ).alias("location"),
    )
    params = F.array(
        *[
            F.struct(
                F.lit(k).alias("k"),
                F.lit(p).alias("parameter"),
                F.lit(ranges.get(p, DEFAULT_RANGE)[0]).alias("lo"),
                F.lit(ranges.get(p, DEFAULT_RANGE)[1]).alias("hi"),
            )
            for k, p in enumerate(PARAMETERS)
        ]
    )
    rows = draws.select("id", "sensor_idx", "day", "location", F.inline(params))
    u_value = _uniform(seed, F.lit("value"), F.col("id"), F.col("k"))
    u_status = _uniform(seed, F.lit("status"), F.col("id"), F.col("k"))
    return rows.select(
        _sensor_name(seed, F.col("sensor_idx")).alias("sensor_id"),
        F.date_format("day", "yyyy-MM-dd").alias("reading_date"),
        "location",
        "parameter",
        F.round(F.col("lo") + u_value * (F.col("hi") - F.col("lo")), 2).alias("value"),
        F.when(u_status < BAD_SHARE, F.lit("Bad")).otherwise(F.lit("Good")).alias("status"),
    )
