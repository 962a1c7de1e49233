"""Joining many requests or views with the rows of their sensors.

Some sensors are asked for far more often than others.  Joined by sensor alone,
all requests for such a sensor would meet all its rows in one task.  So a sensor's
requests are dealt to shares of about `SHARE` requests, and its rows copied to each
share.  Sensors with few requests have one share, and rows of sensors that nobody
asked for are dropped first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 64
#: The join's key: a share belongs to one sensor, and each request to one share.
KEY = ("sensor_id", "share")


def shares_of(requests: DataFrame) -> DataFrame:
    """How many shares the requests of each known sensor are dealt to."""
    return requests.where("sensor_id IS NOT NULL").groupBy("sensor_id").agg(F.ceil(F.count("*") / SHARE).alias("shares"))


def asked_for(rows: DataFrame, shares: DataFrame) -> DataFrame:
    """The rows of sensors that have requests, with their number of shares."""
    return rows.join(shares, "sensor_id")


def join_shares(requests: DataFrame, shares: DataFrame, rows: DataFrame) -> DataFrame:
    """Each request with all rows of its sensor; `rows` come from asked_for.  Adds the column share."""
    dealt = requests.join(shares, "sensor_id").withColumn("share", F.pmod(F.xxhash64(*requests.columns), "shares")).drop("shares")
    copied = rows.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))).drop("shares")
    return dealt.join(copied, list(KEY))
