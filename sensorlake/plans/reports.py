"""Reports on gaps, failures, repeated and late deliveries, value ranges, and the health of the whole fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sensorlake.operators.series import is_finite
from sensorlake.workdir import checkpoint_root


def sensor_gaps(clean: DataFrame) -> DataFrame:
    """Each longest stretch of days without readings between a sensor's first and last day."""
    days = clean.where("sensor_id IS NOT NULL").select("sensor_id", "ts_date").distinct()
    next_day = F.lead("ts_date").over(Window.partitionBy("sensor_id").orderBy("ts_date"))
    gaps = days.withColumn("next_day", next_day).where(F.datediff("next_day", "ts_date") > 1)
    return gaps.select(
        "sensor_id",
        F.date_add("ts_date", 1).alias("gap_start"),
        F.date_sub("next_day", 1).alias("gap_end"),
        (F.datediff("next_day", "ts_date") - 1).alias("gap_days"),
    )


def duplicate_deliveries(readings: DataFrame) -> DataFrame:
    """Per source file: rows, exact repeats, and readings that another file delivered earlier.

    Readings are the same if all six raw fields are equal.  A digest stands for
    them, and the rows are shuffled once, by it.  Each reading's earliest file and
    instant, and the earliest instant of any other file, are then found in place.
    """
    value = F.when(F.col("value") == 0, F.lit(0.0)).otherwise(F.col("value"))  # -0.0 equals 0.0
    fields = [value if f == "value" else F.col(f) for f in ("sensor_id", "reading_date", "location", "parameter", "value", "status")]
    keys = [F.coalesce(f.cast("string"), F.lit("")) for f in fields] + [f.isNull().cast("string") for f in fields]
    reading = F.substring(F.unhex(F.sha2(F.to_json(F.array(*keys)), 256)), 1, 16).alias("reading")
    rows = readings.select(reading, "source_file", "received_at").repartition("reading")
    rows = rows.groupBy("reading", "source_file", "received_at").agg(F.count("*").alias("n"))
    everywhere = Window.partitionBy("reading")
    rows = rows.withColumn("at", F.min("received_at").over(Window.partitionBy("reading", "source_file")))
    rows = rows.withColumn("first", F.min(F.struct("at", "source_file")).over(everywhere))
    rows = rows.withColumn("second", F.min(F.when(F.col("source_file") != F.col("first.source_file"), F.col("at"))).over(everywhere))
    # Another file was earlier than a row if the first file was, or, for the first file's own rows, the second.
    other = F.when(F.col("source_file") == F.col("first.source_file"), F.col("second")).otherwise(F.col("first.at"))
    return rows.groupBy("source_file").agg(
        F.sum("n").alias("readings"),
        F.sum(F.col("n") - 1).alias("exact_repeats"),
        F.count_if(F.coalesce(other < F.col("received_at"), F.lit(False))).alias("redeliveries"),
    )


def late_arrivals(clean: DataFrame, on_time_days: int = 1) -> DataFrame:
    """Per UTC arrival day: readings, those later than `on_time_days`, the sensor-days they touch, and how late they are.

    The median and 95th percentile are delays that occur, not interpolated.
    Readings without an arrival instant belong to no arrival day and are left out.
    """
    arrival = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86_400).cast("int"))
    dated = clean.where("received_at IS NOT NULL").select("sensor_id", "ts_date", arrival.alias("arrival_date"))
    sensor_days = dated.groupBy("arrival_date", "ts_date", "sensor_id").agg(F.count("*").alias("n"))
    days = sensor_days.groupBy("arrival_date", "ts_date").agg(F.sum("n").alias("n"), F.count("*").alias("sensors"))
    delay = F.datediff("arrival_date", "ts_date")
    late = F.when(delay > on_time_days, F.col("n")).otherwise(0)
    days = days.withColumns({"delay": delay, "late": late})
    arrived = Window.partitionBy("arrival_date")
    ranked = days.withColumns({"up_to": F.sum("late").over(arrived.orderBy("delay")), "all_late": F.sum("late").over(arrived)})
    least_delay = lambda percent: F.min(F.when((F.col("late") > 0) & (100 * F.col("up_to") >= percent * F.col("all_late")), F.col("delay")))
    of_late = lambda column: F.when(F.col("late") > 0, F.col(column))
    return ranked.groupBy("arrival_date").agg(
        F.sum("n").alias("readings"),
        F.sum("late").alias("late_readings"),
        F.coalesce(F.sum(of_late("sensors")), F.lit(0)).alias("late_sensor_days"),
        F.min(of_late("ts_date")).alias("oldest_late_date"),
        least_delay(50).alias("median_delay_days"),
        least_delay(95).alias("p95_delay_days"),
        F.max(of_late("delay")).alias("max_delay_days"),
    )


def fleet_health(daily: DataFrame) -> DataFrame:
    """Sensors, sensor-days and bad days by location and month, with subtotals for each and the total."""
    levels = F.element_at(F.array(*map(F.lit, ("location_month", "location", "month", "total"))), (F.grouping_id() + 1).cast("int"))
    return (
        daily.cube("location", "ts_month")
        .agg(
            levels.alias("level"),
            F.count_distinct("sensor_id").alias("sensors"),
            F.count("*").alias("sensor_days"),
            F.sum(F.col("any_bad").cast("long")).alias("bad_days"),
        )
        .select("level", "location", "ts_month", "sensors", "sensor_days", "bad_days", (100 * F.col("bad_days") / F.col("sensor_days")).alias("pct_bad_days"))
    )


def monthly_restatements(clean: DataFrame, grace_days: int = 1) -> DataFrame:
    """Monthly statistics as known when the month was closed and as known now, where late readings came in between.

    `clean` also holds received_at.  A month closes `grace_days` after its last
    day ends, in UTC; readings received from then on are late.  Those without an
    arrival instant count as in time.  Both states come from one aggregation.
    """
    closing = F.unix_date(F.date_add(F.add_months("ts_month", 1), grace_days)).cast("long") * 86_400_000_000
    late = F.coalesce(F.unix_micros("received_at") >= closing, F.lit(False))
    in_time = lambda column: F.when(~F.col("late"), F.col(column))
    months = clean.withColumn("late", late).groupBy("sensor_id", "parameter", "ts_month")
    return months.agg(
        F.count_if("late").alias("late_readings"),
        F.count_if(~F.col("late")).alias("closed_count"),
        F.avg(in_time("value")).alias("closed_avg"),
        F.avg(in_time("is_bad")).alias("closed_pct_bad"),
        F.count("*").alias("final_count"),
        F.avg("value").alias("final_avg"),
        F.avg("is_bad").alias("final_pct_bad"),
    ).where("late_readings > 0")


def sensor_reliability(daily: DataFrame) -> DataFrame:
    """Per known sensor: failures, bad days, how long failures last and how long it runs well between them.

    A failure is a longest unbroken run of bad daily rows, and ends on the day of
    the next good row.  Only the rows where a sensor turns bad or good are
    compared; each such stretch lasts until the next one starts.
    """
    days = Window.partitionBy("sensor_id").orderBy("ts_date")
    rows = daily.where("sensor_id IS NOT NULL").select("sensor_id", "ts_date", "any_bad")
    rows = rows.withColumns({"before": F.lag("any_bad").over(days), "bad_days": F.sum("any_bad").over(Window.partitionBy("sensor_id"))})
    turns = rows.where("before IS NULL OR before <> any_bad").withColumn("until", F.lead("ts_date").over(days))
    bad, lasts = F.col("any_bad") == 1, F.datediff("until", "ts_date")
    return turns.groupBy("sensor_id").agg(
        F.count_if(bad).alias("failures"),
        F.max("bad_days").alias("bad_days"),
        F.avg(F.when(bad, lasts)).alias("mean_failure_days"),
        F.avg(F.when(~bad & F.col("before").isNotNull(), lasts)).alias("mean_days_between"),
        F.max(F.when(bad & F.col("until").isNull(), F.col("ts_date"))).alias("open_since"),
    )


#: Column name and share, in thousandths, of the percentiles of a range review.
PERCENTILES = {"p0_1": 1, "p1": 10, "p50": 500, "p99": 990, "p99_9": 999}


def parameter_ranges(clean: DataFrame, specs: DataFrame) -> DataFrame:
    """Per listed parameter: readings, finite values, those outside the validity bounds, and exact percentiles.

    Equal values are counted first.  The distinct ones are then sorted over all
    tasks, so a parameter with very many values is spread; each task adds the
    number of values in the parts before its own.
    """
    checkpoint_root(clean.sparkSession)
    counts = clean.groupBy("parameter", "value").agg(F.count("*").alias("n"))
    counts = counts.orderBy("parameter", "value").withColumn("part", F.spark_partition_id()).checkpoint()
    readings = counts.groupBy("parameter").agg(F.sum("n").alias("readings"))

    measured = counts.where(is_finite(F.col("value")))
    parts = measured.groupBy("parameter", "part").agg(F.sum("n").alias("in_part"))
    whole = Window.partitionBy("parameter")
    earlier = F.sum("in_part").over(whole.orderBy("part")) - F.col("in_part")
    parts = parts.select("parameter", "part", earlier.alias("earlier"), F.sum("in_part").over(whole).alias("measured"))
    up_to = F.sum("n").over(Window.partitionBy("parameter", "part").orderBy("value")) + F.col("earlier")
    ranked = measured.join(parts, ["parameter", "part"]).withColumn("up_to", up_to)
    outside = F.coalesce(F.col("value") < F.col("valid_min"), F.lit(False)) | F.coalesce(F.col("value") > F.col("valid_max"), F.lit(False))
    reaches = lambda share: F.min(F.when(1000 * F.col("up_to") >= share * F.col("measured"), F.col("value")))
    values = ranked.join(specs.select("parameter", "valid_min", "valid_max"), "parameter").groupBy("parameter").agg(
        F.sum("n").alias("measured"),
        F.sum(F.when(outside, F.col("n")).otherwise(0)).alias("rejected"),
        *(reaches(share).alias(name) for name, share in PERCENTILES.items()),
    )
    known = specs.select("parameter").join(readings, "parameter", "left").join(values, "parameter", "left")
    return known.na.fill(0, ["readings", "measured", "rejected"])
