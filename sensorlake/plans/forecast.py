"""Next-day bad forecast from a sensor-day's own history features.

Label: whether the sensor's next daily row is bad.  Inputs are only the
row's lag, delta, rolling-mean, streak and running bad-day features, which
look backwards; the monthly and lifetime columns see the future and are
left out.  A logistic regression is trained with Spark ML on the earlier
days and scored on all rows; `split` tells training from held-out rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.sources.parquet import read_parquet, write_parquet
from sensorlake.spec import DEFAULT_SPEC, FeatureSpec
from sensorlake.workdir import fresh_path


def forecast_inputs(features: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> tuple[DataFrame, list[str]]:
    """Every sensor-day, its label (NULL on a sensor's latest day) and numeric inputs (NULL -> 0 plus a
    missing-value indicator)."""
    w = Window.partitionBy("sensor_id").orderBy("ts_date")
    ms = [m.lower() for m in spec.served_metrics]
    raw = [f"{k}_{m}" for m in ms for k in ("prev", "delta", "mean_7r")]
    pos = F.row_number().over(w)
    base = features.where(F.col("sensor_id").isNotNull()).select(
        "sensor_id",
        "ts_date",
        F.lead("any_bad").over(w).alias("label_raw"),
        F.lead("ts_date").over(w).alias("label_date"),
        F.coalesce(F.col("any_bad"), F.lit(0)).cast("double").alias("today_bad"),
        F.coalesce(F.col("good_streak_days"), F.lit(0)).cast("double").alias("streak"),
        (F.col("bad_cum") / pos).alias("bad_share_so_far"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(f"x_{c}") for c in raw],
        *[F.col(c).isNull().cast("double").alias(f"m_{c}") for c in raw],
    )
    rows = base.withColumn("label", F.col("label_raw").cast("double"))
    inputs = ["today_bad", "streak", "bad_share_so_far"] + [f"x_{c}" for c in raw] + [f"m_{c}" for c in raw]
    # NaN inputs (from NaN readings) would poison the fit; treat them as 0.
    rows = rows.select(
        *[F.when(F.isnan(c), F.lit(0.0)).otherwise(F.col(c)).alias(c) if c in inputs else F.col(c) for c in rows.columns]
    )
    return rows, inputs


def next_day_bad_forecast(
    features: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, train_share: float = 0.75, reg: float = 0.01
) -> DataFrame:
    """Forecasts for every sensor-day, the latest ones included, whose label is NULL.

    Columns: sensor_id, ts_date, label, probability (of a bad next day),
    prediction and split ('train' for days before the cut, else 'test').
    The cut is the day at `train_share` of the data's day range."""
    rows, inputs = forecast_inputs(features, spec)
    # Written once: finding the cut, each pass of the fit and the scoring would otherwise build the features anew.
    path = fresh_path(features.sparkSession, "forecast-inputs")
    write_parquet(rows, path)
    rows = read_parquet(features.sparkSession, path)
    span = rows.agg(F.min("ts_date").alias("lo"), F.max("ts_date").alias("hi")).first()
    if span["lo"] is None:
        cut = None
    else:
        cut = span["lo"] + (span["hi"] - span["lo"]) * train_share
    split = F.when(F.col("ts_date") < F.lit(cut), F.lit("train")).otherwise(F.lit("test")) if cut else F.lit("test")
    rows = rows.withColumn("split", split)
    # A label is known only on its own day, so those of days from the cut on don't train the model.
    train = rows.where(F.col("label_date") < F.lit(cut)) if cut else rows.where("false")
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50),
        ]
    ).fit(train)
    scored = model.transform(rows)
    return scored.select(
        "sensor_id",
        "ts_date",
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
        "split",
    )
