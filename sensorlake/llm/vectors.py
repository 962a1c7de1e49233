"""Vectors turned into integers, so that sums over them are exact in any order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_finite(vector: Column) -> Column:
    """Whether a vector is there and has neither NULL nor non-finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def integer_vectors(table: DataFrame, scale: int, *more: Column) -> DataFrame:
    """vec_id, vector, each component x as floor(scale * x), and more columns, of all rows whose embedding is finite."""
    values = F.col("embedding").cast("array<double>")
    kept = table.where(all_finite(values))
    return kept.select("vec_id", F.transform(values, lambda x: F.floor(F.lit(float(scale)) * x)).alias("vector"), *more)
