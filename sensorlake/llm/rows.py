"""Small helpers shared by the text operators."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sensorlake.workdir import fresh_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


#: What Python workers remember, and the stage that they serve.
_remembered: list[Any] = []
_stage: int | None = None


def remembered_in_stage(make: Callable[..., Any]) -> Callable[..., Any]:
    """Calls `make` once for the same arguments, and lets go of what it returned when the worker serves another stage.

    Spark keeps its Python workers.  Without this, they would hold the models and
    word lists of all stages they ever served.
    """
    kept = lru_cache(maxsize=2)(make)
    _remembered.append(kept)
    return kept


def enter_stage() -> None:
    """Forget what was remembered for an earlier stage, and give the memory back to the system."""
    global _stage
    context = TaskContext.get()
    stage = context.stageId() if context else None
    if stage != _stage:
        _stage = stage
        for kept in _remembered:
            kept.cache_clear()
        gc.collect()
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)


#: Rows that are Python objects at once.  Arrow batches hold far more, and some texts are very long.
SLICE = 64


def slices(columns: Sequence[pa.Array]) -> Iterator[list[list[Any]]]:
    """A batch's columns as Python lists, a few rows at a time."""
    for start in range(0, len(columns[0]), SLICE):
        yield [column.slice(start, SLICE).to_pylist() for column in columns]


def per_text(kind: str, make: Callable[[], Callable[..., tuple]]) -> Callable[..., Column]:
    """A column function that runs Python code on each row's arguments.

    `kind` is the struct type returned, as a DDL string; `make` is called once
    per batch and gives a function from the row's values to a tuple of fields.
    """

    fields = pa_fields(kind)

    def run(*columns: pa.Array) -> pa.Array:
        enter_stage()
        row = make()
        found = []
        for values in slices(columns):
            results = zip(*map(row, *values))
            found.append(pa.StructArray.from_arrays([pa.array(v, f.type) for v, f in zip(results, fields)], fields=fields))
        return pa.concat_arrays(found) if found else pa.array([], pa.struct(fields))

    return F.arrow_udf(run, kind)


def pa_fields(kind: str) -> list[pa.Field]:
    return [pa.field(f.name, to_arrow_type(f.dataType)) for f in StructType.fromDDL(kind)]


def map_batches(
    frame: DataFrame, schema: str, rows: Callable[[Iterator[tuple[Any, ...]]], Iterator[tuple[Any, ...]]], size: int = 4096
) -> DataFrame:
    """Run a generator over each partition's rows; its tuples become rows of `schema`."""

    fields = pa_fields(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enter_stage()
        out: list[tuple[Any, ...]] = []

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*out), fields)], schema=pa.schema(fields))

        stream = (row for b in batches for values in slices(b.columns) for row in zip(*values))
        for row in rows(stream):
            out.append(row)
            if len(out) >= size:
                yield packed()
                out = []
        if out:
            yield packed()

    return frame.mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """True for the third of documents that models never learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def settled(frame: DataFrame) -> DataFrame:
    """The frame computed once and written as a table in the session's shared checkpoint folder."""
    path = fresh_path(frame.sparkSession, "step")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
