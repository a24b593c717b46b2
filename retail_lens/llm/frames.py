"""Helpers to read tables, to run Arrow functions over texts, and to describe results that keep the id's own type."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from retail_lens.session import work_root

#: Bytes of rows sent to a Python worker at once; a longer single row is still sent whole.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType
) -> DataFrame:
    """``mapInArrow`` with batches bounded by bytes: ten thousand long texts would not fit beside each other.

    The bound is a setting of the session and stays in force for it. Python workers
    outlive their tasks, so each task ends by giving free memory back to the system.
    """
    conf = df.sparkSession.conf
    if not 0 < int(conf.get(_BATCH_SETTING).rstrip("b")) <= BATCH_BYTES:
        conf.set(_BATCH_SETTING, BATCH_BYTES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        _release_memory()

    return df.mapInArrow(run, schema)


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def saved(df: DataFrame) -> DataFrame:
    """``df`` checkpointed in the shared work folder, so that a lost executor does not undo it."""
    work_root(df.sparkSession)
    return df.checkpoint()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def schema_of(columns: str) -> StructType:
    return _parse_datatype_string(columns)


def schema_with_id(df: DataFrame, id_column: str, rest: str) -> StructType:
    """The id column as it is in ``df``, followed by the columns that ``rest`` names."""
    kept = StructField(id_column, df.schema[id_column].dataType, True)
    return StructType([kept, *schema_of(rest).fields])


def batch_of(schema: pa.Schema, *columns: Any) -> pa.RecordBatch:
    """A record batch of ``schema`` from lists, numpy or Arrow arrays."""
    made = [
        c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type)
        for c, f in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(made, schema=schema)


__all__ = ["batch_of", "map_batches", "read_table", "saved", "schema_of", "schema_with_id", "to_arrow_schema"]
