"""Reading warehouse tables with their declared schemas.

A warehouse folder holds one Parquet dataset per table, named ``<table>.parquet``.
Tables are read with the declared schema, so a later change in the files cannot
silently change column types, and only the columns a plan touches are scanned.
Before a report runs, :func:`check_inputs` compares each file's own schema with
the declared one and stops the report when a declared column is missing or has
another type.  That check reads Parquet footers only.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from retail_lens.sources.schemas import SCHEMAS


class InputSchemaError(ValueError):
    """A table lacks a declared column or stores it with another type."""


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def schema_problems(actual: StructType, declared: StructType) -> list[str]:
    """Declared columns that are absent from ``actual`` or typed differently, sorted."""
    found = {f.name: f.dataType for f in actual.fields}
    return sorted(f.name for f in declared.fields if found.get(f.name) != f.dataType)


def check_inputs(spark: SparkSession, folder: str, names: Iterable[str]) -> None:
    """Raise :class:`InputSchemaError` when any named input breaks its declared schema."""
    bad = {}
    for name in names:
        actual = spark.read.parquet(table_path(folder, name)).schema
        problems = schema_problems(actual, SCHEMAS[name])
        if problems:
            bad[name] = problems
    if bad:
        detail = "; ".join(f"{t}: {', '.join(cols)}" for t, cols in sorted(bad.items()))
        raise InputSchemaError(f"inputs break their declared schemas: {detail}")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table, read with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def load_tables(
    spark: SparkSession, folder: str, names: Iterable[str], check: bool = True
) -> dict[str, DataFrame]:
    """Named tables of a warehouse folder, checked first unless ``check`` is false."""
    names = list(names)
    if check:
        check_inputs(spark, folder, names)
    return {name: read_table(spark, folder, name) for name in names}
