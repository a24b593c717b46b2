"""Small hand-built tables for tests, typed by the declared schemas."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from retail_lens.sources.schemas import SCHEMAS


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(x) -> decimal.Decimal | None:
    return None if x is None else decimal.Decimal(str(x)).quantize(decimal.Decimal("0.01"))


def rows_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    """A DataFrame of ``rows`` (dicts), missing columns NULL, typed by ``schema``."""
    names = [f.name for f in schema.fields]
    unknown = {k for r in rows for k in r} - set(names)
    assert not unknown, f"columns not in schema: {unknown}"
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Rows of warehouse table ``name``; unspecified columns are NULL."""
    return rows_df(spark, SCHEMAS[name], rows)


def write_tables(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> str:
    """Write each table as ``<folder>/<name>.parquet`` and return ``folder``."""
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def explain_text(df: DataFrame, mode: str = "formatted") -> str:
    """What ``df.explain(mode)`` prints."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()
