"""Compare a Spark result with the reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

from retail_lens.sources.schemas import TABLE_NAMES


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if f != f:
            return None
        return round(f, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(norm(x) for x in row) for row in values)


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    res = con.execute(sql)
    d_cols = [c[0] for c in res.description]
    d_rows = rows_of(res.fetchall())
    s_cols = spark_df.columns
    s_rows = rows_of(spark_df.collect())
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return False, f"columns differ: spark {s_cols} vs sql {d_cols}"
    if s_rows == d_rows:
        return True, f"{sum(s_rows.values())} rows match"
    only_s = list((s_rows - d_rows).items())[:5]
    only_d = list((d_rows - s_rows).items())[:5]
    return False, (
        f"spark {sum(s_rows.values())} rows, sql {sum(d_rows.values())} rows; "
        f"only in spark {only_s}; only in sql {only_d}"
    )
