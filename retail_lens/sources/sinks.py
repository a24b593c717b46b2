"""Writing report tables so that readers always see one complete build.

A table lives in a folder with builds under ``_builds`` and a small commit log.
A build is written to a fresh sub-folder; only after the write has finished is
a commit row appended that names it.  Readers follow the newest commit, so
they see the previous build until the new one is complete, never a partial
one.  A build that stops midway leaves an uncommitted folder that no reader
follows; running the build again writes a new folder and commits it.

:func:`publish` points a view of the catalog at the newest build, in one step, so
that anyone can read the table by its name.  Builds lie in a hidden folder: reading
the table's folder as plain Parquet fails rather than mixing them.  Older builds
stay for readers that still use them, until the owner of the folder clears them.

Tables that belong together are written by :func:`write_release`, with one commit for
all of them. Their views look up the newest commit whenever they are read, so all
turn to the new release in the same moment.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from retail_lens.session import work_root

COMMITS = "_commits"
BUILDS = "_builds"
_COMMIT_SCHEMA = StructType(
    [StructField("build", StringType(), False), StructField("committed_ns", LongType(), False),
     StructField("label", StringType(), True), StructField("rows", LongType(), True)]
)


def tables_root(spark: SparkSession) -> str:
    """Default home of written report tables: a folder in the shared work root."""
    return os.path.join(work_root(spark), "retail_lens_tables")


def write_build(df: DataFrame, table_dir: str, label: str = "") -> tuple[str, int]:
    """Write ``df`` as a new build of the table at ``table_dir`` and commit it.

    Returns the build folder and the number of rows written, counted while
    writing so the result is not computed twice.
    """
    build = _new_build()
    path = os.path.join(table_dir, BUILDS, build)
    rows = _write_counted(df, path)
    _commit(df.sparkSession, table_dir, build, label, rows)
    return path, rows


def _new_build() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:10]}"


def _write_counted(df: DataFrame, path: str) -> int:
    seen = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return int(seen.get["rows"])


def _commit(spark: SparkSession, folder: str, build: str, label: str, rows: int) -> None:
    commit = spark.createDataFrame([(build, time.time_ns(), label, rows)], _COMMIT_SCHEMA)
    commit.coalesce(1).write.mode("append").parquet(os.path.join(folder, COMMITS))


def write_release(tables: dict[str, DataFrame], root: str, label: str = "") -> dict[str, int]:
    """Write all ``tables`` under ``root`` and then commit them together; returns their row counts.

    A run that stops before the last table is complete commits none of them.
    """
    build = _new_build()
    rows = {name: _write_counted(df, os.path.join(root, name, f"build={build}")) for name, df in tables.items()}
    spark = next(iter(tables.values())).sparkSession
    _commit(spark, root, build, label, sum(rows.values()))
    return rows


def publish_release(spark: SparkSession, root: str, views: dict[str, str]) -> None:
    """Create the catalog views ``views`` (view by table name) of the tables released together under ``root``.

    Each shows its table's part of the newest release. Other parts are not read:
    builds are partitions of the table's folder.
    """
    newest = f"(SELECT max_by(build, committed_ns) FROM parquet.`{os.path.join(root, COMMITS)}`)"
    for name, view in views.items():
        rows = f"SELECT * EXCEPT (build) FROM parquet.`{os.path.join(root, name)}` WHERE build = {newest}"
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {rows}")


def current_build(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest committed build, or None before the first commit."""
    log_dir = os.path.join(table_dir, COMMITS)
    try:
        log = spark.read.schema(_COMMIT_SCHEMA).parquet(log_dir)
        newest = log.agg(F.max_by("build", "committed_ns").alias("build")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if newest is None or newest["build"] is None:
        return None
    return os.path.join(table_dir, BUILDS, newest["build"])


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    path = current_build(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed build in {table_dir}")
    return spark.read.parquet(path)


def publish(spark: SparkSession, table_dir: str, name: str) -> None:
    """Let the catalog's view ``name`` show the newest build of the table, and nothing else."""
    path = current_build(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed build in {table_dir}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")


def replace_table(df: DataFrame, table_dir: str, label: str = "") -> DataFrame:
    """Replace the table whole with ``df``, read it back and check the row count."""
    spark = df.sparkSession
    path, rows = write_build(df, table_dir, label)
    written = spark.read.parquet(path)
    found = written.count()
    if found != rows:
        raise RuntimeError(f"{table_dir}: wrote {rows} rows but read back {found}")
    return written
