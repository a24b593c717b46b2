"""Incremental jobs that keep tables current as input files arrive.

Each job reads a landing folder of Parquet files as a Structured Streaming
file source (oldest files first) and keeps its progress in a checkpoint.  A
micro-batch writes only to partitions named after its batch id, with dynamic
partition overwrite, and reads earlier state only from lower batch ids.  A
micro-batch that is run again after a stop therefore rewrites exactly what it
wrote before: nothing is lost or counted twice.

* :func:`start_lines_merge` upserts line batches into a current line table
  keyed by line id (insert-only: a known key is left as it is).
* :func:`start_channel_kpis` keeps daily channel figures with exact distinct
  counts.  The lines are stored partitioned by order month, and each batch
  counts the months anew that its lines fall in, late ones included.
* :func:`start_return_visits` looks up each batch's refunds in the line tables
  and writes the visits they belong to.
* :func:`start_first_tagged` uses Spark's streaming aggregation state (one row
  per customer) and emits changed rows each batch.

Stored state is partitioned by order month and batch id, each file sorted by
order day: a batch reads only the days its rows fall in (a line's order day
never changes), pruning month folders and Parquet row groups, and monthly
folders keep the file count low.

The final tables are read with the ``*_result`` functions.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType

from retail_lens.config import ReturnsConfig, STYLIST_TAGS
from retail_lens.functions import contains_any
from retail_lens.operators import broadcast_if_small
from retail_lens.plans.operations import daily_channel_kpis
from retail_lens.plans.returns import ORDER_BROADCAST_ROWS, return_events_by_visit, store_returns
from retail_lens.sources.schemas import SCHEMAS

BATCH = "batch_id"


# ------------------------------------------------------------------- plumbing
def _source(spark: SparkSession, landing: str, table: str, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _with_partitions(schema: StructType, extra: list[StructField]) -> StructType:
    return StructType(list(schema.fields) + extra)


def _read_or_none(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def _write_partitions(df: DataFrame, path: str, cols: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*cols).parquet(path))


def _start(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
           output_mode: str = "append", trigger: dict | None = None) -> StreamingQuery:
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _touched_days(batch: DataFrame) -> list[dt.date]:
    """Distinct order days of a micro-batch: at most one per day of history."""
    return [r[0] for r in batch.select("order_date").distinct().collect()]


def _prior(spark: SparkSession, path: str, schema: StructType,
           days: list[dt.date], batch_id: int) -> DataFrame | None:
    """Rows stored by earlier batches on the given order days.

    Folders are pruned by month, and stored files are sorted by order day, so
    the day filter also skips Parquet row groups within a month.
    """
    table = _read_or_none(spark, path, schema)
    if table is None or not days:
        return None
    months = sorted({d.replace(day=1) for d in days if d is not None})
    known = F.col("order_date").isin([d for d in days if d is not None])
    if None in days:
        known = known | F.col("order_date").isNull()
    month_ok = F.col(MONTH).isin(months) if months else F.lit(False)
    if None in days:
        month_ok = month_ok | F.col(MONTH).isNull()
    return table.where(month_ok & known & (F.col(BATCH) < batch_id))


def _write_stored(df: DataFrame, path: str) -> None:
    """Write state rows by month and batch, each file sorted by order day."""
    _write_partitions(df.sortWithinPartitions(MONTH, BATCH, "order_date"), path, [MONTH, BATCH])


# ---------------------------------------------------------------- line merge
LINE_COLUMNS = [f.name for f in SCHEMAS["omni_lines"].fields]
MONTH = "order_month"
_PARTS = [StructField(MONTH, DateType()), StructField(BATCH, IntegerType())]
_LINES_STORED = _with_partitions(SCHEMAS["omni_lines"], _PARTS)


def _month(col: str = "order_date") -> Column:
    return F.trunc(F.col(col), "month")


def _without_known(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Lines that are not stored in their month.

    Joined by line id alone, with the months compared for each pair: lines that were
    grouped by id then stay where they are, and only the stored ids are moved.
    """
    known = stored.select("line_items_id", F.col(MONTH).alias("stored_month"))
    same_line = lines["line_items_id"] == known["line_items_id"]
    return lines.join(known, same_line & (F.datediff(MONTH, "stored_month") == 0), "left_anti")


def merge_lines_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    """Insert the batch's new line ids into the target; known ids are left as they are.

    Within a batch, one row per line id is kept (the least by value, so the
    choice does not depend on arrival order).  Only the target partitions of
    the batch's order months are read, since a line's order day never changes.
    """
    spark = batch.sparkSession
    rest = [c for c in LINE_COLUMNS if c != "line_items_id"]
    one = (
        batch.groupBy("line_items_id").agg(F.min(F.struct(*rest)).alias("_r"))
        .select("line_items_id", "_r.*")
        .select(*LINE_COLUMNS)
        .withColumn(MONTH, _month())
        .persist()
    )
    try:
        prior = _prior(spark, target, _LINES_STORED, _touched_days(one), batch_id)
        new = one if prior is None else _without_known(one, prior)
        _write_stored(new.withColumn(BATCH, F.lit(batch_id)), target)
    finally:
        one.unpersist()


def start_lines_merge(spark: SparkSession, landing: str, target: str, checkpoint: str,
                      files_per_batch: int = 1, trigger: dict | None = None) -> StreamingQuery:
    stream = _source(spark, landing, "omni_lines", files_per_batch)
    return _start(stream, lambda df, i: merge_lines_batch(df, i, target), checkpoint, trigger=trigger)


def lines_merge_result(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(_LINES_STORED).parquet(target).select(*LINE_COLUMNS)


# ------------------------------------------------------------- channel figures
#: What the channel figures need of a line.
KPI_COLUMNS = [
    "order_date", "digital_vs_retail", "order_id", "customer_id", "line_items_id",
    "gross_sales_usd", "total_discounts_usd", "line_item_duties_usd",
]
_ROWS_STORED = _with_partitions(StructType([SCHEMAS["omni_lines"][c] for c in KPI_COLUMNS]), _PARTS)
#: Folders of the channel figures: the lines seen, and the current figures.
ROWS, FIGURES = "rows", "figures"
_FIGURES_STORED = StructType([
    StructField("order_date", DateType()), StructField("channel", StringType()), StructField("lines", LongType()),
    StructField("orders", LongType()), StructField("customers", LongType()), StructField("revenue", DecimalType(18, 2)),
    _PARTS[0],
])


def channel_kpis_batch(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Add one micro-batch to the daily channel figures.

    The batch's lines are stored as they are. Then the figures of the months they
    fall in are counted anew from all lines stored for these months and replaced, so
    the table always holds one current row per day and channel. Each stored line is
    read once for that, and repeated lines count once.
    """
    rows_dir = os.path.join(folder, ROWS)
    rows = batch.select(*KPI_COLUMNS).withColumn(MONTH, _month()).withColumn(BATCH, F.lit(batch_id))
    _write_partitions(rows, rows_dir, [MONTH, BATCH])
    stored = batch.sparkSession.read.schema(_ROWS_STORED).parquet(rows_dir)
    months = [r[0] for r in stored.where(F.col(BATCH) == batch_id).select(MONTH).distinct().collect()]
    touched = F.col(MONTH).isin([m for m in months if m]) | (F.col(MONTH).isNull() if None in months else F.lit(False))
    current = daily_channel_kpis(stored.where(touched & (F.col(BATCH) <= batch_id))).withColumn(MONTH, _month())
    _write_partitions(current.repartition(MONTH), os.path.join(folder, FIGURES), [MONTH])


def start_channel_kpis(spark: SparkSession, landing: str, folder: str, checkpoint: str, files_per_batch: int = 1,
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep the daily channel figures in ``folder`` current as line files arrive in ``landing``."""
    stream = _source(spark, landing, "omni_lines", files_per_batch).select(*KPI_COLUMNS)
    return _start(stream, lambda df, i: channel_kpis_batch(df, i, folder), checkpoint, trigger=trigger)


def channel_kpis_result(spark: SparkSession, folder: str) -> DataFrame:
    """The table of current daily channel figures."""
    return spark.read.schema(_FIGURES_STORED).parquet(os.path.join(folder, FIGURES)).drop(MONTH)


# ---------------------------------------------------------- stateful streams
def _emit(path: str) -> Callable[[DataFrame, int], None]:
    def write(updated: DataFrame, batch_id: int) -> None:
        _write_partitions(updated.withColumn(BATCH, F.lit(batch_id)), path, [BATCH])
    return write


def return_visits_batch(batch: DataFrame, batch_id: int, tables: dict[str, DataFrame], result_dir: str,
                        cfg: ReturnsConfig = ReturnsConfig()) -> None:
    """Write the store-return visits of one micro-batch of refund lines.

    Only lines of the batch's orders are looked up: the orders are few, so they are
    broadcast after a count and filter the large ``tables`` where these are read.
    """
    orders = broadcast_if_small(batch.select("order_id").distinct(), ORDER_BROADCAST_ROWS)
    facts, attrs, omni = (tables[name].join(orders, "order_id", "left_semi") for name in ("line_facts", "line_attrs", "omni_lines"))
    returns = store_returns(facts, batch, attrs, omni, tables["locations"], cfg)
    _write_partitions(return_events_by_visit(returns).withColumn(BATCH, F.lit(batch_id)), result_dir, [BATCH])


def start_return_visits(spark: SparkSession, landing: str, tables: dict[str, DataFrame], result_dir: str, checkpoint: str,
                        cfg: ReturnsConfig = ReturnsConfig(), files_per_batch: int = 1,
                        trigger: dict | None = None) -> StreamingQuery:
    """Store return visits kept current from refund lines arriving as files.

    ``tables`` are the static line_facts, line_attrs, omni_lines and locations. The greatest
    refunded order stands for a visit, so late refunds join their visit and repeated
    rows change nothing.
    """
    refunds = _source(spark, landing, "refund_lines", files_per_batch)
    return _start(refunds, lambda df, i: return_visits_batch(df, i, tables, result_dir, cfg), checkpoint, trigger=trigger)


def return_visits_result(spark: SparkSession, result_dir: str) -> DataFrame:
    return spark.read.parquet(result_dir).groupBy("customer_id", "refund_location_id", "refund_date").agg(
        F.max("refunded_order_id").alias("refunded_order_id")
    )


def start_first_tagged(spark: SparkSession, landing: str, result_dir: str, checkpoint: str,
                       tags: tuple[str, ...] = STYLIST_TAGS, files_per_batch: int = 1,
                       trigger: dict | None = None) -> StreamingQuery:
    """First stylist-tag time per customer kept current from tag history files.

    The streaming state holds one minimum per customer; a batch emits the
    customers whose minimum fell, so an earlier row arriving later wins.
    """
    history = _source(spark, landing, "customer_tag_history", files_per_batch)
    first = history.where(contains_any("tags", tags)).groupBy("customer_id").agg(
        F.min("updated_at").alias("stylist_tagged_date")
    )
    return _start(first, _emit(result_dir), checkpoint, output_mode="update", trigger=trigger)


def first_tagged_result(spark: SparkSession, result_dir: str) -> DataFrame:
    return spark.read.parquet(result_dir).groupBy("customer_id").agg(
        F.min("stylist_tagged_date").alias("stylist_tagged_date")
    )
