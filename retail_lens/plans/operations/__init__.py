"""Operational jobs: input checks, all-history channel figures, cheap distinct
counts, market-map conflicts, and the dashboard refresh that writes the feeds.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampNTZType

from retail_lens.config import DEFAULT_AS_OF, ClientsConfig, HoldoutConfig, PriceTestConfig
from retail_lens.functions import zip_key
from retail_lens.plans.clients import ClientsRun
from retail_lens.plans.geo_holdout import FEED_INPUTS, HoldoutRun, order_markets
from retail_lens.plans.price_test import PriceTestRun
from retail_lens.session import new_work_dir
from retail_lens.sources.schemas import REQUIRED, SCHEMAS, TABLE_NAMES
from retail_lens.sources.sinks import publish, publish_release, replace_table, tables_root, write_build, write_release
from retail_lens.sources.tables import check_inputs, load_tables, schema_problems, table_path

MONEY = "decimal(18,2)"

# --------------------------------------------------------------- input checks
VALIDATION_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("row_count", LongType(), False),
    StructField("missing_columns", ArrayType(StringType(), False), False),
    StructField("null_key_rows", LongType(), False),
    StructField("repeated_rows", LongType(), False),
])


# Hashes of possibly repeated rows are broadcast up to this many (about 16 MB);
# beyond it the exact comparison joins them by a shuffle.
REPEAT_BROADCAST_ROWS = 2_000_000


def _lacks_required(required: list[str], all_missing: bool) -> Column:
    lacks = F.lit(all_missing)
    for c in required:
        lacks = lacks | F.col(c).isNull()
    return lacks


def _table_stats(df: DataFrame, name: str, required: list[str], all_missing: bool,
                 work_dir: str) -> tuple[int, int, int]:
    """Rows, rows lacking a required value, and repeated rows of one table.

    Comparing whole rows of a large table would shuffle all of it.  Instead,
    each row is reduced to a 64-bit hash of all its columns and the hashes are
    counted (a shuffle of two numbers per row); the row and missing-value
    totals are observed in the same pass.  Only rows whose hash occurs more
    than once can be repeated, so only those are compared in full, grouping on
    every column (NULLs compare equal).  The shared hashes are written to the
    work folder and broadcast when there are at most ``REPEAT_BROADCAST_ROWS``.
    """
    spark = df.sparkSession
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    totals = Observation(f"validation_{name}_{uuid.uuid4().hex[:8]}")
    per_hash = (
        df.select(row_hash.alias("_h"), _lacks_required(required, all_missing).cast("long").alias("_lacks"))
        .groupBy("_h")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("_lacks").alias("_lacking"))
        .observe(totals, F.sum("_n").alias("row_count"), F.sum("_lacking").alias("null_key_rows"))
    )
    shared_path = os.path.join(work_dir, name)
    per_hash.where(F.col("_n") > 1).select("_h").write.parquet(shared_path)
    metrics = totals.get
    shared = spark.read.parquet(shared_path)
    if shared.count() <= REPEAT_BROADCAST_ROWS:
        shared = F.broadcast(shared)
    candidates = df.withColumn("_h", row_hash).join(shared, "_h", "left_semi").drop("_h")
    repeated = (
        candidates.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.sum(F.col("_n") - 1).alias("repeated")).first()["repeated"]
    )
    return int(metrics["row_count"] or 0), int(metrics["null_key_rows"] or 0), int(repeated or 0)


def input_validation(
    spark: SparkSession, folder: str, quarantine_dir: str, names: tuple[str, ...] = TABLE_NAMES
) -> DataFrame:
    """Per input table: rows, declared columns missing or mistyped, rows lacking
    required values, and repeated rows.

    Rows lacking a required value are copied unchanged to a quarantine table
    per input under ``quarantine_dir``; inputs are never altered.  The result
    has one row per table, built on the driver from per-table totals.
    """
    work_dir = new_work_dir(spark, "input-validation")
    out = []
    for name in names:
        df = spark.read.parquet(table_path(folder, name))
        problems = schema_problems(df.schema, SCHEMAS[name])
        present = {f.name for f in df.schema.fields}
        required = [c for c in REQUIRED[name] if c in present]
        all_missing = any(c not in present for c in REQUIRED[name])
        rows, lacking, repeated = _table_stats(df, name, required, all_missing, work_dir)
        if lacking:
            write_build(df.where(_lacks_required(required, all_missing)), os.path.join(quarantine_dir, name),
                        label=name)
        out.append((name, rows, problems, lacking, repeated))
    return spark.createDataFrame(out, VALIDATION_SCHEMA)


def input_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    return input_validation(spark, folder, os.path.join(tables_root(spark), "quarantine"))


# ------------------------------------------------------------- channel figures
def channel_of(c: str = "digital_vs_retail") -> F.Column:
    """Sales channel with surrounding blanks removed and lower-cased."""
    return F.lower(F.trim(F.col(c)))


def line_revenue_no_duty_null() -> F.Column:
    return F.col("gross_sales_usd") - F.col("total_discounts_usd") - F.coalesce(
        F.col("line_item_duties_usd"), F.lit(0)
    )


def daily_channel_kpis(omni_lines: DataFrame) -> DataFrame:
    """Daily distinct lines, orders and customers and revenue per channel, all history.

    Exactly repeated rows count once; a NULL duty counts as 0.  Rows that
    share a line id are copies, so de-duplicating the few columns the figures
    need equals de-duplicating whole rows, and only those columns are read.
    Lines are then rolled up to orders (line count and revenue per order)
    before the distinct counts per day, which therefore run over orders, not
    lines.
    """
    lines = omni_lines.select(
        "order_date",
        channel_of().alias("channel"),
        "order_id",
        "customer_id",
        "line_items_id",
        line_revenue_no_duty_null().alias("revenue"),
    ).distinct()
    per_order = lines.groupBy("order_date", "channel", "order_id", "customer_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("revenue").alias("revenue"),
    )
    return per_order.groupBy("order_date", "channel").agg(
        F.sum("n_lines").alias("lines"),
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
    )


def daily_channel_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, ("omni_lines",))
    return daily_channel_kpis(t["omni_lines"])


def approx_daily_distinct_customers(omni_lines: DataFrame, markets: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct domestic online customers per day and market.

    Uses mergeable HyperLogLog sketches (``2**lg_k`` buckets, about 0.8% typical
    error at the default), combined map-side, so no customer set is gathered in
    one place.  Small counts are held exactly by the sketch's list mode.
    """
    lines = omni_lines.where(
        (F.col("is_domestic") == F.lit(True)) & (F.col("digital_vs_retail") == "digital")
    ).select("order_id", "order_date", "customer_id")
    return (
        lines.join(markets.select("order_id", "dma_description"), "order_id")
        .groupBy("order_date", "dma_description")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("double").alias("approx_customers"))
    )


def approx_daily_distinct_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, ("omni_lines", "order_headers", "zip_markets"))
    return approx_daily_distinct_customers(
        t["omni_lines"], order_markets(t["order_headers"], t["zip_markets"])
    )


def zip_map_conflicts(zip_markets: DataFrame) -> DataFrame:
    """ZIP keys listed more than once or sent to several markets."""
    return (
        zip_markets.groupBy(zip_key("zip_code", trim=True).alias("zip_key"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct("dma_description").alias("markets"),
            F.countDistinct("zip_code").alias("spellings"),
            F.min("dma_description").alias("first_market"),
            F.max("dma_description").alias("last_market"),
        )
        .where(F.col("row_count") > 1)
    )


def zip_map_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, ("zip_markets",))
    return zip_map_conflicts(t["zip_markets"])


# ------------------------------------------------------------------ refresh
REFRESH_INPUTS = (
    "orders_daily", "web_sessions", "omni_lines", "order_headers", "line_attrs", "line_facts",
    "zip_markets", "store_daily", "locations", "customer_accounts", "customer_tag_history",
)
REFRESH_SCHEMA = StructType([
    StructField("feed", StringType(), False),
    StructField("row_count", LongType(), False),
    StructField("as_of", TimestampNTZType(), False),
])


def geo_holdout_feed_table(spark: SparkSession, folder: str, table_dir: str,
                           cfg: HoldoutConfig = HoldoutConfig(), view: str = "geo_holdout_feed") -> DataFrame:
    """Build the geo-holdout feed, replace the table whole, and return the rows read back.

    The catalog's ``view`` then shows the new rows.
    """
    feed = HoldoutRun(spark, folder, cfg, FEED_INPUTS).feed()
    rows = replace_table(feed, table_dir, label=cfg.as_of.isoformat())
    publish(spark, table_dir, view)
    return rows


def geo_holdout_feed_job(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                         view: str = "geo_holdout_feed") -> DataFrame:
    """The geo-holdout dashboard feed, written as a table and read back.

    Warehouses that share a catalog need a ``view`` each; the table is kept under its name.
    """
    return geo_holdout_feed_table(spark, folder, os.path.join(tables_root(spark), view), HoldoutConfig(as_of=as_of), view)


def dashboard_refresh(spark: SparkSession, folder: str, as_of: dt.datetime, root: str, view: str = "dashboard") -> DataFrame:
    """Build the three dashboard feeds for one ``as_of`` and replace them together.

    Every input is checked before anything is built.  The feeds are committed
    at once when all are complete, so readers never see feeds of two dates: a
    refresh that stops midway leaves all previous feeds in place, and running it
    again gives the same as an uninterrupted run.  The views are named
    ``<view>_<feed>``, apart from that of the feed refreshed on its own.
    """
    check_inputs(spark, folder, REFRESH_INPUTS)
    feeds = {
        "price_test_daily": PriceTestRun(spark, folder, PriceTestConfig(as_of=as_of)).daily(),
        "geo_holdout_feed": HoldoutRun(spark, folder, HoldoutConfig(as_of=as_of), FEED_INPUTS).feed(),
        "tagged_client_lines": ClientsRun(spark, folder, ClientsConfig(as_of=as_of), materialize=True).client_lines(),
    }
    rows = write_release(feeds, root, label=as_of.isoformat())
    publish_release(spark, root, {name: f"{view}_{name}" for name in feeds})
    return spark.createDataFrame([(name, n, as_of) for name, n in rows.items()], REFRESH_SCHEMA)


def dashboard_refresh_job(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                          view: str = "dashboard") -> DataFrame:
    """Refresh the dashboard feeds. Warehouses that share a catalog need a ``view`` name each."""
    return dashboard_refresh(spark, folder, as_of, os.path.join(tables_root(spark), view), view)
