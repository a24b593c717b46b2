"""Store sales: like-for-like growth, and how the store report agrees with the order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lens.config import HoldoutConfig
from retail_lens.plans.operations import channel_of, line_revenue_no_duty_null
from retail_lens.sources.tables import load_tables

MONEY = "decimal(18,2)"
#: Days between the same weekdays of two years.
YEAR_OF_WEEKS = 364


def store_regions(locations: DataFrame, own_region: str = HoldoutConfig.miami_city) -> DataFrame:
    """Reporting region of each location: its region, with the city ``own_region`` on its own.

    A location listed under several names has one row.
    """
    region = F.when(F.col("region").isNotNull() & (F.col("city") == own_region), F.lit(own_region)).otherwise(F.col("region"))
    return locations.groupBy("location_id").agg(F.max(region).alias("store_region"))


def comparable_store_sales(store_daily: DataFrame, locations: DataFrame) -> DataFrame:
    """Sales per fiscal week and region, and growth over the store-days that also traded a year before.

    A store-day is comparable when the same store has a row 364 days earlier, so
    new, closed and unreported stores count on neither side of the growth. Exactly
    repeated rows count once.
    """
    days = store_daily.select("location_id", "day", "fiscal_year", "fiscal_week", "net_sales").distinct()
    before = days.select("location_id", F.date_add("day", YEAR_OF_WEEKS).alias("day"), F.col("net_sales").alias("prior"))
    paired = days.join(before, ["location_id", "day"], "left").join(store_regions(locations), "location_id", "left")
    comparable = F.col("prior").isNotNull()
    zero = F.lit(0)
    weekly = paired.groupBy("fiscal_year", "fiscal_week", "store_region").agg(
        F.sum("net_sales").cast(MONEY).alias("all_net_sales"),
        F.countDistinct(F.when(comparable, F.col("location_id"))).alias("comparable_stores"),
        F.count("prior").alias("comparable_days"),
        F.coalesce(F.sum(F.when(comparable, F.col("net_sales"))), zero).cast(MONEY).alias("comparable_net_sales"),
        F.coalesce(F.sum("prior"), zero).cast(MONEY).alias("prior_net_sales"),
    )
    growth = F.try_divide(F.col("comparable_net_sales").cast("double"), F.col("prior_net_sales").cast("double")) - 1
    return weekly.withColumn("growth", growth)


def store_sales_reconciliation(store_daily: DataFrame, omni_lines: DataFrame) -> DataFrame:
    """Each store-day's reported orders and sales beside those of its order lines, and whether they agree.

    ``status`` is ``match``, ``differs`` or ``no report``. Exactly repeated rows of
    either table count once. Lines are rolled up to orders first, so a busy
    store's lines are combined before they meet.
    """
    report = store_daily.select(
        "location_id", "day", F.col("total_orders").alias("report_orders"), F.col("net_sales").alias("report_net_sales")
    ).distinct()
    orders = (
        omni_lines.where(channel_of() == "retail")
        .select("location_id", F.col("order_date").alias("day"), "order_id", "line_items_id", line_revenue_no_duty_null().alias("sales"))
        .distinct()
        .groupBy("location_id", "day", "order_id")
        .agg(F.sum("sales").alias("sales"))
    )
    lines = orders.groupBy("location_id", "day").agg(F.count("*").alias("line_orders"), F.sum("sales").cast(MONEY).alias("line_net_sales"))
    line_orders = F.coalesce("line_orders", F.lit(0))
    line_sales = F.coalesce("line_net_sales", F.lit(0)).cast(MONEY)
    agree = (F.col("report_orders") == line_orders) & (F.col("report_net_sales") == line_sales)
    return report.withColumn("reported", F.lit(True)).join(lines, ["location_id", "day"], "full").select(
        "location_id",
        "day",
        "report_orders",
        line_orders.alias("line_orders"),
        "report_net_sales",
        line_sales.alias("line_net_sales"),
        F.when(F.col("reported").isNull(), "no report").when(agree, "match").otherwise("differs").alias("status"),
    )


def comparable_store_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Like-for-like store sales per fiscal week and region."""
    t = load_tables(spark, folder, ("store_daily", "locations"))
    return comparable_store_sales(t["store_daily"], t["locations"])


def store_sales_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store-days whose report and order lines agree, differ, or lack a report."""
    t = load_tables(spark, folder, ("store_daily", "omni_lines"))
    return store_sales_reconciliation(t["store_daily"], t["omni_lines"])
