"""Geo holdout experiment: media is withheld in a list of holdout market areas
(DMAs), and daily sales in holdout and control markets are compared with a
thirty-day pre-test baseline and with last year, aligned by weekday.

Building blocks:

* market lookups: a ZIP-to-market map keyed by a five-character ZIP, the
  stores with their reporting region, and the holdout flag per market;
* customer first purchase dates, which split buyers into new and returning;
* four panels: online and store rows per market and day in the test windows,
  and per-market pre-test baselines;
* the dashboard views: the watched regions, and holdout, control and national
  roll-ups.

Panels keep their measures exact (decimals and whole numbers) and turn them
into doubles only on output, so every rounding rule is applied to exact
values.  Scale notes: the market map has a fixed size and national traffic one
row per day, so both are broadcast; stores are broadcast after a row-count
check; lines are reduced to one row per order
before distinct customers are counted; the three roll-ups share one
grouping-sets aggregate over the panel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lens.config import HoldoutConfig, refresh_stamp, two_year_horizon
from retail_lens.functions import (
    date_label,
    date_lit,
    day_of_week,
    half_up_div,
    in_date_range,
    line_revenue,
    safe_ratio,
    ts_lit,
    yoy_flag,
    zip_key,
)
from retail_lens.operators import broadcast_if_small, fits, left_join_spreading_nulls, union_all
from retail_lens.plans.clients import customer_first_purchase
from retail_lens.session import work_root
from retail_lens.sources.tables import load_tables

EXACT = "decimal(38,10)"
MONEY = "decimal(18,2)"

PANEL_KEYS = (
    "fiscal_year", "fiscal_week", "day_of_week", "day", "date_label",
    "dma_region", "store_region", "period", "channel", "yoy_flag",
)
PANEL_MEASURES = (
    "traffic", "conversion_rate", "aov", "revenue", "orders", "new_customers",
    "returning_customers", "total_traffic", "total_revenue", "total_orders",
    "total_new_customers", "total_returning_customers",
)
PANEL_COLUMNS = PANEL_KEYS + PANEL_MEASURES + ("holdout_signal",)
# The roll-up key: every panel key except the two region columns.
ROLLUP_KEYS = (
    "fiscal_year", "fiscal_week", "day_of_week", "day", "date_label",
    "period", "channel", "yoy_flag",
)
FEED_COLUMNS = (
    "fiscal_year", "fiscal_week", "day_of_week", "day", "date_label", "dma_region",
    "store_region", "period", "channel", "yoy_flag", "traffic", "orders",
    "conversion_rate", "aov", "revenue", "new_customers", "returning_customers",
    "holdout_signal",
)

# Stores are broadcast to the store-day rows up to this many (about 20 MB);
# a larger chain is joined by sort-merge.
STORE_BROADCAST_ROWS = 200_000

DIGITAL_INPUTS = ("omni_lines", "order_headers", "line_attrs", "zip_markets")
PANEL_INPUTS = DIGITAL_INPUTS + ("store_daily", "locations")
FEED_INPUTS = PANEL_INPUTS + ("web_sessions",)


# ---------------------------------------------------------------------- lookups
def holdout_signal(market: str | Column, markets: tuple[str, ...]) -> Column:
    """1 when the market is one of the holdout markets (exact match), else 0."""
    m = F.col(market) if isinstance(market, str) else market
    return F.when(m.isin(list(markets)), 1).otherwise(0).cast("int")


def holdout_market_flags(zip_markets: DataFrame, markets: tuple[str, ...]) -> DataFrame:
    return (
        zip_markets.where(F.col("dma_description").isNotNull())
        .select("dma_description")
        .distinct()
        .withColumn("holdout_signal", holdout_signal("dma_description", markets))
    )


def market_map(zip_markets: DataFrame, dedupe: bool = False) -> DataFrame:
    """The ZIP map keyed by its trimmed, padded ZIP; NULL markets dropped.

    With ``dedupe`` each raw ZIP keeps only its greatest market, so differently
    spelled ZIPs still give several rows for one key.
    """
    rows = zip_markets.where(F.col("dma_description").isNotNull())
    if dedupe:
        rows = rows.groupBy("zip_code").agg(F.max("dma_description").alias("dma_description"))
    return rows.select(zip_key("zip_code", trim=True).alias("zip_key"), "dma_description")


def order_markets(order_headers: DataFrame, zip_markets: DataFrame) -> DataFrame:
    """Market of each order by its ship-to ZIP; repeated or conflicting map rows repeat the order.

    The map has a fixed size, bounded by the five-digit ZIP space, so it is broadcast.
    """
    orders = order_headers.where(F.col("destination_zip").isNotNull()).select(
        "order_id", "destination_zip", zip_key("destination_zip").alias("zip_key")
    )
    return orders.join(F.broadcast(market_map(zip_markets)), "zip_key").select(
        "order_id", "destination_zip", "zip_key", "dma_description"
    )


def _stores(locations: DataFrame, cfg: HoldoutConfig) -> DataFrame:
    """US stores with a region, one row per location and region fields."""
    return (
        locations.where(
            F.col("country").isin(list(cfg.store_countries)) & F.col("region").isNotNull()
        )
        .select(
            "location_id",
            "region",
            F.when(F.col("city") == cfg.miami_city, F.lit(cfg.miami_city))
            .otherwise(F.col("region"))
            .alias("store_region"),
            "zip",
        )
        .distinct()
    )


def store_markets(
    locations: DataFrame, zip_markets: DataFrame, cfg: HoldoutConfig, dedupe: bool = False
) -> DataFrame:
    """US stores with a region, their reporting region and their ZIP's market(s)."""
    stores = _stores(locations, cfg).withColumn("zip_key", zip_key("zip"))
    return (
        stores.join(F.broadcast(market_map(zip_markets, dedupe)), "zip_key")
        .select(
            "location_id",
            "region",
            "store_region",
            "zip",
            "dma_description",
            holdout_signal("dma_description", cfg.markets).alias("holdout_signal"),
        )
    )


def national_daily_traffic(web_sessions: DataFrame, as_of: dt.datetime, country: str = "us") -> DataFrame:
    """US web sessions per day from two years back; the code match is case-sensitive."""
    return (
        web_sessions.where(
            (F.col("session_date") >= date_lit(two_year_horizon(as_of)))
            & (F.col("country_code") == country)
        )
        .groupBy(F.col("session_date").alias("date"))
        .agg(F.coalesce(F.sum("sessions"), F.lit(0)).alias("visits"))
    )


def store_new_vs_returning(omni_lines: DataFrame, first_purchase: DataFrame, after: dt.date) -> DataFrame:
    """Distinct new and returning retail customers per store and day after ``after``.

    New means the customer's first purchase day is that day; returning, any
    other day, earlier or later.  Customers without a first day count in neither.
    Lines are first reduced to distinct (store, day, customer).
    """
    visits = (
        omni_lines.where(
            (F.col("digital_vs_retail") == "retail") & (F.col("order_date") > date_lit(after))
        )
        .select("location_id", "order_date", "customer_id")
        .distinct()
    )
    first = F.col("min_purchase_date")
    return (
        visits.join(first_purchase, "customer_id", "left")
        .groupBy("location_id", "order_date")
        .agg(
            F.count(F.when(first == F.col("order_date"), 1)).alias("new_customers"),
            F.count(F.when(first != F.col("order_date"), 1)).alias("returning_customers"),
        )
    )


def yoy_date_labels(omni_lines: DataFrame, cfg: HoldoutConfig) -> DataFrame:
    """Weekday, current-or-prior-year flag and weekday-aligned label per order day."""
    return (
        omni_lines.select("order_date", "fiscal_year")
        .distinct()
        .select(
            "order_date",
            "fiscal_year",
            day_of_week("order_date").alias("day_of_week"),
            yoy_flag("fiscal_year", cfg.current_fiscal_year).alias("yoy_flag"),
            date_label("order_date", "fiscal_year", cfg.current_fiscal_year, cfg.shift_days).alias(
                "date_label"
            ),
        )
    )


# ----------------------------------------------------------------------- panels
def _in_windows(c: str, windows) -> Column:
    cond = F.lit(False)
    for start, end in windows:
        cond = cond | (in_date_range(c, start, end) if end is not None else (F.col(c) >= date_lit(start)))
    return cond


def _test_windows(cfg: HoldoutConfig) -> tuple:
    return ((cfg.test_start, None), cfg.prior_test)


def _daily_labels(cfg: HoldoutConfig) -> list[Column]:
    return [
        day_of_week("day").alias("day_of_week"),
        date_label("day", "fiscal_year", cfg.current_fiscal_year, cfg.shift_days).alias("date_label"),
        yoy_flag("fiscal_year", cfg.current_fiscal_year).alias("yoy_flag"),
    ]


def _exact(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(EXACT)


def _null_exact() -> Column:
    return F.lit(None).cast(EXACT)


def _zero_exact() -> Column:
    return F.lit(0).cast(EXACT)


def digital_orders(
    omni_lines: DataFrame,
    markets: DataFrame,
    first_purchase: DataFrame,
    windows,
) -> DataFrame:
    """Domestic online orders in the windows: one row per (year, week, day, market, order, customer).

    Revenue sums the lines whose gross, duties and discounts are all present
    (NULL when none).  Each map row of the order's ZIP repeats the order.
    Lines are reduced to orders before the market join, which repeats whole
    orders, so the sums are the same as repeating each line.  Guest orders
    (no customer) are spread over many partitions in the join with first
    purchase days.
    """
    per_order = (
        omni_lines.where(
            (F.col("is_domestic") == F.lit(True))
            & (F.col("digital_vs_retail") == "digital")
            & _in_windows("order_date", windows)
        )
        .groupBy("fiscal_year", "fiscal_week", F.col("order_date").alias("day"), "order_id", "customer_id")
        .agg(F.sum(line_revenue()).alias("revenue"))
    )
    placed = per_order.join(
        markets.select("order_id", F.col("dma_description").alias("dma_region")), "order_id"
    )
    # Guest orders have no customer; they are spread instead of sharing one task.
    return left_join_spreading_nulls(placed, first_purchase, "customer_id")


def _digital_measures(new_rule: Column, returning_rule: Column) -> list[Column]:
    return [
        F.sum("revenue").alias("revenue"),
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct(F.when(new_rule, F.col("customer_id"))).alias("new_customers"),
        F.countDistinct(F.when(returning_rule, F.col("customer_id"))).alias("returning_customers"),
    ]


def digital_test_daily_exact(orders: DataFrame, cfg: HoldoutConfig) -> DataFrame:
    first, day = F.col("min_purchase_date"), F.col("day")
    agg = orders.groupBy("fiscal_year", "fiscal_week", "day", "dma_region").agg(
        *_digital_measures(first == day, first != day)
    )
    return agg.select(
        "fiscal_year",
        "fiscal_week",
        "day",
        "dma_region",
        *_daily_labels(cfg),
        F.lit("empty").alias("store_region"),
        F.lit("daily").alias("period"),
        F.lit("digital").alias("channel"),
        _null_exact().alias("traffic"),
        _null_exact().alias("conversion_rate"),
        _exact(F.try_divide(F.col("revenue"), F.col("orders").cast(EXACT))).alias("aov"),
        _exact("revenue").alias("revenue"),
        _exact("orders").alias("orders"),
        _exact("new_customers").alias("new_customers"),
        _exact("returning_customers").alias("returning_customers"),
        *[_zero_exact().alias(c) for c in PANEL_MEASURES[7:]],
        holdout_signal("dma_region", cfg.markets).alias("holdout_signal"),
    ).select(*PANEL_COLUMNS)


def digital_pre_test_daily(orders: DataFrame) -> DataFrame:
    """Online measures per (fiscal year, day, market) in the pre-test windows.

    Returning customers here are those whose first purchase came before the day.
    """
    first, day = F.col("min_purchase_date"), F.col("day")
    agg = orders.groupBy("fiscal_year", "day", "dma_region").agg(
        *_digital_measures(first == day, first < day)
    )
    return agg.select(
        "fiscal_year",
        "day",
        "dma_region",
        F.try_divide(F.col("revenue"), F.col("orders").cast(EXACT)).alias("aov"),
        "revenue",
        "orders",
        "new_customers",
        "returning_customers",
    )


def _baseline_labels(cfg: HoldoutConfig, channel: str) -> list[Column]:
    fy = F.col("fiscal_year")
    return [
        F.lit(-1).alias("fiscal_week"),
        F.lit(-1).alias("day_of_week"),
        F.when(fy == cfg.current_fiscal_year, date_lit(cfg.baseline_day))
        .otherwise(date_lit(cfg.prior_baseline_day))
        .alias("day"),
        F.lit(cfg.baseline_day.isoformat()).alias("date_label"),
        F.lit("pre-test").alias("period"),
        F.lit(channel).alias("channel"),
        yoy_flag("fiscal_year", cfg.current_fiscal_year).alias("yoy_flag"),
    ]


def digital_pre_test_exact(daily: DataFrame, cfg: HoldoutConfig) -> DataFrame:
    """Per (fiscal year, market): means over days with rows, and window totals."""
    agg = daily.groupBy("fiscal_year", "dma_region").agg(
        F.avg(_exact("aov")).alias("aov"),
        F.avg(_exact("revenue")).alias("revenue"),
        F.avg(_exact("orders")).alias("orders"),
        F.avg(_exact("new_customers")).alias("new_customers"),
        F.avg(_exact("returning_customers")).alias("returning_customers"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("orders").alias("total_orders"),
        F.sum("new_customers").alias("total_new_customers"),
        F.sum("returning_customers").alias("total_returning_customers"),
    )
    return agg.select(
        "fiscal_year",
        "dma_region",
        *_baseline_labels(cfg, "digital"),
        F.lit("empty").alias("store_region"),
        _null_exact().alias("traffic"),
        _null_exact().alias("conversion_rate"),
        *[_exact(c).alias(c) for c in ("aov", "revenue", "orders", "new_customers", "returning_customers")],
        _null_exact().alias("total_traffic"),
        *[_exact(c).alias(c) for c in PANEL_MEASURES[8:]],
        holdout_signal("dma_region", cfg.markets).alias("holdout_signal"),
    ).select(*PANEL_COLUMNS)


def store_days(
    store_daily: DataFrame, stores: DataFrame, new_vs_returning: DataFrame, windows,
    small_stores: bool | None = None,
) -> DataFrame:
    """Store-day rows in the windows, with market, region and new/returning counts.

    ``small_stores`` says whether the stores may be broadcast (counted here
    when not given).
    """
    days = store_daily.where(_in_windows("day", windows))
    nvr = new_vs_returning.select(
        "location_id",
        F.col("order_date").alias("day"),
        F.col("new_customers").alias("nvr_new"),
        F.col("returning_customers").alias("nvr_returning"),
    )
    if small_stores is None:
        stores = broadcast_if_small(stores, STORE_BROADCAST_ROWS)
    elif small_stores:
        stores = F.broadcast(stores)
    return days.join(stores, "location_id").join(nvr, ["location_id", "day"], "left")


def store_test_daily_exact(rows: DataFrame, cfg: HoldoutConfig) -> DataFrame:
    agg = rows.groupBy(
        "fiscal_year", "fiscal_week", "day", F.col("dma_description").alias("dma_region"), "store_region"
    ).agg(
        F.coalesce(F.sum("traffic"), F.lit(0)).alias("traffic"),
        F.sum("total_orders").alias("orders"),
        F.sum("net_sales").alias("revenue"),
        F.coalesce(F.sum("nvr_new"), F.lit(0)).alias("new_customers"),
        F.coalesce(F.sum("nvr_returning"), F.lit(0)).alias("returning_customers"),
    )
    orders = F.col("orders")
    return agg.select(
        "fiscal_year",
        "fiscal_week",
        "day",
        "dma_region",
        "store_region",
        *_daily_labels(cfg),
        F.lit("daily").alias("period"),
        F.lit("retail").alias("channel"),
        _exact("traffic").alias("traffic"),
        _exact(half_up_div(F.coalesce(orders, F.lit(0)), "traffic", 2)).alias("conversion_rate"),
        _exact(F.try_divide(F.col("revenue"), orders.cast(EXACT))).alias("aov"),
        _exact("revenue").alias("revenue"),
        _exact("orders").alias("orders"),
        _exact("new_customers").alias("new_customers"),
        _exact("returning_customers").alias("returning_customers"),
        *[_zero_exact().alias(c) for c in PANEL_MEASURES[7:]],
        holdout_signal("dma_region", cfg.markets).alias("holdout_signal"),
    ).select(*PANEL_COLUMNS)


def store_pre_test_daily(rows: DataFrame, cfg: HoldoutConfig) -> DataFrame:
    """Zero-filled store totals per (year, day, raw region, reporting region, market)."""
    z = F.lit(0)
    agg = rows.groupBy(
        "fiscal_year", "day", "region", "store_region", F.col("dma_description").alias("dma_region")
    ).agg(
        F.sum(F.coalesce("traffic", z)).alias("total_traffic"),
        F.sum(F.coalesce("net_sales", z)).cast(MONEY).alias("total_revenue"),
        F.sum(F.coalesce("total_orders", z)).alias("total_orders"),
        F.sum(F.coalesce("nvr_new", z)).alias("total_new_customers"),
        F.sum(F.coalesce("nvr_returning", z)).alias("total_returning_customers"),
    )
    return agg.withColumn("holdout_signal", holdout_signal("dma_region", cfg.markets))


def store_pre_test_exact(daily: DataFrame, cfg: HoldoutConfig) -> DataFrame:
    """Per (fiscal year, market, store region): means of daily values and window totals.

    Conversion is the mean of daily ratios rounded to 2 places over days with
    traffic, then rounded to 4; order value the mean over days with orders;
    both are 0 when no day qualifies.
    """
    tt, to, tr = F.col("total_traffic"), F.col("total_orders"), F.col("total_revenue")
    daily_conv = F.when(tt != 0, half_up_div(to, tt, 2))
    daily_aov = F.when(to != 0, F.try_divide(tr, to.cast(EXACT)))
    agg = daily.groupBy("fiscal_year", "dma_region", "store_region").agg(
        F.sum(tt).alias("total_traffic"),
        F.count(F.lit(1)).alias("n_days"),
        F.sum(daily_conv).alias("conv_sum"),
        F.count(daily_conv).alias("conv_days"),
        F.avg(_exact(daily_aov)).alias("aov"),
        F.avg(_exact(tr)).alias("revenue"),
        F.avg(_exact(to)).alias("orders"),
        F.avg(_exact("total_new_customers")).alias("new_customers"),
        F.avg(_exact("total_returning_customers")).alias("returning_customers"),
        F.sum(tr).alias("total_revenue"),
        F.sum(to).alias("total_orders"),
        F.sum("total_new_customers").alias("total_new_customers"),
        F.sum("total_returning_customers").alias("total_returning_customers"),
        F.max("holdout_signal").alias("holdout_signal"),
    )
    return agg.select(
        "fiscal_year",
        "dma_region",
        "store_region",
        *_baseline_labels(cfg, "retail"),
        _exact(half_up_div("total_traffic", "n_days", 2)).alias("traffic"),
        _exact(F.coalesce(half_up_div("conv_sum", "conv_days", 4), F.lit(0))).alias("conversion_rate"),
        _exact(F.coalesce(F.col("aov"), F.lit(0))).alias("aov"),
        *[_exact(c).alias(c) for c in ("revenue", "orders", "new_customers", "returning_customers")],
        *[_exact(c).alias(c) for c in PANEL_MEASURES[7:]],
        F.col("holdout_signal").cast("int").alias("holdout_signal"),
    ).select(*PANEL_COLUMNS)


def as_panel(df: DataFrame) -> DataFrame:
    """The public panel: measures as doubles."""
    return df.select(
        *PANEL_KEYS, *[F.col(c).cast("double").alias(c) for c in PANEL_MEASURES], "holdout_signal"
    )


def store_daily_kpis(
    store_daily: DataFrame, locations: DataFrame, new_vs_returning: DataFrame, cfg: HoldoutConfig
) -> DataFrame:
    """Per store and day over all history: traffic, orders, conversion, order value, sales, customers."""
    regions = locations.groupBy("location_id").agg(
        F.max(
            F.when(F.col("city") == cfg.miami_city, F.lit(cfg.miami_city)).otherwise(F.col("region"))
        ).alias("store_region")
    )
    days = store_daily.distinct().join(regions, "location_id")
    nvr = new_vs_returning.withColumnRenamed("order_date", "day")
    traffic, orders = F.col("traffic"), F.col("total_orders")
    return days.join(nvr, ["location_id", "day"], "left").select(
        "location_id",
        "day",
        "store_region",
        "traffic",
        orders.alias("orders"),
        "net_sales",
        F.when(traffic != 0, safe_ratio(orders, traffic)).alias("conversion_rate"),
        F.when(orders != 0, safe_ratio("net_sales", orders)).alias("aov"),
        "new_customers",
        "returning_customers",
    )


# ----------------------------------------------------------------------- views
def focus_regions(panel: DataFrame, cfg: HoldoutConfig) -> DataFrame:
    """Panel rows of the watched regions, unchanged and not re-aggregated."""
    retail = (F.col("channel") == "retail") & (
        F.col("store_region").isin(list(cfg.focus_store_regions))
        | ((F.col("store_region") == cfg.focus_control_region) & (F.col("holdout_signal") == 0))
    )
    digital = (F.col("channel") == "digital") & F.col("dma_region").isin(list(cfg.focus_markets))
    return panel.where(retail | digital).select(
        *[c if c in PANEL_KEYS else F.col(c).cast("double").alias(c) for c in FEED_COLUMNS]
    )


def rollups(panel_exact: DataFrame, national_traffic: DataFrame | None, cfg: HoldoutConfig) -> DataFrame:
    """Holdout, control and national roll-ups of the panel in one grouping-sets aggregate.

    Daily rows add the daily measures; pre-test rows divide window totals by
    ``cfg.divisor`` (whole-number counts truncated).  Conversion and order
    value are ratios of sums.  National online traffic is the day's national
    web sessions, taken for the baseline day on pre-test rows.  Without national
    traffic only the holdout and control roll-ups are made.
    """
    keys = list(ROLLUP_KEYS)
    sets = [keys + ["holdout_signal"]] + ([] if national_traffic is None else [keys])
    agg = panel_exact.groupingSets(sets, *keys, "holdout_signal").agg(
        F.grouping("holdout_signal").alias("_national"),
        F.avg("holdout_signal").alias("signal_mean"),
        F.sum("traffic").alias("s_traffic"),
        F.sum("orders").alias("s_orders"),
        F.sum("revenue").alias("s_revenue"),
        F.sum("new_customers").alias("s_new"),
        F.sum("returning_customers").alias("s_returning"),
        F.sum("total_traffic").alias("s_total_traffic"),
        F.sum("total_revenue").alias("s_total_revenue"),
        F.sum("total_orders").alias("s_total_orders"),
        F.sum("total_new_customers").alias("s_total_new"),
        F.sum("total_returning_customers").alias("s_total_returning"),
    )
    d = cfg.divisor
    pre = F.col("period") == "pre-test"
    national = F.col("_national") == 1

    def whole_div(c: str) -> Column:
        return F.floor(F.col(c) / F.lit(d)).cast(EXACT)

    orders = F.when(pre, whole_div("s_total_orders")).otherwise(F.col("s_orders"))
    revenue = F.when(pre, half_up_div("s_total_revenue", F.lit(d), 2)).otherwise(
        F.round(F.col("s_revenue"), 2)
    )
    new = F.when(pre, whole_div("s_total_new")).otherwise(F.col("s_new"))
    returning = F.when(pre, whole_div("s_total_returning")).otherwise(F.col("s_returning"))
    arm_traffic = F.when(pre, half_up_div("s_total_traffic", F.lit(d), 2)).otherwise(
        F.round(F.col("s_traffic"), 2)
    )
    conv_num = F.when(pre, F.col("s_total_orders")).otherwise(F.col("s_orders"))
    conv_den = F.when(pre, F.col("s_total_traffic")).otherwise(F.col("s_traffic"))
    aov_num = F.when(pre, F.col("s_total_revenue")).otherwise(F.col("s_revenue"))
    aov_den = F.when(pre, F.col("s_total_orders")).otherwise(F.col("s_orders"))

    if national_traffic is None:
        joined = agg.withColumn("_visits", F.lit(None).cast("long"))
    else:
        visits = national_traffic.select(F.col("date").alias("_visit_day"), F.col("visits").alias("_visits"))
        joined = agg.join(
            F.broadcast(visits),
            national & (F.col("channel") == "digital") & (F.col("day") == F.col("_visit_day")),
            "left",
        )
    national_traffic_value = F.when(
        F.col("channel") == "digital", F.coalesce(F.col("_visits"), F.lit(0)).cast(EXACT)
    ).otherwise(arm_traffic)
    label = (
        F.when(national, F.lit("National"))
        .when(F.col("holdout_signal") == 1, F.lit("All Hold Out"))
        .otherwise(F.lit("All Control"))
    )
    out = joined.select(
        *keys,
        label.alias("dma_region"),
        label.alias("store_region"),
        F.when(national, national_traffic_value).otherwise(arm_traffic).cast("double").alias("traffic"),
        orders.cast("double").alias("orders"),
        F.when(national, F.lit(None))
        .otherwise(half_up_div(conv_num, conv_den, 4))
        .cast("double")
        .alias("conversion_rate"),
        half_up_div(aov_num, aov_den, 2).cast("double").alias("aov"),
        revenue.cast("double").alias("revenue"),
        new.cast("double").alias("new_customers"),
        returning.cast("double").alias("returning_customers"),
        F.col("signal_mean").cast("double").alias("holdout_signal"),
    )
    return out.select(*FEED_COLUMNS)


def _arm(rolled: DataFrame, label: str) -> DataFrame:
    return rolled.where(F.col("dma_region") == label)


def holdout_vs_control_daily(rolled: DataFrame) -> DataFrame:
    """Holdout and control revenue and orders side by side, with the revenue ratio."""
    keys = list(ROLLUP_KEYS)
    h = _arm(rolled, "All Hold Out").select(
        *keys, F.col("revenue").alias("holdout_revenue"), F.col("orders").alias("holdout_orders")
    )
    c = _arm(rolled, "All Control").select(
        *keys, F.col("revenue").alias("control_revenue"), F.col("orders").alias("control_orders")
    )
    return h.join(c, keys, "full").select(
        *keys,
        "holdout_revenue",
        "holdout_orders",
        "control_revenue",
        "control_orders",
        F.when(F.col("control_revenue") != 0, F.col("holdout_revenue") / F.col("control_revenue")).alias(
            "revenue_ratio"
        ),
    )


def geo_holdout_lift(rolled: DataFrame, cfg: HoldoutConfig) -> DataFrame:
    """Difference-in-differences estimate of media's incremental revenue.

    Media runs in control markets and is withheld in holdout markets.  Per
    year (current or prior) and channel, the holdout markets' test-to-baseline
    growth estimates how control markets would have grown without media; the
    control markets' actual test revenue above that is the incremental revenue.
    Test figures are daily means over the test window; baselines are the
    pre-test daily averages.
    """
    arms = rolled.where(F.col("dma_region").isin("All Hold Out", "All Control")).select(
        "yoy_flag", "channel", "period", "dma_region", "revenue", "orders"
    )
    per = arms.groupBy("yoy_flag", "channel").agg(
        *[
            F.avg(F.when((F.col("period") == p) & (F.col("dma_region") == a), F.col(m))).alias(
                f"{tag}_{p_tag}_{m}"
            )
            for a, tag in (("All Hold Out", "holdout"), ("All Control", "control"))
            for p, p_tag in (("daily", "test"), ("pre-test", "pre"))
            for m in ("revenue", "orders")
        ],
        F.sum(F.when((F.col("period") == "daily") & (F.col("dma_region") == "All Control"), F.col("revenue"))).alias(
            "control_test_revenue_total"
        ),
        F.count(F.when((F.col("period") == "daily") & (F.col("dma_region") == "All Control"), 1)).alias(
            "control_test_days"
        ),
    )
    growth = F.try_divide(F.col("holdout_test_revenue"), F.col("holdout_pre_revenue"))
    expected = F.col("control_pre_revenue") * growth
    incremental_daily = F.col("control_test_revenue_mean") - expected
    return (
        per.withColumn("control_test_revenue_mean",
                       F.col("control_test_revenue_total") / F.col("control_test_days"))
        .select(
            "yoy_flag",
            "channel",
            F.col("holdout_pre_revenue").alias("holdout_baseline_daily_revenue"),
            F.col("holdout_test_revenue").alias("holdout_test_daily_revenue"),
            F.col("control_pre_revenue").alias("control_baseline_daily_revenue"),
            F.col("control_test_revenue_mean").alias("control_test_daily_revenue"),
            growth.alias("holdout_growth"),
            expected.alias("control_expected_daily_revenue"),
            incremental_daily.alias("incremental_daily_revenue"),
            (incremental_daily * F.col("control_test_days")).alias("incremental_revenue"),
            F.try_divide(incremental_daily, expected).alias("lift"),
            F.col("control_test_days").alias("test_days"),
        )
    )


def holdout_market_balance(panel_exact: DataFrame) -> DataFrame:
    """Pre-test totals per market and channel, with each market's share of its arm.

    Media is withheld in the holdout markets, so the comparison with control
    markets only holds if the two arms looked alike before the test.  Per
    fiscal year, channel and market: the thirty-day pre-test revenue, orders
    and (stores only) door traffic, the number of markets in its arm, and the
    market's share of its arm's revenue and orders (NULL when the arm total
    is 0).  Arm totals are a second aggregate over the per-market rows, which
    are few (years x channels x markets), joined back by key.
    """
    pre = panel_exact.where(F.col("period") == "pre-test")
    per_market = pre.groupBy("fiscal_year", "channel", "dma_region", "holdout_signal").agg(
        F.sum("total_revenue").alias("revenue"),
        F.sum("total_orders").alias("orders"),
        F.sum("total_traffic").alias("traffic"),
    )
    arm_keys = ["fiscal_year", "channel", "holdout_signal"]
    arms = per_market.groupBy(*arm_keys).agg(
        F.count(F.lit(1)).alias("arm_markets"),
        F.sum("revenue").alias("arm_revenue"),
        F.sum("orders").alias("arm_orders"),
    )
    return per_market.join(arms, arm_keys).select(
        "fiscal_year",
        "channel",
        "dma_region",
        "holdout_signal",
        F.col("revenue").cast(MONEY).alias("pre_test_revenue"),
        F.col("orders").cast("bigint").alias("pre_test_orders"),
        F.col("traffic").cast("bigint").alias("pre_test_traffic"),
        "arm_markets",
        safe_ratio("revenue", "arm_revenue").alias("revenue_share"),
        safe_ratio("orders", "arm_orders").alias("orders_share"),
    )


# ------------------------------------------------------------------------- run
class HoldoutRun:
    """The relations of one geo-holdout build over a warehouse folder.

    Shared relations (first purchases, order markets, store counts, online
    orders of all windows) are built once per run and reused, so Spark plans
    each once and reuses its shuffles.  The panel feeding the dashboard views
    is small (days x markets x regions) and is checkpointed once, so the four
    views read it instead of recomputing it.
    """

    def __init__(self, spark: SparkSession, folder: str, cfg: HoldoutConfig = HoldoutConfig(),
                 names: tuple[str, ...] = FEED_INPUTS):
        self.spark = spark
        self.t = load_tables(spark, folder, names)
        self.cfg = cfg
        self._built: dict[str, DataFrame] = {}
        self._small_stores: bool | None = None

    def _once(self, key: str, build) -> DataFrame:
        if key not in self._built:
            self._built[key] = build()
        return self._built[key]

    def first_purchase(self) -> DataFrame:
        return self._once("first_purchase", lambda: customer_first_purchase(
            self.t["line_attrs"], self.t["order_headers"]))

    def order_markets(self) -> DataFrame:
        return self._once("order_markets", lambda: order_markets(self.t["order_headers"], self.t["zip_markets"]))

    def new_vs_returning(self) -> DataFrame:
        return self._once("new_vs_returning", lambda: store_new_vs_returning(
            self.t["omni_lines"], self.first_purchase(), self.cfg.new_customers_after))

    def _digital(self) -> DataFrame:
        """Online orders of the test and pre-test windows, from one scan of the lines."""
        windows = _test_windows(self.cfg) + tuple(self.cfg.digital_pre_test)
        return self._once("digital", lambda: digital_orders(
            self.t["omni_lines"], self.order_markets(), self.first_purchase(), windows))

    def digital_test_exact(self) -> DataFrame:
        orders = self._digital().where(_in_windows("day", _test_windows(self.cfg)))
        return digital_test_daily_exact(orders, self.cfg)

    def digital_pre_daily(self) -> DataFrame:
        orders = self._digital().where(_in_windows("day", self.cfg.digital_pre_test))
        return digital_pre_test_daily(orders)

    def digital_pre_exact(self) -> DataFrame:
        return digital_pre_test_exact(self.digital_pre_daily(), self.cfg)

    def store_markets(self, dedupe: bool = False) -> DataFrame:
        return self._once(f"store_markets_{dedupe}", lambda: store_markets(
            self.t["locations"], self.t["zip_markets"], self.cfg, dedupe))

    def small_stores(self) -> bool:
        """Whether the mapped stores are few enough to broadcast; checked once per run."""
        if self._small_stores is None:
            self._small_stores = fits(self.store_markets(), STORE_BROADCAST_ROWS)
        return self._small_stores

    def store_test_exact(self) -> DataFrame:
        rows = store_days(self.t["store_daily"], self.store_markets(), self.new_vs_returning(),
                          _test_windows(self.cfg), self.small_stores())
        return store_test_daily_exact(rows, self.cfg)

    def store_pre_daily(self) -> DataFrame:
        # The deduplicated map gives no more stores than the plain one.
        rows = store_days(self.t["store_daily"], self.store_markets(dedupe=True), self.new_vs_returning(),
                          self.cfg.retail_pre_test, self.small_stores())
        return store_pre_test_daily(rows, self.cfg)

    def store_pre_exact(self) -> DataFrame:
        return store_pre_test_exact(self.store_pre_daily(), self.cfg)

    def panel_exact(self) -> DataFrame:
        return self._once("panel", lambda: union_all([
            self.store_test_exact(), self.digital_test_exact(), self.store_pre_exact(), self.digital_pre_exact(),
        ]))

    def panel_for_views(self) -> DataFrame:
        """The panel written once to the checkpoint folder; its size is bounded by days x markets."""
        work_root(self.spark)
        return self._once("panel_checkpoint", lambda: self.panel_exact().checkpoint(eager=True))

    def national_traffic(self) -> DataFrame:
        return national_daily_traffic(self.t["web_sessions"], self.cfg.as_of, self.cfg.domestic_country)

    def rollups(self) -> DataFrame:
        return rollups(self.panel_for_views(), self.national_traffic(), self.cfg)

    def arms(self) -> DataFrame:
        """Holdout and control roll-ups, which need no web sessions."""
        return rollups(self.panel_for_views(), None, self.cfg)

    def feed(self) -> DataFrame:
        """Focus-region rows plus the three roll-ups, stamped with the refresh time."""
        rows = union_all([focus_regions(as_panel(self.panel_for_views()), self.cfg), self.rollups()])
        return rows.withColumn("last_refreshed_at", ts_lit(refresh_stamp(self.cfg.as_of)))


def _run(spark, folder, names=PANEL_INPUTS) -> HoldoutRun:
    return HoldoutRun(spark, folder, names=names)


def holdout_market_flags_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, ("zip_markets",))
    return holdout_market_flags(t["zip_markets"], HoldoutConfig().markets)


def order_markets_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, ("order_headers", "zip_markets")).order_markets()


def store_markets_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, ("locations", "zip_markets")).store_markets()


def national_daily_traffic_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, ("web_sessions",)).national_traffic()


def store_new_vs_returning_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, ("omni_lines", "line_attrs", "order_headers")).new_vs_returning()


def yoy_date_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, ("omni_lines",))
    return yoy_date_labels(t["omni_lines"], HoldoutConfig())


def digital_test_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    return as_panel(_run(spark, folder, DIGITAL_INPUTS).digital_test_exact())


def store_test_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    return as_panel(_run(spark, folder).store_test_exact())


def digital_pre_test_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    daily = _run(spark, folder, DIGITAL_INPUTS).digital_pre_daily()
    return daily.select(
        "fiscal_year",
        "day",
        "dma_region",
        F.col("aov").cast("double").alias("aov"),
        F.col("revenue").cast("double").alias("revenue"),
        "orders",
        "new_customers",
        "returning_customers",
    )


def digital_pre_test_job(spark: SparkSession, folder: str) -> DataFrame:
    return as_panel(_run(spark, folder, DIGITAL_INPUTS).digital_pre_exact())


def store_pre_test_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).store_pre_daily()


def store_pre_test_job(spark: SparkSession, folder: str) -> DataFrame:
    return as_panel(_run(spark, folder).store_pre_exact())


def store_daily_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder, ("store_daily", "locations", "omni_lines", "line_attrs", "order_headers"))
    return store_daily_kpis(run.t["store_daily"], run.t["locations"], run.new_vs_returning(), run.cfg)


def geo_holdout_panel_job(spark: SparkSession, folder: str) -> DataFrame:
    return as_panel(_run(spark, folder).panel_exact())


def focus_regions_job(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return focus_regions(as_panel(run.panel_exact()), run.cfg)


def holdout_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    return _arm(_run(spark, folder).arms(), "All Hold Out")


def control_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    return _arm(_run(spark, folder).arms(), "All Control")


def national_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    return _arm(_run(spark, folder, FEED_INPUTS).rollups(), "National")


def holdout_vs_control_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    return holdout_vs_control_daily(_run(spark, folder).arms())


def geo_holdout_lift_job(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return geo_holdout_lift(run.arms(), run.cfg)


def holdout_market_balance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pre-test comparability of holdout and control markets."""
    return holdout_market_balance(_run(spark, folder).panel_exact())


def geo_holdout_feed_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """The geo-holdout feed as a DataFrame, without writing it."""
    return _run(spark, folder, FEED_INPUTS).feed()
