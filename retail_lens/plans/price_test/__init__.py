"""Price test: daily online orders, units, revenue and web sessions per market,
six weeks before a price change and during the test weeks.

The order rollup keys countries by an attributed code whose letter case
varies, and the session table has its own spellings.  Codes are grouped as
stored and matched case-insensitively, so a country whose code appears in two
spellings contributes once per spelling; the final ``distinct`` merges the
identical rows this produces, as the feed is defined.

Scale notes.  Both inputs are reduced to one row per (code, day) before they
meet, and the code map is a bounded lookup (listed countries times their code
spellings), so the join that brings in country names is a broadcast join.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lens.config import DEFAULT_AS_OF, PriceTestConfig, refresh_stamp, two_year_horizon
from retail_lens.functions import date_lit, safe_ratio, ts_lit
from retail_lens.sources.tables import load_tables

INPUTS = ("orders_daily", "web_sessions")
MONEY = "decimal(18,2)"


def country_code_map(web_sessions: DataFrame, countries: tuple[str, ...]) -> DataFrame:
    """Distinct (code, name) pairs of the listed countries; codes keep their stored case."""
    return (
        web_sessions.where(F.col("country").isin(list(countries)))
        .select("country_code", "country")
        .distinct()
    )


def country_daily_orders(
    orders_daily: DataFrame, code_map: DataFrame, as_of: dt.datetime, excluded_sources: tuple[str, ...]
) -> DataFrame:
    """Orders, revenue and units per (stored code, country, day) from two years back.

    Retail and draft orders are left out, and so are rows without a source.
    """
    rows = orders_daily.where(
        (F.col("order_date") >= date_lit(two_year_horizon(as_of)))
        & ~F.col("source_name_adj").isin(list(excluded_sources))
    )
    names = F.broadcast(
        code_map.select(F.upper("country_code").alias("code_key"), "country")
    )
    return (
        rows.join(names, F.upper(rows["attributed_country_code"]) == names["code_key"])
        .groupBy("attributed_country_code", "country", "order_date")
        .agg(
            F.sum("orders").alias("total_orders"),
            F.sum("revenue").cast(MONEY).alias("total_revenue"),
            F.sum("product_qty").alias("total_units"),
        )
    )


def country_daily_traffic(web_sessions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Sessions per (stored code, day) from two years back; all-NULL sessions give 0."""
    return (
        web_sessions.where(F.col("session_date") >= date_lit(two_year_horizon(as_of)))
        .groupBy("country_code", F.col("session_date").alias("date"))
        .agg(F.coalesce(F.sum("sessions"), F.lit(0)).alias("visits"))
    )


def orders_with_traffic(orders: DataFrame, traffic: DataFrame) -> DataFrame:
    """Each country-day of orders with the sessions of every code spelling of that day."""
    t = traffic.select(
        F.col("country_code").alias("traffic_country_code"),
        F.upper("country_code").alias("_code"),
        F.col("date").alias("_date"),
        F.col("visits").alias("total_sessions"),
    )
    cond = (F.upper(orders["attributed_country_code"]) == t["_code"]) & (
        orders["order_date"] == t["_date"]
    )
    return orders.join(t, cond, "left").select(
        "attributed_country_code",
        "traffic_country_code",
        "country",
        "order_date",
        "total_sessions",
        "total_orders",
        "total_units",
        "total_revenue",
    )


def label_test_periods(df: DataFrame, launch: dt.date, end: dt.date, pre_weeks: int) -> DataFrame:
    """``pre-test`` for ``[launch - pre_weeks weeks, launch)``, ``test`` for ``(launch, end]``.

    Launch day and all other days are dropped.
    """
    day = F.col("order_date")
    pre_start = launch - dt.timedelta(days=7 * pre_weeks)
    period = (
        F.when((day >= date_lit(pre_start)) & (day < date_lit(launch)), "pre-test")
        .when((day > date_lit(launch)) & (day <= date_lit(end)), "test")
    )
    # The bare-column range lets Parquet skip what neither period needs.
    return df.where((day >= date_lit(pre_start)) & (day <= date_lit(end))).withColumn(
        "period", period
    ).where(F.col("period").isNotNull())


def label_country_groups(df: DataFrame, standalone: tuple[str, ...], other: str) -> DataFrame:
    return df.withColumn(
        "group",
        F.when(F.col("country").isin(list(standalone)), F.col("country")).otherwise(F.lit(other)),
    )


def price_test_rows(owt: DataFrame, cfg: PriceTestConfig) -> DataFrame:
    """The feed's distinct rows, unordered."""
    labelled = label_country_groups(
        label_test_periods(owt, cfg.launch, cfg.end, cfg.pre_weeks), cfg.standalone, cfg.other_group
    )
    return labelled.select(
        "country",
        "order_date",
        "total_sessions",
        "total_orders",
        "total_units",
        "total_revenue",
        "period",
        "group",
        ts_lit(refresh_stamp(cfg.as_of)).alias("last_refreshed_at"),
    ).distinct()


def price_test_daily(owt: DataFrame, cfg: PriceTestConfig) -> DataFrame:
    """The price-test feed, ordered by day, then orders descending."""
    return price_test_rows(owt, cfg).orderBy(
        F.col("order_date").asc(), F.col("total_orders").desc()
    )


def _summary(rows: DataFrame, keys: list[str], extra: list) -> DataFrame:
    agg = rows.groupBy(*keys).agg(
        *extra,
        F.countDistinct("order_date").alias("days"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_units").alias("total_units"),
        F.sum("total_revenue").cast(MONEY).alias("total_revenue"),
        F.coalesce(F.sum("total_sessions"), F.lit(0)).alias("total_sessions"),
    )
    return agg.withColumn("orders_per_session", safe_ratio("total_orders", "total_sessions"))


def price_test_group_summary(rows: DataFrame) -> DataFrame:
    """Per country group and period: days, orders, units, revenue, sessions and ratios."""
    out = _summary(rows, ["group", "period"], [])
    return out.select(
        "group",
        "period",
        "days",
        "total_orders",
        "total_units",
        "total_revenue",
        "total_sessions",
        "orders_per_session",
        safe_ratio("total_revenue", "days").alias("revenue_per_day"),
    )


def price_test_country_summary(rows: DataFrame) -> DataFrame:
    """Per country and period: days, orders, units, revenue and sessions."""
    out = _summary(rows, ["country", "period"], [F.max("group").alias("group")])
    return out.select(
        "country",
        "period",
        "group",
        "days",
        "total_orders",
        "total_units",
        "total_revenue",
        "total_sessions",
        "orders_per_session",
    )


def price_test_lift(rows: DataFrame, cfg: PriceTestConfig) -> DataFrame:
    """Difference-in-differences estimate of the price change, per test group.

    Prices changed in the test groups and not in the control market
    (``cfg.control_group``).  For each test group, orders per session and
    revenue per day in the test weeks are divided by their pre-test values,
    and that ratio by the control market's same ratio, so changes shared by
    all markets (season, site-wide campaigns) cancel.  A lift of 0.05 means
    5% above what the control market's trend predicts.  Orders per session
    is a ratio of sums; revenue per day divides by the distinct days with
    rows.

    Every control row is counted once for each test group (a small, fixed
    factor), so one aggregation yields both sides without a join.
    """
    control = cfg.control_group
    tests = [g for g in (cfg.other_group, *cfg.standalone) if g != control]
    is_control = F.col("group") == control
    expanded = rows.where(F.col("group").isin([control, *tests])).withColumn(
        "test_group",
        F.explode(F.when(is_control, F.array(*[F.lit(g) for g in tests])).otherwise(F.array(F.col("group")))),
    )
    sides = {"test": ~is_control, "control": is_control}
    periods = {"pre": "pre-test", "test": "test"}
    aggs = []
    for side, on_side in sides.items():
        for tag, period in periods.items():
            cond = on_side & (F.col("period") == period)
            aggs += [
                F.sum(F.when(cond, F.col("total_orders"))).alias(f"{side}_{tag}_orders"),
                F.sum(F.when(cond, F.col("total_sessions"))).alias(f"{side}_{tag}_sessions"),
                F.sum(F.when(cond, F.col("total_revenue"))).alias(f"{side}_{tag}_revenue"),
                F.countDistinct(F.when(cond, F.col("order_date"))).alias(f"{side}_{tag}_days"),
            ]
    agg = expanded.groupBy("test_group").agg(*aggs)

    def ops(side: str, tag: str) -> Column:
        return safe_ratio(f"{side}_{tag}_orders", f"{side}_{tag}_sessions")

    def rpd(side: str, tag: str) -> Column:
        return safe_ratio(f"{side}_{tag}_revenue", f"{side}_{tag}_days")

    def lift(metric) -> Column:
        return F.try_divide(F.try_divide(metric("test", "test"), metric("test", "pre")),
                            F.try_divide(metric("control", "test"), metric("control", "pre"))) - F.lit(1.0)

    return agg.select(
        "test_group",
        F.lit(control).alias("control_group"),
        F.col("test_pre_days").alias("pre_days"),
        F.col("test_test_days").alias("test_days"),
        ops("test", "pre").alias("test_pre_orders_per_session"),
        ops("test", "test").alias("test_orders_per_session"),
        ops("control", "pre").alias("control_pre_orders_per_session"),
        ops("control", "test").alias("control_orders_per_session"),
        lift(ops).alias("orders_per_session_lift"),
        rpd("test", "pre").alias("test_pre_revenue_per_day"),
        rpd("test", "test").alias("test_revenue_per_day"),
        rpd("control", "pre").alias("control_pre_revenue_per_day"),
        rpd("control", "test").alias("control_revenue_per_day"),
        lift(rpd).alias("revenue_per_day_lift"),
    )


# Cumulative Poisson(1) probabilities for counts 0 to 12. What lies beyond is less than one step of a 30-bit draw.
POISSON_ONE_CDF = tuple(itertools.accumulate(math.exp(-1) / math.factorial(k) for k in range(13)))


def _poisson_one(u: Column) -> Column:
    """A Poisson(1) count from a uniform draw ``u`` in [0, 1), by its inverse distribution."""
    out = F.lit(len(POISSON_ONE_CDF))
    for k in range(len(POISSON_ONE_CDF) - 1, -1, -1):
        out = F.when(u < F.lit(POISSON_ONE_CDF[k]), F.lit(k)).otherwise(out)
    return out


def price_test_lift_intervals(rows: DataFrame, cfg: PriceTestConfig, replicates: int = 200,
                              level: float = 0.95, seed: int = 7) -> DataFrame:
    """Bootstrap intervals around the price-test lifts of :func:`price_test_lift`.

    Days are resampled: in each replicate every day gets a Poisson(1) weight
    (the Poisson bootstrap), drawn from a hash of the seed, the replicate and
    the day, so runs repeat exactly and no day set is gathered anywhere.  A
    day keeps one weight across groups and periods, so test and control stay
    paired on the same calendar.  Each replicate recomputes both lifts from
    weighted daily sums; the interval runs between the replicate lifts'
    ``(1 - level) / 2`` and ``(1 + level) / 2`` quantiles.  The work grows
    with days times groups times replicates, not with orders.
    """
    control = cfg.control_group
    tests = [g for g in (cfg.other_group, *cfg.standalone) if g != control]
    is_control = F.col("group") == control
    daily = (
        rows.where(F.col("group").isin([control, *tests]))
        .withColumn("test_group", F.explode(
            F.when(is_control, F.array(*[F.lit(g) for g in tests])).otherwise(F.array(F.col("group")))))
        .groupBy("test_group", F.when(is_control, "control").otherwise("test").alias("side"), "period",
                 "order_date")
        .agg(F.sum("total_orders").alias("orders"), F.sum("total_sessions").alias("sessions"),
             F.sum("total_revenue").cast("double").alias("revenue"))
    )
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("replicate"), F.col("order_date")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    weighted = daily.withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates)))).withColumn(
        "w", _poisson_one(u))
    aggs = []
    for side in ("test", "control"):
        for tag, period in (("pre", "pre-test"), ("test", "test")):
            cond = (F.col("side") == side) & (F.col("period") == period)
            for m in ("orders", "sessions", "revenue"):
                aggs.append(F.sum(F.when(cond, F.col("w") * F.col(m))).alias(f"{side}_{tag}_{m}"))
            aggs.append(F.sum(F.when(cond, F.col("w"))).alias(f"{side}_{tag}_days"))
    per_replicate = weighted.groupBy("test_group", "replicate").agg(*aggs)

    def ratio(side: str, tag: str, num: str, den: str) -> Column:
        return safe_ratio(f"{side}_{tag}_{num}", f"{side}_{tag}_{den}")

    def lift(num: str, den: str) -> Column:
        return F.try_divide(F.try_divide(ratio("test", "test", num, den), ratio("test", "pre", num, den)),
                            F.try_divide(ratio("control", "test", num, den),
                                         ratio("control", "pre", num, den))) - F.lit(1.0)

    lifts = per_replicate.select(
        "test_group", lift("orders", "sessions").alias("ops_lift"), lift("revenue", "days").alias("rpd_lift"))
    q = [(1 - level) / 2, (1 + level) / 2]
    bounds = lifts.groupBy("test_group").agg(
        F.percentile_approx("ops_lift", q, 10000).alias("ops"),
        F.percentile_approx("rpd_lift", q, 10000).alias("rpd"),
        F.count("ops_lift").alias("replicates_used"),
    )
    point = price_test_lift(rows, cfg).select("test_group", "orders_per_session_lift", "revenue_per_day_lift")
    return point.join(bounds, "test_group", "left").select(
        "test_group",
        "orders_per_session_lift",
        F.col("ops")[0].alias("orders_per_session_lift_low"),
        F.col("ops")[1].alias("orders_per_session_lift_high"),
        "revenue_per_day_lift",
        F.col("rpd")[0].alias("revenue_per_day_lift_low"),
        F.col("rpd")[1].alias("revenue_per_day_lift_high"),
        F.coalesce("replicates_used", F.lit(0)).alias("replicates_used"),
    )


# ------------------------------------------------------------------------------ jobs
class PriceTestRun:
    def __init__(self, spark: SparkSession, folder: str, cfg: PriceTestConfig = PriceTestConfig(),
                 names: tuple[str, ...] = INPUTS):
        self.t = load_tables(spark, folder, names)
        self.cfg = cfg

    def code_map(self) -> DataFrame:
        return country_code_map(self.t["web_sessions"], self.cfg.countries)

    def orders(self) -> DataFrame:
        return country_daily_orders(
            self.t["orders_daily"], self.code_map(), self.cfg.as_of, self.cfg.excluded_sources
        )

    def traffic(self) -> DataFrame:
        return country_daily_traffic(self.t["web_sessions"], self.cfg.as_of)

    def orders_with_traffic(self) -> DataFrame:
        return orders_with_traffic(self.orders(), self.traffic())

    def rows(self) -> DataFrame:
        return price_test_rows(self.orders_with_traffic(), self.cfg)

    def daily(self) -> DataFrame:
        return price_test_daily(self.orders_with_traffic(), self.cfg)


def country_code_map_job(spark: SparkSession, folder: str) -> DataFrame:
    return PriceTestRun(spark, folder, names=("web_sessions",)).code_map()


def country_daily_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return PriceTestRun(spark, folder).orders()


def country_daily_traffic_job(spark: SparkSession, folder: str) -> DataFrame:
    return PriceTestRun(spark, folder, names=("web_sessions",)).traffic()


def orders_with_traffic_job(spark: SparkSession, folder: str) -> DataFrame:
    return PriceTestRun(spark, folder).orders_with_traffic()


def price_test_daily_job(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The price-test dashboard feed."""
    return PriceTestRun(spark, folder, PriceTestConfig(as_of=as_of)).daily()


def price_test_group_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_test_group_summary(PriceTestRun(spark, folder).rows())


def price_test_lift_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated effect of the price change on conversion and daily revenue, per test group."""
    run = PriceTestRun(spark, folder)
    return price_test_lift(run.rows(), run.cfg)


def price_test_lift_intervals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Price-test lifts with day-level bootstrap intervals."""
    run = PriceTestRun(spark, folder)
    return price_test_lift_intervals(run.rows(), run.cfg)


def price_test_country_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_test_country_summary(PriceTestRun(spark, folder).rows())
