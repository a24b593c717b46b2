"""Return-then-repurchase analysis: online orders returned in a store, and what
the returning customers bought at that store afterwards.

The chain is: qualify refunded lines (:func:`store_returns`), reduce them to
return events per refunded order or per store visit, match the customer's
later orders at the same store, value those orders, and summarise.

Scale notes.  A single walk-in account carries a large share of store orders,
so no step pairs every return of a customer with every order of that customer.
The same-day match joins on (customer, store, day) against visits reduced to
one row each; the fifteen-day match reduces each (customer, store) to its first
visit and the first visit that returned a different order, which is all the
"earliest pairing per order" rule needs.  Summaries multiply revenue by the
number of matching events instead of emitting the event-by-order pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lens.config import ReturnsConfig
from retail_lens.functions import date_lit, fiscal_week, half_up_div, in_date_range, is_false, line_revenue, safe_ratio, usd
from retail_lens.operators import fits, with_membership
from retail_lens.plans.clients import eligible_lines
from retail_lens.session import work_root
from retail_lens.sources.tables import load_tables

RETURN_INPUTS = ("line_facts", "refund_lines", "line_attrs", "omni_lines", "locations")
REPURCHASE_INPUTS = RETURN_INPUTS + ("order_headers",)

MONEY = "decimal(18,2)"
# Candidate repurchase orders are broadcast to the line tables up to this many
# (tens of MB of ids); more are joined by shuffle.
ORDER_BROADCAST_ROWS = 5_000_000


# --------------------------------------------------------------------------- returns
def store_returns(
    line_facts: DataFrame,
    refund_lines: DataFrame,
    line_attrs: DataFrame,
    omni_lines: DataFrame,
    locations: DataFrame,
    cfg: ReturnsConfig = ReturnsConfig(),
) -> DataFrame:
    """Refunded lines of digital orders from the review year returned at a named store.

    A line qualifies when its latest refund version has a positive USD value
    (missing amount 0, missing rate 1), its order date lies in
    ``[cfg.start, cfg.end]`` (the order's date, not the refund's), the order is
    recorded as ``digital`` and the refund location has a name other than
    ``cfg.excluded_location``.  Repeated refund or line rows repeat the line.
    """
    refunds = (
        refund_lines.where(F.col("latest_refund_line_item_id") == 1)
        .select(
            "order_id",
            F.col("refund_line_item_id").alias("line_items_id"),
            F.col("location_id").alias("refund_location_id"),
            "agg_subtotal",
        )
    )
    refunded = (
        line_facts.select("order_id", "line_items_id", "rate")
        .join(refunds, ["order_id", "line_items_id"])
        .withColumn("subtotal_refunded_usd", usd("agg_subtotal", "rate"))
        .where(F.col("subtotal_refunded_usd") > 0)
    )
    attrs = line_attrs.where(in_date_range("order_date", cfg.start, cfg.end)).select(
        "order_id", "line_items_id", F.to_date("refund_date_pst").alias("refund_date")
    )
    # Only orders with a refunded line need their customer; the semi-join keeps
    # the distinct over the largest table small.
    buyers = (
        omni_lines.where(F.col("digital_vs_retail") == "digital")
        .select("order_id", "customer_id", "digital_vs_retail")
        .join(refunded.select("order_id"), "order_id", "left_semi")
        .distinct()
    )
    names = return_locations(locations, cfg)
    return (
        refunded.join(attrs, ["order_id", "line_items_id"])
        .join(buyers, "order_id")
        .join(names, "refund_location_id")
        .select(
            "order_id",
            "customer_id",
            "digital_vs_retail",
            "refund_location_id",
            "refund_location_name",
            "refund_date",
            "subtotal_refunded_usd",
        )
    )


def return_locations(locations: DataFrame, cfg: ReturnsConfig = ReturnsConfig()) -> DataFrame:
    """Locations where a refund counts as a store return, with the greatest of their names."""
    return (
        locations.groupBy(F.col("location_id").alias("refund_location_id"))
        .agg(F.max("name").alias("refund_location_name"))
        .where(
            F.col("refund_location_name").isNotNull()
            & (F.col("refund_location_name") != cfg.excluded_location)
        )
    )


def return_events_by_order(returns: DataFrame) -> DataFrame:
    """Distinct (customer, refunded order, refund location, refund date); NULL customers kept."""
    return returns.select(
        "customer_id",
        F.col("order_id").alias("refunded_order_id"),
        "refund_location_id",
        "refund_date",
    ).distinct()


def return_events_by_visit(returns: DataFrame) -> DataFrame:
    """One row per (customer, refund location, refund date); the greatest order stands for the visit."""
    return returns.groupBy("customer_id", "refund_location_id", "refund_date").agg(
        F.max("order_id").alias("refunded_order_id")
    )


def _open_orders(order_headers: DataFrame) -> DataFrame:
    return order_headers.where(
        F.col("cancelled_at").isNull() & F.col("customer_id").isNotNull()
    ).select("order_id", "customer_id", "location_id")


def candidate_orders(returns_keys: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Uncancelled orders of returning customers at the stores they returned to.

    ``returns_keys`` holds (customer_id, refund_location_id) pairs, from events
    or visits.  Every repurchase is one of these orders.
    """
    pairs = returns_keys.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.col("refund_location_id").alias("location_id")
    ).distinct()
    return _open_orders(order_headers).join(pairs, ["customer_id", "location_id"], "left_semi")


def candidate_lines(
    orders: DataFrame, line_attrs: DataFrame, line_facts: DataFrame, small_orders: bool | None = None
) -> DataFrame:
    """Every line of the candidate ``orders`` with all that matching and valuing need to know.

    Beside the ids: ``day`` (processed), ``is_product`` (no gift card) and ``revenue``
    without gift-with-purchase and staff-discount lines, NULL for those; a
    missing part makes it 0.  This is the only step that reads the line tables.
    Few orders (``small_orders``, checked when not given) are broadcast, which
    filters the line tables where they are read instead of shuffling them whole.
    """
    few = small_orders if small_orders is not None else fits(orders, ORDER_BROADCAST_ROWS)
    wrap = F.broadcast if few else lambda df: df
    values = (
        line_facts.where(is_false("is_item_gwp_adj") & is_false("is_lion_discount_applied"))
        .select("order_id", "line_items_id", F.coalesce(line_revenue(), F.lit(0)).alias("part"))
        .join(wrap(orders.select("order_id")), "order_id", "left_semi")
        .groupBy("order_id", "line_items_id")
        .agg(F.sum("part").alias("revenue"))
    )
    return (
        line_attrs.select(
            "order_id", "line_items_id", F.col("order_processed_date_pst").alias("day"), is_false("gift_card").alias("is_product")
        )
        .join(wrap(orders), "order_id")
        .join(values, ["order_id", "line_items_id"], "left")
    )


# ------------------------------------------------------------------------ repurchase
def same_day_repurchase_lines(events: DataFrame, candidates: DataFrame) -> DataFrame:
    """Lines of other orders bought at the refund store with a line processed on a refund day.

    An order matches a return event of its customer at its store when one of
    its lines was processed on the refund date and the event's refunded order
    is another order.  Per (customer, order) the earliest matching refund date
    is kept, and every non-gift-card line of the order is returned with it and
    with its revenue.  ``candidates`` are :func:`candidate_lines`.
    """
    visits = (
        events.where(F.col("customer_id").isNotNull())
        .groupBy(
            "customer_id",
            F.col("refund_location_id").alias("location_id"),
            F.col("refund_date").alias("day"),
        )
        .agg(F.min("refunded_order_id").alias("lo"), F.max("refunded_order_id").alias("hi"))
    )
    order_days = candidates.select("customer_id", "location_id", "order_id", "day").distinct()
    # The visit holds another refunded order unless its only one is this order.
    first_match = (
        order_days.join(visits, ["customer_id", "location_id", "day"])
        .where((F.col("lo") != F.col("order_id")) | (F.col("hi") != F.col("order_id")))
        .groupBy("customer_id", "order_id", "location_id")
        .agg(F.min("day").alias("refund_date"))
    )
    lines = candidates.where("is_product").select("order_id", "line_items_id", "revenue")
    return _repurchases(first_match.join(lines, "order_id"))


def _repurchases(matched: DataFrame) -> DataFrame:
    store = F.col("location_id").alias("refund_location_id")
    return matched.select("customer_id", store, "refund_date", "order_id", "line_items_id", "revenue").distinct()


def window_repurchase_lines(visits: DataFrame, candidates: DataFrame, cfg: ReturnsConfig = ReturnsConfig()) -> DataFrame:
    """Lines of other orders bought at the refund store in the days after a return visit.

    Each order of a returning customer at that store is tied to the earliest
    visit whose refunded order is another order, with no date test; then its
    non-gift-card lines processed in ``[refund_date, refund_date + window_days]``
    and not after ``cfg.end`` are kept.  A purchase near only a later visit is
    therefore lost, as the rule intends.

    The earliest such visit is the first visit, unless that visit refunded the
    order itself; then it is the first visit that refunded a different order.
    Both are per-(customer, store) aggregates, so no visit-by-order pairs form.
    ``candidates`` are :func:`candidate_lines`; each line keeps its revenue.
    """
    v = visits.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.col("refund_location_id").alias("location_id"),
        "refund_date",
        "refunded_order_id",
    )
    first = v.groupBy("customer_id", "location_id").agg(
        F.min("refund_date").alias("d1"),
        F.min_by("refunded_order_id", "refund_date").alias("r1"),
    )
    second = (
        v.join(first, ["customer_id", "location_id"])
        .where(F.col("refunded_order_id") != F.col("r1"))
        .groupBy("customer_id", "location_id")
        .agg(F.min("refund_date").alias("d2"))
    )
    pairing = first.join(second, ["customer_id", "location_id"], "left")
    refund_date = F.when(F.col("order_id") != F.col("r1"), F.col("d1")).otherwise(F.col("d2"))
    day = F.col("day")
    return _repurchases(
        candidates.where("is_product")
        .join(pairing, ["customer_id", "location_id"])
        .withColumn("refund_date", refund_date)
        .where(
            (day >= F.col("refund_date"))
            & (day <= F.date_add(F.col("refund_date"), cfg.window_days))
            & (day <= date_lit(cfg.end))
        )
    )


def repurchase_revenue(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Revenue per repurchase order without gift-with-purchase and staff-discount lines."""
    return lines.where("revenue is not null").groupBy(*keys).agg(F.sum("revenue").cast(MONEY).alias("revenue"))


def same_day_repurchase_revenue(lines: DataFrame) -> DataFrame:
    return repurchase_revenue(lines, ["customer_id", "refund_location_id", "refund_date", "order_id"])


def window_repurchase_revenue(lines: DataFrame) -> DataFrame:
    return repurchase_revenue(lines, ["customer_id", "refund_location_id", "order_id"])


def repurchase_summary_by_store(revenue: DataFrame) -> DataFrame:
    """Per returning customer and refund store: distinct repurchase orders and their revenue."""
    return revenue.groupBy("customer_id", "refund_location_id").agg(
        F.countDistinct("order_id").alias("total_repurchase_orders"),
        F.sum("revenue").cast(MONEY).alias("total_revenue"),
    )


# ------------------------------------------------------------------------- summaries
def repurchase_same_day(events: DataFrame, revenue: DataFrame) -> DataFrame:
    """One-row same-day summary: returners, buyers, revenue, AOV and percent who bought.

    Buys are matched to events on (customer, store, day).  Revenue counts a
    bought order once per returned order of that visit, as this figure is
    defined; this is done by weighting with the event count, not by pairing rows.
    """
    per_visit = events.groupBy("customer_id", "refund_location_id", "refund_date").agg(
        F.count(F.lit(1)).alias("n_events")
    )
    matched = revenue.join(per_visit, ["customer_id", "refund_location_id", "refund_date"])
    rows = events.select(
        F.col("customer_id").alias("returner"),
        F.lit(None).cast("bigint").alias("buyer"),
        F.lit(None).cast("bigint").alias("order_id"),
        F.lit(None).cast("decimal(38,2)").alias("weighted"),
    ).unionByName(
        matched.select(
            F.lit(None).cast("bigint").alias("returner"),
            F.col("customer_id").alias("buyer"),
            "order_id",
            (F.col("revenue") * F.col("n_events")).cast("decimal(38,2)").alias("weighted"),
        )
    )
    agg = rows.agg(
        F.countDistinct("returner").alias("total_return_customers"),
        F.countDistinct("buyer").alias("return_then_buy_customers"),
        F.sum("weighted").alias("total_revenue"),
        F.countDistinct("order_id").alias("orders"),
    )
    return agg.select(
        "total_return_customers",
        "return_then_buy_customers",
        F.col("total_revenue").cast(MONEY).alias("total_revenue"),
        half_up_div("total_revenue", "orders", 2).cast(MONEY).alias("aov"),
        half_up_div(F.col("return_then_buy_customers") * 100, "total_return_customers", 2)
        .cast(MONEY)
        .alias("pct_returners_who_bought_same_day"),
    )


def repurchase_two_weeks(visits: DataFrame, summary: DataFrame) -> DataFrame:
    """One-row fifteen-day summary over store visits.

    Each visit is joined to its (customer, store) repurchase summary, so a
    customer's repurchases repeat once per visit to that store, as this
    figure is defined.  A missing summary counts 0.
    """
    joined = visits.join(
        summary.withColumn("buyer", F.col("customer_id")),
        ["customer_id", "refund_location_id"],
        "left",
    )
    agg = joined.agg(
        F.countDistinct("customer_id").alias("total_return_customers"),
        F.countDistinct("buyer").alias("return_then_buy_customers"),
        F.sum(F.coalesce(F.col("total_revenue"), F.lit(0))).alias("total_revenue"),
        F.sum(F.coalesce(F.col("total_repurchase_orders"), F.lit(0))).alias("orders"),
    )
    aov = F.when(F.col("orders") == 0, F.lit(0)).otherwise(half_up_div("total_revenue", "orders", 2))
    return agg.select(
        "total_return_customers",
        "return_then_buy_customers",
        F.col("total_revenue").cast(MONEY).alias("total_revenue"),
        aov.cast(MONEY).alias("aov"),
        half_up_div(F.col("return_then_buy_customers") * 100, "total_return_customers", 2)
        .cast(MONEY)
        .alias("pct_returners_who_bought_within_2weeks"),
    )


def repurchase_by_store(
    events: DataFrame, same_day_revenue: DataFrame, window_summary: DataFrame
) -> DataFrame:
    """Per refund store: returners, same-day and fifteen-day buyers, orders and revenue."""
    base = events.groupBy("refund_location_id").agg(
        F.countDistinct("customer_id").alias("total_return_customers")
    )
    same_day = same_day_revenue.groupBy("refund_location_id").agg(
        F.countDistinct("customer_id").alias("same_day_buyers"),
        F.countDistinct("order_id").alias("same_day_orders"),
        F.sum("revenue").alias("same_day_revenue"),
    )
    window = window_summary.groupBy("refund_location_id").agg(
        F.countDistinct("customer_id").alias("window_buyers"),
        F.sum("total_repurchase_orders").alias("window_orders"),
        F.sum("total_revenue").alias("window_revenue"),
    )
    out = base.join(same_day, "refund_location_id", "left").join(window, "refund_location_id", "left")
    zero = F.lit(0)
    return out.select(
        "refund_location_id",
        "total_return_customers",
        F.coalesce("same_day_buyers", zero).alias("same_day_buyers"),
        F.coalesce("same_day_orders", zero).alias("same_day_orders"),
        F.coalesce("same_day_revenue", zero).cast(MONEY).alias("same_day_revenue"),
        F.coalesce("window_buyers", zero).alias("window_buyers"),
        F.coalesce("window_orders", zero).cast("bigint").alias("window_orders"),
        F.coalesce("window_revenue", zero).cast(MONEY).alias("window_revenue"),
    )


def _refund_week() -> list:
    return [F.year("refund_date").alias("fiscal_year"), fiscal_week("refund_date").alias("fiscal_week")]


def repurchase_by_store_week(events: DataFrame, same_day_revenue: DataFrame, window_lines: DataFrame) -> DataFrame:
    """Per refund store and week of the refund: returners, buyers, orders, revenue and rates.

    Store teams track week by week how many customers who bring back an
    online order buy something while there.  The week is the calendar year
    and week ((day of year - 1) div 7 + 1) of the refund day; returns without
    a refund day or a customer are left out.  A fifteen-day repurchase counts
    in the week of the return it is tied to.  Unlike the one-row summaries,
    each order's revenue counts once.  Rates are buyers over returners.
    """
    keys = ["refund_location_id", "fiscal_year", "fiscal_week"]
    dated = F.col("refund_date").isNotNull() & F.col("customer_id").isNotNull()
    base = events.where(dated).groupBy("refund_location_id", *_refund_week()).agg(
        F.countDistinct("customer_id").alias("return_customers")
    )

    def weekly(revenue: DataFrame, prefix: str) -> DataFrame:
        return revenue.groupBy("refund_location_id", *_refund_week()).agg(
            F.countDistinct("customer_id").alias(f"{prefix}_buyers"),
            F.countDistinct("order_id").alias(f"{prefix}_orders"),
            F.sum("revenue").alias(f"{prefix}_revenue"),
        )

    window_revenue = repurchase_revenue(window_lines, ["customer_id", "refund_location_id", "refund_date", "order_id"])
    out = base.join(weekly(same_day_revenue, "same_day"), keys, "left").join(
        weekly(window_revenue, "window"), keys, "left"
    )
    zero = F.lit(0)
    cols = []
    for prefix in ("same_day", "window"):
        cols += [
            F.coalesce(f"{prefix}_buyers", zero).alias(f"{prefix}_buyers"),
            F.coalesce(f"{prefix}_orders", zero).alias(f"{prefix}_orders"),
            F.coalesce(f"{prefix}_revenue", zero).cast(MONEY).alias(f"{prefix}_revenue"),
        ]
    return out.select(*keys, "return_customers", *cols).select(
        "*",
        safe_ratio("same_day_buyers", "return_customers").alias("same_day_rate"),
        safe_ratio("window_buyers", "return_customers").alias("window_rate"),
    )


def refund_amount_usd(refund_lines: DataFrame, line_facts: DataFrame) -> DataFrame:
    """USD value of each latest refund line; repeated refund rows stay repeated."""
    rates = line_facts.groupBy(
        "order_id", F.col("line_items_id").alias("refund_line_item_id")
    ).agg(F.max("rate").alias("rate"))
    return (
        refund_lines.where(F.col("latest_refund_line_item_id") == 1)
        .join(rates, ["order_id", "refund_line_item_id"], "left")
        .select(
            "order_id",
            "refund_line_item_id",
            "refund_id",
            "location_id",
            "agg_subtotal",
            "rate",
            usd("agg_subtotal", "rate").alias("amount_usd"),
        )
    )


def store_return_daily(returns: DataFrame) -> DataFrame:
    """Per refund store and day: returned lines, returning customers, orders and USD refunded."""
    return returns.groupBy("refund_location_id", "refund_date").agg(
        F.max("refund_location_name").alias("refund_location_name"),
        F.count(F.lit(1)).alias("returned_lines"),
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("order_id").alias("refunded_orders"),
        F.sum("subtotal_refunded_usd").alias("refunded_usd"),
    )


def product_return_rates(
    sold: DataFrame, refunds: DataFrame, line_facts: DataFrame, locations: DataFrame, cfg: ReturnsConfig = ReturnsConfig()
) -> DataFrame:
    """Per product sold online: lines sold, returned and returned in a store, value refunded, and return rate.

    ``sold`` are eligible lines and ``refunds`` the valued refund lines
    (:func:`refund_amount_usd`).  Titles that differ only in case or outer blanks
    are one product.  A line counts once however often its refund was recorded.
    """
    stores = return_locations(locations, cfg).select(F.col("refund_location_id").alias("location_id"), F.lit(True).alias("store"))
    valued = (
        refunds.where("amount_usd > 0")
        .select("order_id", F.col("refund_line_item_id").alias("line_items_id"), "location_id")
        .join(stores, "location_id", "left")
    )
    keys = ["order_id", "line_items_id"]
    # Only returned lines need their refunded value, so the facts are reduced to them.
    value = line_facts.select(*keys, "subtotal_refunded_usd").join(valued, keys, "left_semi").groupBy(*keys).agg(
        F.max("subtotal_refunded_usd").alias("value"))
    lines = sold.where("digital_vs_retail = 'digital'").select(*keys, F.lower(F.trim("product_title")).alias("product"))
    lines = with_membership(lines, valued, keys, returned=F.lit(True), in_store=F.col("store")).join(value, keys, "left")
    return (
        lines.groupBy("product")
        .agg(
            F.count("*").alias("lines_sold"),
            F.count_if("returned").alias("returned_lines"),
            F.count_if("in_store").alias("store_returned_lines"),
            F.coalesce(F.sum("value"), F.lit(0)).cast(MONEY).alias("refunded_usd"),
        )
        .withColumn("return_rate", safe_ratio("returned_lines", "lines_sold"))
    )


# ------------------------------------------------------------------------------ jobs
class ReturnsRun:
    """The intermediate relations of one returns analysis over a warehouse folder.

    Each relation is built once per run.  With ``materialize``, the qualified
    refunded lines and the lines of all candidate orders are checkpointed to the
    shared checkpoint folder: they are a small slice of the line tables, and no
    later step reads those tables again.
    """

    def __init__(self, spark: SparkSession, folder: str, cfg: ReturnsConfig = ReturnsConfig(),
                 with_orders: bool = True, materialize: bool = False):
        names = REPURCHASE_INPUTS if with_orders else RETURN_INPUTS
        self.spark = spark
        self.t = load_tables(spark, folder, names)
        self.cfg = cfg
        self.materialize = materialize
        self._built: dict[str, DataFrame] = {}

    def _once(self, key: str, build) -> DataFrame:
        if key not in self._built:
            self._built[key] = build()
        return self._built[key]

    def _kept(self, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        work_root(self.spark)
        return df.checkpoint(eager=True)

    def returns(self) -> DataFrame:
        t = self.t
        return self._once("returns", lambda: self._kept(store_returns(
            t["line_facts"], t["refund_lines"], t["line_attrs"], t["omni_lines"], t["locations"], self.cfg)))

    def candidates(self) -> DataFrame:
        """Lines of the orders that can be repurchases."""
        t = self.t

        def build() -> DataFrame:
            orders = self._kept(candidate_orders(self.returns(), t["order_headers"]))
            return self._kept(candidate_lines(orders, t["line_attrs"], t["line_facts"]))

        return self._once("candidates", build)

    def events(self) -> DataFrame:
        return self._once("events", lambda: return_events_by_order(self.returns()))

    def visits(self) -> DataFrame:
        return self._once("visits", lambda: return_events_by_visit(self.returns()))

    def same_day_lines(self) -> DataFrame:
        return self._once("same_day_lines", lambda: same_day_repurchase_lines(self.events(), self.candidates()))

    def window_lines(self) -> DataFrame:
        return self._once("window_lines", lambda: window_repurchase_lines(self.visits(), self.candidates(), self.cfg))

    def same_day_revenue(self) -> DataFrame:
        return self._once("same_day_revenue", lambda: same_day_repurchase_revenue(self.same_day_lines()))

    def window_revenue(self) -> DataFrame:
        return self._once("window_revenue", lambda: window_repurchase_revenue(self.window_lines()))

    def window_summary(self) -> DataFrame:
        return self._once("window_summary", lambda: repurchase_summary_by_store(self.window_revenue()))


def store_returns_job(spark: SparkSession, folder: str) -> DataFrame:
    return ReturnsRun(spark, folder, with_orders=False).returns()


def return_events_by_order_job(spark: SparkSession, folder: str) -> DataFrame:
    return ReturnsRun(spark, folder, with_orders=False).events()


def return_events_by_visit_job(spark: SparkSession, folder: str) -> DataFrame:
    return ReturnsRun(spark, folder, with_orders=False).visits()


def same_day_repurchase_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return ReturnsRun(spark, folder, materialize=True).same_day_lines().drop("revenue")


def window_repurchase_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return ReturnsRun(spark, folder, materialize=True).window_lines().drop("revenue")


def same_day_repurchase_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return ReturnsRun(spark, folder, materialize=True).same_day_revenue()


def window_repurchase_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return ReturnsRun(spark, folder, materialize=True).window_revenue()


def repurchase_summary_by_store_job(spark: SparkSession, folder: str) -> DataFrame:
    return ReturnsRun(spark, folder, materialize=True).window_summary()


def repurchase_by_store_job(spark: SparkSession, folder: str) -> DataFrame:
    run = ReturnsRun(spark, folder, materialize=True)
    return repurchase_by_store(run.events(), run.same_day_revenue(), run.window_summary())


def repurchase_by_store_week_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly repurchase figures per refund store."""
    run = ReturnsRun(spark, folder, materialize=True)
    return repurchase_by_store_week(run.events(), run.same_day_revenue(), run.window_lines())


def repurchase_same_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Same-day repurchase report: one row of KPIs."""
    run = ReturnsRun(spark, folder, materialize=True)
    return repurchase_same_day(run.events(), run.same_day_revenue())


def repurchase_two_weeks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fifteen-day repurchase report: one row of KPIs."""
    run = ReturnsRun(spark, folder, materialize=True)
    return repurchase_two_weeks(run.visits(), run.window_summary())


def refund_amount_usd_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, ("refund_lines", "line_facts"))
    return refund_amount_usd(t["refund_lines"], t["line_facts"])


def store_return_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    return store_return_daily(ReturnsRun(spark, folder, with_orders=False).returns())


def product_return_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    """What comes back of each product sold online, and how much of it to a store."""
    t = load_tables(spark, folder, ("line_attrs", "order_headers", "line_facts", "refund_lines", "locations"))
    return product_return_rates(
        eligible_lines(t["line_attrs"], t["order_headers"]), refund_amount_usd(t["refund_lines"], t["line_facts"]), t["line_facts"], t["locations"]
    )
