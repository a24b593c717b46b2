"""Stylist-tagged clients: cohort, trailing twelve-month spend, spend tier, most
bought product and latest address, per client and per purchase line.

A client belongs to the cohort when the current tag string contains any
stylist tag as a plain, case-insensitive substring; the stylist is the first
tag in list order that matches, and the tag date is the first time any stylist
tag appeared in the tag history, as a Los Angeles calendar day.

The reporting cut-off is two days before the UTC date of ``as_of``: UTC
midnight is still the previous day in Los Angeles, and one more day is taken
off.  Trailing twelve months run from the cut-off less twelve months to the
cut-off; the address lookback starts three years before the day before
``as_of``.

Scale notes.  Per-client picks (top product, latest order) use partial
aggregation of a struct, never a window over a client's rows, so the walk-in
account does not land in one task.  The per-client features of the profile
and line reports are computed only for cohort clients: order headers are
semi-joined to the cohort before the large line tables are touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lens.config import DEFAULT_AS_OF, ClientsConfig, add_months
from retail_lens.functions import (
    all_false,
    contains_any,
    date_lit,
    first_contained,
    fiscal_week,
    in_date_range,
    is_false,
    local_midnight,
    safe_ratio,
)
from retail_lens.operators import extreme_row_per_key, fits, left_join_splitting_keys, nulls_last_key
from retail_lens.session import work_root
from retail_lens.sources.tables import load_tables

MONEY = "decimal(18,2)"
LINE_FLAGS = ("gift_card", "is_item_gwp_adj", "is_lion_discount_applied")
CHANNELS = ("digital", "retail")

# A cohort's orders (or clients) are broadcast to the large tables up to this
# many rows (tens of MB of ids); a larger cohort is joined by shuffle.
COHORT_BROADCAST_ROWS = 5_000_000
# Profiles are wider than ids: up to this many rows (about 100 MB) are broadcast.
PROFILE_BROADCAST_ROWS = 400_000

COHORT_INPUTS = ("customer_accounts", "customer_tag_history")
SALES_INPUTS = ("order_headers", "line_facts", "line_attrs")


# ------------------------------------------------------------------------- cohort
def tagged_customers(customer_accounts: DataFrame, tags: tuple[str, ...]) -> DataFrame:
    """Current accounts whose tags contain any cohort tag, ignoring case."""
    return customer_accounts.where(contains_any("tags", tags)).select(
        "customer_id", "updated_at", "tags"
    )


def first_tagged_dates(customer_tag_history: DataFrame, tags: tuple[str, ...]) -> DataFrame:
    """Earliest history time at which a customer carried any cohort tag."""
    return (
        customer_tag_history.where(contains_any("tags", tags))
        .groupBy("customer_id")
        .agg(F.min("updated_at").alias("stylist_tagged_date"))
    )


def stylist_assignment(
    tagged: DataFrame, first_tagged: DataFrame, tags: tuple[str, ...], tz: str
) -> DataFrame:
    """Stylist tag (first in list order) and tag date per cohort client.

    The tag date is the local midnight of the first tagged time; a client with
    no history keeps the account's ``updated_at`` unchanged.
    """
    first = first_tagged.select("customer_id", F.col("stylist_tagged_date").alias("_first"))
    return tagged.join(first, "customer_id", "left").select(
        "customer_id",
        first_contained("tags", tags).alias("stylist_tags"),
        F.when(F.col("_first").isNotNull(), local_midnight("_first", tz))
        .otherwise(F.col("updated_at"))
        .alias("stylist_tagged_date"),
    )


# ---------------------------------------------------------------------- purchases
def eligible_lines(line_attrs: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Lines that count as sales: uncancelled order; no gift card, gift or staff discount."""
    orders = order_headers.where(F.col("cancelled_at").isNull()).select("order_id", "customer_id")
    return line_attrs.where(all_false(LINE_FLAGS)).join(orders, "order_id").select(
        "order_id",
        "line_items_id",
        "customer_id",
        "order_date",
        "order_processed_date_pst",
        "digital_vs_retail",
        "product_title",
    )


def customer_first_purchase(line_attrs: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Each customer's first eligible purchase day, over all channels and history.

    Lines are first reduced to one row per order (combined map-side), so the
    join with order headers and the shuffle by customer move orders, not lines.
    """
    first_per_order = (
        line_attrs.where(all_false(LINE_FLAGS))
        .groupBy("order_id")
        .agg(F.min("order_processed_date_pst").alias("first_day"))
    )
    orders = order_headers.where(
        F.col("cancelled_at").isNull() & F.col("customer_id").isNotNull()
    ).select("order_id", "customer_id")
    return (
        orders.join(first_per_order, "order_id")
        .groupBy("customer_id")
        .agg(F.min("first_day").alias("min_purchase_date"))
    )


def customer_cohort_retention(line_attrs: DataFrame, line_facts: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: customers who bought, their orders and net sales.

    Lines count as in :func:`customer_first_purchase`.  They are reduced to one
    row per order and month, and then per customer and month, before customers meet
    their cohort, so not even the shared walk-in account has more rows there than
    there are months.
    """
    keys = ["order_id", "line_items_id"]
    sales = line_facts.groupBy(*keys).agg(F.sum("net_sales_usd").alias("net"))
    per_order = (
        line_attrs.where(all_false(LINE_FLAGS))
        .select(*keys, F.trunc("order_processed_date_pst", "month").alias("month"))
        .join(sales, keys, "left")
        .groupBy("order_id", "month")
        .agg(F.sum("net").alias("net"))
    )
    buyers = order_headers.where("cancelled_at is null and customer_id is not null").select("order_id", "customer_id")
    per_customer = (
        per_order.join(buyers, "order_id").groupBy("customer_id", "month").agg(F.count("*").alias("orders"), F.sum("net").alias("net"))
    )
    cohorts = per_customer.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_customers"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    active = (
        per_customer.join(cohorts, "customer_id")
        .groupBy("cohort_month", since)
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("orders").alias("orders"),
            F.coalesce(F.sum("net"), F.lit(0)).cast(MONEY).alias("net_sales"),
        )
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_customers", "active_customers", "orders", "net_sales",
        safe_ratio("active_customers", "cohort_customers").alias("retention_rate"),
    )


def _cohort_orders(order_headers: DataFrame, cohort: DataFrame | None, small: bool | None = None) -> DataFrame:
    orders = order_headers.where(F.col("cancelled_at").isNull())
    if cohort is not None:
        ids = cohort.select("customer_id")
        orders = orders.join(F.broadcast(ids) if small else ids, "customer_id", "left_semi")
    return orders


def _broadcaster(small_side: DataFrame, restricted: bool, small: bool | None = None):
    """``F.broadcast`` when ``small_side`` is a cohort's rows and few enough, else no hint.

    Broadcasting a cohort's order ids lets the line tables be filtered where
    they are read instead of being shuffled whole to meet them.  ``small``
    passes a size check made earlier; without it the rows are counted here.
    """
    if restricted and (small if small is not None else fits(small_side, COHORT_BROADCAST_ROWS)):
        return F.broadcast
    return lambda df: df


def cohort_lines(
    order_headers: DataFrame,
    line_facts: DataFrame,
    line_attrs: DataFrame,
    start: dt.date,
    end: dt.date,
    cohort: DataFrame | None = None,
    small_cohort: bool | None = None,
) -> DataFrame:
    """Eligible digital or retail lines processed in ``[start, end]``, with their customer.

    The gift and staff-discount flags are read from ``line_facts``, the gift
    card flag from ``line_attrs``.  ``cohort`` optionally limits the customers;
    ``small_cohort`` says whether its orders may be broadcast (checked when
    not given).
    """
    orders = _cohort_orders(order_headers, cohort, small_cohort).select("order_id", "customer_id")
    wrap = _broadcaster(orders, cohort is not None, small_cohort)
    facts = line_facts.where(
        is_false("is_item_gwp_adj") & is_false("is_lion_discount_applied")
    ).select("order_id", "line_items_id", "order_quantity", "gross_sales_usd", "net_sales_usd")
    attrs = line_attrs.where(
        is_false("gift_card")
        & F.col("digital_vs_retail").isin(list(CHANNELS))
        & in_date_range("order_processed_date_pst", start, end)
    ).select("order_id", "line_items_id", "product_title", "order_processed_date_pst")
    if cohort is not None:
        facts = facts.join(wrap(orders.select("order_id")), "order_id", "left_semi")
    return attrs.join(wrap(orders), "order_id").join(facts, ["order_id", "line_items_id"])


def trailing_lines_l12m(
    order_headers: DataFrame,
    line_facts: DataFrame,
    line_attrs: DataFrame,
    cfg: ClientsConfig,
    cohort: DataFrame | None = None,
    small_cohort: bool | None = None,
) -> DataFrame:
    """Eligible digital or retail lines processed in the trailing twelve months (see :func:`cohort_lines`)."""
    return cohort_lines(
        order_headers, line_facts, line_attrs, cfg.l12m_start, cfg.cutoff, cohort, small_cohort
    ).select(
        "customer_id",
        "order_id",
        "line_items_id",
        "product_title",
        "order_quantity",
        "gross_sales_usd",
        "net_sales_usd",
    )


def spend_tier(net: str, bounds: tuple[int, int, int]) -> F.Column:
    lo, mid, hi = bounds
    c = F.col(net)
    return (
        F.when((c >= lo) & (c < mid), "Tier 1")
        .when((c >= mid) & (c < hi), "Tier 2")
        .when(c >= hi, "Tier 3")
    )


def l12m_client_metrics(lines: DataFrame, bounds: tuple[int, int, int]) -> DataFrame:
    """Per customer: twelve-month gross and net sales, distinct orders and spend tier."""
    zero = F.lit(0)
    return (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum(F.coalesce("gross_sales_usd", zero)).cast(MONEY).alias("l12m_gross_sales"),
            F.sum(F.coalesce("net_sales_usd", zero)).cast(MONEY).alias("l12m_net_sales"),
            F.countDistinct("order_id").alias("l12m_num_orders"),
        )
        .withColumn("spend_level", spend_tier("l12m_net_sales", bounds))
    )


def top_product_l12m(lines: DataFrame) -> DataFrame:
    """Most bought title per customer by units; ties to the smallest title, NULL last."""
    units = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "product_title")
        .agg(F.sum(F.coalesce("order_quantity", F.lit(0))).alias("total_units"))
    )
    return extreme_row_per_key(
        units,
        ["customer_id"],
        [-F.col("total_units"), nulls_last_key("product_title")],
        ["product_title", "total_units"],
    )


def latest_billing_address(
    order_headers: DataFrame, line_attrs: DataFrame, cfg: ClientsConfig, cohort: DataFrame | None = None,
    small_cohort: bool | None = None,
) -> DataFrame:
    """Address of each customer's newest qualifying order in the lookback.

    An order's date is its latest processed day over eligible lines whose own
    order date lies in the lookback.  The order must be uncancelled and have a
    city and country on the billing or the shipping address; each field then
    falls back from billing to shipping on its own.  Ties go to the greater order.
    """
    has_address = (
        F.col("billing_city").isNotNull() & F.col("billing_country").isNotNull()
    ) | (F.col("destination_city").isNotNull() & F.col("destination_country").isNotNull())
    candidates = _cohort_orders(order_headers, cohort, small_cohort).where(F.col("customer_id").isNotNull() & has_address)
    eligible = line_attrs.where(
        all_false(LINE_FLAGS) & in_date_range("order_date", cfg.address_start, cfg.cutoff)
    ).select("order_id", "order_processed_date_pst")
    if cohort is not None:
        wrap = _broadcaster(candidates, True, small_cohort)
        eligible = eligible.join(wrap(candidates.select("order_id")), "order_id", "left_semi")
    order_days = eligible.groupBy("order_id").agg(F.max("order_processed_date_pst").alias("order_date"))
    orders = (
        candidates.select(
            "order_id",
            "customer_id",
            F.coalesce("billing_city", "destination_city").alias("billing_city"),
            F.coalesce("billing_country", "destination_country").alias("billing_country"),
            F.coalesce("billing_zip", "destination_zip").alias("billing_zip"),
        )
        .join(order_days, "order_id")
    )
    best = extreme_row_per_key(
        orders,
        ["customer_id"],
        [F.col("order_date"), F.col("order_id")],
        ["order_id", "order_date", "billing_city", "billing_country", "billing_zip"],
        largest=True,
    )
    return best


TIER_RANK = {"Tier 1": 1, "Tier 2": 2, "Tier 3": 3}


def _tier_rank(c: str) -> F.Column:
    rank = F.lit(0)
    for name, value in TIER_RANK.items():
        rank = F.when(F.col(c) == name, F.lit(value)).otherwise(rank)
    return rank


def client_tier_migration(
    lines: DataFrame, assignment: DataFrame, report_months: list[dt.date], bounds: tuple[int, int, int]
) -> DataFrame:
    """Each client's spend tier at each reported month end against the month before.

    Stylists watch which clients move up or down a tier.  A month end's
    spend is the net sales of the twelve calendar months ending with it.
    ``lines`` carries ``customer_id``, ``order_processed_date_pst`` and
    ``net_sales_usd`` and must reach back twelve months before the first
    reported month.  One row per client and reported month where the client
    holds a tier at that month end or the month before; ``movement`` is
    ``up``, ``down`` or ``same``.

    Each month's spend counts toward the twelve month ends from that month on
    (a fixed twelve-fold expansion), and each month end's tier also stands as
    the previous tier of the month after, so neither a window nor a self-join
    is needed.
    """
    first, last = report_months[0], report_months[-1]
    monthly = lines.groupBy(
        "customer_id", F.trunc("order_processed_date_pst", "month").alias("month")
    ).agg(F.sum(F.coalesce("net_sales_usd", F.lit(0))).alias("net"))
    trailing = (
        monthly.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .groupBy("customer_id", F.add_months("month", F.col("k")).alias("month"))
        .agg(F.sum("net").cast(MONEY).alias("l12m_net_sales"))
        .withColumn("tier", spend_tier("l12m_net_sales", bounds))
    )
    null_money, null_tier = F.lit(None).cast(MONEY), F.lit(None).cast("string")
    both = trailing.select(
        "customer_id", "month", "l12m_net_sales", F.col("tier").alias("cur"), null_tier.alias("prev")
    ).unionByName(
        trailing.select(
            "customer_id",
            F.add_months("month", 1).alias("month"),
            null_money.alias("l12m_net_sales"),
            null_tier.alias("cur"),
            F.col("tier").alias("prev"),
        )
    )
    per_month = (
        both.where((F.col("month") >= date_lit(first)) & (F.col("month") <= date_lit(last)))
        .groupBy("customer_id", "month")
        .agg(
            F.max("l12m_net_sales").alias("l12m_net_sales"),
            F.max("cur").alias("spend_level"),
            F.max("prev").alias("previous_spend_level"),
        )
        .where(F.col("spend_level").isNotNull() | F.col("previous_spend_level").isNotNull())
    )
    now, before = _tier_rank("spend_level"), _tier_rank("previous_spend_level")
    return per_month.join(assignment.select("customer_id", "stylist_tags"), "customer_id").select(
        "customer_id",
        "stylist_tags",
        F.last_day("month").alias("month_end"),
        F.coalesce("l12m_net_sales", F.lit(0).cast(MONEY)).alias("l12m_net_sales"),
        "spend_level",
        "previous_spend_level",
        F.when(now > before, "up").when(now < before, "down").otherwise("same").alias("movement"),
    )


# ------------------------------------------------------------------------ reports
def client_profile(
    assignment: DataFrame,
    customer_accounts: DataFrame,
    metrics: DataFrame,
    top: DataFrame,
    address: DataFrame,
    small_cohort: bool | None = None,
) -> DataFrame:
    """One row per cohort client, with contact details and every feature, NULL when absent."""
    wrap = _broadcaster(assignment, True, small_cohort)
    accounts = customer_accounts.select("customer_id", "first_name", "last_name", "email", "birthday").join(
        wrap(assignment.select("customer_id")), "customer_id", "left_semi")
    top = top.select(
        "customer_id",
        F.col("product_title").alias("most_purchased_product_title"),
        F.col("total_units").alias("most_purchased_units"),
    )
    address = address.select("customer_id", "billing_city", "billing_country", "billing_zip")
    return (
        assignment.join(accounts, "customer_id", "left")
        .join(metrics, "customer_id", "left")
        .join(top, "customer_id", "left")
        .join(address, "customer_id", "left")
        .select(
            "customer_id",
            "stylist_tags",
            "stylist_tagged_date",
            "first_name",
            "last_name",
            "email",
            "birthday",
            "l12m_gross_sales",
            "l12m_net_sales",
            "l12m_num_orders",
            "spend_level",
            "most_purchased_product_title",
            "most_purchased_units",
            "billing_city",
            "billing_country",
            "billing_zip",
        )
    )


def stylist_book_summary(profile: DataFrame) -> DataFrame:
    """Per stylist: clients, clients who bought, their net sales and clients per tier."""
    tier = F.col("spend_level")
    return profile.groupBy("stylist_tags").agg(
        F.count(F.lit(1)).alias("clients"),
        F.count(F.when(F.col("l12m_num_orders") >= 1, 1)).alias("active_clients"),
        F.sum(F.coalesce("l12m_net_sales", F.lit(0))).cast(MONEY).alias("l12m_net_sales"),
        F.count(F.when(tier == "Tier 1", 1)).alias("tier_1_clients"),
        F.count(F.when(tier == "Tier 2", 1)).alias("tier_2_clients"),
        F.count(F.when(tier == "Tier 3", 1)).alias("tier_3_clients"),
    )


def tagged_client_lines(
    profile: DataFrame,
    order_headers: DataFrame,
    line_facts: DataFrame,
    line_attrs: DataFrame,
    cfg: ClientsConfig,
    small_cohort: bool | None = None,
    small_profile: bool | None = None,
) -> DataFrame:
    """Every eligible purchase line of cohort clients up to the cut-off, with the client's profile.

    Here all three line flags come from ``line_attrs``; there is no lower date bound.
    ``profile`` (see :func:`client_profile`) is joined once, when the lines are
    built: by broadcast when ``small_profile`` (checked when not given), else with
    the lines of each client split over many tasks.
    """
    orders = _cohort_orders(order_headers, profile, small_cohort).select("order_id", "customer_id", "platform_adj")
    wrap = _broadcaster(orders, True, small_cohort)
    attrs = line_attrs.where(
        all_false(LINE_FLAGS)
        & F.col("digital_vs_retail").isin(list(CHANNELS))
        & (F.col("order_processed_date_pst") <= date_lit(cfg.cutoff))
    ).select("order_id", "line_items_id", F.col("order_processed_date_pst").alias("order_date"))
    facts = line_facts.select(
        "order_id",
        "line_items_id",
        "gross_sales_usd",
        "net_sales_usd",
        "order_quantity",
        "subtotal_ordered_usd",
        "subtotal_refunded_usd",
    ).join(wrap(orders.select("order_id")), "order_id", "left_semi")
    lines = wrap(orders).join(attrs, "order_id").join(facts, ["order_id", "line_items_id"])
    if small_profile if small_profile is not None else fits(profile, PROFILE_BROADCAST_ROWS):
        lines = lines.join(F.broadcast(profile), "customer_id", "left")
    else:
        lines = left_join_splitting_keys(lines, profile, "customer_id", "order_id")
    day = F.col("order_date")
    return lines.select(
        "customer_id",
        "stylist_tags",
        "stylist_tagged_date",
        "first_name",
        "last_name",
        "birthday",
        "email",
        "order_id",
        "platform_adj",
        "line_items_id",
        "order_date",
        fiscal_week(day).alias("fiscal_week"),
        F.month(day).alias("fiscal_month"),
        F.quarter(day).alias("fiscal_quarter"),
        F.year(day).alias("fiscal_year"),
        "gross_sales_usd",
        "net_sales_usd",
        "order_quantity",
        "subtotal_ordered_usd",
        "subtotal_refunded_usd",
        "billing_city",
        "billing_country",
        "billing_zip",
        "l12m_gross_sales",
        "l12m_net_sales",
        "l12m_num_orders",
        "spend_level",
        "most_purchased_product_title",
        "most_purchased_units",
    )


# ------------------------------------------------------------------------------ jobs
class ClientsRun:
    """The relations of one tagged-client build over a warehouse folder.

    Each relation is built once per run.  With ``materialize``, the cohort and
    its stylist assignment, read by every later step, and the cohort's
    trailing lines, read by both the spend metrics and the top product, are
    checkpointed once; they are bounded by the cohort and its purchases.
    Whether the cohort is small enough to broadcast is checked once per run.
    """

    def __init__(self, spark: SparkSession, folder: str, cfg: ClientsConfig = ClientsConfig(),
                 names: tuple[str, ...] = COHORT_INPUTS + SALES_INPUTS, materialize: bool = False):
        self.spark = spark
        self.t = load_tables(spark, folder, names)
        self.cfg = cfg
        self.materialize = materialize
        self._built: dict[str, DataFrame] = {}
        self._small_cohort: bool | None = None

    def _once(self, key: str, build) -> DataFrame:
        if key not in self._built:
            self._built[key] = build()
        return self._built[key]

    def _small_result(self, df: DataFrame) -> DataFrame:
        """With ``materialize``, write a cohort-sized relation once to the checkpoint folder."""
        if not self.materialize:
            return df
        work_root(self.spark)
        return df.checkpoint(eager=True)

    def tagged(self) -> DataFrame:
        return self._once("tagged", lambda: self._small_result(
            tagged_customers(self.t["customer_accounts"], self.cfg.tags)))

    def first_tagged(self) -> DataFrame:
        return self._once("first_tagged", lambda: first_tagged_dates(self.t["customer_tag_history"], self.cfg.tags))

    def assignment(self) -> DataFrame:
        return self._once("assignment", lambda: self._small_result(stylist_assignment(
            self.tagged(), self.first_tagged(), self.cfg.tags, self.cfg.local_tz)))

    def small_cohort(self) -> bool:
        """Whether the cohort's clients and their uncancelled orders are few enough to broadcast.

        Checked once per run; every join of cohort rows to a large table uses it.
        """
        if self._small_cohort is None:
            orders = _cohort_orders(self.t["order_headers"], self.tagged()).select("order_id")
            self._small_cohort = (fits(self.tagged(), COHORT_BROADCAST_ROWS)
                                  and fits(orders, COHORT_BROADCAST_ROWS))
        return self._small_cohort

    def _small(self, cohort: DataFrame | None) -> bool | None:
        return self.small_cohort() if cohort is not None else None

    def lines(self, cohort: DataFrame | None = None) -> DataFrame:
        t = self.t

        def build() -> DataFrame:
            df = trailing_lines_l12m(t["order_headers"], t["line_facts"], t["line_attrs"], self.cfg, cohort,
                                     self._small(cohort))
            if self.materialize:
                work_root(self.spark)
                df = df.checkpoint(eager=True)
            return df

        return self._once(f"lines_{cohort is not None}", build)

    def metrics(self, cohort: DataFrame | None = None) -> DataFrame:
        return l12m_client_metrics(self.lines(cohort), self.cfg.tier_bounds)

    def top(self, cohort: DataFrame | None = None) -> DataFrame:
        return top_product_l12m(self.lines(cohort))

    def address(self, cohort: DataFrame | None = None) -> DataFrame:
        return latest_billing_address(self.t["order_headers"], self.t["line_attrs"], self.cfg, cohort,
                                      self._small(cohort))

    def profile(self) -> DataFrame:
        cohort = self.tagged()
        return client_profile(
            self.assignment(),
            self.t["customer_accounts"],
            self.metrics(cohort),
            self.top(cohort),
            self.address(cohort),
            self.small_cohort(),
        )

    def tier_migration(self) -> DataFrame:
        months = self.cfg.migration_report_months
        start = add_months(months[0], -12)
        end = add_months(months[-1], 1) - dt.timedelta(days=1)
        cohort = self.tagged()
        lines = cohort_lines(self.t["order_headers"], self.t["line_facts"], self.t["line_attrs"],
                             start, end, cohort, self.small_cohort())
        return client_tier_migration(lines, self.assignment(), months, self.cfg.tier_bounds)

    def client_lines(self) -> DataFrame:
        t = self.t
        return tagged_client_lines(
            self._small_result(self.profile()), t["order_headers"], t["line_facts"], t["line_attrs"], self.cfg, self.small_cohort()
        )


def tagged_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    return ClientsRun(spark, folder, names=("customer_accounts",)).tagged()


def first_tagged_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    return ClientsRun(spark, folder, names=("customer_tag_history",)).first_tagged()


def stylist_assignment_job(spark: SparkSession, folder: str) -> DataFrame:
    return ClientsRun(spark, folder, names=COHORT_INPUTS).assignment()


def trailing_lines_l12m_job(spark: SparkSession, folder: str) -> DataFrame:
    return ClientsRun(spark, folder, names=SALES_INPUTS).lines()


def l12m_client_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    return ClientsRun(spark, folder, names=SALES_INPUTS).metrics()


def top_product_l12m_job(spark: SparkSession, folder: str) -> DataFrame:
    return ClientsRun(spark, folder, names=SALES_INPUTS).top()


def latest_billing_address_job(spark: SparkSession, folder: str) -> DataFrame:
    return ClientsRun(spark, folder, names=("order_headers", "line_attrs")).address()


def client_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return ClientsRun(spark, folder, materialize=True).profile()


def stylist_book_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return stylist_book_summary(ClientsRun(spark, folder, materialize=True).profile())


def tagged_client_lines_job(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The tagged-client dashboard feed: one row per eligible purchase line."""
    return ClientsRun(spark, folder, ClientsConfig(as_of=as_of), materialize=True).client_lines()


def client_tier_migration_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly spend-tier moves of stylist clients."""
    return ClientsRun(spark, folder, materialize=True).tier_migration()


def eligible_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, ("line_attrs", "order_headers"))
    return eligible_lines(t["line_attrs"], t["order_headers"])


def customer_first_purchase_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, ("line_attrs", "order_headers"))
    return customer_first_purchase(t["line_attrs"], t["order_headers"])


def customer_cohort_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each month's new ones buy again in later months."""
    t = load_tables(spark, folder, SALES_INPUTS)
    return customer_cohort_retention(t["line_attrs"], t["line_facts"], t["order_headers"])
