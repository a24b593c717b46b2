"""Column functions and relational pieces on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import d, explain_text, ts
from retail_lens.config import ClientsConfig, add_months, refresh_stamp, two_year_horizon
from retail_lens.functions import (
    contains_any,
    date_label,
    day_of_week,
    first_contained,
    fiscal_week,
    half_up_div,
    in_date_range,
    is_false,
    local_midnight,
    usd,
    yoy_flag,
    zip_key,
)
from retail_lens.operators import (
    broadcast_if_small,
    extreme_row_per_key,
    left_join_splitting_keys,
    left_join_spreading_nulls,
    nulls_last_key,
    union_all,
)


def one(spark, expr, value, type_):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_half_up_div_is_exact(spark):
    rnd = random.Random(7)
    cases = [(201, 2), (-201, 2), (1, 3), (2, 3), (5, 10), (15, 10), (25, 10), (-25, 10), (0, 7),
             (10**14 + 5, 10), (7, 0), (7, None)]
    cases += [(rnd.randint(-10**9, 10**9), rnd.randint(1, 10**5)) for _ in range(200)]
    df = spark.createDataFrame(cases, "n long, den long")
    got = df.select("n", "den", half_up_div(F.col("n") / 100, "den", 2).alias("q")).collect()
    for n, den, q in got:
        if not den:
            assert q is None
            continue
        want = (Decimal(n) / Decimal(100) / Decimal(den)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert q == want, (n, den, q, want)


def test_is_false_drops_null(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "b boolean")
    assert [r[0] for r in df.where(is_false("b")).collect()] == [False]


def test_zip_key_pads_cuts_and_trims(spark):
    rows = spark.createDataFrame([("123",), ("02139",), ("12345-6789",), (" 1234",), (None,)], "z string")
    got = [tuple(r) for r in rows.select(zip_key("z"), zip_key("z", trim=True)).collect()]
    assert got == [("00123", "00123"), ("02139", "02139"), ("12345", "12345"),
                   (" 1234", "01234"), (None, None)]


def test_calendar_helpers(spark):
    df = spark.createDataFrame(
        [(d("2025-06-01"), 2025), (d("2025-06-07"), 2025), (d("2024-06-02"), 2024), (d("2026-01-01"), 2026)],
        "day date, fy int",
    )
    got = df.select(
        day_of_week("day"), date_label("day", "fy", 2025, 364), yoy_flag("fy", 2025), fiscal_week("day")
    ).collect()
    assert [tuple(r) for r in got] == [
        (0, "2025-06-01", "current", 22),
        (6, "2025-06-07", "current", 23),
        (0, "2025-06-01", "yoy", 22),   # last year's Sunday lands on this year's Sunday
        (4, "2026-12-31", "yoy", 1),    # later years are labelled yoy too
    ]
    assert one(spark, fiscal_week, d("2024-12-31"), "date") == 53


def test_date_range_is_inclusive(spark):
    df = spark.createDataFrame([(d("2025-05-28"),), (d("2025-05-29"),), (d("2025-05-30"),), (None,)], "x date")
    kept = df.where(in_date_range("x", d("2024-05-29"), d("2025-05-29"))).count()
    assert kept == 2


def test_tag_matching_is_case_insensitive_substring_in_list_order(spark):
    tags = ("#northstyle", "#southstyle")
    # Tag strings are made up for the test.
    df = spark.createDataFrame(
        [("VIP, #SouthStyle,#northstyle",), ("#northstyle2",), ("#south style",), (None,), ("",)], "t string")
    got = [tuple(r) for r in df.select(contains_any("t", tags), first_contained("t", tags)).collect()]
    assert got == [(True, "#northstyle"), (True, "#northstyle"), (False, None), (False, None), (False, None)]


def test_local_midnight_uses_los_angeles_date(spark):
    got = one(spark, lambda c: local_midnight(c, "America/Los_Angeles"), ts("2025-01-01T05:00:00"),
              "timestamp_ntz")
    assert got == dt.datetime(2024, 12, 31)
    summer = one(spark, lambda c: local_midnight(c, "America/Los_Angeles"), ts("2025-07-01T07:30:00"),
                 "timestamp_ntz")
    assert summer == dt.datetime(2025, 7, 1)


def test_usd_defaults(spark):
    df = spark.createDataFrame(
        [(Decimal("10.00"), Decimal("1.100000")), (None, Decimal("2.000000")), (Decimal("3.00"), None)],
        "a decimal(18,2), r decimal(18,6)",
    )
    assert [r[0] for r in df.select(usd("a", "r")).collect()] == [Decimal("11.00000000"), 0, Decimal("3.00")]


def test_config_dates():
    assert add_months(d("2025-03-31"), -1) == d("2025-02-28")
    assert add_months(d("2024-02-29"), -12) == d("2023-02-28")
    assert two_year_horizon(dt.datetime(2025, 7, 30, 12)) == d("2023-07-30")
    assert refresh_stamp(dt.datetime(2025, 7, 30, 3)) == dt.datetime(2025, 7, 29, 20)
    cfg = ClientsConfig(as_of=dt.datetime(2025, 7, 30, 0, 30))
    assert (cfg.cutoff, cfg.l12m_start, cfg.address_start) == (d("2025-07-28"), d("2024-07-28"), d("2022-07-29"))


def test_extreme_row_per_key_matches_a_window_under_a_hot_key(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(3000):
        # A third of the rows share one key, as a walk-in account would.
        key = 0 if i % 3 == 0 else rnd.randint(1, 300)
        title = rnd.choice(["a", "b", "c", None])
        rows.append((key, title, rnd.randint(0, 5), i))
    df = spark.createDataFrame(rows, "k int, title string, units int, id int")
    # Most units, ties to the smallest title with NULL last, then the smallest id.
    picked = extreme_row_per_key(
        df, ["k"], [F.col("units") * -1, nulls_last_key("title"), F.col("id")], ["title", "units", "id"])
    w = Window.partitionBy("k").orderBy(F.col("units").desc(), F.col("title").asc_nulls_last(), F.col("id"))
    brute = df.withColumn("rn", F.row_number().over(w)).where("rn = 1").select("k", "title", "units", "id")
    assert sorted(map(tuple, picked.collect()), key=str) == sorted(map(tuple, brute.collect()), key=str)


def test_broadcast_if_small_checks_the_size(spark):
    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    facts = spark.range(5000).select((F.col("id") % 10).alias("k"))

    def plan(df) -> str:
        text = explain_text(df, "extended")
        return text[text.index("== Optimized Logical Plan =="):text.index("== Physical Plan ==")]

    assert "broadcast" in plan(facts.join(broadcast_if_small(small, 100), "k")).lower()
    assert "broadcast" not in plan(facts.join(broadcast_if_small(big, 100), "k")).lower()


def test_union_all_keeps_duplicates_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([("x", 1)], "s string, n int")
    assert union_all([a, b, a]).count() == 3
    assert union_all([a, b]).distinct().count() == 1


@pytest.mark.parametrize("tags,expected", [(("#eaststyle",), 0), (("#northstyle",), 1)])
def test_tag_filter_on_null_and_empty_strings(spark, tags, expected):
    df = spark.createDataFrame([(None,), ("",), ("#NorthStyle",)], "t string")
    assert df.where(contains_any("t", tags)).count() == expected


def test_left_join_spreading_nulls_keeps_rows_and_spreads_null_keys(spark):
    # A third of the orders are guest checkouts without a customer.
    orders = spark.createDataFrame(
        [(i, None if i % 3 == 0 else i % 50) for i in range(3000)], "order_id long, customer_id long")
    firsts = spark.createDataFrame([(c, c * 10) for c in range(0, 60, 2)], "customer_id long, first long")
    plain = orders.join(firsts, "customer_id", "left")
    spread = left_join_spreading_nulls(orders, firsts, "customer_id")
    assert spread.columns == plain.columns
    assert sorted(map(tuple, spread.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        tasks = (left_join_spreading_nulls(orders, firsts, "customer_id")
                 .where(F.col("customer_id").isNull())
                 .select(F.spark_partition_id()).distinct().count())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert tasks > 1


def test_left_join_splitting_keys_splits_a_hot_key(spark):
    # One client has a third of all lines.
    lines = spark.createDataFrame([(i, 1 if i % 3 == 0 else i % 50) for i in range(3000)], "order_id long, customer_id long")
    profile = spark.createDataFrame([(c, f"client {c}") for c in range(0, 40)], "customer_id long, name string")
    plain = lines.join(profile, "customer_id", "left")
    split = left_join_splitting_keys(lines, profile, "customer_id", "order_id")
    assert split.columns == plain.columns
    assert sorted(map(tuple, split.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        tasks = (left_join_splitting_keys(lines, profile, "customer_id", "order_id").where("customer_id = 1")
                 .select(F.spark_partition_id()).distinct().count())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert tasks > 1
