"""Repurchase matching and summaries against brute-force versions of their rules.

The library never pairs every return of a customer with every order of that
customer (one account can hold a large share of store orders).  These tests
spell the rules out literally, pairing everything in plain Python, and check
that the skew-safe plans give the same rows, on hand-built edge cases and on
the odd tables.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from builders import d, money, rows_df, table
from pyspark.sql.types import DateType, DecimalType, LongType, StructField, StructType
from retail_lens.config import ReturnsConfig
from retail_lens.plans import returns
from retail_lens.sources.tables import load_tables

EVENTS = StructType([
    StructField("customer_id", LongType()), StructField("refunded_order_id", LongType()),
    StructField("refund_location_id", LongType()), StructField("refund_date", DateType()),
])
VISITS = StructType([
    StructField("customer_id", LongType()), StructField("refund_location_id", LongType()),
    StructField("refund_date", DateType()), StructField("refunded_order_id", LongType()),
])


# ---------------------------------------------------------------- brute force
def _open_orders(headers):
    return [h for h in headers if h["cancelled_at"] is None and h["customer_id"] is not None]


def _non_gift_lines(attrs):
    out = defaultdict(list)
    for a in attrs:
        if a["gift_card"] is False:
            out[a["order_id"]].append(a)
    return out


def brute_same_day(events, headers, attrs):
    days = defaultdict(set)
    for a in attrs:
        days[a["order_id"]].add(a["order_processed_date_pst"])
    best = {}
    for e in events:
        if e["customer_id"] is None or e["refund_date"] is None:
            continue
        for o in _open_orders(headers):
            if (o["customer_id"] == e["customer_id"] and o["location_id"] == e["refund_location_id"]
                    and o["order_id"] != e["refunded_order_id"] and e["refund_date"] in days[o["order_id"]]):
                key = (o["customer_id"], o["order_id"])
                if key not in best or e["refund_date"] < best[key][1]:
                    best[key] = (e["refund_location_id"], e["refund_date"])
    lines = _non_gift_lines(attrs)
    return {(c, loc, day, o, ln["line_items_id"])
            for (c, o), (loc, day) in best.items() for ln in lines[o]}


def brute_window(visits, headers, attrs, days=15, end=dt.date(2025, 5, 29)):
    best = {}
    for v in visits:
        # A visit without a date sorts after every dated one and never passes
        # the date test, so it can only hide an order that no dated visit pairs.
        if v["customer_id"] is None or v["refund_date"] is None:
            continue
        for o in _open_orders(headers):
            if (o["customer_id"] == v["customer_id"] and o["location_id"] == v["refund_location_id"]
                    and o["order_id"] != v["refunded_order_id"]):
                key = (o["customer_id"], o["order_id"])
                if key not in best or v["refund_date"] < best[key][1]:
                    best[key] = (v["refund_location_id"], v["refund_date"])
    lines = _non_gift_lines(attrs)
    out = set()
    for (c, o), (loc, day) in best.items():
        for ln in lines[o]:
            p = ln["order_processed_date_pst"]
            if day <= p <= day + dt.timedelta(days=days) and p <= end:
                out.add((c, loc, day, o, ln["line_items_id"]))
    return out


def as_set(df):
    return {tuple(r) for r in df.drop("revenue").collect()}


def lines_of_candidates(spark, events, headers, attrs):
    facts = table(spark, "line_facts", [])
    return returns.candidate_lines(returns.candidate_orders(events, headers), attrs, facts)


def dicts(df):
    return [r.asDict() for r in df.collect()]


# ------------------------------------------------------------ hand-built rows
@pytest.fixture(scope="module")
def store_orders(spark):
    """Store orders and lines around the returns below; ids are made up for the test."""
    headers = table(spark, "order_headers", [
        # customer 1 at store 10
        {"order_id": 200, "customer_id": 1, "location_id": 10},
        {"order_id": 201, "customer_id": 1, "location_id": 10},
        {"order_id": 202, "customer_id": 1, "location_id": 10,
         "cancelled_at": dt.datetime(2024, 7, 3)},
        {"order_id": 203, "customer_id": 1, "location_id": 11},
        # customer 2 at store 10: order 300 was itself returned on the first visit
        {"order_id": 300, "customer_id": 2, "location_id": 10},
        {"order_id": 301, "customer_id": 2, "location_id": 10},
        # customer 3 at store 11: two returned orders on one visit
        {"order_id": 400, "customer_id": 3, "location_id": 11},
        {"order_id": 402, "customer_id": 3, "location_id": 11},
        # customer 4 only bought the order returned that day
        {"order_id": 500, "customer_id": 4, "location_id": 11},
        # guest order at store 10
        {"order_id": 600, "customer_id": None, "location_id": 10},
    ])
    attrs = table(spark, "line_attrs", [
        {"order_id": 200, "line_items_id": 2001, "order_processed_date_pst": d("2024-07-01"), "gift_card": False},
        {"order_id": 200, "line_items_id": 2002, "order_processed_date_pst": d("2024-07-16"), "gift_card": False},
        {"order_id": 200, "line_items_id": 2003, "order_processed_date_pst": d("2024-07-17"), "gift_card": False},
        {"order_id": 200, "line_items_id": 2004, "order_processed_date_pst": d("2024-07-10"), "gift_card": None},
        {"order_id": 200, "line_items_id": 2005, "order_processed_date_pst": d("2024-07-10"), "gift_card": True},
        {"order_id": 201, "line_items_id": 2011, "order_processed_date_pst": d("2024-07-22"), "gift_card": False},
        {"order_id": 202, "line_items_id": 2021, "order_processed_date_pst": d("2024-07-01"), "gift_card": False},
        {"order_id": 203, "line_items_id": 2031, "order_processed_date_pst": d("2024-07-01"), "gift_card": False},
        {"order_id": 300, "line_items_id": 3001, "order_processed_date_pst": d("2024-08-06"), "gift_card": False},
        {"order_id": 301, "line_items_id": 3011, "order_processed_date_pst": d("2024-08-02"), "gift_card": False},
        {"order_id": 400, "line_items_id": 4001, "order_processed_date_pst": d("2024-09-01"), "gift_card": False},
        {"order_id": 402, "line_items_id": 4021, "order_processed_date_pst": d("2024-09-01"), "gift_card": False},
        {"order_id": 402, "line_items_id": 4022, "order_processed_date_pst": d("2024-09-03"), "gift_card": False},
        {"order_id": 500, "line_items_id": 5001, "order_processed_date_pst": d("2024-09-05"), "gift_card": False},
        {"order_id": 600, "line_items_id": 6001, "order_processed_date_pst": d("2024-07-01"), "gift_card": False},
        # processed after the analysis end
        {"order_id": 301, "line_items_id": 3012, "order_processed_date_pst": d("2025-06-01"), "gift_card": False},
    ])
    return headers, attrs


def test_same_day_matching_edge_cases(spark, store_orders):
    headers, attrs = store_orders
    events = rows_df(spark, EVENTS, [
        (lambda c, o, loc, day: {"customer_id": c, "refunded_order_id": o,
                                 "refund_location_id": loc, "refund_date": d(day)})(*e)
        for e in [
            (1, 100, 10, "2024-07-01"),
            (3, 400, 11, "2024-09-01"), (3, 401, 11, "2024-09-01"), (3, 403, 11, "2024-09-03"),
            (4, 500, 11, "2024-09-05"),
            (None, 700, 10, "2024-07-01"),
        ]
    ])
    got = as_set(returns.same_day_repurchase_lines(events, lines_of_candidates(spark, events, headers, attrs)))
    assert got == brute_same_day(dicts(events), dicts(headers), dicts(attrs))
    # Order 200 matches on 07-01 and keeps every non-gift-card line, whatever its date.
    assert {r[4] for r in got if r[3] == 200} == {2001, 2002, 2003}
    # Order 400 was returned on the visit, but the visit also returned 401.
    assert (3, 11, d("2024-09-01"), 400, 4001) in got
    # Order 402 matches two days; the earliest is kept.
    assert {r[2] for r in got if r[3] == 402} == {d("2024-09-01")}
    # Order 500 only meets the event that returned it; cancelled, other-store and guest orders never match.
    assert not {r[3] for r in got} & {500, 202, 203, 600}


def test_window_matching_edge_cases(spark, store_orders):
    headers, attrs = store_orders
    visits = rows_df(spark, VISITS, [
        {"customer_id": c, "refund_location_id": loc, "refund_date": d(day), "refunded_order_id": o}
        for c, loc, day, o in [
            (1, 10, "2024-07-01", 100), (1, 10, "2024-07-20", 101),
            (2, 10, "2024-08-01", 300), (2, 10, "2024-08-05", 310),
            (None, 10, "2024-07-01", 700),
        ]
    ])
    cfg = ReturnsConfig()
    got = as_set(returns.window_repurchase_lines(visits, lines_of_candidates(spark, visits, headers, attrs), cfg))
    assert got == brute_window(dicts(visits), dicts(headers), dicts(attrs), cfg.window_days, cfg.end)
    # Day 15 after the return is inside, day 16 outside; NULL and true gift cards are dropped.
    assert {r[4] for r in got if r[3] == 200} == {2001, 2002}
    # Order 201 is near only the later visit, so it is lost.
    assert 201 not in {r[3] for r in got}
    # Order 300 was returned on the first visit, so it pairs with the second.
    assert (2, 10, d("2024-08-05"), 300, 3001) in got
    # Order 301 pairs with the first visit; its line after the analysis end is dropped.
    assert {(r[2], r[4]) for r in got if r[3] == 301} == {(d("2024-08-01"), 3011)}


REVENUE = StructType([
    StructField("customer_id", LongType()), StructField("refund_location_id", LongType()),
    StructField("refund_date", DateType()), StructField("order_id", LongType()),
    StructField("revenue", DecimalType(18, 2)),
])
SUMMARY = StructType([
    StructField("customer_id", LongType()), StructField("refund_location_id", LongType()),
    StructField("total_repurchase_orders", LongType()), StructField("total_revenue", DecimalType(18, 2)),
])


def test_same_day_summary_counts_revenue_per_returned_order(spark):
    day = d("2024-07-01")
    events = rows_df(spark, EVENTS, [
        {"customer_id": 1, "refunded_order_id": 100, "refund_location_id": 10, "refund_date": day},
        {"customer_id": 1, "refunded_order_id": 101, "refund_location_id": 10, "refund_date": day},
        {"customer_id": 2, "refunded_order_id": 200, "refund_location_id": 10, "refund_date": day},
        {"customer_id": None, "refunded_order_id": 300, "refund_location_id": 10, "refund_date": day},
    ])
    revenue = rows_df(spark, REVENUE, [
        {"customer_id": 1, "refund_location_id": 10, "refund_date": day, "order_id": 900, "revenue": money("10.01")},
    ])
    row = returns.repurchase_same_day(events, revenue).first()
    # Two returned orders on the visit: the order's revenue counts twice, once per event.
    assert tuple(row) == (2, 1, money("20.02"), money("20.02"), money("50.00"))
    no_buys = returns.repurchase_same_day(events, revenue.limit(0)).first()
    assert tuple(no_buys) == (2, 0, None, None, money(0))
    empty = returns.repurchase_same_day(events.limit(0), revenue.limit(0)).first()
    assert tuple(empty) == (0, 0, None, None, None)


def test_two_week_summary_repeats_per_visit(spark):
    visits = rows_df(spark, VISITS, [
        {"customer_id": 1, "refund_location_id": 10, "refund_date": d("2024-07-01"), "refunded_order_id": 100},
        {"customer_id": 1, "refund_location_id": 10, "refund_date": d("2024-07-20"), "refunded_order_id": 101},
        {"customer_id": 2, "refund_location_id": 10, "refund_date": d("2024-07-01"), "refunded_order_id": 200},
        {"customer_id": 3, "refund_location_id": 10, "refund_date": d("2024-07-01"), "refunded_order_id": 201},
    ])
    summary = rows_df(spark, SUMMARY, [
        {"customer_id": 1, "refund_location_id": 10, "total_repurchase_orders": 2, "total_revenue": money(30)},
        {"customer_id": 2, "refund_location_id": 10, "total_repurchase_orders": 1, "total_revenue": money(0.01)},
    ])
    row = returns.repurchase_two_weeks(visits, summary).first()
    # Customer 1 repeats for both visits: revenue 60.01 over 5 orders.
    assert tuple(row) == (3, 2, money("60.01"), money("12.00"), money("66.67"))
    no_buys = returns.repurchase_two_weeks(visits, summary.limit(0)).first()
    assert tuple(no_buys) == (3, 0, money(0), money(0), money(0))
    empty = returns.repurchase_two_weeks(visits.limit(0), summary.limit(0)).first()
    assert tuple(empty) == (0, 0, None, None, None)


# ------------------------------------------------------------------ odd tables
@pytest.fixture(scope="module")
def odd_run(spark, data_root):
    return returns.ReturnsRun(spark, os.path.join(data_root, "odd"))


def test_same_day_lines_match_brute_force_on_odd_rows(odd_run):
    t = odd_run.t
    events = odd_run.events()
    expected = brute_same_day(dicts(events), dicts(t["order_headers"]), dicts(t["line_attrs"]))
    assert as_set(odd_run.same_day_lines()) == expected
    assert expected, "the odd tables should hold same-day repurchases"


def test_window_lines_match_brute_force_on_odd_rows(odd_run):
    t = odd_run.t
    visits = odd_run.visits()
    expected = brute_window(dicts(visits), dicts(t["order_headers"]), dicts(t["line_attrs"]))
    assert as_set(odd_run.window_lines()) == expected
    assert expected, "the odd tables should hold fifteen-day repurchases"


def test_summaries_obey_their_laws_on_odd_rows(odd_run):
    same = returns.repurchase_same_day(odd_run.events(), odd_run.same_day_revenue()).first()
    window = returns.repurchase_two_weeks(odd_run.visits(), odd_run.window_summary()).first()
    assert 0 < same["return_then_buy_customers"] <= same["total_return_customers"]
    assert 0 < window["return_then_buy_customers"] <= window["total_return_customers"]
    # Everyone who bought the same day also bought within the window.
    assert same["return_then_buy_customers"] <= window["return_then_buy_customers"]


def test_store_returns_need_checked_inputs(spark, tmp_path):
    bad = tmp_path / "warehouse"
    table(spark, "locations", [{"location_id": 1, "name": "x"}]).drop("name").write.parquet(
        str(bad / "locations.parquet"))
    with pytest.raises(ValueError, match="locations: name"):
        load_tables(spark, str(bad), ("locations",))
