"""Physical plans, invariants and partition-count independence of the reports.

Plans: no report may pair rows without a key, evaluate Python per row, or sort
a customer's rows in a window (the walk-in account is a hot key); date windows
and column lists must reach the Parquet scans.
"""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest

from builders import explain_text
from oracle import rows_of
from retail_lens.catalog import JOBS
from retail_lens.plans.clients import ClientsRun, tagged_client_lines
from retail_lens.plans.returns import ReturnsRun, candidate_lines, candidate_orders
from retail_lens.session import work_root

NOT_WANTED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
              "Window", "WindowGroupLimit")
# Jobs that write tables while being built are covered by the read-back tests.
WRITERS = {"dashboard_refresh", "input_validation", "geo_holdout_feed"}


def operators(text: str) -> set[str]:
    return {op for _, op in re.findall(r"\((\d+)\) (\w+)", text)}


@pytest.fixture(scope="module")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name", sorted(set(JOBS) - WRITERS))
def test_plan_has_no_unkeyed_join_python_or_window(spark, sf001, name):
    ops = operators(explain_text(JOBS[name](spark, sf001)))
    assert not ops & set(NOT_WANTED), f"{name}: {sorted(ops & set(NOT_WANTED))}"


def _scan_lines(text: str, table: str) -> list[str]:
    blocks = re.split(r"\n\(\d+\) ", text)
    return [b for b in blocks if b.startswith("Scan parquet") and f"{table}.parquet" in b]


def test_price_test_window_reaches_the_scan(spark, sf001):
    text = explain_text(JOBS["country_daily_orders"](spark, sf001))
    scans = _scan_lines(text, "orders_daily")
    assert scans and all("GreaterThanOrEqual(order_date" in s for s in scans), scans


def test_review_year_reaches_the_line_scan(spark, sf001):
    text = explain_text(JOBS["store_returns"](spark, sf001))
    scans = _scan_lines(text, "line_attrs")
    assert scans and all("order_date" in s.split("PushedFilters")[1].split("\n")[0] for s in scans)
    # Only the columns the report uses are read.
    read = scans[0].split("ReadSchema: ")[1].split("\n")[0]
    assert "product_title" not in read and "gift_card" not in read, read


def test_channel_figures_read_few_columns(spark, sf001):
    text = explain_text(JOBS["daily_channel_kpis"](spark, sf001))
    read = _scan_lines(text, "omni_lines")[0].split("ReadSchema: ")[1].split("\n")[0]
    assert "loaded_at" not in read and "fiscal_week" not in read, read


def test_holdout_plus_control_is_national_on_daily_rows(spark, sf001):
    rolled = JOBS["geo_holdout_feed"](spark, sf001).where("period = 'daily'")
    keys = ["fiscal_year", "fiscal_week", "day_of_week", "day", "date_label", "period", "channel", "yoy_flag"]
    sums: dict = {}
    for r in rolled.where("dma_region IN ('All Hold Out', 'All Control', 'National')").collect():
        k = tuple(r[c] for c in keys)
        arm = "national" if r["dma_region"] == "National" else "arms"
        orders, revenue = sums.setdefault((k, arm), [0.0, 0.0])
        sums[(k, arm)] = [orders + (r["orders"] or 0), revenue + (r["revenue"] or 0)]
    national = {k: v for (k, arm), v in sums.items() if arm == "national"}
    assert national
    for k, (orders, revenue) in national.items():
        a_orders, a_revenue = sums.get((k, "arms"), [0.0, 0.0])
        assert a_orders == pytest.approx(orders) and a_revenue == pytest.approx(revenue, abs=0.005), k


def test_client_lines_are_unique_per_line(spark, sf001):
    df = JOBS["tagged_client_lines"](spark, sf001)
    counts = Counter(r[0] for r in df.select("line_items_id").collect())
    assert counts and max(counts.values()) == 1


def test_large_cohorts_get_the_same_client_lines(spark, sf001):
    run = ClientsRun(spark, sf001, materialize=True)
    t, profile = run.t, run.profile().checkpoint()
    small, large = (tagged_client_lines(profile, t["order_headers"], t["line_facts"], t["line_attrs"], run.cfg, few, few) for few in (True, False))
    assert rows_of(small.collect()) == rows_of(large.collect())
    assert "_part" in explain_text(large) and "_part" not in explain_text(small)


def test_price_test_feed_is_ordered(spark, sf001):
    rows = JOBS["price_test_daily"](spark, sf001).select("order_date", "total_orders").collect()
    keys = [(r[0], -r[1]) for r in rows]
    assert keys == sorted(keys)


@pytest.mark.parametrize("name", ["repurchase_by_store", "geo_holdout_panel", "client_profile",
                                  "daily_channel_kpis", "price_test_group_summary"])
def test_results_do_not_depend_on_partition_count(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("3", "23"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(rows_of(JOBS[name](spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
    assert sum(results[0].values()) > 0


def test_weekly_buyers_never_exceed_returners(spark, sf001):
    rows = JOBS["repurchase_by_store_week"](spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.same_day_buyers <= r.return_customers and r.window_buyers <= r.return_customers
        assert r.same_day_orders >= r.same_day_buyers and r.window_orders >= r.window_buyers


def test_market_shares_add_up_per_arm(spark, sf001):
    rows = JOBS["holdout_market_balance"](spark, sf001).collect()
    totals: dict = {}
    for r in rows:
        key = (r.fiscal_year, r.channel, r.holdout_signal)
        totals[key] = totals.get(key, 0.0) + (r.revenue_share or 0.0)
        assert r.arm_markets >= 1
    assert {s for s in (r.holdout_signal for r in rows)} == {0, 1}
    assert all(t == pytest.approx(1.0) for t in totals.values()), totals


def _shuffled_before_first_join(text: str, table: str) -> list[bool]:
    """For each scan of ``table``: whether an Exchange sits between it and its first join."""
    tree = text.split("\n\n\n")[0].splitlines()
    details = {int(m.group(1)): m.group(2) for m in re.finditer(r"\n\((\d+)\) (Scan parquet[^\n]*\n(?:[^\n]+\n)+)", text)}

    def depth(line: str) -> int:
        return len(line) - len(line.lstrip(" :+-"))

    out = []
    for i, line in enumerate(tree):
        m = re.search(r"Scan parquet\s+\((\d+)\)", line)
        if not m or f"{table}.parquet" not in details.get(int(m.group(1)), ""):
            continue
        level, shuffled = depth(line), False
        for up in reversed(tree[:i]):
            if depth(up) >= level:
                continue
            level = depth(up)
            if "Join" in up:
                break
            shuffled = shuffled or "Exchange" in up
        out.append(shuffled)
    return out


def test_few_orders_filter_line_tables_without_shuffling_them(spark, sf001):
    # The cohort's or the returners' orders are broadcast to the line tables.
    run = ReturnsRun(spark, sf001)
    work_root(spark)
    orders = candidate_orders(run.returns(), run.t["order_headers"]).checkpoint()
    lines = candidate_lines(orders, run.t["line_attrs"], run.t["line_facts"])
    for df in (lines, JOBS["tagged_client_lines"](spark, sf001)):
        text = explain_text(df)
        for table in ("line_attrs", "line_facts"):
            found = _shuffled_before_first_join(text, table)
            assert found and not any(found), (table, found)


@pytest.mark.parametrize("name", ["repurchase_same_day", "repurchase_two_weeks", "repurchase_by_store", "repurchase_by_store_week"])
def test_repurchase_reports_read_line_tables_only_once(spark, sf001, name):
    text = explain_text(JOBS[name](spark, sf001))
    assert "Scan ExistingRDD" in text and "Scan parquet" not in text, text


def test_guest_orders_are_spread_in_the_first_purchase_join(spark, sf001):
    text = explain_text(JOBS["digital_test_daily"](spark, sf001))
    joins = [line for line in text.splitlines() if "LeftOuter" in line or "Left keys" in line]
    assert any("_spread_key" in line for line in joins), joins
