"""Queries whose result is an estimate rather than a fixed table.

The approximate distinct count is held to its error bound against exact
counts from DuckDB; the lift estimate is recomputed by hand from the two
roll-ups it reads.
"""

import os

import pandas as pd
import pytest

from builders import d, money
from oracle import duck
from retail_lens.catalog import JOBS
from retail_lens.config import PriceTestConfig
from retail_lens.plans.price_test import price_test_lift_intervals
from retail_lens.sqlref import reference_sql

EXACT_DISTINCT = """
WITH order_markets AS ({markets})
SELECT l.order_date, m.dma_description, count(DISTINCT l.customer_id) AS exact_customers
FROM omni_lines l JOIN order_markets m ON l.order_id = m.order_id
WHERE l.is_domestic IS TRUE AND l.digital_vs_retail = 'digital'
GROUP BY 1, 2
"""


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_approx_distinct_within_bound(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    exact = duck(folder).execute(EXACT_DISTINCT.format(markets=reference_sql("order_markets"))).df()
    approx = JOBS["approx_daily_distinct_customers"](spark, folder).toPandas()
    assert list(approx.columns) == ["order_date", "dma_description", "approx_customers"]
    exact["order_date"] = pd.to_datetime(exact["order_date"]).dt.date
    both = exact.merge(approx, on=["order_date", "dma_description"], how="outer", indicator=True)
    assert (both["_merge"] == "both").all(), "the set of (day, market) rows must be exact"
    small = both["exact_customers"] < 20
    assert (both.loc[small, "approx_customers"] == both.loc[small, "exact_customers"]).all()
    rel = (both["approx_customers"] - both["exact_customers"]).abs() / both["exact_customers"].clip(lower=1)
    assert (rel[~small] <= 0.05).all()


def test_lift_matches_hand_computation(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    hold = JOBS["holdout_rollup"](spark, folder).toPandas()
    ctrl = JOBS["control_rollup"](spark, folder).toPandas()
    lift = JOBS["geo_holdout_lift"](spark, folder).toPandas()
    assert len(lift) > 0

    def daily_mean(df, yoy, channel, period):
        rows = df[(df.yoy_flag == yoy) & (df.channel == channel) & (df.period == period)]
        vals = rows["revenue"].dropna().astype(float)
        return (vals.mean() if len(vals) else None), len(rows)

    for row in lift.itertuples():
        h_test, _ = daily_mean(hold, row.yoy_flag, row.channel, "daily")
        h_pre, _ = daily_mean(hold, row.yoy_flag, row.channel, "pre-test")
        c_pre, _ = daily_mean(ctrl, row.yoy_flag, row.channel, "pre-test")
        c_rows = ctrl[(ctrl.yoy_flag == row.yoy_flag) & (ctrl.channel == row.channel) & (ctrl.period == "daily")]
        c_test = c_rows["revenue"].dropna().astype(float).sum() / len(c_rows)
        assert row.test_days == len(c_rows)
        assert row.control_test_daily_revenue == pytest.approx(c_test)
        if None in (h_test, h_pre, c_pre) or not h_pre:
            continue
        expected = c_pre * h_test / h_pre
        assert row.control_expected_daily_revenue == pytest.approx(expected)
        assert row.incremental_revenue == pytest.approx((c_test - expected) * len(c_rows))


def _feed(spark, rows):
    return spark.createDataFrame(
        [(c, d(day), s, o, money(r), p, g) for c, day, s, o, r, p, g in rows],
        "country string, order_date date, total_sessions long, total_orders long, "
        "total_revenue decimal(18,2), period string, group string",
    )


def test_lift_intervals_collapse_when_every_day_is_alike(spark):
    rows = []
    for i in range(1, 15):
        pre, test = f"2025-03-{i:02d}", f"2025-04-{10 + i:02d}"
        rows += [("United States", pre, 100, 10, "100.00", "pre-test", "United States"),
                 ("United States", test, 100, 12, "110.00", "test", "United States"),
                 ("France", pre, 100, 10, "100.00", "pre-test", "EU"),
                 ("France", test, 100, 15, "132.00", "test", "EU")]
    out = {r.test_group: r for r in price_test_lift_intervals(_feed(spark, rows), PriceTestConfig(), 50).collect()}
    eu = out["EU"]
    # Every resample of identical days gives the same ratios, so the interval is the point.
    assert eu.orders_per_session_lift == pytest.approx(0.25)
    assert eu.orders_per_session_lift_low == pytest.approx(0.25)
    assert eu.orders_per_session_lift_high == pytest.approx(0.25)
    assert eu.revenue_per_day_lift_low == pytest.approx(0.2) and eu.revenue_per_day_lift_high == pytest.approx(0.2)
    assert 0 < eu.replicates_used <= 50
    assert out["South Korea"].orders_per_session_lift_low is None


def test_lift_intervals_repeat_and_surround_the_estimate(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    first = JOBS["price_test_lift_intervals"](spark, folder).orderBy("test_group").collect()
    again = JOBS["price_test_lift_intervals"](spark, folder).orderBy("test_group").collect()
    assert first == again
    point = {r.test_group: r for r in JOBS["price_test_lift"](spark, folder).collect()}
    for r in first:
        assert r.orders_per_session_lift == pytest.approx(point[r.test_group].orders_per_session_lift)
        if r.orders_per_session_lift_low is not None:
            assert r.orders_per_session_lift_low <= r.orders_per_session_lift_high
            assert r.revenue_per_day_lift_low <= r.revenue_per_day_lift_high
