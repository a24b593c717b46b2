"""The mix of control markets against a brute-force search, and the report on made-up weeks."""

import datetime as dt
import itertools
import os

import numpy as np
import pytest

from retail_lens.catalog import JOBS
from retail_lens.plans.geo_holdout.counterfactual import CounterfactualConfig, geo_holdout_counterfactual, mix_weights

START = dt.date(2025, 6, 3)


@pytest.mark.parametrize("seed", range(8))
def test_weights_match_a_search_over_all_mixes(seed):
    make = np.random.default_rng(seed)
    parts = 1 + make.normal(0, 0.3, (52, 3))
    target = parts @ make.dirichlet([0.5] * 3) + make.normal(0, 0.1 * (seed % 3), 52)

    def loss(w):
        return ((target - parts @ w) ** 2).sum() + 0.01 * (w**2).sum()

    grid = [np.array([a, b, 200 - a - b]) / 200 for a, b in itertools.product(range(201), repeat=2) if a + b <= 200]
    best = min(grid, key=loss)
    found = mix_weights(target, parts, 0.01)
    assert found.sum() == pytest.approx(1) and (found >= 0).all()
    assert loss(found) <= loss(best) + 1e-12 and np.abs(found - best).max() <= 0.01


def test_weights_of_many_alike_markets():
    make = np.random.default_rng(0)
    parts = 1 + make.normal(0, 0.3, (52, 200))
    parts[:, 100:] = parts[:, :100]  # every market twice
    target = 1 + make.normal(0, 0.3, 52)
    w = mix_weights(target, parts, 0.01)
    slope = parts.T @ (parts @ w - target) + 0.01 * w
    # At the optimum no market outside the mix, and none inside, could gain weight to advantage.
    assert w.sum() == pytest.approx(1) and slope.min() == pytest.approx(slope[w > 1e-9].max(), abs=1e-8)
    assert w[:100] == pytest.approx(w[100:], abs=1e-8)


def weekly(spark, series):
    rows = [(market, week, float(x)) for market, values in series.items() for week, x in zip(range(-4, 99), values) if x is not None]
    return spark.createDataFrame(rows, "market string, week int, revenue double")


def test_report_on_made_up_weeks(spark):
    series = {
        "H": [10, 20, 10, 20, 30, 7],           # moves like A, at a tenth
        "A": [100, 200, 100, 200, 100, None],   # nothing sold in the last week
        "B": [50, 50, 50, 50, 50, 50],
        "new": [None, None, None, None, 9, 9],  # no sales before the test
        "new H": [None, None, 0, None, 9, 9],
    }
    cfg = CounterfactualConfig(fit_weeks=4, evenness=0)
    found = geo_holdout_counterfactual(weekly(spark, series), ("H", "new H"), START, cfg).orderBy("week_start").collect()
    assert [r[:3] for r in found] == [("H", START, 30.0), ("H", START + dt.timedelta(7), 7.0)]
    assert [r.expected_revenue for r in found] == pytest.approx([10, 0]) and found[0].fit_error == pytest.approx(0, abs=1e-9)


@pytest.mark.parametrize("left", [(), ("A", "B"), ("H",)])
def test_nothing_to_compare(spark, left):
    series = {market: [1, 1, 1, 1, 1] for market in left}
    assert geo_holdout_counterfactual(weekly(spark, series), ("H",), START, CounterfactualConfig(fit_weeks=4)).count() == 0


def test_job_covers_every_week_of_each_market(spark, data_root):
    rows = JOBS["geo_holdout_counterfactual"](spark, os.path.join(data_root, "odd")).collect()
    weeks = {m: sorted(r.week_start for r in rows if r.holdout_market == m) for m in {r.holdout_market for r in rows}}
    assert weeks and all(w == [START + dt.timedelta(7 * i) for i in range(len(w))] for w in weeks.values())
    assert len({len(w) for w in weeks.values()}) == 1 and all(r.expected_revenue >= 0 and r.fit_error >= 0 for r in rows)
