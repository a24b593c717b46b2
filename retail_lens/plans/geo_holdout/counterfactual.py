"""What holdout markets would have sold online had they moved like the control markets.

Before the test, each holdout market's weekly revenue is fitted by a mix of control
markets; during the test, the same mix says what to expect. Revenue is compared as an
index, each week against the market's own pre-test mean, so small and large markets mix.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lens.config import HoldoutConfig
from retail_lens.functions import date_lit, line_revenue
from retail_lens.plans.geo_holdout import holdout_signal, order_markets
from retail_lens.sources.tables import load_tables


@dataclass(frozen=True)
class CounterfactualConfig:
    """Weeks before the test to fit, and how strongly to prefer an even mix of markets."""

    fit_weeks: int = 52
    evenness: float = 0.01


def weekly_market_revenue(
    omni_lines: DataFrame, markets: DataFrame, test_start: dt.date, cfg: CounterfactualConfig = CounterfactualConfig()
) -> DataFrame:
    """Domestic online revenue per market and seven-day week; week 0 starts with the test.

    Each map row of the order's ZIP repeats the order, as in the daily panel. Lines with a
    missing part add nothing. Lines are reduced to orders before markets join.
    """
    start = date_lit(test_start - dt.timedelta(weeks=cfg.fit_weeks))
    week = F.floor(F.date_diff("order_date", date_lit(test_start)) / 7).cast("int").alias("week")
    per_order = (
        omni_lines.where((F.col("is_domestic") == F.lit(True)) & (F.col("digital_vs_retail") == "digital") & (F.col("order_date") >= start))
        .groupBy("order_id", week)
        .agg(F.coalesce(F.sum(line_revenue()), F.lit(0)).alias("revenue"))
    )
    return (
        per_order.join(markets.select("order_id", F.col("dma_description").alias("market")), "order_id")
        .groupBy("market", "week")
        .agg(F.sum("revenue").cast("double").alias("revenue"))
    )


def mix_weights(target: np.ndarray, parts: np.ndarray, evenness: float) -> np.ndarray:
    """Weights, none negative and adding up to 1, with which the columns of ``parts`` come closest to ``target``.

    Minimises the summed squared difference plus ``evenness`` times the summed squared
    weights. Markets join the mix one at a time, the most helpful first, and leave it
    when their weight would fall below 0, until none outside could improve it.
    """
    n = parts.shape[1]
    square, pull = parts.T @ parts + evenness * np.eye(n), parts.T @ target
    weights = np.zeros(n)
    weights[np.argmin(np.diag(square) - 2 * pull)] = 1
    while True:
        inside = np.flatnonzero(weights > 0)
        while True:
            # The best weights of the chosen markets that add up to 1.
            k = len(inside)
            system = np.block([[square[np.ix_(inside, inside)], np.ones((k, 1))], [np.ones((1, k)), np.zeros((1, 1))]])
            best = np.linalg.solve(system, np.append(pull[inside], 1))[:k]
            if (best > 0).all():
                break
            now = weights[inside]
            low = best <= 0
            step = (now[low] / (now[low] - best[low])).min()
            moved = now + step * (best - now)
            moved[np.flatnonzero(low)[np.argmin(now[low] / (now[low] - best[low]))]] = 0
            weights[inside] = np.maximum(moved, 0)
            inside = inside[weights[inside] > 0]
        weights[:] = 0
        weights[inside] = best
        slope = square @ weights - pull
        level = slope[inside].mean()
        outside = np.setdiff1d(np.arange(n), inside)
        if not len(outside) or slope[outside].min() >= level - 1e-10 * max(1.0, abs(level)):
            return weights
        weights[outside[slope[outside].argmin()]] = 1e-12


def geo_holdout_counterfactual(
    weekly: DataFrame, markets: tuple[str, ...], test_start: dt.date, cfg: CounterfactualConfig = CounterfactualConfig()
) -> DataFrame:
    """Actual and expected revenue of each holdout market and test week.

    ``weekly`` is :func:`weekly_market_revenue`; weeks without revenue count as 0, and the
    test lasts until the last week of any market. Markets without pre-test revenue are left
    out; without control markets there is no result. ``fit_error`` is the root mean square
    difference of the indexes before the test.

    There are as many markets as the ZIP map has, a few hundred, so the control markets'
    weekly figures go to every task. Each holdout market is fitted on its own.
    """
    spark = weekly.sparkSession
    last = weekly.agg(F.max("week")).first()[0]
    schema = "holdout_market string, week_start date, actual_revenue double, expected_revenue double, fit_error double"
    if last is None or last < 0:
        return spark.createDataFrame([], schema)
    weeks = cfg.fit_weeks + last + 1
    series = (
        weekly.groupBy("market", holdout_signal("market", markets).alias("holdout"))
        .agg(F.map_from_entries(F.collect_list(F.struct("week", "revenue"))).alias("by_week"))
        .withColumn("revenue", F.transform(F.sequence(F.lit(-cfg.fit_weeks), F.lit(last)), lambda w: F.coalesce(F.try_element_at("by_week", w), F.lit(0.0))))
        .where(F.aggregate(F.slice("revenue", 1, cfg.fit_weeks), F.lit(0.0), lambda a, x: a + x) > 0)
        .select("market", "holdout", "revenue")
        .persist()
    )
    control = np.array([r.revenue for r in series.where("holdout = 0").orderBy("market").collect()]).reshape(-1, weeks)
    control = (control / control[:, : cfg.fit_weeks].mean(1, keepdims=True)).T
    days = pa.array([test_start + dt.timedelta(weeks=w) for w in range(last + 1)], pa.date32())

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for market, revenue in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                actual = np.array(revenue)
                mean = actual[: cfg.fit_weeks].mean()
                expected = control @ mix_weights(actual[: cfg.fit_weeks] / mean, control[: cfg.fit_weeks], cfg.evenness)
                error = np.sqrt(((actual / mean - expected)[: cfg.fit_weeks] ** 2).mean())
                test = slice(cfg.fit_weeks, None)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(market, len(days)), days, pa.array(actual[test]), pa.array(expected[test] * mean), pa.repeat(float(error), len(days))],
                    names=["holdout_market", "week_start", "actual_revenue", "expected_revenue", "fit_error"],
                )

    if not control.size:
        return spark.createDataFrame([], schema)
    return series.where("holdout = 1").select("market", "revenue").mapInArrow(fit, schema)


def geo_holdout_counterfactual_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly online revenue of the holdout markets beside what a mix of control markets lets expect."""
    cfg = HoldoutConfig()
    t = load_tables(spark, folder, ("omni_lines", "order_headers", "zip_markets"))
    weekly = weekly_market_revenue(t["omni_lines"], order_markets(t["order_headers"], t["zip_markets"]), cfg.test_start)
    return geo_holdout_counterfactual(weekly, cfg.markets, cfg.test_start)
