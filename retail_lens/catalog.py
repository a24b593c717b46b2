"""Every report by name, and a command line to run one over a warehouse folder.

    python -m retail_lens.catalog NAME TABLES_DIR [OUT_DIR] [--as-of=2025-07-30T12:00]

prints the first rows, or with ``OUT_DIR`` writes the result there as Parquet.
``--as-of`` is the refresh time (UTC) of the dashboard feeds and their refresh.
"""

from __future__ import annotations

import datetime as dt
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from retail_lens.plans import clients, geo_holdout, operations, price_test, returns, stores
from retail_lens.plans.geo_holdout import counterfactual

Job = Callable[..., DataFrame]


def _jobs(module, names: list[str]) -> dict[str, Job]:
    return {n: getattr(module, f"{n}_job") for n in names}


JOBS: dict[str, Job] = {
    **_jobs(returns, [
        "store_returns", "return_events_by_order", "return_events_by_visit",
        "same_day_repurchase_lines", "window_repurchase_lines", "same_day_repurchase_revenue",
        "window_repurchase_revenue", "repurchase_summary_by_store", "repurchase_by_store",
        "repurchase_same_day", "repurchase_two_weeks", "refund_amount_usd", "store_return_daily",
        "repurchase_by_store_week", "product_return_rates",
    ]),
    **_jobs(price_test, [
        "country_code_map", "country_daily_orders", "country_daily_traffic", "orders_with_traffic",
        "price_test_daily", "price_test_group_summary", "price_test_country_summary", "price_test_lift",
        "price_test_lift_intervals",
    ]),
    **_jobs(clients, [
        "tagged_customers", "first_tagged_dates", "stylist_assignment", "trailing_lines_l12m",
        "l12m_client_metrics", "top_product_l12m", "latest_billing_address", "client_profile",
        "stylist_book_summary", "tagged_client_lines", "eligible_lines", "customer_first_purchase",
        "client_tier_migration", "customer_cohort_retention",
    ]),
    **_jobs(geo_holdout, [
        "holdout_market_flags", "order_markets", "store_markets", "national_daily_traffic",
        "store_new_vs_returning", "yoy_date_labels", "digital_test_daily", "store_test_daily",
        "digital_pre_test_daily", "digital_pre_test", "store_pre_test_daily", "store_pre_test",
        "store_daily_kpis", "geo_holdout_panel", "focus_regions", "holdout_rollup", "control_rollup",
        "national_rollup", "holdout_vs_control_daily", "geo_holdout_lift", "holdout_market_balance",
    ]),
    **_jobs(counterfactual, ["geo_holdout_counterfactual"]),
    **_jobs(stores, ["comparable_store_sales", "store_sales_reconciliation"]),
    **_jobs(operations, [
        "geo_holdout_feed", "dashboard_refresh", "input_validation", "daily_channel_kpis",
        "approx_daily_distinct_customers", "zip_map_conflicts",
    ]),
}


def main(argv: list[str]) -> int:
    dates = [a.removeprefix("--as-of=") for a in argv if a.startswith("--as-of=")]
    argv = [a for a in argv if not a.startswith("--as-of=")]
    options = {"as_of": dt.datetime.fromisoformat(dates[-1])} if dates else {}
    if len(argv) < 2 or argv[0] not in JOBS:
        print(__doc__)
        print("reports:", ", ".join(sorted(JOBS)))
        return 2
    if options and "as_of" not in inspect.signature(JOBS[argv[0]]).parameters:
        print(f"{argv[0]} takes no --as-of")
        return 2
    from retail_lens.session import build_session

    spark = build_session()
    df = JOBS[argv[0]](spark, argv[1], **options)
    if len(argv) > 2:
        df.write.mode("errorifexists").parquet(argv[2])
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
