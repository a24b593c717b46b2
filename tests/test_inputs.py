"""Reports run with only the tables they need, and for the day they are asked for."""

from __future__ import annotations

import os

import pytest

from retail_lens.catalog import JOBS, main

ONLINE = ("omni_lines", "order_headers", "line_attrs", "zip_markets")
PANEL = (*ONLINE, "store_daily", "locations")


@pytest.mark.parametrize(("report", "tables"), [
    ("country_code_map", ("web_sessions",)),
    ("country_daily_traffic", ("web_sessions",)),
    ("digital_test_daily", ONLINE),
    ("digital_pre_test_daily", ONLINE),
    ("digital_pre_test", ONLINE),
    ("holdout_rollup", PANEL),
    ("control_rollup", PANEL),
    ("holdout_vs_control_daily", PANEL),
])
def test_other_tables_may_be_absent(spark, data_root, tmp_path, report, tables):
    for name in tables:
        os.symlink(os.path.join(data_root, "sf0.001", f"{name}.parquet"), tmp_path / f"{name}.parquet")
    assert JOBS[report](spark, str(tmp_path)).count() > 0


def test_command_line_takes_a_refresh_date(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    days = []
    for number, option in enumerate(([], ["--as-of=2025-07-30T12:00"], ["--as-of=2025-06-30T12:00"])):
        out = str(tmp_path / str(number))
        assert main(["geo_holdout_feed", folder, out, *option]) == 0
        days.append({r.last_refreshed_at for r in spark.read.parquet(out).collect()})
    assert days[0] == days[1] != days[2]
    assert main(["store_returns", folder, "--as-of=2025-06-30"]) == 2
