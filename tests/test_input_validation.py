"""Input validation on small hand-built tables."""

from __future__ import annotations

import os

from builders import d, table, ts
from retail_lens.plans.operations import input_validation
from retail_lens.sources.sinks import read_current


def test_counts_repeats_missing_values_and_columns(spark, tmp_path):
    folder = str(tmp_path / "warehouse")
    # Rows 1 and 2 swap a value between two columns, so their row hashes agree
    # while the rows differ; row 3 repeats row 4 exactly.
    zips = table(spark, "zip_markets", [
        {"zip_code": "02139", "dma_description": None},
        {"zip_code": None, "dma_description": "02139"},
        {"zip_code": "10001", "dma_description": "NEW YORK"},
        {"zip_code": "10001", "dma_description": "NEW YORK"},
    ])
    zips.coalesce(1).write.parquet(os.path.join(folder, "zip_markets.parquet"))
    day = d("2025-01-01")
    stores = table(spark, "store_daily", [
        {"location_id": 1, "day": day, "fiscal_year": 2025, "fiscal_week": 1, "net_sales": None},
        {"location_id": 2, "day": day, "fiscal_year": 2025, "fiscal_week": 1, "net_sales": None},
    ])
    # The declared fiscal_week column is missing from this file.
    stores.drop("fiscal_week").coalesce(1).write.parquet(os.path.join(folder, "store_daily.parquet"))
    accounts = table(spark, "customer_accounts", [
        {"customer_id": 1, "first_name": "Ana", "created_at": ts("2024-01-01T00:00:00"),
         "updated_at": ts("2024-01-01T00:00:00")},
    ])
    accounts.coalesce(1).write.parquet(os.path.join(folder, "customer_accounts.parquet"))

    quarantine = str(tmp_path / "quarantine")
    got = {r.table_name: r for r in input_validation(
        spark, folder, quarantine, ("zip_markets", "store_daily", "customer_accounts")).collect()}
    z, s, a = got["zip_markets"], got["store_daily"], got["customer_accounts"]
    assert (z.row_count, z.missing_columns, z.null_key_rows, z.repeated_rows) == (4, [], 1, 1)
    assert (s.row_count, s.missing_columns, s.null_key_rows, s.repeated_rows) == (2, ["fiscal_week"], 2, 0)
    assert (a.row_count, a.missing_columns, a.null_key_rows, a.repeated_rows) == (1, [], 0, 0)
    held = read_current(spark, os.path.join(quarantine, "zip_markets")).collect()
    assert [(r.zip_code, r.dma_description) for r in held] == [(None, "02139")]
    assert not os.path.exists(os.path.join(quarantine, "customer_accounts"))
