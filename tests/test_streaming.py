"""Streaming jobs: restart from the checkpoint, replayed micro-batches, and
agreement with the batch jobs over the same rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from builders import d, explain_text, money, table, ts
from oracle import rows_of
from retail_lens import streaming
from retail_lens.config import STYLIST_TAGS
from retail_lens.plans.clients import first_tagged_dates
from retail_lens.plans.operations import daily_channel_kpis
from retail_lens.plans.returns import RETURN_INPUTS, return_events_by_visit, store_returns
from retail_lens.sources.tables import load_tables


def line(i, order, day, channel="digital", customer=7, gross=10, duties=0):
    return {"order_id": order, "line_items_id": i, "customer_id": customer, "location_id": 1,
            "order_date": d(day), "fiscal_year": int(day[:4]), "fiscal_week": 1,
            "digital_vs_retail": channel, "is_domestic": True, "gross_sales_usd": money(gross),
            "line_item_duties_usd": money(duties), "total_discounts_usd": money(1),
            "loaded_at": ts(day + "T10:00:00")}


def deliver(spark, landing, n, rows):
    table(spark, "omni_lines", rows).coalesce(1).write.parquet(os.path.join(landing, f"arrival_{n:04d}"))


def test_line_merge_survives_restart_and_replay(spark, tmp_path):
    landing, target, ckpt = (str(tmp_path / p) for p in ("landing", "target", "checkpoint"))
    first = [line(1, 10, "2025-03-01"), line(2, 10, "2025-03-01"), line(2, 10, "2025-03-01"),
             line(3, 11, "2025-03-02", "Retail")]
    deliver(spark, landing, 0, first)
    streaming.run_to_end(streaming.start_lines_merge(spark, landing + "/*", target, ckpt))
    assert sorted(r.line_items_id for r in streaming.lines_merge_result(spark, target).collect()) == [1, 2, 3]

    # A re-delivered line and a line that arrives late for an earlier month.
    second = [line(3, 11, "2025-03-02", "Retail"), line(4, 12, "2025-02-27", "DIGITAL ")]
    deliver(spark, landing, 1, second)
    # A new query on the same checkpoint picks up only the new file.
    streaming.run_to_end(streaming.start_lines_merge(spark, landing + "/*", target, ckpt))
    merged = streaming.lines_merge_result(spark, target).collect()
    assert sorted(r.line_items_id for r in merged) == [1, 2, 3, 4]

    # Running a micro-batch again (as after a lost executor) changes nothing.
    streaming.merge_lines_batch(table(spark, "omni_lines", second), 1, target)
    assert rows_of(streaming.lines_merge_result(spark, target).collect()) == rows_of(merged)


def test_line_merge_keeps_incomplete_rows_and_other_months(spark, tmp_path):
    undated = line(5, 14, "2025-03-03") | {"order_date": None}
    unnamed = line(None, 15, "2025-03-03")
    first = [line(1, 10, "2025-03-01"), line(2, 11, "2025-03-02"), undated, unnamed]
    # A known line on another day of its month, a known id in another month, and rows that match nothing.
    second = [line(1, 10, "2025-03-02"), line(2, 11, "2025-04-02"), undated, unnamed, line(6, 16, "2025-03-01")]
    for n, rows in enumerate([first, second]):
        streaming.merge_lines_batch(table(spark, "omni_lines", rows), n, str(tmp_path))
    merged = [(r.line_items_id, str(r.order_date)) for r in streaming.lines_merge_result(spark, str(tmp_path)).collect()]
    assert sorted(merged, key=str) == sorted([
        (1, "2025-03-01"), (2, "2025-03-02"), (2, "2025-04-02"), (5, "None"), (5, "None"),
        (6, "2025-03-01"), (None, "2025-03-03"), (None, "2025-03-03"),
    ], key=str)


def test_line_merge_moves_each_arriving_line_once(spark, tmp_path):
    lines = table(spark, "omni_lines", [line(i, i // 2, f"2025-03-{i % 9 + 1:02d}") for i in range(40)])
    plans, write = [], streaming._write_stored
    broadcasts = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(streaming, "_write_stored", lambda df, path: plans.append(explain_text(df, "simple")) or write(df, path))
            for n, rows in enumerate([lines.where("line_items_id < 30"), lines.where("line_items_id >= 20")]):
                streaming.merge_lines_batch(rows, n, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcasts)
    assert rows_of(streaming.lines_merge_result(spark, str(tmp_path)).collect()) == rows_of(lines.collect())
    # The arriving lines are dealt out by id to group them, and not again by month and id to join them.
    assert "Join" in plans[1] and "Exchange hashpartitioning(order_month" not in plans[1], plans[1]


def test_channel_figures_stay_current_through_restarts(spark, tmp_path):
    landing, folder, ckpt = (str(tmp_path / p) for p in ("landing", "figures", "ckpt"))
    batches = [
        [line(1, 10, "2025-03-01"), line(2, 10, "2025-03-01", duties=None), line(3, 11, "2025-03-01", "retail", 8)],
        # repeats of earlier rows, a new line of a known order, a new customer, another month
        [line(1, 10, "2025-03-01"), line(4, 10, "2025-03-01"), line(5, 12, "2025-04-02", "Retail", 9)],
        # late rows for the first day, including a guest checkout
        [line(6, 13, "2025-03-01", "DIGITAL ", None), line(3, 11, "2025-03-01", "retail", 8)],
    ]
    arrived = []
    for n, rows in enumerate(batches):
        deliver(spark, landing, n, rows)
        arrived += rows
        expected = rows_of(daily_channel_kpis(table(spark, "omni_lines", arrived)).collect())
        # A new query on the same checkpoint goes on where the last one stopped.
        streaming.run_to_end(streaming.start_channel_kpis(spark, landing + "/*", folder, ckpt))
        assert rows_of(streaming.channel_kpis_result(spark, folder).collect()) == expected
        # Running the batch again, as after a stop before its end was noted, changes nothing.
        streaming.channel_kpis_batch(table(spark, "omni_lines", rows), n, folder)
        assert rows_of(streaming.channel_kpis_result(spark, folder).collect()) == expected


def test_channel_figures_read_stored_lines_once(spark, tmp_path):
    lines = table(spark, "omni_lines", [line(i, i // 2, f"2025-03-{i % 9 + 1:02d}") for i in range(40)])
    streaming.channel_kpis_batch(lines.where("line_items_id < 30"), 0, str(tmp_path))
    spark.sparkContext.setJobGroup("second batch", "")
    try:
        streaming.channel_kpis_batch(lines.where("line_items_id >= 20"), 1, str(tmp_path))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert rows_of(streaming.channel_kpis_result(spark, str(tmp_path)).collect()) == rows_of(daily_channel_kpis(lines).collect())
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("second batch")
    assert len(jobs) < 12


def test_return_visits_survive_a_restart(spark, data_root, tmp_path):
    landing, result, ckpt = (str(tmp_path / p) for p in ("landing", "result", "ckpt"))
    t = load_tables(spark, os.path.join(data_root, "odd"), RETURN_INPUTS)
    for n in range(2):
        t["refund_lines"].where(F.col("refund_id") % 2 == n).coalesce(1).write.parquet(os.path.join(landing, f"arrival_{n:04d}"))
        streaming.run_to_end(streaming.start_return_visits(spark, landing + "/*", t, result, ckpt))
        streaming.return_visits_batch(t["refund_lines"].where(F.col("refund_id") % 2 == n), n, t, result)
    expected = return_events_by_visit(store_returns(*(t[name] for name in RETURN_INPUTS)))
    found = rows_of(streaming.return_visits_result(spark, result).collect())
    assert found and found == rows_of(expected.collect())


def test_first_tag_stream_takes_earlier_rows_arriving_later(spark, tmp_path):
    landing, result, ckpt = (str(tmp_path / p) for p in ("landing", "result", "ckpt"))
    # Tag strings are made up for the test.
    later = [{"customer_id": 1, "updated_at": ts("2025-05-01T00:00:00"), "tags": "#NorthStyle"},
             {"customer_id": 2, "updated_at": ts("2025-05-02T00:00:00"), "tags": "vip"}]
    earlier = [{"customer_id": 1, "updated_at": ts("2024-01-01T00:00:00"), "tags": "a, #southstyle"},
               {"customer_id": 2, "updated_at": ts("2024-02-01T00:00:00"), "tags": "#weststyle"},
               {"customer_id": 2, "updated_at": ts("2024-02-01T00:00:00"), "tags": "#weststyle"}]
    for n, rows in enumerate([later, earlier]):
        table(spark, "customer_tag_history", rows).coalesce(1).write.parquet(
            os.path.join(landing, f"arrival_{n:04d}"))
        # Each arrival is processed by its own run, as a scheduled job would.
        streaming.run_to_end(streaming.start_first_tagged(spark, landing + "/*", result, ckpt))
    got = {r.customer_id: r.stylist_tagged_date for r in streaming.first_tagged_result(spark, result).collect()}
    assert got == {1: dt.datetime(2024, 1, 1), 2: dt.datetime(2024, 2, 1)}
    batch = first_tagged_dates(table(spark, "customer_tag_history", later + earlier), STYLIST_TAGS)
    assert rows_of(batch.collect()) == rows_of(streaming.first_tagged_result(spark, result).collect())
