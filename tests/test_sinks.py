"""Report tables are replaced whole: readers see one complete build at a time."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

from builders import explain_text
from oracle import rows_of
from retail_lens.config import HoldoutConfig
from retail_lens.plans.operations import dashboard_refresh, geo_holdout_feed_table
from retail_lens.sources import sinks
from retail_lens.sources.sinks import current_build, publish, read_current, replace_table, write_build


def test_builds_replace_each_other_and_partial_builds_stay_unseen(spark, tmp_path):
    table_dir = str(tmp_path / "feed")
    with pytest.raises(FileNotFoundError):
        read_current(spark, table_dir)

    first = spark.range(5).withColumnRenamed("id", "n")
    assert replace_table(first, table_dir, label="one").count() == 5
    second = spark.range(3).withColumnRenamed("id", "n")
    replace_table(second, table_dir, label="two")
    assert sorted(r.n for r in read_current(spark, table_dir).collect()) == [0, 1, 2]

    # A build that stopped before its commit leaves a folder no reader follows.
    before = current_build(spark, table_dir)
    spark.range(7).withColumnRenamed("id", "n").write.parquet(os.path.join(table_dir, "_builds", "unfinished"))
    assert current_build(spark, table_dir) == before
    assert read_current(spark, table_dir).count() == 3

    # Running the build again gives the same table as an uninterrupted run.
    path, rows = write_build(second, table_dir, label="two again")
    assert rows == 3 and current_build(spark, table_dir) == path
    assert rows_of(read_current(spark, table_dir).collect()) == rows_of(second.collect())


def test_published_view_shows_exactly_the_newest_build(spark, tmp_path):
    table_dir = str(tmp_path / "feed")
    with pytest.raises(FileNotFoundError):
        publish(spark, table_dir, "published_feed")
    for n in (5, 3):
        write_build(spark.range(n), table_dir)
        publish(spark, table_dir, "published_feed")
        assert spark.table("published_feed").count() == n
    spark.range(7).write.parquet(os.path.join(table_dir, "_builds", "unfinished"))
    assert spark.table("published_feed").count() == 3
    with pytest.raises(AnalysisException):
        spark.read.parquet(table_dir)
    spark.sql("DROP VIEW published_feed")


def test_refreshes_for_two_days_never_mix(spark, data_root, tmp_path, monkeypatch):
    folder, root = os.path.join(data_root, "sf0.001"), str(tmp_path)
    feeds = ("price_test_daily", "geo_holdout_feed", "tagged_client_lines")

    def shown():
        rows = {name: rows_of(spark.table(f"panel_{name}").collect()) for name in feeds}
        return rows, [r[0] for r in spark.table("panel_geo_holdout_feed").select("last_refreshed_at").distinct().collect()]

    report = dashboard_refresh(spark, folder, dt.datetime(2025, 7, 30, 12), root, "panel")
    first = shown()
    assert {r.feed: r.row_count for r in report.collect()} == {name: sum(rows.values()) for name, rows in first[0].items()}

    # The next refresh breaks off when two of its three feeds are written.
    write, written = sinks._write_counted, []

    def broken(df, path):
        if len(written) == 2:
            raise OSError("out of space")
        written.append(path)
        return write(df, path)

    monkeypatch.setattr(sinks, "_write_counted", broken)
    with pytest.raises(OSError):
        dashboard_refresh(spark, folder, dt.datetime(2025, 6, 30, 12), root, "panel")
    assert shown() == first

    monkeypatch.setattr(sinks, "_write_counted", write)
    dashboard_refresh(spark, folder, dt.datetime(2025, 6, 30, 12), root, "panel")
    second = shown()
    assert len(first[1]) == len(second[1]) == 1 and first[1] != second[1]
    assert all(first[0][name] != second[0][name] for name in feeds)

    # The feed refreshed on its own has its own view.
    geo_holdout_feed_table(spark, folder, str(tmp_path / "alone"), HoldoutConfig(as_of=dt.datetime(2025, 5, 31, 12)), "feed_alone")
    assert shown() == second


def test_views_read_only_the_newest_release(spark, tmp_path):
    root = str(tmp_path)
    for n in (5, 3):
        sinks.write_release({"a": spark.range(n), "b": spark.range(2 * n)}, root)
        sinks.publish_release(spark, root, {"a": "release_a", "b": "release_b"})
    found = spark.table("release_b")
    assert found.columns == ["id"] and found.count() == 6 and spark.table("release_a").count() == 3
    assert "PartitionFilters: [isnotnull(build" in explain_text(found)
