"""Written feeds and streams hold the rows of the input they were last built from, and all of them."""

from __future__ import annotations

import os
import time
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from waypoint import jobs
from waypoint.functions.columns import location_zone
from waypoint.operators.journey import ride_rollup
from waypoint.operators.stages import Measure, Stage, nonempty_stage_counts
from waypoint.sources import feeds
from waypoint.sources.tables import load_tables
from waypoint.streaming import streams


@pytest.fixture(scope="module")
def folders():
    return [os.path.join(os.environ["TEST_DATA_DIR"], name) for name in ("sf0.001", "sf0.01")]


def test_refresh_after_another_input(spark, folders, tmp_path):
    """Refreshing one input, another, and the first again leaves the first one's rows."""
    out = str(tmp_path / "feeds")
    small, large, again = (
        {r.dataset: r.row_count for r in jobs.dashboard_refresh(spark, f, out).collect()} for f in (folders[0], folders[1], folders[0]))
    assert small == again != large
    stored = spark.read.parquet(f"{out}/ride_payments")
    assert sorted(map(str, stored.collect())) == sorted(map(str, jobs.ride_payments(spark, folders[0]).collect()))


def test_refreshed_feeds_equal_their_reports(spark, folders, tmp_path):
    """Feeds built from the stored ride totals hold the rows of the reports built from the tables."""
    jobs.dashboard_refresh(spark, folders[0], str(tmp_path))
    for name in jobs.DASHBOARD_FEEDS:
        stored, report = spark.read.parquet(f"{tmp_path}/{name}"), getattr(jobs, name)(spark, folders[0])
        assert sorted(map(str, stored.collect())) == sorted(map(str, report.collect())), name


def test_funnel_feeds_read_stored_rides_only(spark, folders):
    t = load_tables(spark, folders[0])
    stored = replace(t, ride_requests=t.ride_requests.where("false"), rides=ride_rollup(t))
    for name in ("general_funnel", "user_funnel_by_segment", "ride_funnel_by_segment", "ride_funnel_by_hour"):
        build = jobs.DASHBOARD_FEEDS[name]
        assert sorted(map(str, build(stored).collect())) == sorted(map(str, build(t).collect())), name


def test_dashboard_filters_of_the_caller(spark, folders):
    rows = jobs.filter_funnel(spark, folders[0], platforms=["web"], ages=None, start=None, end=None)
    expected = jobs.funnel_view(spark, folders[0]).where("level = 'user' and platform = 'web'").select(rows.columns)
    assert sorted(map(str, rows.collect())) == sorted(map(str, expected.collect())) != []
    total = jobs.dashboard_funnel(spark, folders[0], platforms=["web"]).where("level = 'user' and funnel_step = 0").first().n
    assert total == expected.where("funnel_step = 0").agg(F.sum("n")).first()[0]


def test_exports_of_two_inputs_stay_apart(spark, folders):
    first = jobs.export_hourly_ride_feed(spark, folders[0])
    second = jobs.export_hourly_ride_feed(spark, folders[1])
    expected = [jobs.ride_funnel_by_hour(spark, f).collect() for f in folders]
    assert [sorted(map(str, df.collect())) for df in (first, second)] == [sorted(map(str, rows)) for rows in expected]


def test_csv_export(spark, folders, tmp_path):
    got = jobs.export_segment_funnel_feed(spark, folders[0], str(tmp_path / "csv"), "csv")
    assert sorted(map(str, got.collect())) == sorted(map(str, jobs.user_funnel_by_segment(spark, folders[0]).collect()))


def test_stream_reads_files_with_old_times(spark, folders, tmp_path):
    """A file that lands late with a time of ten days ago still counts."""
    rides = spark.read.parquet(f"{folders[0]}/ride_requests.parquet").where("request_ts is not null")
    source = tmp_path / "tables" / "ride_requests.parquet"
    early, late = (rides.where(c).coalesce(1) for c in ("hour(request_ts) < 12", "hour(request_ts) >= 12"))
    paths = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    early.write.parquet(str(source))
    streams.hourly_demand_stream(spark, str(tmp_path / "tables"), *paths)
    late.write.mode("append").parquet(str(source))
    newest = max(source.glob("*.parquet"), key=lambda p: p.stat().st_mtime)
    os.utime(newest, (time.time() - 10 * 86400,) * 2)
    got = streams.hourly_demand_stream(spark, str(tmp_path / "tables"), *paths)
    assert got.agg(F.sum("requests")).first()[0] == rides.select(F.hour("request_ts"), "ride_id").distinct().count()


def test_location_with_a_line_break_is_no_location(spark):
    rows = spark.createDataFrame([("34.07161,-101.84326",), ("34.07161,-101.84326\n",)], "place string")
    assert [r[0] for r in rows.select(location_zone("place")).collect()] == ["34.07,-101.84", None]


def test_stage_without_a_predicate(spark):
    stages = [Stage(1, "all", {"n": Measure("id")}), Stage(2, "none", {"n": Measure("id", F.col("id") > 9)})]
    assert [tuple(r) for r in nonempty_stage_counts(spark.range(3), stages).collect()] == [(1, "all", 3)]
    assert nonempty_stage_counts(spark.range(0), stages).collect() == []


def test_csv_keeps_every_text(spark, tmp_path):
    """Text made up to break CSV files comes back as it was, and so do nulls, times and numbers."""
    texts = [None, "", " ", "  outer  ", 'say "hi"', '"', '""', "a,b", "a\\", '\\"', "line\nbreak", "cr\rlf\r\n", "\n", "NULL", "\\N", "#x", "tab\t", "ünï 🚕", "nbsp "]
    rows = [(t, i, 0.1 * i if i else None, datetime(2025, 1, 2, 3, 4, 5, i), t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "a string, n bigint, x double, at timestamp_ntz, z string")
    for part in (df, df.limit(0)):
        feeds.export_dataset(part, str(tmp_path / "texts"), "csv")
        back = feeds.read_dataset(spark, str(tmp_path / "texts"), df, "csv")
        assert sorted(map(repr, back.collect())) == sorted(map(repr, part.collect()))
    manifest = {tuple(r) for r in feeds.column_manifest("texts", df).collect()}
    n = len(texts)
    assert manifest == {("texts", "a", n, 1, n - 1), ("texts", "n", n, 0, n), ("texts", "x", n, 1, n - 1), ("texts", "at", n, 0, n), ("texts", "z", n, 1, n - 1)}
    assert {tuple(r)[2:] for r in feeds.column_manifest("none", df.limit(0)).collect()} == {(0, 0, 0)}


def test_csv_feeds(spark, folders, tmp_path):
    manifest = jobs.dashboard_csv_feeds(spark, folders[0], str(tmp_path)).collect()
    expected = jobs.ride_payments(spark, folders[0])
    got = feeds.read_dataset(spark, str(tmp_path / "ride_payments"), expected, "csv")
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    assert {r.dataset for r in manifest} == set(jobs.DASHBOARD_FEEDS)
    assert {r.row_count for r in manifest if r.dataset == "ride_payments"} == {expected.count()}
