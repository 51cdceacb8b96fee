"""Sketched, summarised and sampled figures stay within their stated error of the exact ones."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from waypoint.plans import analytics, approximate, reports
from waypoint.sources.tables import load_tables


@pytest.fixture(scope="module")
def tables(spark):
    return load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def _close(approx, exact):
    return abs(approx - exact) <= max(0.05 * exact, 5)


def test_approx_funnel_overview_within_five_percent(tables):
    exact = {r.funnel_step: r.total_users for r in reports.funnel_overview(tables).collect()}
    approx = approximate.approx_funnel_overview(tables).collect()
    assert [r.funnel_step for r in approx] == list(range(7))
    for r in approx:
        assert _close(r.total_users, exact[r.funnel_step])
    assert approx[0].percent_of_previous is None


def test_approx_segment_users_exact_segments(tables):
    t = tables
    d, s = t.app_downloads, t.signups
    done = t.ride_requests.where(F.col("dropoff_ts").isNotNull()).select("user_id").distinct().withColumn("_d", F.lit(1))
    j = d.join(s, d.app_download_key == s.session_id, "left").join(done, "user_id", "left")
    exact = j.groupBy("platform", "age_range", F.to_date("download_ts").alias("download_date")).agg(
        F.count_distinct("app_download_key").alias("n"),
        F.count_distinct(F.when(F.col("_d") == 1, F.col("user_id"))).alias("c"),
    )
    want = {(r.platform, r.age_range, r.download_date): (r.n, r.c) for r in exact.collect()}
    got = {(r.platform, r.age_range, r.download_date): (r.approx_downloads, r.approx_completed_users)
           for r in approximate.approx_segment_users(t).collect()}
    assert set(got) == set(want)
    for k, (n, c) in want.items():
        assert _close(got[k][0], n) and _close(got[k][1], c)


def test_approx_wait_quantiles_between_neighbouring_percentiles(tables):
    waits = analytics.acceptance_waits(tables).collect()
    by_hour = {}
    for r in waits:
        by_hour.setdefault(r.request_hour, []).append(r.wait_us / 1e6)

    def pct(values, q):
        ordered = sorted(values)
        return ordered[max(math.ceil(q / 100 * len(ordered)) - 1, 0)]

    for r in approximate.approx_wait_quantiles(tables).collect():
        v = by_hour[r.request_hour]
        assert r.rides == len(v)
        assert pct(v, 49) <= r.median_wait_s <= pct(v, 51)
        assert pct(v, 89) <= r.p90_wait_s <= pct(v, 91)


def test_sampled_ride_funnel_within_sampling_error(tables):
    exact = {r.funnel_step: r.ride_count for r in reports.ride_funnel_dropoff(tables).collect()}
    rows = approximate.sampled_ride_funnel(tables, seed=7).collect()
    assert [r.step_name for r in rows] == ["ride requests", "ride accepted", "ride pickup", "ride dropoff"]
    for r in rows:
        assert abs(r.estimated_rides - exact[r.funnel_step]) <= 15 * math.sqrt(exact[r.funnel_step])


def test_sample_keeps_every_row_of_a_kept_ride(tables):
    kept = tables.ride_requests.withColumn("_k", approximate.keep_key("ride_id", 0.1, 3))
    mixed = kept.groupBy("ride_id").agg(F.countDistinct("_k").alias("n")).where("n > 1")
    assert mixed.count() == 0


def test_heavy_hitters_include_the_business_account(tables):
    users = {r.user_id for r in approximate.heavy_hitter_users(tables).collect()}
    assert 10000001 in users
