"""Invariants of the funnel reports on small random journeys, and edge cases.

The tables are drawn from small key pools so that joins match, keys repeat
and some rows dangle; timestamps fall in a few days of one month.
"""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from waypoint.plans import reports
from waypoint.sources.tables import SCHEMAS, tables_from_frames

BASE = datetime(2021, 3, 1)

maybe_ts = st.one_of(st.none(), st.integers(0, 72).map(lambda h: BASE + timedelta(hours=h)))
download_keys = st.sampled_from(["k1", "k2", "k3", "k4"])

downloads = st.lists(st.tuples(download_keys, st.sampled_from(["ios", "android", None]),
                               st.integers(0, 48).map(lambda h: BASE + timedelta(hours=h))), max_size=5)
signups = st.lists(st.tuples(st.integers(1, 4), st.one_of(st.none(), download_keys, st.just("kX")),
                             st.sampled_from(["18-24", "25-34", None]), maybe_ts), max_size=5)
rides = st.lists(st.tuples(st.integers(100, 104), st.integers(1, 5), st.none(), maybe_ts, maybe_ts,
                           st.none(), maybe_ts, st.none(), maybe_ts, maybe_ts), max_size=6)
charges = st.lists(st.tuples(st.integers(1, 3), st.integers(100, 105), st.just(10.0),
                             st.sampled_from(["Approved", "Declined", "approved"]), maybe_ts.map(lambda t: t or BASE)),
                   max_size=5)
reviews = st.lists(st.tuples(st.integers(1, 3), st.integers(100, 105), st.just(7), st.integers(1, 5),
                             st.integers(1, 5), st.none(), st.just(BASE)), max_size=4)
journeys = st.fixed_dictionaries({
    "app_downloads": downloads, "signups": signups, "ride_requests": rides,
    "transactions": charges, "reviews": reviews,
})

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _tables(spark, rows, partitions=None):
    frames = {}
    for name, schema in SCHEMAS.items():
        df = spark.createDataFrame(rows[name], schema)
        frames[name] = df.repartition(partitions) if partitions else df
    return tables_from_frames(frames)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


REPORTS = [reports.funnel_overview, reports.ride_funnel_dropoff, reports.general_funnel,
           reports.user_funnel_by_segment, reports.ride_funnel_by_segment, reports.ride_funnel_by_hour]


@SETTINGS
@given(rows=journeys, seed=st.randoms())
def test_row_order_and_partitioning_do_not_matter(spark, rows, seed):
    shuffled = {name: seed.sample(v, len(v)) for name, v in rows.items()}
    a, b = _tables(spark, rows), _tables(spark, shuffled, partitions=3)
    for report in REPORTS:
        assert _bag(report(a)) == _bag(report(b)), report.__name__


@SETTINGS
@given(rows=journeys, table=st.sampled_from(list(SCHEMAS)), pick=st.integers(0, 10))
def test_duplicate_rows_change_distinct_reports_nothing(spark, rows, table, pick):
    if not rows[table]:
        return
    doubled = dict(rows)
    doubled[table] = rows[table] + [rows[table][pick % len(rows[table])]]
    a, b = _tables(spark, rows), _tables(spark, doubled)
    for report in (reports.funnel_overview, reports.ride_funnel_dropoff, reports.ride_funnel_by_segment,
                   reports.ride_funnel_by_hour):
        assert _bag(report(a)) == _bag(report(b)), report.__name__


@SETTINGS
@given(rows=journeys)
def test_rows_per_segment_and_payment_review_ride_counts(spark, rows):
    t = _tables(spark, rows)
    user = reports.user_funnel_by_segment(t).collect()
    per_seg = Counter((r.platform, r.age_ranges, r.download_date) for r in user)
    assert set(per_seg.values()) <= {7}
    by_seg = {}
    for r in user:
        by_seg.setdefault((r.platform, r.age_ranges, r.download_date), {})[r.funnel_step] = r.ride_count
    for steps in by_seg.values():
        assert steps[5] == steps[6]
    for report, key in ((reports.ride_funnel_by_segment, ("platform", "age_range", "download_date")),
                        (reports.ride_funnel_by_hour, ("platform", "age_range", "request_hour"))):
        seg = Counter(tuple(r[k] for k in key) for r in report(t).collect())
        assert set(seg.values()) <= {6}


def test_empty_tables(spark):
    t = _tables(spark, {name: [] for name in SCHEMAS})
    overview = reports.funnel_overview(t).collect()
    assert [r.total_users for r in overview] == [0] * 7
    assert all(r.percent_of_previous is None for r in overview)
    assert reports.user_funnel_by_segment(t).count() == 0
    assert reports.ride_payments(t).count() == 0


def test_rounding_of_forty_then_thirty_seven(spark):
    # 40 installs, 37 of them signed up: conversion 0.93 and drop-off 0.08, each rounded on its own
    rows = {name: [] for name in SCHEMAS}
    rows["app_downloads"] = [(f"k{i}", "ios", BASE) for i in range(40)]
    rows["signups"] = [(i, f"k{i}", "18-24", BASE) for i in range(37)]
    out = reports.user_funnel_dropoff(_tables(spark, rows)).collect()
    step2 = [r for r in out if r.funnel_step == 2][0]
    assert (step2.conversion_rate, step2.drop_off_rate) == (0.93, 0.08)


def test_hour_ignores_session_time_zone(spark):
    rows = {name: [] for name in SCHEMAS}
    rows["app_downloads"] = [("k1", "ios", BASE)]
    rows["signups"] = [(1, "k1", "18-24", BASE)]
    rows["ride_requests"] = [(100, 1, None, datetime(2021, 3, 14, 2, 30), None, None, None, None, None, None)]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        hours = {r.request_hour for r in reports.ride_funnel_by_hour(_tables(spark, rows)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert hours == {2}


def test_waits_and_hour_windows_ignore_daylight_saving(spark):
    from waypoint.plans import analytics
    from waypoint.streaming import streams

    rows = {name: [] for name in SCHEMAS}
    # accepted 80 wall-clock minutes after a request made just before the spring-forward change
    rows["ride_requests"] = [(100, 1, 7, datetime(2025, 3, 9, 1, 50), datetime(2025, 3, 9, 3, 10),
                              None, None, None, None, None),
                             (101, 1, 7, datetime(2025, 3, 9, 2, 30), None, None, None, None, None, None)]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        t = _tables(spark, rows)
        waits = [r.wait_us for r in analytics.acceptance_waits(t).collect()]
        windows = {r.window_start for r in streams.request_window_counts(t.ride_requests).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert waits == [80 * 60 * 1_000_000]
    assert windows == {datetime(2025, 3, 9, 1, 0), datetime(2025, 3, 9, 2, 0)}
