"""Exact results of the funnel reports on the hand-built journey."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import frames, ts
from waypoint.operators.stages import Measure, Stage, stage_counts
from waypoint.plans import analytics, distinct_rollup, reports
from waypoint.sources.tables import tables_from_frames


def col(df, name):
    return [r[name] for r in df.collect()]


def test_funnel_overview(golden):
    df = reports.funnel_overview(golden)
    assert col(df, "total_users") == [7, 5, 4, 3, 2, 2, 1]
    assert col(df, "funnel_name") == [
        "download", "signup", "ride_requested", "ride_accepted", "ride_completed", "payment", "review"
    ]
    prev = col(df, "percent_of_previous")
    assert prev[0] is None
    assert prev[1:] == pytest.approx([500 / 7, 80.0, 75.0, 200 / 3, 100.0, 50.0])
    assert col(df, "percent_of_top") == pytest.approx([100.0, 500 / 7, 400 / 7, 300 / 7, 200 / 7, 200 / 7, 100 / 7])


def test_user_funnel_dropoff(golden):
    df = reports.user_funnel_dropoff(golden)
    assert col(df, "user_count") == [7, 6, 5, 4, 3, 2, 2]
    assert col(df, "drop_off") == [None, 7, 6, 5, 4, 3, 2]
    assert col(df, "drop_off_rate") == [None, 0.14, 0.17, 0.2, 0.25, 0.33, 0.0]
    assert col(df, "conversion_rate") == [None, 0.86, 0.83, 0.8, 0.75, 0.67, 1.0]


def test_ride_funnel_dropoff(golden):
    df = reports.ride_funnel_dropoff(golden)
    assert col(df, "ride_count") == [6, 6, 5, 4, 3, 2]
    assert col(df, "drop_off_rate_percentage") == [None, 0.0, 17.0, 20.0, 25.0, 33.0]
    assert col(df, "conversion_rate_percentage") == [None, 100.0, 83.0, 80.0, 75.0, 67.0]


def test_general_funnel(golden):
    df = reports.general_funnel(golden)
    assert col(df, "user_count") == [7, 6, 4, 4, 3, 2, 2]
    assert col(df, "ride_count") == [None, None, 6, 6, 4, 2, 2]


def test_user_funnel_by_segment(golden):
    rows = reports.user_funnel_by_segment(golden).collect()
    assert len(rows) == 35
    seg = {}
    for r in rows:
        key = (r.platform, r.age_ranges, str(r.download_date) if r.download_date else None)
        seg.setdefault(key, []).append((r.user_count, r.ride_count))
    assert seg[("ios", "25-34", "2021-01-01")] == list(zip([3, 3, 3, 2, 2, 1, 1], [0, 0, 5, 4, 4, 2, 2]))
    assert seg[("android", "Unknown", "2021-01-02")] == list(zip([2, 1, 1, 1, 1, 0, 0], [0, 0, 2, 2, 1, 0, 0]))
    assert seg[(None, "35-44", None)] == list(zip([0, 1, 1, 1, 1, 1, 0], [0, 0, 1, 1, 1, 1, 1]))
    assert seg[(None, "Unknown", None)] == list(zip([0, 0, 0, 0, 0, 0, 1], [0] * 7))
    # nulls sort last within each step
    assert rows[4].platform is None and rows[5].funnel_step == 1


def test_ride_funnel_by_segment(golden):
    rows = reports.ride_funnel_by_segment(golden).collect()
    assert len(rows) == 24
    seg = {}
    for r in sorted(rows, key=lambda r: r.funnel_step):
        seg.setdefault((r.platform, r.age_range, r.download_date.date().isoformat()), []).append(r.ride_count)
    assert seg[("ios", "25-34", "2021-01-01")] == [4, 3, 3, 3, 2, 1]
    assert seg[("android", "Unknown", "2021-01-02")] == [2, 2, 1, 0, 0, 0]
    assert seg[("web", None, "2021-01-02")] == [0] * 6


def test_ride_funnel_by_hour(golden):
    rows = reports.ride_funnel_by_hour(golden).collect()
    assert len(rows) == 24
    seg = {}
    for r in rows:
        seg.setdefault((r.platform, r.age_range, r.request_hour), []).append(r.ride_count)
    assert seg[("ios", "25-34", 8)] == [2, 2, 2, 2, 1, 1]
    assert seg[("ios", "25-34", 17)] == [1, 1, 1, 1, 1, 0]
    assert seg[("android", "Unknown", 17)] == [1, 1, 1, 0, 0, 0]


def test_ride_payments(golden):
    rows = reports.ride_payments(golden).collect()
    assert sorted(r.ride_id for r in rows) == [101, 102, 102, 103, 107]


def test_transacting_users(golden):
    assert sorted(col(reports.transacting_users(golden), "user_id")) == [1, 2, 9]


def test_journey_table_keeps_unmatched_rows(golden):
    rows = reports.journey_table(golden).collect()
    assert any(r.transaction_ride_id == 999 and r.ride_id is None for r in rows)
    assert any(r.review_ride_id == 998 and r.ride_id is None for r in rows)
    assert any(r.app_download_key == "d4" and r.signup_user_id is None for r in rows)


def test_building_blocks(spark, golden):
    from pyspark.sql import functions as F

    from waypoint.functions.columns import cast_measure, stage_keys
    from waypoint.operators.journey import flag_transacting_users
    from waypoint.operators.stages import Measure, Stage, distinct_entities, nonempty_stage_counts

    rides = golden.ride_requests
    stages = [
        Stage(1, "requested", {"rides": Measure("ride_id", F.col("request_ts").isNotNull())}),
        Stage(2, "never", {"rides": Measure("ride_id", F.col("ride_id") < 0)}),
    ]
    out = nonempty_stage_counts(rides, stages).collect()
    assert [(r.funnel_step, r.rides) for r in out] == [(1, 6)]
    keyed = rides.select(stage_keys("ride_id", F.col("cancel_ts").isNotNull()).alias("k"))
    assert sorted(r.k for r in keyed.collect() if r.k is not None) == [105, 106]
    assert distinct_entities(rides, "user_id").count() == 5
    assert rides.select(cast_measure(F.lit(7), "numeric").alias("x")).schema["x"].dataType.simpleString() == "decimal(19,0)"
    journey = rides.select("ride_id", F.col("user_id").alias("ride_user_id"))
    flagged = {r.ride_id: r.transacting for r in flag_transacting_users(journey, golden).collect()}
    assert flagged[101] and flagged[103] and not flagged[104] and flagged[107]
    assert journey.count() == len(flagged)


def test_download_journey(spark):
    """Repeated rows multiply, unmatched ones stay with nulls, and rows without an install are absent."""
    day, asked = ts("2021-01-01 08:00:00"), ts("2021-01-05 23:10:00")
    rows = {
        "app_downloads": [("a", "ios", day), ("b", "web", None), ("b", "web", None), ("c", "ios", day)],
        "signups": [(1, "a", "25-34", day), (2, "b", None, day), (3, None, "25-34", day)],
        "ride_requests": [(10, 1, None, asked, None, None, None, None, None, None), (11, 3, None, asked, None, None, None, None, None, None),
                          (12, 1, None, None, None, None, None, None, None, None)],
        "transactions": [(1, 10, 5.0, "Declined", day), (2, 10, 5.0, "Approved", day), (3, 99, 5.0, "Approved", day)],
        "reviews": [(1, 10, 5, 1, 5, None, day), (2, 10, 5, 7, 1, None, day)],
    }
    got = reports.download_journey(tables_from_frames(frames(spark, rows))).collect()
    short = sorted(((r.app_download_key, r.signup_user_id, r.ride_id, r.charge_status, r.review_user_id) for r in got), key=repr)
    assert short == sorted([
        ("a", 1, 10, "Declined", 1), ("a", 1, 10, "Declined", 7), ("a", 1, 10, "Approved", 1), ("a", 1, 10, "Approved", 7),
        ("a", 1, 12, None, None), ("b", 2, None, None, None), ("b", 2, None, None, None), ("c", None, None, None, None)], key=repr)
    ride = next(r for r in got if r.ride_id == 10)
    assert (ride.download_date, ride.request_hour) == (ts("2021-01-01 00:00:00"), 23)


def test_attributed_payments(golden):
    got = {(r.transaction_id, r.ride_id, r.purchase_amount_usd, r.user_id) for r in reports.attributed_payments(golden).collect()}
    assert got == {(1, 101, 20.0, 1), (3, 102, 15.5, 1), (None, 107, 30.0, 9), (6, 999, 5.0, None)}


def test_platform_age_conversion(golden):
    got = {tuple(r)[:4] for r in analytics.platform_age_conversion(golden).collect()}
    assert got == {("ios", "25-34", 3, 2), ("android", "Unknown", 1, 0), ("android", None, 1, 0), ("web", None, 2, 0)}


def test_stage_counts_of_every_kind(spark):
    """Distinct values and rows of several keys, with and without a condition, and a segment whose keys are all null."""
    rows = [("a", 1, "x", 5), ("a", 1, "y", None), ("a", 2, "x", 5), ("a", None, "x", 1), (None, None, None, None), ("b", 3, None, 7)]
    df = spark.createDataFrame(rows, "seg string, id int, name string, v int")
    some = F.col("v") > 4
    stages = [Stage(0, "ids", {"n": Measure("id"), "rows": Measure("id", distinct=False)}),
              Stage(1, "some", {"n": Measure("id", where=some), "rows": Measure("id", where=some, distinct=False)}),
              Stage(2, "names", {"n": Measure("name"), "rows": Measure()})]
    got = {tuple(r) for r in stage_counts(df, stages, ["seg"]).collect()}
    assert got == {("a", 2, 3, 2, 2, 2, 4), (None, 0, 0, 0, 0, 0, 1), ("b", 1, 1, 1, 1, 0, 1)}
    assert "Expand" not in stage_counts(df, stages, ["seg"])._jdf.queryExecution().toString()
    assert [tuple(r) for r in stage_counts(df.limit(0), stages).collect()] in ([], [(0,) * 6])


def test_distinct_users_of_a_set_of_segments(spark):
    """Someone in two segments counts once in both together, which the sum of the segments cannot tell."""
    rows = {"app_downloads": [("a", "ios", ts("2025-01-01 00:00")), ("b", "web", ts("2025-02-01 00:00")), ("c", "web", ts("2025-02-01 00:00"))],
            "signups": [(1, "a", "18-24", None), (1, "b", "18-24", None), (2, "c", "18-24", None)]}
    summary = distinct_rollup.user_summary(tables_from_frames(frames(spark, rows)))
    signed = {(r.platform, r.users) for r in distinct_rollup.distinct_users(summary, ["platform"]).where("funnel_step = 1").collect()}
    assert signed == {("ios", 1), ("web", 2)}
    both = distinct_rollup.distinct_users(summary.where("age_ranges = '18-24'")).orderBy("funnel_step").collect()
    assert [r.users for r in both] == [3, 2, 0, 0, 0, 0, 0]
