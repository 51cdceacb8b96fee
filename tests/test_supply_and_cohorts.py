"""Driver supply and cohort reports on hand-worked rows."""

from __future__ import annotations

import pytest

from tests.conftest import frames, ts
from waypoint.plans import cohorts, supply
from waypoint.sources.tables import SCHEMAS, SUPPLY_SCHEMAS, tables_from_frames

HERE = "34.07161,-101.84326"


def ride(ride_id, user=1, driver=None, request=None, accept=None, pickup=None, dropoff=None, place=None):
    return (ride_id, user, driver, ts(request), ts(accept), place, ts(pickup), None, ts(dropoff), None)


def shifts(spark, rows):
    return spark.createDataFrame([(i, d, ts(a), ts(b), place) for i, (d, a, b, place) in enumerate(rows)], SUPPLY_SCHEMAS["driver_shifts"])


def rides(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["ride_requests"])


def test_driver_utilisation(spark):
    """Overlaps count once, riding needs an open shift, and an end is no longer part of a shift."""
    online = shifts(spark, [
        (1, "2025-01-01 22:00", "2025-01-02 01:00", None), (1, "2025-01-02 00:00", "2025-01-02 02:00", None),
        (1, "2025-01-02 00:00", "2025-01-02 02:00", None), (2, "2025-01-01 10:00", None, None), (2, "2025-01-01 12:00", "2025-01-01 11:00", None)])
    trips = rides(spark, [
        ride(1, driver=1, accept="2025-01-01 22:00", pickup="2025-01-01 23:30", dropoff="2025-01-02 00:30"),
        ride(2, driver=1, accept="2025-01-02 02:00", pickup="2025-01-02 00:00", dropoff="2025-01-02 01:00"),
        ride(3, driver=1, accept="2025-01-02 01:59", pickup="2025-01-02 01:45", dropoff="2025-01-02 03:00"),
        ride(4, driver=2, accept="2025-01-01 10:30"), ride(4, driver=2, accept="2025-01-01 10:40"), ride(5, driver=9, accept="2025-01-01 10:30")])
    got = {r.driver_id: tuple(r)[1:] for r in supply.driver_utilisation(trips, online).collect()}
    assert got == {1: (4.0, 1.75, 43.75, 1), 2: (0.0, 0.0, None, 1)}


def test_surge_supply_gap(spark):
    """Time past midnight falls into its own hours, and all hours add up to the merged shifts."""
    online = shifts(spark, [
        (1, "2025-01-01 23:30", "2025-01-02 01:15", HERE), (1, "2025-01-02 01:00", "2025-01-02 01:30", HERE),
        (2, "2025-01-01 01:00", "2025-01-03 02:00", HERE), (3, "2025-01-01 01:00", "2025-01-03 02:00", "no place")])
    trips = rides(spark, [ride(1, request="2025-01-05 01:10", place=HERE), ride(1, request="2025-01-05 01:10", place=HERE),
                          ride(2, request="2025-01-06 01:20", place="34.07,-101.84"), ride(3, request="2025-01-06 01:20")])
    got = {r.hour_of_day: (r.requests, r.driver_hours) for r in supply.surge_supply_gap(trips, online).collect()}
    assert got == {h: (2 * (h == 1), 2.0 + {23: 0.5, 0: 1.0, 1: 1.5}.get(h, 0)) for h in range(24)}


@pytest.mark.parametrize("part", ["yyyy", "yyyyMMdd", "yyyyMMddHHmm"])
def test_trip_attempts(spark, part):
    """Attempts cross midnight and do not depend on how an account's rides are split over time."""
    times = ["2025-01-01 23:10", "2025-01-01 23:40", "2025-01-02 00:05", "2025-01-02 00:35", "2025-01-02 01:06", "2025-01-02 09:00", "2025-01-02 23:59"]
    rows = [ride(i, request=x, dropoff="2025-01-02 01:00" if i == 2 else None) for i, x in enumerate(times)]
    rows += [ride(20, user=2, request="2025-01-01 23:20"), ride(20, user=2, request="2025-01-01 23:20"), ride(21, user=2)]
    t = tables_from_frames(frames(spark, {"ride_requests": rows}))
    got = {tuple(r) for r in cohorts.trip_attempts(t, part=part).collect()}
    assert got == {(4, 1, 1, 100.0), (1, 4, 0, 0.0)}


def test_conversion_alerts_look_back_on_calendar_days(spark):
    """Ten days without rides do not shift the 28 days: the first of January is out of reach on the 30th."""
    rows, n = [], 0
    for day, total, accepted in ((1, 50, 0), (10, 100, 90), (20, 100, 90), (30, 100, 50)):
        for i in range(total):
            n += 1
            rows.append(ride(n, request=f"2025-01-{day:02d} 10:00", accept=f"2025-01-{day:02d} 10:01" if i < accepted else None))
    t = tables_from_frames(frames(spark, {"ride_requests": rows}))
    got = {r.request_date.day: (r.conversion, r.usual_conversion, r.is_alert) for r in cohorts.ride_conversion_alerts(t).where("funnel_step = 2").collect()}
    assert got == {1: (0.0, None, False), 10: (0.9, 0.0, False), 20: (0.9, 0.6, False), 30: (0.5, 0.9, True)}


def test_install_cohort_revenue(spark):
    """A charge counts once per install, even if two riders of one ride share it."""
    t = tables_from_frames(frames(spark, {
        "app_downloads": [("a", "ios", ts("2025-01-10 00:00")), ("b", "ios", ts("2025-01-20 00:00")), ("b", "ios", ts("2025-01-20 00:00")), ("c", None, None)],
        "signups": [(1, "a", None, None), (2, "a", None, None), (1, "b", None, None), (1, "b", None, None), (3, "c", None, None)],
        "ride_requests": [ride(1, 1), ride(1, 2), ride(2, 1), ride(2, 1), ride(3, 3)],
        "transactions": [(1, 1, 10.0, "Approved", ts("2025-02-01 00:00")), (1, 1, 10.0, "Approved", ts("2025-02-01 00:00")),
                         (2, 2, 5.0, "Approved", ts("2024-12-01 00:00")), (3, 2, 7.0, "Declined", ts("2025-02-01 00:00")),
                         (4, 3, 9.0, "Approved", ts("2025-02-01 00:00")), (5, 2, None, "Approved", ts("2025-04-01 00:00"))],
    }))
    got = {tuple(r)[2:] for r in cohorts.install_cohort_revenue(t).collect()}
    assert got == {(0, 2, 10.0, 5.0), (1, 2, 30.0, 15.0), (3, 2, 30.0, 15.0)}


def test_stalled_installs(spark):
    t = tables_from_frames(frames(spark, {
        "app_downloads": [(k, "web", ts("2025-01-01 00:00")) for k in "abcde"],
        "signups": [(2, "b", None, ts("2025-01-02 00:00")), (3, "c", None, None), (4, "d", None, None), (5, "e", None, None), (4, "e", None, None)],
        "ride_requests": [ride(1, 3, request="2025-01-03 00:00"), ride(2, 4, request="2025-01-03 00:00", accept="2025-01-04 00:00"), ride(3, 5, dropoff="2025-01-05 00:00")],
    }))
    got = {r[0]: (r.stalled_after, r.requests, r.last_active_ts.day) for r in cohorts.stalled_installs(t).collect()}
    assert got == {"a": ("download", 0, 1), "b": ("signup", 0, 2), "c": ("ride_requested", 1, 3), "d": ("ride_accepted", 1, 4)}


def test_unserved_requests(spark):
    """Free drivers are on shift, without a ride and last seen in the area."""
    far = "35.50000,-101.80000"
    online = shifts(spark, [
        (1, "2025-01-01 20:00", "2025-01-02 08:00", HERE), (1, "2025-01-01 21:00", "2025-01-02 08:00", HERE),
        (2, "2025-01-02 00:00", "2025-01-02 08:00", far), (3, "2025-01-02 01:00", "2025-01-02 02:00", "nowhere"), (4, "2025-01-02 01:00", None, HERE)])
    moves = rides(spark, [
        # Driver 2 comes over with a ride from 01:00 to 03:00, driver 1 is busy from 04:00 until a cancellation at 05:00.
        (1, 9, 2, ts("2025-01-02 00:50"), ts("2025-01-02 01:00"), far, None, HERE, ts("2025-01-02 03:00"), None),
        (2, 9, 1, ts("2025-01-02 03:50"), ts("2025-01-02 04:00"), HERE, None, far, None, ts("2025-01-02 05:00")),
        *[(10 + hour, 9, None, ts(f"2025-01-02 {hour:02d}:00"), None, HERE, None, None, None, None) for hour in (0, 1, 3, 4, 5, 8)],
        (30, 9, None, ts("2025-01-02 00:00"), None, far, None, None, None, None), (31, 9, None, ts("2025-01-02 00:00"), None, "?", None, None, None, None)])
    got = {r.ride_id: r.free_drivers for r in supply.unserved_requests(moves, online).collect()}
    assert got == {10: 1, 11: 1, 13: 2, 14: 1, 15: 2, 18: 0, 30: 1}


def test_first_ride_curve(spark):
    """An install of the last day leaves the curve before it could convert, instead of counting as lost."""
    t = tables_from_frames(frames(spark, {
        "app_downloads": [("a", "ios", ts("2025-01-01 00:00")), ("b", "ios", ts("2025-01-01 00:00")), ("c", "ios", ts("2025-01-04 00:00")), ("d", None, None)],
        "signups": [(1, "a", None, None), (2, "b", None, None), (2, "b", None, None)],
        "ride_requests": [ride(1, 1, dropoff="2025-01-02 23:00"), ride(2, 1, dropoff="2025-01-03 00:00"), ride(3, 2, dropoff="2025-01-04 00:00")]}))
    got = [tuple(r) for r in cohorts.first_ride_curve(t).orderBy("days_since_download").collect()]
    assert got == [("ios", 0, 3, 0, 0.0), ("ios", 1, 2, 1, 50.0), ("ios", 2, 1, 0, 50.0), ("ios", 3, 1, 1, 100.0)]


def test_journey_transitions(spark):
    """Journeys go on past midnight and repeated rows add nothing."""
    t = tables_from_frames(frames(spark, {
        "app_downloads": [("a", "ios", ts("2025-01-01 23:59"))] * 2, "signups": [(1, "a", None, ts("2025-01-02 00:00"))],
        "ride_requests": [ride(1, 1, request="2025-01-05 10:00", accept="2025-01-05 10:00"), ride(1, 1, request="2025-01-05 10:00"), ride(2, 1, request="2025-01-05 10:02")]}))
    got = {(r.from_event, r.to_event): (r.transitions, r.share_pct, r.median_seconds) for r in cohorts.journey_transitions(t).collect()}
    assert got == {("download", "signup"): (1, 100.0, 60.0), ("signup", "request"): (1, 100.0, 3 * 86400.0 + 36000), ("request", "accept"): (1, 50.0, 0.0),
                   ("accept", "request"): (1, 100.0, 120.0), ("request", "end"): (1, 50.0, None)}
