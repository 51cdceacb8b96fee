"""Streams, upserts, feed refreshes and clusters: batch order, replays and restarts change nothing.

Streams read table folders that gain files between runs; each run restarts
from the checkpoint of the run before, and the final tables must equal the
batch reports over all rows, with re-delivered rows counted once.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from tests.conftest import GOLDEN, frames, ts
from waypoint.operators.components import connected_components
from waypoint.sources.tables import SCHEMAS
from waypoint.streaming import streams


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(),
               "timestamp_ntz": pa.timestamp("us")}


def _land(spark, folder, name, rows, part):
    """Add one Parquet file of ``rows`` to the table folder ``folder/<name>.parquet``, as a feed lands it."""
    fields = [(f.name, ARROW_TYPES[f.dataType.simpleString()]) for f in SCHEMAS[name].fields]
    table = pa.Table.from_pylist([dict(zip([n for n, _ in fields], r)) for r in rows], pa.schema(fields))
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    pq.write_table(table, f"{folder}/{name}.parquet/part-{part:05d}.parquet")


def _ride(ride_id, user_id, request, accept=None, dropoff=None, cancel=None, pickup=None):
    return (ride_id, user_id, 7, ts(request), ts(accept), "1.0,2.0", ts(pickup), "1.5,2.5", ts(dropoff), ts(cancel))


RIDE_FILES = [
    [_ride(1, 10, "2025-03-01 08:05:00", "2025-03-01 08:07:00"), _ride(2, 11, "2025-03-01 09:00:00")],
    # a re-delivered copy of ride 1, a stale copy of ride 2 and a final row of ride 2
    [_ride(1, 10, "2025-03-01 08:05:00", "2025-03-01 08:07:00"), _ride(2, 11, "2025-03-01 09:00:00"),
     _ride(2, 11, "2025-03-01 09:00:00", "2025-03-01 09:02:00", "2025-03-01 09:30:00", pickup="2025-03-01 09:10:00")],
    # a late row for an early hour and a ride without a request time
    [_ride(3, 12, "2025-02-27 08:59:59"), _ride(4, 12, None, cancel="2025-03-02 10:00:00")],
]


def _run_in_stages(spark, tmp_path, job, table, files, **kw):
    folder, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    for i, rows in enumerate(files):
        _land(spark, folder, table, rows, i)
        result = job(spark, folder, out=out, checkpoint=ck, max_files_per_trigger=1, **kw)
    return folder, result


def test_hourly_demand_stream_equals_batch(spark, tmp_path):
    folder, result = _run_in_stages(spark, tmp_path, streams.hourly_demand_stream, "ride_requests", RIDE_FILES)
    every = spark.read.schema(SCHEMAS["ride_requests"]).parquet(f"{folder}/ride_requests.parquet")
    assert _rows(result) == _rows(streams.hourly_demand_counts(every)) == [(8, 2), (9, 1)]


def test_ride_funnel_stream_keeps_milestones_of_other_rows(spark, tmp_path):
    _, result = _run_in_stages(spark, tmp_path, streams.ride_funnel_stream, "ride_requests", RIDE_FILES)
    assert _rows(result) == [(1, "ride requests", 3), (2, "ride accepted", 2), (3, "ride pickup", 1),
                             (4, "ride dropoff", 1)]


def test_request_windows_stream_counts_late_rows(spark, tmp_path):
    _, result = _run_in_stages(spark, tmp_path, streams.request_windows_stream, "ride_requests", RIDE_FILES)
    got = {r.window_start.isoformat(): r.requests for r in result.collect()}
    assert got == {"2025-02-27T08:00:00": 1, "2025-03-01T08:00:00": 1, "2025-03-01T09:00:00": 1}


def test_ride_dedup_stream_lands_each_distinct_row_once(spark, tmp_path):
    folder, result = _run_in_stages(spark, tmp_path, streams.ride_dedup_stream, "ride_requests", RIDE_FILES)
    every = spark.read.schema(SCHEMAS["ride_requests"]).parquet(f"{folder}/ride_requests.parquet")
    assert result.count() == 5
    assert _rows(result) == _rows(every.distinct())


def test_rerun_without_new_files_changes_nothing(spark, tmp_path):
    folder, first = _run_in_stages(spark, tmp_path, streams.hourly_demand_stream, "ride_requests", RIDE_FILES)
    again = streams.hourly_demand_stream(spark, folder, out=str(tmp_path / "out"), checkpoint=str(tmp_path / "ck"))
    assert _rows(again) == _rows(first)


def test_revenue_stream_counts_redelivered_charges_once(spark, tmp_path):
    t = ts
    files = [
        [(1, 5, 10.0, "Approved", t("2025-01-01 10:00:00")), (2, 6, 4.0, "approved", t("2025-01-01 11:00:00"))],
        [(1, 5, 10.0, "Approved", t("2025-01-01 10:00:00")), (3, 7, None, "Approved", t("2025-01-02 09:00:00"))],
    ]
    _, result = _run_in_stages(spark, tmp_path, streams.revenue_stream, "transactions", files)
    got = {r.transaction_date.isoformat(): (r.approved_transactions, r.approved_usd) for r in result.collect()}
    assert got == {"2025-01-01": (1, 10.0), "2025-01-02": (1, None)}


def test_signup_conversion_stream_matches_in_either_order(spark, tmp_path):
    folder, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    t = ts
    # the signup of install "a" lands before the install itself
    _land(spark, folder, "signups", [(1, "a", "25-34", t("2025-01-01 10:00:00"))], 0)
    _land(spark, folder, "app_downloads", [("b", "ios", t("2025-01-01 08:00:00"))], 0)
    streams.signup_conversion_stream(spark, folder, out=out, checkpoint=ck)
    _land(spark, folder, "app_downloads", [("a", "web", t("2025-01-01 09:00:00")), ("b", "ios", t("2025-01-01 08:00:00"))], 1)
    _land(spark, folder, "signups", [(2, "b", None, t("2025-01-03 10:00:00")), (1, "a", "25-34", t("2025-01-01 10:00:00"))], 1)
    result = streams.signup_conversion_stream(spark, folder, out=out, checkpoint=ck)
    assert [(r.download_date.isoformat(), r.downloads, r.signed_up) for r in result.collect()] == [("2025-01-01", 2, 2)]


def test_connected_components_against_brute_force(spark):
    # accounts 1-4 form a chain through installs a, b, c; 6 and 7 share d; 5 is alone
    edges = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "c"), (4, "c"), (6, "d"), (7, "d"), (7, "d"), (5, None)]
    df = spark.createDataFrame(edges, "node bigint, via string")
    got = {r.node: r.component for r in connected_components(df.select("node"), df).collect()}
    parent = {n: n for n, _ in edges}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_via = {}
    for n, v in edges:
        if v is not None:
            by_via.setdefault(v, []).append(n)
    for members in by_via.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    assert got == {n: find(n) for n in parent}
    assert got[4] == 1 and got[7] == 6 and got[5] == 5


def test_stream_transforms_on_golden_journey(spark):
    rides = frames(spark, GOLDEN)["ride_requests"]
    funnel = {r.funnel_step: r.ride_count for r in streams.ride_funnel_counts(rides).collect()}
    assert funnel == {1: 6, 2: 6, 3: 5, 4: 4}
    assert streams.distinct_rows(rides).count() == rides.count()


def test_stream_keeps_a_bounded_number_of_versions(spark, tmp_path):
    files = RIDE_FILES + [[_ride(5 + i, 13, "2025-03-03 10:00:00")] for i in range(3)]
    folder, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    for i, rows in enumerate(files):
        _land(spark, folder, "ride_requests", rows, i)
    result = streams.hourly_demand_stream(spark, folder, out=out, checkpoint=ck, max_files_per_trigger=1)
    assert sorted(os.listdir(out)) == ["batch=000000000004", "batch=000000000005"]
    assert sorted(tuple(r) for r in result.collect()) == [(8, 2), (9, 1), (10, 3)]


def test_dashboard_refresh_counts_reruns_and_resumes(spark, tmp_path):
    import duckdb

    from waypoint import jobs
    from waypoint.plans import reports
    from waypoint.sources.tables import TABLE_NAMES

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    want = sorted(con.execute(reports.DASHBOARD_FEED_COUNTS_SQL).fetchall())
    con.close()

    out = str(tmp_path / "dashboard")
    first = sorted(tuple(r) for r in jobs.dashboard_refresh(spark, folder, out).collect())
    assert first == want
    kept = os.path.join(out, "ride_payments", "_SUCCESS")
    kept_mtime = os.stat(kept).st_mtime_ns
    # a run stopped before this feed committed: its folder lacks the commit marker
    os.remove(os.path.join(out, "general_funnel", "_SUCCESS"))
    again = sorted(tuple(r) for r in jobs.dashboard_refresh(spark, folder, out).collect())
    assert again == want
    assert os.path.exists(os.path.join(out, "general_funnel", "_SUCCESS"))
    assert os.stat(kept).st_mtime_ns == kept_mtime
