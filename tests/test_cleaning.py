"""Cleaned tables: spellings normalised, one row per key, bad rows quarantined with their reasons."""

from __future__ import annotations

from tests.conftest import GOLDEN, frames, ts
from waypoint.plans import cleaning
from waypoint.sources.tables import tables_from_frames


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_spellings_and_quarantine(spark):
    rows = {name: list(v) for name, v in GOLDEN.items()}
    rows["app_downloads"] += [("d8", "iOS ", ts("2021-01-03 08:00:00")), ("d8", "iOS ", ts("2021-01-03 08:00:00")),
                              ("d9", "tablet", ts("2021-01-03 09:00:00"))]
    rows["signups"] += [(10, "d8", "18 - 24", ts("2021-01-03 08:10:00")), (11, "d9", "unknown", None)]
    rows["transactions"] += [(7, 101, 20.0, "approved ", ts("2021-01-05 09:07:00"))]
    place = {"A": "34.05000,-118.25000", "B": "34.06000,-118.26000", "C": "34.07000,-118.27000"}
    rows["ride_requests"] = [(*r[:5], place[r[5]], r[6], place[r[7]], *r[8:]) for r in rows["ride_requests"]]
    noted = "34.05000,-118.25000 by the side door"  # made up
    rows["ride_requests"] += [(108, *rows["ride_requests"][0][1:5], noted, *rows["ride_requests"][0][6:])]
    tables = tables_from_frames(frames(spark, rows))
    out = cleaning.clean_tables(tables)

    d = _by(out["app_downloads"], "app_download_key")
    assert out["app_downloads"].where("app_download_key = 'd8'").count() == 1
    assert d["d8"].platform == "ios" and d["d8"].row_status == "clean"
    assert d["d9"].platform is None and d["d9"].quarantine_reasons == ["unknown_platform"]

    s = _by(out["signups"], "user_id")
    assert s[10].age_range == "18-24" and s[10].row_status == "clean"
    assert s[11].age_range == "Unknown" and s[11].quarantine_reasons == ["missing_signup_ts"]

    tx = out["transactions"].collect()
    assert {r.charge_status for r in tx if r.transaction_id == 7} == {"Approved"}
    orphan = [r for r in tx if r.ride_id == 999][0]
    assert orphan.quarantine_reasons == ["unknown_ride"]
    assert [r for r in tx if r.transaction_id is None][0].quarantine_reasons == ["missing_transaction_id"]

    rides = _by(out["ride_requests"], "ride_id")
    assert rides[106].quarantine_reasons == ["missing_request_ts"]
    assert rides[101].row_status == "clean"
    assert (rides[108].pickup_location, rides[108].pickup_location_raw) == (None, noted)
    assert rides[108].quarantine_reasons == ["unreadable_pickup_location"]
    reviews = _by(out["reviews"], "review_id")
    assert reviews[2].quarantine_reasons == ["unknown_ride"]


def test_written_tables_equal_cleaned_tables(spark, tmp_path):
    from collections import Counter

    tables = tables_from_frames(frames(spark, {name: list(v) for name, v in GOLDEN.items()}))
    want = cleaning.clean_tables(tables)
    out = str(tmp_path / "clean")
    counts = {(r.table_name, r.row_status): r.rows for r in cleaning.write_clean_tables(spark, tables, out).collect()}
    expected_counts = {}
    for name, df in want.items():
        written = spark.read.parquet(f"{out}/{name}").select(*df.columns)
        assert Counter(map(repr, written.collect())) == Counter(map(repr, df.collect()))
        for r in df.groupBy("row_status").count().collect():
            expected_counts[(name, r.row_status)] = r["count"]
    assert counts == expected_counts
