"""Shared fixtures: one local Spark session and the small hand-built journey."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from waypoint.session import local_session
from waypoint.sources.tables import SCHEMAS, tables_from_frames


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = local_session(4, shuffle_partitions=4, app="waypoint-tests")
    yield s
    s.stop()


def ts(text):
    return datetime.fromisoformat(text) if text else None


def frames(spark, rows: dict[str, list[tuple]]):
    """DataFrames with the declared schemas from tuples in declared column order."""
    out = {}
    for name, schema in SCHEMAS.items():
        data = rows.get(name, [])
        out[name] = spark.createDataFrame(data, schema)
    return out


# A hand-built journey: d4 and d7 never sign up; user 9 signs up from an
# install that never landed; ride 104 is under way, 105 and 106 cancelled,
# 106 has no request time; ride 102 has a declined then an approved charge,
# 103 only a declined one, 107 a charge without id; ride 999 and 998 are
# missing from ride_requests.
GOLDEN = {
    "app_downloads": [
        ("d1", "ios", ts("2021-01-01 08:00:00")),
        ("d2", "ios", ts("2021-01-01 23:59:59")),
        ("d3", "android", ts("2021-01-02 00:00:00")),
        ("d4", "android", ts("2021-01-02 10:00:00")),
        ("d5", "web", ts("2021-01-02 12:00:00")),
        ("d6", "ios", ts("2021-01-01 09:00:00")),
        ("d7", "web", ts("2021-01-02 13:00:00")),
    ],
    "signups": [
        (1, "d1", "25-34", ts("2021-01-01 08:05:00")),
        (2, "d2", "25-34", ts("2021-01-02 00:05:00")),
        (3, "d3", "Unknown", ts("2021-01-02 00:10:00")),
        (5, "d5", None, ts("2021-01-02 12:10:00")),
        (6, "d6", "25-34", ts("2021-01-01 09:10:00")),
        (9, "dX", "35-44", ts("2021-01-03 09:00:00")),
    ],
    "ride_requests": [
        (101, 1, 50, ts("2021-01-05 08:00:00"), ts("2021-01-05 08:03:00"), "A", ts("2021-01-05 08:10:00"), "B", ts("2021-01-05 09:05:00"), None),
        (102, 1, 51, ts("2021-01-05 17:00:00"), ts("2021-01-05 17:03:00"), "B", ts("2021-01-05 17:10:00"), "A", ts("2021-01-05 17:35:00"), None),
        (103, 2, 52, ts("2021-01-05 08:10:00"), ts("2021-01-05 08:13:00"), "A", ts("2021-01-05 08:20:00"), "C", ts("2021-01-05 08:45:00"), None),
        (104, 3, 50, ts("2021-01-05 17:00:00"), ts("2021-01-05 17:03:00"), "C", ts("2021-01-05 17:10:00"), "A", None, None),
        (105, 3, 51, ts("2021-01-05 08:00:00"), ts("2021-01-05 08:03:00"), "A", None, "C", None, ts("2021-01-05 08:06:00")),
        (106, 6, None, None, None, "B", None, "C", None, ts("2021-01-05 12:00:00")),
        (107, 9, 52, ts("2021-01-05 23:00:00"), ts("2021-01-05 23:03:00"), "C", ts("2021-01-05 23:10:00"), "B", ts("2021-01-05 23:35:00"), None),
    ],
    "transactions": [
        (1, 101, 20.0, "Approved", ts("2021-01-05 09:06:00")),
        (2, 102, 15.5, "Declined", ts("2021-01-05 17:36:00")),
        (3, 102, 15.5, "Approved", ts("2021-01-05 17:37:00")),
        (4, 103, 12.0, "Declined", ts("2021-01-05 08:46:00")),
        (None, 107, 30.0, "Approved", ts("2021-01-05 23:36:00")),
        (6, 999, 5.0, "Approved", ts("2021-01-06 10:00:00")),
    ],
    "reviews": [
        (1, 101, 50, 1, 5, "great", ts("2021-01-05 10:00:00")),
        (2, 998, 53, 8, 3, None, ts("2021-01-06 10:00:00")),
    ],
}


@pytest.fixture(scope="session")
def golden(spark):
    return tables_from_frames(frames(spark, GOLDEN))
