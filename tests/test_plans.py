"""Physical plans: no Python evaluation, no nested-loop joins, and every scan reads only the columns it needs."""

from __future__ import annotations

import os
import re

import pytest

from waypoint import jobs

BATCH_JOBS = [
    jobs.funnel_overview, jobs.user_funnel_dropoff, jobs.ride_funnel_dropoff, jobs.general_funnel,
    jobs.user_funnel_by_segment, jobs.ride_funnel_by_segment, jobs.ride_funnel_by_hour, jobs.ride_payments,
    jobs.funnel_view, jobs.dashboard_funnel, jobs.hourly_demand, jobs.weakest_step, jobs.first_ride_dropoff,
    jobs.orphan_report, jobs.duplicate_report, jobs.ride_outcomes, jobs.user_journey_facts,
    jobs.wait_time_by_hour, jobs.top_spenders, jobs.top_routes, jobs.approx_funnel_overview,
    jobs.approx_segment_users, jobs.sampled_ride_funnel, jobs.heavy_hitter_users,
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(spark, job):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    return job(spark, folder)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_in_plan(spark, job):
    plan = _plan(spark, job)
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [jobs.user_funnel_by_segment, jobs.ride_funnel_by_hour, jobs.funnel_overview],
                         ids=lambda j: j.__name__)
def test_ride_scans_are_pruned(spark, job):
    plan = _plan(spark, job)
    scans = [line for line in plan.splitlines() if "FileScan" in line and "ride_requests" in line]
    assert scans
    for line in scans:
        columns = re.search(r"FileScan parquet \[([^\]]*)\]", line).group(1).split(",")
        assert not any(c.startswith(("pickup_location", "dropoff_location")) for c in columns)
        assert len(columns) < 10



def _depth(line: str) -> int:
    return len(line) - len(line.lstrip(" :+-"))


def _broadcast_sides(plan: str, join: str) -> list[str]:
    """The text of each broadcast subtree under every ``join`` node of a plan string."""
    lines = plan.splitlines()
    sides = []
    for i, line in enumerate(lines):
        if join not in line:
            continue
        child = None
        for j in range(i + 1, len(lines)):
            if _depth(lines[j]) <= _depth(line):
                break
            if child is None or _depth(lines[j]) == child:
                child = _depth(lines[j])
                if "BroadcastExchange" in lines[j]:
                    end = j + 1
                    while end < len(lines) and _depth(lines[end]) > child:
                        end += 1
                    sides.append("\n".join(lines[j:end]))
    return sides


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_nested_loop_joins_only_broadcast_one_row(spark, job):
    """A nested-loop join may only attach a global aggregate (one row); no cartesian products."""
    plan = _plan(spark, job)
    assert "CartesianProduct" not in plan
    count = plan.count("BroadcastNestedLoopJoin")
    sides = _broadcast_sides(plan, "BroadcastNestedLoopJoin")
    assert len(sides) == count
    assert all("HashAggregate(keys=[]," in side for side in sides)
