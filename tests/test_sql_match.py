"""Every job with reference SQL returns exactly what DuckDB returns for that SQL.

Both run over the same Parquet tables: the smallest generated set and the
small copy holding nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from waypoint import jobs
from waypoint.plans import analytics, approximate, cohorts, distinct_rollup, insights, quality, reports, supply
from waypoint.sources.tables import SUPPLY_SCHEMAS, TABLE_NAMES
from waypoint.streaming import streams

CASES = [
    (jobs.funnel_overview, reports.FUNNEL_OVERVIEW_SQL),
    (jobs.user_funnel_dropoff, reports.USER_FUNNEL_DROPOFF_SQL),
    (jobs.ride_funnel_dropoff, reports.RIDE_FUNNEL_DROPOFF_SQL),
    (jobs.general_funnel, reports.GENERAL_FUNNEL_SQL),
    (jobs.user_funnel_by_segment, reports.USER_FUNNEL_BY_SEGMENT_SQL),
    (jobs.segment_funnel_wide, reports.SEGMENT_FUNNEL_WIDE_SQL),
    (jobs.ride_funnel_by_segment, reports.RIDE_FUNNEL_BY_SEGMENT_SQL),
    (jobs.ride_funnel_by_hour, reports.RIDE_FUNNEL_BY_HOUR_SQL),
    (jobs.funnel_view, insights.FUNNEL_VIEW_SQL),
    (jobs.filter_funnel, insights.FILTER_FUNNEL_SQL),
    (jobs.rollup_funnel, insights.ROLLUP_FUNNEL_SQL),
    (jobs.dashboard_funnel, insights.DASHBOARD_FUNNEL_SQL),
    (jobs.funnel_by_platform, insights.FUNNEL_BY_PLATFORM_SQL),
    (jobs.funnel_by_age, insights.FUNNEL_BY_AGE_SQL),
    (jobs.best_segment_per_stage, insights.BEST_SEGMENT_PER_STAGE_SQL),
    (jobs.hourly_demand, insights.HOURLY_DEMAND_SQL),
    (jobs.weakest_step, insights.WEAKEST_STEP_SQL),
    (jobs.first_ride_dropoff, insights.FIRST_RIDE_DROPOFF_SQL),
    (jobs.load_funnel_tables, reports.TABLE_ROW_COUNTS_SQL),
    (jobs.orphan_report, quality.ORPHAN_REPORT_SQL),
    (jobs.duplicate_report, quality.DUPLICATE_REPORT_SQL),
    (jobs.charge_status_audit, quality.CHARGE_STATUS_AUDIT_SQL),
    (jobs.ride_milestone_violations, quality.RIDE_MILESTONE_VIOLATIONS_SQL),
    (jobs.ride_outcomes, quality.RIDE_OUTCOMES_SQL),
    (jobs.user_journey_facts, quality.USER_JOURNEY_FACTS_SQL),
    (jobs.unpaid_completed_rides, quality.UNPAID_COMPLETED_RIDES_SQL),
    (jobs.first_ride_times, quality.FIRST_RIDE_TIMES_SQL),
    (jobs.shared_device_clusters, quality.SHARED_DEVICE_CLUSTERS_SQL),
    (jobs.ride_snapshot_upsert, quality.CURRENT_RIDES_SQL),
    (jobs.strict_user_funnel, analytics.STRICT_USER_FUNNEL_SQL),
    (jobs.daily_signup_conversion, analytics.DAILY_SIGNUP_CONVERSION_SQL),
    (jobs.hourly_demand_by_weekday, analytics.HOURLY_DEMAND_BY_WEEKDAY_SQL),
    (jobs.peak_hours_by_platform, analytics.PEAK_HOURS_BY_PLATFORM_SQL),
    (jobs.wait_time_by_hour, analytics.WAIT_TIME_BY_HOUR_SQL),
    (jobs.cancellation_rate_by_hour, analytics.CANCELLATION_RATE_BY_HOUR_SQL),
    (jobs.driver_summary, analytics.DRIVER_SUMMARY_SQL),
    (jobs.revenue_by_day, analytics.REVENUE_BY_DAY_SQL),
    (jobs.payment_retry_outcomes, analytics.PAYMENT_RETRY_OUTCOMES_SQL),
    (jobs.time_to_first_ride_by_platform, analytics.TIME_TO_FIRST_RIDE_BY_PLATFORM_SQL),
    (jobs.monthly_rider_retention, analytics.MONTHLY_RIDER_RETENTION_SQL),
    (jobs.top_spenders, analytics.TOP_SPENDERS_SQL),
    (jobs.top_routes, analytics.TOP_ROUTES_SQL),
    (jobs.zone_hour_supply, analytics.ZONE_HOUR_SUPPLY_SQL),
    (jobs.review_ratings_by_segment, analytics.REVIEW_RATINGS_BY_SEGMENT_SQL),
    (jobs.driver_supply_by_hour, analytics.DRIVER_SUPPLY_BY_HOUR_SQL),
    (jobs.weekly_funnel_trend, analytics.WEEKLY_FUNNEL_TREND_SQL),
    (jobs.ride_status_by_day, analytics.RIDE_STATUS_BY_DAY_SQL),
    (jobs.rides_per_user_histogram, analytics.RIDES_PER_USER_HISTOGRAM_SQL),
    (jobs.driver_utilisation, supply.DRIVER_UTILISATION_SQL),
    (jobs.surge_supply_gap, supply.SURGE_SUPPLY_GAP_SQL),
    (jobs.trip_attempts, cohorts.TRIP_ATTEMPTS_SQL),
    (jobs.ride_conversion_alerts, cohorts.RIDE_CONVERSION_ALERTS_SQL),
    (jobs.install_cohort_revenue, cohorts.INSTALL_COHORT_REVENUE_SQL),
    (jobs.stalled_installs, cohorts.STALLED_INSTALLS_SQL),
    (jobs.first_ride_curve, cohorts.FIRST_RIDE_CURVE_SQL),
    (jobs.journey_transitions, cohorts.JOURNEY_TRANSITIONS_SQL),
    (jobs.unserved_requests, supply.UNSERVED_REQUESTS_SQL),
    (jobs.dashboard_saved_views, insights.DASHBOARD_SAVED_VIEWS_SQL),
    (jobs.distinct_funnel_rollup, distinct_rollup.DISTINCT_FUNNEL_ROLLUP_SQL),
    (jobs.heavy_hitter_users, approximate.HEAVY_HITTER_USERS_SQL),
    (jobs.streaming_hourly_demand, streams.HOURLY_DEMAND_STREAM_SQL),
    (jobs.streaming_ride_funnel, streams.RIDE_FUNNEL_STREAM_SQL),
    (jobs.streaming_revenue_by_day, streams.REVENUE_STREAM_SQL),
    (jobs.streaming_ride_dedup, streams.RIDE_DEDUP_STREAM_SQL),
    (jobs.streaming_request_windows, streams.REQUEST_WINDOWS_STREAM_SQL),
    (jobs.streaming_signup_conversion, streams.SIGNUP_CONVERSION_STREAM_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if type(v).__name__ == "Decimal":
        return round(float(v), 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    return [p for p in (os.path.join(root, "sf0.001"), os.path.join(root, "odd")) if os.path.isdir(p)]


@pytest.fixture(scope="module", params=_folders(), ids=os.path.basename)
def duck(request):
    con = duckdb.connect()
    for name in (*TABLE_NAMES, *SUPPLY_SCHEMAS):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{request.param}/{name}.parquet')")
    yield request.param, con
    con.close()


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql(spark, duck, job, sql):
    folder, con = duck
    got = Counter(tuple(_norm(x) for x in r) for r in job(spark, folder).collect())
    want = Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())
    assert got == want
