"""Job entry points: each reads the journey tables at a location and returns one report.

Every function takes ``(spark, location)``, where ``location`` is a folder
holding one ``<table>.parquet`` per journey table, and returns a lazy
DataFrame. Writing jobs also take an output folder.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from waypoint.operators.journey import ride_rollup, signup_segments
from waypoint.plans import (
    analytics,
    approximate,
    cleaning,
    cohorts,
    distinct_rollup,
    incremental,
    insights,
    models,
    quality,
    reports,
    supply,
)
from waypoint.sources import feeds
from waypoint.streaming import streams
from waypoint.sources.tables import Tables, load_tables, read_table, table_row_counts


def funnel_overview(spark: SparkSession, location: str) -> DataFrame:
    return reports.funnel_overview(load_tables(spark, location))


def user_funnel_dropoff(spark: SparkSession, location: str) -> DataFrame:
    return reports.user_funnel_dropoff(load_tables(spark, location))


def ride_funnel_dropoff(spark: SparkSession, location: str) -> DataFrame:
    return reports.ride_funnel_dropoff(load_tables(spark, location))


def general_funnel(spark: SparkSession, location: str) -> DataFrame:
    return reports.general_funnel(load_tables(spark, location))


def user_funnel_by_segment(spark: SparkSession, location: str) -> DataFrame:
    return reports.user_funnel_by_segment(load_tables(spark, location))


def segment_funnel_wide(spark: SparkSession, location: str) -> DataFrame:
    return reports.segment_funnel_wide(load_tables(spark, location))


def ride_funnel_by_segment(spark: SparkSession, location: str) -> DataFrame:
    return reports.ride_funnel_by_segment(load_tables(spark, location))


def ride_funnel_by_hour(spark: SparkSession, location: str) -> DataFrame:
    return reports.ride_funnel_by_hour(load_tables(spark, location))


def ride_payments(spark: SparkSession, location: str) -> DataFrame:
    return reports.ride_payments(load_tables(spark, location))


def attributed_payments(spark: SparkSession, location: str) -> DataFrame:
    return reports.attributed_payments(load_tables(spark, location))


def transacting_users(spark: SparkSession, location: str) -> DataFrame:
    return reports.transacting_users(load_tables(spark, location))


def journey_table(spark: SparkSession, location: str) -> DataFrame:
    return reports.journey_table(load_tables(spark, location))


def stage_counts_custom(spark: SparkSession, location: str) -> DataFrame:
    return reports.stage_counts_custom(load_tables(spark, location))


def funnel_view(spark: SparkSession, location: str) -> DataFrame:
    return insights.funnel_view(load_tables(spark, location))


def filter_funnel(spark: SparkSession, location: str, **filters) -> DataFrame:
    """Segmented user funnel for the given ``platforms``, ``ages``, ``start`` and ``end`` (see ``insights.filter_funnel``)."""
    return insights.filter_funnel(load_tables(spark, location), **filters)


def rollup_funnel(spark: SparkSession, location: str) -> DataFrame:
    return insights.rollup_funnel(load_tables(spark, location))


def dashboard_funnel(spark: SparkSession, location: str, **filters) -> DataFrame:
    """Overall funnel for the given ``platforms``, ``ages``, ``start`` and ``end`` (see ``insights.dashboard_funnel``)."""
    return insights.dashboard_funnel(load_tables(spark, location), **filters)


def funnel_by_platform(spark: SparkSession, location: str) -> DataFrame:
    return insights.funnel_by_platform(load_tables(spark, location))


def funnel_by_age(spark: SparkSession, location: str) -> DataFrame:
    return insights.funnel_by_age(load_tables(spark, location))


def best_segment_per_stage(spark: SparkSession, location: str) -> DataFrame:
    return insights.best_segment_per_stage(load_tables(spark, location))


def hourly_demand(spark: SparkSession, location: str) -> DataFrame:
    return insights.hourly_demand(load_tables(spark, location))


def weakest_step(spark: SparkSession, location: str) -> DataFrame:
    return insights.weakest_step(load_tables(spark, location))


def first_ride_dropoff(spark: SparkSession, location: str) -> DataFrame:
    return insights.first_ride_dropoff(load_tables(spark, location))


def download_journey(spark: SparkSession, location: str) -> DataFrame:
    return reports.download_journey(load_tables(spark, location))


def load_funnel_tables(spark: SparkSession, location: str) -> DataFrame:
    """Read the five tables with their declared schemas and count the stored rows of each."""
    return table_row_counts(load_tables(spark, location))


def export_segment_funnel_feed(spark: SparkSession, location: str, out: str | None = None, format: str = "parquet") -> DataFrame:
    """Write the user funnel by segment feed and return it as read back from the folder."""
    target = out or f"{feeds.output_dir(spark)}/user_funnel_by_segment-{feeds.location_digest(location)}"
    df = reports.user_funnel_by_segment(load_tables(spark, location), ordered=False)
    feeds.export_dataset(df, target, format)
    return feeds.read_dataset(spark, target, df, format)


def export_hourly_ride_feed(spark: SparkSession, location: str, out: str | None = None, format: str = "parquet") -> DataFrame:
    """Write the ride funnel by request hour feed and return it as read back from the folder."""
    target = out or f"{feeds.output_dir(spark)}/ride_funnel_by_hour-{feeds.location_digest(location)}"
    df = reports.ride_funnel_by_hour(load_tables(spark, location), ordered=False)
    feeds.export_dataset(df, target, format)
    return feeds.read_dataset(spark, target, df, format)


DASHBOARD_FEEDS = {
    "general_funnel": reports.general_funnel,
    "user_funnel_by_segment": lambda t: reports.user_funnel_by_segment(t, ordered=False),
    "ride_funnel_by_segment": reports.ride_funnel_by_segment,
    "ride_funnel_by_hour": lambda t: reports.ride_funnel_by_hour(t, ordered=False),
    "ride_payments": reports.ride_payments,
}


def _feed_builders(spark: SparkSession, t: Tables, target: str) -> dict[str, Callable[[], DataFrame]]:
    """The five feeds; ride totals and signup segments are stored once beside them, when first needed."""
    lock, stored = Lock(), []

    def keep(name: str, df: DataFrame) -> DataFrame:
        feeds.export_dataset(df, f"{target}/{name}")
        return feeds.read_dataset(spark, f"{target}/{name}", df)

    def shared() -> Tables:
        with lock:
            if not stored:
                stored.append(replace(t, rides=keep("_rides", ride_rollup(t)), segments=keep("_segments", signup_segments(t))))
        return stored[0]

    return {name: (lambda build=build: build(shared())) for name, build in DASHBOARD_FEEDS.items()}


def dashboard_refresh(spark: SparkSession, location: str, out: str | None = None, format: str = "parquet") -> DataFrame:
    """Write the five dashboard feeds as Parquet or CSV; rerunnable after a stop.

    Returns one row per feed with the number of rows it holds. Feeds go to
    ``out`` or to a folder of this location under the output folder. The four
    funnel feeds share one pass over the rides, whose totals are stored in
    ``_rides`` beside them.
    """
    t = load_tables(spark, location)
    target = out or f"{feeds.output_dir(spark)}/dashboard-{feeds.location_digest(location)}"
    fingerprint = feeds.input_fingerprint(spark, dict(t.items()))
    return feeds.refresh_feeds(spark, _feed_builders(spark, t, target), target, fingerprint, format)


def dashboard_csv_feeds(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Write the five dashboard feeds as CSV and return a manifest of every column, read back from the files."""
    target = out or f"{feeds.output_dir(spark)}/dashboard_csv-{feeds.location_digest(location)}"

    def written(item: tuple[str, Callable[[], DataFrame]]) -> DataFrame:
        name, build = item
        feeds.export_dataset(df := build(), f"{target}/{name}", "csv")
        return feeds.column_manifest(name, feeds.read_dataset(spark, f"{target}/{name}", df, "csv"))

    builders = _feed_builders(spark, load_tables(spark, location), target)
    with ThreadPoolExecutor(len(builders)) as pool:
        return reduce(DataFrame.union, pool.map(written, builders.items()))


def orphan_report(spark: SparkSession, location: str) -> DataFrame:
    return quality.orphan_report(load_tables(spark, location))


def duplicate_report(spark: SparkSession, location: str) -> DataFrame:
    return quality.duplicate_report(load_tables(spark, location))


def charge_status_audit(spark: SparkSession, location: str) -> DataFrame:
    return quality.charge_status_audit(load_tables(spark, location))


def ride_outcomes(spark: SparkSession, location: str) -> DataFrame:
    return quality.ride_outcomes(load_tables(spark, location))


def user_journey_facts(spark: SparkSession, location: str) -> DataFrame:
    return quality.user_journey_facts(load_tables(spark, location))


def unpaid_completed_rides(spark: SparkSession, location: str) -> DataFrame:
    return quality.unpaid_completed_rides(load_tables(spark, location))


def first_ride_times(spark: SparkSession, location: str) -> DataFrame:
    return quality.first_ride_times(load_tables(spark, location))


def ride_milestone_violations(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Rides breaking a milestone rule; the offending rows are written to a quarantine table.

    The quarantine goes to ``out`` or ``<output dir>/quarantine/ride_requests``.
    """
    t = load_tables(spark, location)
    target = out or f"{feeds.output_dir(spark)}/quarantine/ride_requests-{feeds.location_digest(location)}"
    feeds.export_dataset(quality.quarantined_rides(t), target)
    return quality.ride_milestone_violations(t)


def strict_user_funnel(spark: SparkSession, location: str) -> DataFrame:
    return analytics.strict_user_funnel(load_tables(spark, location))


def daily_signup_conversion(spark: SparkSession, location: str) -> DataFrame:
    return analytics.daily_signup_conversion(load_tables(spark, location))


def platform_age_conversion(spark: SparkSession, location: str) -> DataFrame:
    return analytics.platform_age_conversion(load_tables(spark, location))


def hourly_demand_by_weekday(spark: SparkSession, location: str) -> DataFrame:
    return analytics.hourly_demand_by_weekday(load_tables(spark, location))


def peak_hours_by_platform(spark: SparkSession, location: str) -> DataFrame:
    return analytics.peak_hours_by_platform(load_tables(spark, location))


def wait_time_by_hour(spark: SparkSession, location: str) -> DataFrame:
    return analytics.wait_time_by_hour(load_tables(spark, location))


def cancellation_rate_by_hour(spark: SparkSession, location: str) -> DataFrame:
    return analytics.cancellation_rate_by_hour(load_tables(spark, location))


def driver_summary(spark: SparkSession, location: str) -> DataFrame:
    return analytics.driver_summary(load_tables(spark, location))


def revenue_by_day(spark: SparkSession, location: str) -> DataFrame:
    return analytics.revenue_by_day(load_tables(spark, location))


def payment_retry_outcomes(spark: SparkSession, location: str) -> DataFrame:
    return analytics.payment_retry_outcomes(load_tables(spark, location))


def time_to_first_ride_by_platform(spark: SparkSession, location: str) -> DataFrame:
    return analytics.time_to_first_ride_by_platform(load_tables(spark, location))


def monthly_rider_retention(spark: SparkSession, location: str) -> DataFrame:
    return analytics.monthly_rider_retention(load_tables(spark, location))


def top_spenders(spark: SparkSession, location: str) -> DataFrame:
    return analytics.top_spenders(load_tables(spark, location))


def top_routes(spark: SparkSession, location: str) -> DataFrame:
    return analytics.top_routes(load_tables(spark, location))


def weekly_funnel_trend(spark: SparkSession, location: str) -> DataFrame:
    return analytics.weekly_funnel_trend(load_tables(spark, location))


def ride_status_by_day(spark: SparkSession, location: str) -> DataFrame:
    return analytics.ride_status_by_day(load_tables(spark, location))


def rides_per_user_histogram(spark: SparkSession, location: str) -> DataFrame:
    return analytics.rides_per_user_histogram(load_tables(spark, location))


def approx_funnel_overview(spark: SparkSession, location: str) -> DataFrame:
    return approximate.approx_funnel_overview(load_tables(spark, location))


def approx_segment_users(spark: SparkSession, location: str) -> DataFrame:
    return approximate.approx_segment_users(load_tables(spark, location))


def approx_wait_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return approximate.approx_wait_quantiles(load_tables(spark, location))


def sampled_ride_funnel(spark: SparkSession, location: str) -> DataFrame:
    return approximate.sampled_ride_funnel(load_tables(spark, location))


def heavy_hitter_users(spark: SparkSession, location: str) -> DataFrame:
    return approximate.heavy_hitter_users(load_tables(spark, location))


def streaming_hourly_demand(spark: SparkSession, location: str) -> DataFrame:
    return streams.hourly_demand_stream(spark, location)


def streaming_ride_funnel(spark: SparkSession, location: str) -> DataFrame:
    return streams.ride_funnel_stream(spark, location)


def streaming_revenue_by_day(spark: SparkSession, location: str) -> DataFrame:
    return streams.revenue_stream(spark, location)


def streaming_ride_dedup(spark: SparkSession, location: str) -> DataFrame:
    return streams.ride_dedup_stream(spark, location)


def streaming_request_windows(spark: SparkSession, location: str) -> DataFrame:
    return streams.request_windows_stream(spark, location)


def streaming_signup_conversion(spark: SparkSession, location: str) -> DataFrame:
    return streams.signup_conversion_stream(spark, location)


def shared_device_clusters(spark: SparkSession, location: str) -> DataFrame:
    return quality.shared_device_clusters(load_tables(spark, location))


def ride_snapshot_upsert(spark: SparkSession, location: str, table: str | None = None) -> DataFrame:
    """Upsert the ride_requests rows at ``location`` as one batch into the ride snapshot table."""
    target = table or f"{feeds.output_dir(spark)}/ride_snapshot-{feeds.location_digest(location)}"
    return quality.ride_snapshot(load_tables(spark, location).ride_requests, target)


def ride_completion_model(spark: SparkSession, location: str) -> DataFrame:
    return models.ride_completion_model(load_tables(spark, location))


def signup_propensity_model(spark: SparkSession, location: str) -> DataFrame:
    return models.signup_propensity_model(load_tables(spark, location))


def hourly_demand_forecast(spark: SparkSession, location: str) -> DataFrame:
    return models.hourly_demand_forecast(load_tables(spark, location))


def pickup_zone_clusters(spark: SparkSession, location: str) -> DataFrame:
    return models.pickup_zone_clusters(load_tables(spark, location))


def clean_funnel_tables(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Write cleaned and quarantined copies of the five tables; return rows written per table and status."""
    target = out or f"{feeds.output_dir(spark)}/clean-{feeds.location_digest(location)}"
    return cleaning.write_clean_tables(spark, load_tables(spark, location), target)


def zone_hour_supply(spark: SparkSession, location: str) -> DataFrame:
    return analytics.zone_hour_supply(load_tables(spark, location))


def review_ratings_by_segment(spark: SparkSession, location: str) -> DataFrame:
    return analytics.review_ratings_by_segment(load_tables(spark, location))


def driver_supply_by_hour(spark: SparkSession, location: str) -> DataFrame:
    return analytics.driver_supply_by_hour(load_tables(spark, location))


def segment_funnel_daily_merge_incremental(
    spark: SparkSession, location: str, state: str | None = None, first_until: str | None = None,
) -> DataFrame:
    """The user funnel by segment, merged day by day; each day rereads only its own customers' earlier rows.

    ``state`` holds the rows received, the totals after each day and a log. By
    default it belongs to the files at ``location``, so a stopped run is
    resumed and changed files start anew. Dates up to ``first_until`` form one
    first batch, by default all but the last 28.
    """
    t = load_tables(spark, location)
    path = state or f"{feeds.output_dir(spark)}/segment_funnel-{feeds.input_fingerprint(spark, dict(t.items()))}"
    return incremental.merged_segment_funnel(spark, t, path, first_until)


def driver_utilisation(spark: SparkSession, location: str) -> DataFrame:
    return supply.driver_utilisation(*(read_table(spark, location, name) for name in ("ride_requests", "driver_shifts")))


def surge_supply_gap(spark: SparkSession, location: str) -> DataFrame:
    return supply.surge_supply_gap(*(read_table(spark, location, name) for name in ("ride_requests", "driver_shifts")))


def trip_attempts(spark: SparkSession, location: str) -> DataFrame:
    return cohorts.trip_attempts(load_tables(spark, location))


def ride_conversion_alerts(spark: SparkSession, location: str) -> DataFrame:
    return cohorts.ride_conversion_alerts(load_tables(spark, location))


def install_cohort_revenue(spark: SparkSession, location: str) -> DataFrame:
    return cohorts.install_cohort_revenue(load_tables(spark, location))


def stalled_installs(spark: SparkSession, location: str) -> DataFrame:
    return cohorts.stalled_installs(load_tables(spark, location))


def first_ride_curve(spark: SparkSession, location: str) -> DataFrame:
    return cohorts.first_ride_curve(load_tables(spark, location))


def journey_transitions(spark: SparkSession, location: str) -> DataFrame:
    return cohorts.journey_transitions(load_tables(spark, location))


def unserved_requests(spark: SparkSession, location: str) -> DataFrame:
    return supply.unserved_requests(*(read_table(spark, location, name) for name in ("ride_requests", "driver_shifts")))


def dashboard_saved_views(spark: SparkSession, location: str) -> DataFrame:
    return insights.dashboard_saved_views(load_tables(spark, location))


def distinct_funnel_rollup(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Distinct users per funnel step for every grain of platform, age range and month, from one stored summary."""
    target = out or f"{feeds.output_dir(spark)}/funnel_users-{feeds.location_digest(location)}"
    summary = distinct_rollup.user_summary(load_tables(spark, location))
    feeds.export_dataset(summary, target)
    return distinct_rollup.rollup(feeds.read_dataset(spark, target, summary))
