"""Dashboard calculations and the business questions built on the segmented feeds.

The dashboard works on one view that holds the user-level and the ride-level
segmented funnels in the same shape. Filters, roll-ups and rates are applied
to that view; rates are always computed from summed counts, never averaged.
Every function is a small aggregation or window over the few thousand rows of
the view, so none of them adds a large shuffle to the feed it reads.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypoint.functions.columns import UNKNOWN_AGE, safe_percent
from waypoint.operators.rates import with_percent_rates
from waypoint.plans import reports
from waypoint.sources.tables import Tables

VIEW_COLUMNS = ["level", "funnel_step", "funnel_name", "platform", "age_range", "download_date", "n"]


def funnel_view(t: Tables) -> DataFrame:
    """Both segmented funnels in one shape, one row per feed row.

    User level: the user funnel by segment (steps 0-6) with ``n`` the user
    count. Ride level: the ride funnel by segment (steps 1-6) with the day as
    a date, a missing age shown as 'Unknown' and ``n`` the ride count. Rows
    are neither merged nor summed.
    """
    users = reports.user_funnel_by_segment(t, ordered=False).select(
        F.lit("user").alias("level"), "funnel_step", "funnel_name", "platform",
        F.col("age_ranges").alias("age_range"), "download_date", F.col("user_count").alias("n"),
    )
    rides = reports.ride_funnel_by_segment(t).select(
        F.lit("ride").alias("level"), "funnel_step", "funnel_name", "platform",
        F.coalesce("age_range", F.lit(UNKNOWN_AGE)).alias("age_range"),
        F.to_date("download_date").alias("download_date"), F.col("ride_count").alias("n"),
    )
    return users.unionByName(rides).select(*VIEW_COLUMNS)


def _selected(platforms: Sequence[str] | None, ages: Sequence[str] | None, start: str | None, end: str | None) -> Column:
    cond = F.lit(True)
    if platforms is not None:
        cond = cond & F.col("platform").isin(list(platforms))
    if ages is not None:
        cond = cond & F.col("age_range").isin(list(ages))
    if start is not None:
        cond = cond & (F.col("download_date") >= F.to_date(F.lit(start)))
    if end is not None:
        cond = cond & (F.col("download_date") <= F.to_date(F.lit(end)))
    return F.coalesce(cond, F.lit(False))


def filter_funnel_view(
    view: DataFrame,
    platforms: Sequence[str] | None = None,
    ages: Sequence[str] | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Keep view rows matching every given filter; an omitted filter keeps nulls.

    Platform and age must equal one of the values exactly; dates are
    inclusive at both ends. A row with a null in a filtered column is dropped.
    """
    return view.where(_selected(platforms, ages, start, end))


def rollup_view(view: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum of ``n`` per level, step and the ``by`` columns; a null value is one group."""
    return view.groupBy("level", "funnel_step", *by).agg(
        F.first("funnel_name").alias("funnel_name"), F.sum("n").cast("bigint").alias("n")
    )


# Dashboard selections used where the caller gives none.
DASHBOARD_PLATFORMS = ["ios", "android", "web"]
FILTER_PLATFORMS = ["ios", "android"]
FILTER_AGES = ["25-34", "35-44"]
FILTER_START = "2025-03-01"
FILTER_END = "2025-05-31"


def filter_funnel(
    t: Tables,
    platforms: Sequence[str] | None = FILTER_PLATFORMS,
    ages: Sequence[str] | None = FILTER_AGES,
    start: str | None = FILTER_START,
    end: str | None = FILTER_END,
) -> DataFrame:
    """User-level view rows of a selection; ``None`` leaves a filter out.

    By default iOS and Android, ages 25-44, downloads from March to May 2025.
    """
    view = funnel_view(t).where(F.col("level") == "user")
    out = filter_funnel_view(view, platforms, ages, start, end)
    return out.select("funnel_step", "funnel_name", "platform", "age_range", "download_date", "n")


def rollup_funnel(t: Tables) -> DataFrame:
    """Count per level, step and platform, summed over ages and dates."""
    out = rollup_view(funnel_view(t), ["platform"])
    return out.select("level", "funnel_step", "funnel_name", "platform", "n")


def dashboard_funnel_view(view: DataFrame, **filters) -> DataFrame:
    """Filtered overall funnel per level with percent of previous and of top step."""
    summed = rollup_view(filter_funnel_view(view, **filters))
    out = with_percent_rates(summed, "n", by=["level"])
    return out.select("level", "funnel_step", "funnel_name", "n", "percent_of_previous", "percent_of_top")


def dashboard_funnel(
    t: Tables,
    platforms: Sequence[str] | None = DASHBOARD_PLATFORMS,
    ages: Sequence[str] | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """The overall funnel at both levels for a selection, by default the three known platform spellings."""
    return dashboard_funnel_view(funnel_view(t), platforms=platforms, ages=ages, start=start, end=end)


@dataclass(frozen=True)
class SavedView:
    """A named dashboard selection; a filter left out keeps everything."""

    name: str
    platforms: Sequence[str] | None = None
    ages: Sequence[str] | None = None
    start: str | None = None
    end: str | None = None

    def holds(self) -> Column:
        return _selected(self.platforms, self.ages, self.start, self.end)


EXAMPLE_VIEWS = [
    SavedView("everything"),
    SavedView("mobile", platforms=["ios", "android"]),
    SavedView("young spring", ages=["18-24", "25-34"], start="2025-03-01", end="2025-05-31"),
    SavedView("late web", platforms=["web"], start="2025-07-01"),
]


def saved_view_funnels(view: DataFrame, saved: Sequence[SavedView]) -> DataFrame:
    """The dashboard funnel of every saved view, all matched in one pass over ``view``.

    Each view has all thirteen steps, with zeros where it keeps no row.
    """
    spark = view.sparkSession
    steps = [("user", step, name) for step, name in reports.SEGMENT_STEPS] + [("ride", step, name) for step, name, _ in reports.RIDE_SEGMENT_STEPS]
    empty = spark.createDataFrame([(v.name, *step, 0) for v in saved for step in steps],
                                  "view_name string, level string, funnel_step int, funnel_name string, n bigint")
    names = F.filter(F.array(*[F.when(v.holds(), F.lit(v.name)) for v in saved]), lambda name: name.isNotNull())
    kept = view.select(F.explode(names).alias("view_name"), "level", "funnel_step", "funnel_name", "n")
    summed = kept.union(empty).groupBy("view_name", "level", "funnel_step", "funnel_name").agg(F.sum("n").alias("n"))
    return with_percent_rates(summed, "n", by=["view_name", "level"])


def dashboard_saved_views(t: Tables, saved: Sequence[SavedView] = tuple(EXAMPLE_VIEWS)) -> DataFrame:
    """The dashboard funnel of a caller's own list of selections, from one computation of the view."""
    return saved_view_funnels(funnel_view(t), saved)


def funnel_by_dimension(view: DataFrame, dim: str) -> DataFrame:
    """Conversion per value of ``dim`` at both levels, with its share of every stage."""
    summed = rollup_view(view, [dim])
    out = with_percent_rates(summed, "n", by=["level", dim])
    step_total = F.sum("n").over(Window.partitionBy("level", "funnel_step"))
    out = out.withColumn("share_of_step", safe_percent(F.col("n"), step_total))
    return out.select(
        "level", dim, "funnel_step", "funnel_name", "n", "percent_of_previous", "percent_of_top", "share_of_step"
    )


def funnel_by_platform(t: Tables) -> DataFrame:
    return funnel_by_dimension(funnel_view(t), "platform")


def funnel_by_age(t: Tables) -> DataFrame:
    return funnel_by_dimension(funnel_view(t), "age_range")


def _keep_extreme(df: DataFrame, by: Sequence[str], value: str, highest: bool) -> DataFrame:
    """Rows whose ``value`` equals the group's highest (or lowest) non-null value; ties kept."""
    w = Window.partitionBy(*by)
    best = F.max(value).over(w) if highest else F.min(value).over(w)
    return df.withColumn("_best", best).where(F.col(value) == F.col("_best")).drop("_best")


def best_segment_per_stage(t: Tables) -> DataFrame:
    """The platform and the age range with the highest step conversion at each user-level step.

    Platforms are ranked at steps 1-6; age ranges at steps 2-6, since age is
    only known after signup. Null rates never win and ties are all kept.
    """
    view = funnel_view(t).where(F.col("level") == "user")
    plat = funnel_by_dimension(view, "platform").where(F.col("funnel_step").between(1, 6)).select(
        F.lit("platform").alias("dimension"), "funnel_step", "funnel_name",
        F.col("platform").alias("segment"), "percent_of_previous",
    )
    age = funnel_by_dimension(view, "age_range").where(F.col("funnel_step").between(2, 6)).select(
        F.lit("age_range").alias("dimension"), "funnel_step", "funnel_name",
        F.col("age_range").alias("segment"), "percent_of_previous",
    )
    return _keep_extreme(plat.unionByName(age), ["dimension", "funnel_step"], "percent_of_previous", True)


def hourly_demand(t: Tables) -> DataFrame:
    """Ride requests per hour of day, with share of the day and peak rank (ties share a rank)."""
    hours = reports.ride_funnel_by_hour(t, ordered=False).where(F.col("funnel_step") == 1)
    per_hour = hours.groupBy("request_hour").agg(F.sum("ride_count").cast("bigint").alias("requests"))
    everything = Window.partitionBy()
    return per_hour.select(
        "request_hour", "requests",
        safe_percent(F.col("requests"), F.sum("requests").over(everything)).alias("share_of_day"),
        F.rank().over(Window.orderBy(F.desc("requests"))).cast("int").alias("peak_rank"),
    )


def weakest_step(t: Tables) -> DataFrame:
    """Per level, the step or steps with the lowest conversion from the step before."""
    summed = with_percent_rates(rollup_view(funnel_view(t)), "n", by=["level"])
    out = _keep_extreme(summed, ["level"], "percent_of_previous", False)
    return out.select("level", "funnel_step", "funnel_name", "percent_of_previous")


def first_ride_dropoff(t: Tables) -> DataFrame:
    """Users lost at each step from download to completed ride, per platform.

    ``lost`` is the previous step's users minus this step's; it can be
    negative because every stage is counted on its own.
    """
    view = funnel_view(t).where((F.col("level") == "user") & F.col("funnel_step").between(0, 4))
    summed = rollup_view(view, ["platform"]).withColumnRenamed("n", "users")
    prev = F.lag("users").over(Window.partitionBy("platform").orderBy("funnel_step"))
    return summed.select("platform", "funnel_step", "funnel_name", "users", (prev - F.col("users")).alias("lost"))


# Reference SQL (DuckDB dialect) for the dashboard calculations, written over
# the reference SQL of the two segmented feeds.

FUNNEL_VIEW_SQL = (
    "SELECT 'user' AS level, funnel_step, funnel_name, platform, age_ranges AS age_range, download_date, "
    "user_count AS n FROM (" + reports.USER_FUNNEL_BY_SEGMENT_SQL + ")\nUNION ALL\n"
    "SELECT 'ride', funnel_step, funnel_name, platform, COALESCE(age_range, 'Unknown'), "
    "CAST(download_date AS DATE), ride_count FROM (" + reports.RIDE_FUNNEL_BY_SEGMENT_SQL + ")"
)

FILTER_FUNNEL_SQL = (
    "SELECT funnel_step, funnel_name, platform, age_range, download_date, n FROM (" + FUNNEL_VIEW_SQL + ")\n"
    "WHERE level = 'user' AND platform IN ('ios', 'android') AND age_range IN ('25-34', '35-44')\n"
    "  AND download_date BETWEEN DATE '2025-03-01' AND DATE '2025-05-31'"
)

ROLLUP_FUNNEL_SQL = (
    "SELECT level, funnel_step, MIN(funnel_name) AS funnel_name, platform, SUM(n)::BIGINT AS n FROM ("
    + FUNNEL_VIEW_SQL + ") GROUP BY level, funnel_step, platform"
)


def _rates_sql(part: str) -> str:
    return (
        f"n::DOUBLE / NULLIF(LAG(n) OVER (PARTITION BY {part} ORDER BY funnel_step), 0) * 100 AS percent_of_previous, "
        f"n::DOUBLE / NULLIF(FIRST_VALUE(n) OVER (PARTITION BY {part} ORDER BY funnel_step), 0) * 100 AS percent_of_top"
    )


DASHBOARD_FUNNEL_SQL = (
    "SELECT level, funnel_step, funnel_name, n, " + _rates_sql("level") + " FROM ("
    "SELECT level, funnel_step, MIN(funnel_name) AS funnel_name, SUM(n)::BIGINT AS n FROM ("
    + FUNNEL_VIEW_SQL + ") WHERE platform IN ('ios', 'android', 'web') GROUP BY level, funnel_step)"
)


def _by_dimension_sql(dim: str) -> str:
    return (
        f"SELECT level, {dim}, funnel_step, funnel_name, n, " + _rates_sql(f"level, {dim}") + ", "
        "n::DOUBLE / NULLIF(SUM(n) OVER (PARTITION BY level, funnel_step), 0) * 100 AS share_of_step FROM ("
        f"SELECT level, {dim}, funnel_step, MIN(funnel_name) AS funnel_name, SUM(n)::BIGINT AS n FROM ("
        + FUNNEL_VIEW_SQL + f") GROUP BY level, {dim}, funnel_step)"
    )


FUNNEL_BY_PLATFORM_SQL = _by_dimension_sql("platform")
FUNNEL_BY_AGE_SQL = _by_dimension_sql("age_range")

BEST_SEGMENT_PER_STAGE_SQL = (
    "WITH c AS (SELECT 'platform' AS dimension, funnel_step, funnel_name, platform AS segment, percent_of_previous "
    "FROM (" + FUNNEL_BY_PLATFORM_SQL + ") WHERE level = 'user' AND funnel_step BETWEEN 1 AND 6 "
    "UNION ALL SELECT 'age_range', funnel_step, funnel_name, age_range, percent_of_previous "
    "FROM (" + FUNNEL_BY_AGE_SQL + ") WHERE level = 'user' AND funnel_step BETWEEN 2 AND 6) "
    "SELECT * FROM c WHERE percent_of_previous = "
    "(SELECT MAX(percent_of_previous) FROM c c2 WHERE c2.dimension = c.dimension AND c2.funnel_step = c.funnel_step)"
)

HOURLY_DEMAND_SQL = (
    "WITH h AS (SELECT request_hour, SUM(ride_count)::BIGINT AS requests FROM ("
    + reports.RIDE_FUNNEL_BY_HOUR_SQL + ") WHERE funnel_step = 1 GROUP BY request_hour) "
    "SELECT request_hour, requests, requests::DOUBLE / NULLIF((SELECT SUM(requests) FROM h), 0) * 100 AS share_of_day, "
    "(1 + (SELECT COUNT(*) FROM h h2 WHERE h2.requests > h.requests))::INTEGER AS peak_rank FROM h"
)

WEAKEST_STEP_SQL = (
    "WITH s AS (SELECT level, funnel_step, funnel_name, n::DOUBLE / NULLIF(LAG(n) OVER (PARTITION BY level "
    "ORDER BY funnel_step), 0) * 100 AS percent_of_previous FROM (SELECT level, funnel_step, "
    "MIN(funnel_name) AS funnel_name, SUM(n) AS n FROM (" + FUNNEL_VIEW_SQL + ") GROUP BY level, funnel_step)) "
    "SELECT * FROM s WHERE percent_of_previous = (SELECT MIN(percent_of_previous) FROM s s2 WHERE s2.level = s.level)"
)

FIRST_RIDE_DROPOFF_SQL = (
    "SELECT platform, funnel_step, funnel_name, users, "
    "LAG(users) OVER (PARTITION BY platform ORDER BY funnel_step) - users AS lost FROM ("
    "SELECT platform, funnel_step, MIN(funnel_name) AS funnel_name, SUM(n)::BIGINT AS users FROM ("
    + FUNNEL_VIEW_SQL + ") WHERE level = 'user' AND funnel_step BETWEEN 0 AND 4 GROUP BY platform, funnel_step)"
)

DASHBOARD_SAVED_VIEWS_SQL = f"""
WITH v AS ({FUNNEL_VIEW_SQL}), kept AS (
    SELECT 'everything' AS view_name, * FROM v
    UNION ALL SELECT 'mobile', * FROM v WHERE platform IN ('ios', 'android')
    UNION ALL SELECT 'young spring', * FROM v WHERE age_range IN ('18-24', '25-34') AND download_date BETWEEN '2025-03-01' AND '2025-05-31'
    UNION ALL SELECT 'late web', * FROM v WHERE platform = 'web' AND download_date >= '2025-07-01'
), cell AS (SELECT * FROM (SELECT DISTINCT level, funnel_step, funnel_name FROM v), (VALUES ('everything'), ('mobile'), ('young spring'), ('late web')) x(view_name)),
size AS (SELECT view_name, level, funnel_step, funnel_name, ifnull(sum(n), 0)::BIGINT AS n FROM cell LEFT JOIN kept USING (view_name, level, funnel_step, funnel_name) GROUP BY ALL)
SELECT *, 100 * n / nullif(lag(n) OVER w, 0), 100 * n / nullif(first(n) OVER w, 0) FROM size WINDOW w AS (PARTITION BY view_name, level ORDER BY funnel_step)
"""
