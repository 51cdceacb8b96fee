"""Approximate and sampled funnel figures, and the detection of heavy accounts.

Exact distinct counts keep every key of a group until the final aggregate.
These reports trade a bounded error for fixed-size state: HyperLogLog++
sketches (``approx_count_distinct``) and Greenwald-Khanna quantile summaries
(``percentile_approx``) are merged map-side, so only one small buffer per
group crosses the shuffle however many rows the group holds. The sampled
funnel keeps whole rides chosen by a seeded hash of the ride id, so it reads
every file but shuffles a tenth of the rides.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypoint.functions.columns import cohort_date
from waypoint.operators.joins import with_scalars
from waypoint.operators.journey import reviewer_pairs
from waypoint.operators.rates import with_percent_rates
from waypoint.operators.stages import Measure, Stage, merge_totals, unpivot_stages
from waypoint.plans import analytics
from waypoint.plans.reports import OVERVIEW_STEPS, _reachable_users
from waypoint.sources.tables import Tables

# Relative standard deviation of the distinct-count sketches: 1% keeps a
# count within 5% of the truth with overwhelming probability.
SKETCH_RSD = 0.01
# Rank accuracy of the quantile summaries: the rank error is at most 1/10,000.
QUANTILE_ACCURACY = 10_000


def _approx_users(c, rsd: float) -> Column:
    return F.approx_count_distinct(c, rsd).cast("bigint")


def approx_funnel_overview(t: Tables, rsd: float = SKETCH_RSD) -> DataFrame:
    """The seven-stage download-rooted user funnel, with sketches where rows would have to meet by key.

    Same journey as the exact overview: signups reachable from a download,
    their rides, the charges of those rides (any status) and their reviews.
    Installs and reviewers are sketched. Rides shrink to one row per user
    before they meet the reachable users, whose stages are then plain counts.
    """
    reach = _reachable_users(t)
    charged_ids = t.transactions.select("ride_id").distinct().withColumn("_charged", F.lit(True))
    users = t.ride_requests.select("ride_id", "user_id", "accept_ts", "dropoff_ts").join(charged_ids, "ride_id", "left").groupBy("user_id").agg(
        F.bool_or(F.col("accept_ts").isNotNull()).alias("accepted"),
        F.bool_or(F.col("dropoff_ts").isNotNull()).alias("dropped_off"),
        F.bool_or("_charged").alias("charged"),
    )
    downloads = t.app_downloads.agg(_approx_users("app_download_key", rsd).alias("s0"))
    signed = reach.agg(F.count(F.lit(1)).alias("s1"))
    riders = users.join(reach, "user_id", "left_semi").agg(
        F.count(F.lit(1)).alias("s2"), F.count_if("accepted").alias("s3"),
        F.count_if("dropped_off").alias("s4"), F.count_if("charged").alias("s5"),
    )
    pairs = reviewer_pairs(t)
    reviewers = pairs.join(reach, pairs.ride_user_id == reach.user_id, "left_semi").agg(
        _approx_users("reviewer_id", rsd).alias("s6")
    )
    totals = merge_totals(downloads, signed, riders, reviewers)
    stages = [Stage(step, name, {"total_users": Measure()}) for step, name in OVERVIEW_STEPS]
    wide = totals.select(*[F.col(f"s{s.step}").alias(f"s{s.step}_total_users") for s in stages])
    out = with_percent_rates(unpivot_stages(wide, stages), "total_users")
    return out.select("funnel_step", "funnel_name", "total_users", "percent_of_previous", "percent_of_top").orderBy(
        "funnel_step"
    )


def approx_segment_users(t: Tables, rsd: float = SKETCH_RSD) -> DataFrame:
    """Sketched installs and completed riders per platform, age range and install date.

    Rides are first reduced to one row per user with a completed flag, so the
    very large business account is one row before it meets its signup; the
    set of segments comes from the joined rows and is exact.
    """
    completed = t.ride_requests.groupBy("user_id").agg(F.bool_or(F.col("dropoff_ts").isNotNull()).alias("_done"))
    d = t.app_downloads.select("app_download_key", "platform", "download_ts")
    s = t.signups.select("session_id", "user_id", "age_range")
    j = d.join(s, d.app_download_key == s.session_id, "left").join(completed, "user_id", "left")
    return j.groupBy("platform", "age_range", cohort_date("download_ts").alias("download_date")).agg(
        _approx_users("app_download_key", rsd).alias("approx_downloads"),
        _approx_users(F.when(F.col("_done"), F.col("user_id")), rsd).alias("approx_completed_users"),
    )


def approx_wait_quantiles(t: Tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile acceptance wait per request hour; rides is exact."""
    waits = analytics.acceptance_waits(t)
    out = waits.groupBy("request_hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("rides"),
        F.percentile_approx("wait_us", [0.5, 0.9], accuracy).alias("_q"),
    )
    scale = F.lit(float(analytics.MICROS_PER_SECOND))
    return out.select(
        "request_hour", "rides",
        (F.col("_q")[0] / scale).alias("median_wait_s"),
        (F.col("_q")[1] / scale).alias("p90_wait_s"),
    )


SAMPLED_STEPS = [
    (1, "ride requests", "request_ts"), (2, "ride accepted", "accept_ts"),
    (3, "ride pickup", "pickup_ts"), (4, "ride dropoff", "dropoff_ts"),
]
HASH_SPACE = 1 << 62


def keep_key(key: str, fraction: float, seed: int) -> Column:
    """True for a pseudo-random ``fraction`` of key values, the same for every row of a key.

    A seeded 64-bit hash of the key is mapped to a uniform number in [0, 1);
    each key is kept independently with probability ``fraction``.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(HASH_SPACE)).cast("double") / F.lit(float(HASH_SPACE))
    return u < F.lit(fraction)


def sampled_ride_funnel(t: Tables, fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    """Ride funnel steps 1-4 estimated from a Bernoulli sample of rides, scaled by 1/fraction.

    Every row of a sampled ride is kept, so a ride's milestones from its other
    rows still count. The filter runs inside the scan's stage; only sampled
    rides are shuffled to be counted distinctly.
    """
    seed = random.randrange(1 << 31) if seed is None else seed
    rides = t.ride_requests.where(keep_key("ride_id", fraction, seed))
    per_ride = rides.groupBy("ride_id").agg(
        *[F.bool_or(F.col(c).isNotNull()).alias(f"_r{step}") for step, _, c in SAMPLED_STEPS]
    )
    counts = per_ride.agg(*[F.count_if(f"_r{step}").alias(f"s{step}") for step, _, _ in SAMPLED_STEPS])
    rows = F.array(*[
        F.struct(F.lit(step).alias("funnel_step"), F.lit(name).alias("step_name"), F.col(f"s{step}").alias("_n"))
        for step, name, _ in SAMPLED_STEPS
    ])
    out = counts.select(F.inline(rows))
    return out.select(
        "funnel_step", "step_name", F.round(F.col("_n") / F.lit(fraction)).cast("bigint").alias("estimated_rides")
    ).orderBy("funnel_step")


def heavy_hitter_users(t: Tables, min_share: float = 0.01) -> DataFrame:
    """Accounts whose distinct rides are at least ``min_share`` of all distinct rides.

    Distinct (user, ride) pairs are shuffled on both columns, so no task holds
    all rides of the very account this report looks for; the per-user count
    that follows is combined map-side. The count is exact.
    """
    pairs = t.ride_requests.select("user_id", "ride_id").distinct()
    per_user = pairs.groupBy("user_id").agg(F.count(F.lit(1)).cast("bigint").alias("approx_rides"))
    total = t.ride_requests.agg(F.count_distinct("ride_id").alias("_total"))
    out = with_scalars(per_user, total)
    return out.where(F.col("approx_rides") >= F.col("_total") * F.lit(min_share)).select("user_id", "approx_rides")



# Reference SQL (DuckDB) for the heavy accounts at the default 1% share.
HEAVY_HITTER_USERS_SQL = """
WITH u AS (SELECT user_id, COUNT(DISTINCT ride_id)::BIGINT AS approx_rides FROM ride_requests GROUP BY user_id)
SELECT * FROM u WHERE approx_rides >= (SELECT COUNT(DISTINCT ride_id) FROM ride_requests) * 0.01
"""
