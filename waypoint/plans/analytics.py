"""Operational analytics over the journey: acquisition, demand, waits, payments, riders.

These answer the questions the funnel feeds raise: when demand peaks, how
long riders wait, which installs convert, how payments end, who spends and
rides most. Each is expressed with joins, grouped aggregations and small
windows; per-ride and per-user facts are aggregated before they meet another
table, and top-k reports use Spark's per-partition top-k before ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypoint.functions.columns import (
    APPROVED,
    approved,
    hour_of_day,
    location_zone,
    micros_between,
    ride_status,
    safe_percent,
    weekday_iso,
)
from waypoint.operators import journey as J
from waypoint.operators.current import current_rides
from waypoint.operators.quantiles import exact_quantiles
from waypoint.plans import quality, reports
from waypoint.sources.tables import Tables

DECLINED = "Declined"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def top_with_ties(df: DataFrame, value: str, k: int, rank_col: str, by: list[str] | None = None) -> DataFrame:
    """Rows whose rank by descending ``value`` is at most ``k``, ties included.

    Rank is 1 + the number of rows with a greater value. Globally, the k-th
    largest value comes from Spark's per-partition top-k and only rows at or
    above it are ranked, so no single task sorts the whole input. With
    ``by``, ranks are per group (meant for a few small groups).
    """
    if by:
        w = Window.partitionBy(*by).orderBy(F.desc(value))
        return df.withColumn(rank_col, F.rank().over(w).cast("int")).where(F.col(rank_col) <= k)
    kth = df.where(F.col(value).isNotNull()).orderBy(F.desc(value)).limit(k).agg(F.min(value).alias("_kth"))
    kept = df.join(F.broadcast(kth), F.col(value) >= F.col("_kth")).drop("_kth")
    return kept.withColumn(rank_col, F.rank().over(Window.orderBy(F.desc(value))).cast("int")).where(
        F.col(rank_col) <= k
    )


def strict_user_funnel(t: Tables) -> DataFrame:
    """Sequential user funnel per install: a stage counts only if every earlier stage was reached.

    Stages past signup need some ride of some user linked to the install,
    not necessarily the same ride.
    """
    users = J.user_summary(t).select("user_id", "requested", "accepted", "dropped_off", "paid", "reviewed")
    links = t.signups.select("session_id", "user_id").where(F.col("session_id").isNotNull()).distinct()
    linked = links.join(users, "user_id", "left").groupBy("session_id").agg(
        *[F.bool_or(F.coalesce(c, F.lit(False))).alias(c) for c in ("requested", "accepted", "dropped_off", "paid", "reviewed")]
    ).withColumn("signed_up", F.lit(True))
    keys = t.app_downloads.select("app_download_key").distinct()
    flags = keys.join(linked, keys.app_download_key == linked.session_id, "left")
    order = ["signed_up", "requested", "accepted", "dropped_off", "paid", "reviewed"]
    reached = [F.lit(True)]
    for c in order:
        reached.append(reached[-1] & F.coalesce(F.col(c), F.lit(False)))
    totals = flags.agg(*[F.count_if(r).alias(f"s{i}") for i, r in enumerate(reached)])
    names = ["download", "signup", "ride_requested", "ride_accepted", "ride_completed", "payment", "review"]
    rows = [F.struct(F.lit(i).cast("int").alias("funnel_step"), F.lit(n).alias("funnel_name"),
                     F.col(f"s{i}").cast("bigint").alias("users")) for i, n in enumerate(names)]
    long = totals.select(F.inline(F.array(*rows)))
    prev = F.lag("users").over(Window.orderBy("funnel_step"))
    return long.withColumn("percent_of_previous", safe_percent(F.col("users"), prev))


def daily_signup_conversion(t: Tables) -> DataFrame:
    """Installs, signed-up installs and installs leading to a rider, per install date."""
    links = t.signups.select("session_id", "user_id").where(F.col("session_id").isNotNull())
    riders = t.ride_requests.select("user_id").distinct().withColumn("_rider", F.lit(True))
    per_key = links.join(riders, "user_id", "left").groupBy("session_id").agg(
        F.bool_or(F.coalesce("_rider", F.lit(False))).alias("_rider")
    )
    keys = t.app_downloads.where(F.col("download_ts").isNotNull()).select(
        "app_download_key", F.to_date("download_ts").alias("download_date")
    ).distinct()
    flagged = keys.join(per_key, keys.app_download_key == per_key.session_id, "left")
    out = flagged.groupBy("download_date").agg(
        F.count(F.lit(1)).alias("downloads"),
        F.count("session_id").alias("signed_up"),
        F.count_if(F.coalesce("_rider", F.lit(False))).alias("riders"),
    )
    return out.select(
        "download_date", *[F.col(c).cast("bigint").alias(c) for c in ("downloads", "signed_up", "riders")],
        safe_percent(F.col("signed_up"), F.col("downloads")).alias("signup_rate"),
    )


def platform_age_conversion(t: Tables) -> DataFrame:
    """Share of installs leading to a completed ride, per platform and signup age range."""
    segs = J.download_segments(t)
    done = J.user_summary(t).where("dropped_off").select(F.col("user_id").alias("_done_user"))
    joined = segs.join(done, segs.signup_user_id == done._done_user, "left")
    out = joined.groupBy("platform", "age_range").agg(
        F.count_distinct("app_download_key").alias("downloads"),
        F.count_distinct("_done_user").alias("completed_riders"),
    )
    return out.select(
        "platform", "age_range", F.col("downloads").cast("bigint"), F.col("completed_riders").cast("bigint"),
        safe_percent(F.col("completed_riders"), F.col("downloads")).alias("conversion_pct"),
    )


def _requested_rides(t: Tables) -> DataFrame:
    return t.ride_requests.where(F.col("request_ts").isNotNull())


def hourly_demand_by_weekday(t: Tables) -> DataFrame:
    """Distinct rides requested per ISO weekday and hour of day, with share of the week."""
    slots = _requested_rides(t).select(
        weekday_iso("request_ts").alias("weekday"), hour_of_day("request_ts").alias("request_hour"), "ride_id"
    ).distinct()
    per_slot = slots.groupBy("weekday", "request_hour").agg(F.count(F.lit(1)).cast("bigint").alias("requests"))
    return per_slot.withColumn(
        "share_of_week", safe_percent(F.col("requests"), F.sum("requests").over(Window.partitionBy()))
    )


def ride_platforms(t: Tables) -> DataFrame:
    """Distinct (ride_id, request_hour, platform): the platform of each install its rider signed up from.

    A ride whose user matches no signup with a landed install gets a null
    platform. The rider side is joined on user_id as the streamed side, so
    adaptive execution can split the one very large account.
    """
    rides = _requested_rides(t).select("ride_id", "user_id", hour_of_day("request_ts").alias("request_hour")).distinct()
    s = t.signups.select(F.col("user_id").alias("_uid"), "session_id").where(F.col("session_id").isNotNull())
    d = t.app_downloads.select("app_download_key", "platform")
    user_platforms = s.join(d, s.session_id == d.app_download_key).select("_uid", "platform").distinct()
    joined = rides.join(user_platforms, rides.user_id == user_platforms._uid, "left")
    return joined.select("ride_id", "request_hour", "platform").distinct()


def peak_hours_by_platform(t: Tables) -> DataFrame:
    """The three busiest request hours per platform, ties included."""
    per_hour = ride_platforms(t).groupBy("platform", "request_hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests")
    )
    return top_with_ties(per_hour, "requests", 3, "hour_rank", by=["platform"])


def acceptance_waits(t: Tables) -> DataFrame:
    """Distinct (ride, request, accept) with both times set and accept not before request, wait in micros."""
    units = t.ride_requests.where(
        F.col("request_ts").isNotNull() & F.col("accept_ts").isNotNull() & (F.col("accept_ts") >= F.col("request_ts"))
    ).select("ride_id", "request_ts", "accept_ts").distinct()
    return units.select(
        hour_of_day("request_ts").alias("request_hour"),
        micros_between("request_ts", "accept_ts").alias("wait_us"),
    )


def wait_time_by_hour(t: Tables) -> DataFrame:
    """Mean, median and 90th percentile acceptance wait per request hour, exact."""
    waits = acceptance_waits(t)
    stats = waits.groupBy("request_hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("rides"),
        (F.avg("wait_us") / F.lit(float(MICROS_PER_SECOND))).alias("mean_wait_s"),
    )
    q = exact_quantiles(waits, ["request_hour"], "wait_us", {"median": 50, "p90": 90}, MICROS_PER_SECOND)
    out = stats.join(q, "request_hour")
    return out.select(
        "request_hour", "rides", "mean_wait_s",
        (F.col("median") / F.lit(float(MICROS_PER_SECOND))).alias("median_wait_s"),
        (F.col("p90") / F.lit(float(MICROS_PER_SECOND))).alias("p90_wait_s"),
    )


def cancellation_rate_by_hour(t: Tables) -> DataFrame:
    """Share of requested rides cancelled, and cancelled before acceptance, per request hour."""
    per_ride = _requested_rides(t).groupBy(hour_of_day("request_ts").alias("request_hour"), "ride_id").agg(
        F.bool_or(F.col("cancel_ts").isNotNull()).alias("_c"),
        F.bool_or(F.col("cancel_ts").isNotNull() & F.col("accept_ts").isNull()).alias("_cu"),
    )
    out = per_ride.groupBy("request_hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("requested"),
        F.count_if("_c").cast("bigint").alias("cancelled"),
        F.count_if("_cu").cast("bigint").alias("cancelled_unaccepted"),
    )
    return out.withColumn("cancel_rate", safe_percent(F.col("cancelled"), F.col("requested")))


def driver_summary(t: Tables) -> DataFrame:
    """Per driver: rides accepted and completed, distinct reviews and mean rating."""
    per_ride = t.ride_requests.where(F.col("driver_id").isNotNull()).groupBy("driver_id", "ride_id").agg(
        F.bool_or(F.col("accept_ts").isNotNull()).alias("_a"),
        F.bool_or(F.col("dropoff_ts").isNotNull()).alias("_d"),
    )
    rides = per_ride.groupBy("driver_id").agg(
        F.count_if("_a").cast("bigint").alias("rides_accepted"),
        F.count_if("_d").cast("bigint").alias("rides_completed"),
    )
    reviews = t.reviews.distinct().groupBy("driver_id").agg(
        F.count_distinct("review_id").cast("bigint").alias("reviews"), F.avg("rating").alias("avg_rating")
    )
    out = rides.join(reviews, "driver_id", "left")
    return out.select(
        "driver_id", "rides_accepted", "rides_completed",
        F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"), "avg_rating",
    )


def revenue_by_day(t: Tables) -> DataFrame:
    """Approved revenue and approved and declined charge counts per calendar day, repeats once."""
    tx = t.transactions.distinct()
    ok = approved()
    out = tx.groupBy(F.to_date("transaction_ts").alias("transaction_date")).agg(
        F.count_if(F.coalesce(ok, F.lit(False))).cast("bigint").alias("approved_transactions"),
        F.sum(F.when(ok, F.col("purchase_amount_usd"))).alias("approved_usd"),
        F.count_if(F.coalesce(F.col("charge_status") == F.lit(DECLINED), F.lit(False))).cast("bigint").alias(
            "declined_transactions"
        ),
    )
    return out.where(F.col("transaction_date").isNotNull())


PAYMENT_OUTCOMES = ["approved_clean", "approved_after_decline", "declined_only", "other"]


def payment_retry_outcomes(t: Tables) -> DataFrame:
    """How charged rides end: approved at once, approved after a decline, declined only, or neither."""
    per_ride = t.transactions.groupBy("ride_id").agg(
        F.bool_or(F.coalesce(approved(), F.lit(False))).alias("_a"),
        F.bool_or(F.coalesce(F.col("charge_status") == F.lit(DECLINED), F.lit(False))).alias("_d"),
    )
    a, d = F.col("_a"), F.col("_d")
    totals = per_ride.agg(
        F.count_if(a & ~d).alias("approved_clean"),
        F.count_if(a & d).alias("approved_after_decline"),
        F.count_if(~a & d).alias("declined_only"),
        F.count_if(~a & ~d).alias("other"),
        F.count(F.lit(1)).alias("_all"),
    )
    rows = [F.struct(F.lit(o).alias("outcome"), F.col(o).cast("bigint").alias("rides"),
                     safe_percent(F.col(o), F.col("_all")).alias("share_pct")) for o in PAYMENT_OUTCOMES]
    return totals.select(F.inline(F.array(*rows)))


def time_to_first_ride_by_platform(t: Tables) -> DataFrame:
    """Days from install to the first ride request of any linked user: median and 90th percentile per platform."""
    first = t.ride_requests.where(F.col("request_ts").isNotNull()).groupBy("user_id").agg(
        F.min("request_ts").alias("_first")
    )
    links = t.signups.select("session_id", "user_id").where(F.col("session_id").isNotNull()).distinct()
    per_key = links.join(first, "user_id").groupBy("session_id").agg(F.min("_first").alias("_first"))
    units = t.app_downloads.where(F.col("download_ts").isNotNull()).select(
        "app_download_key", "platform", "download_ts"
    ).distinct()
    joined = units.join(per_key, units.app_download_key == per_key.session_id)
    delays = joined.select("platform", micros_between("download_ts", "_first").alias("delay_us"))
    counts = delays.groupBy("platform").agg(F.count(F.lit(1)).cast("bigint").alias("riders"))
    q = exact_quantiles(delays, ["platform"], "delay_us", {"median": 50, "p90": 90}, 60 * MICROS_PER_SECOND)
    out = counts.join(q, counts.platform.eqNullSafe(q.platform)).select(counts.platform, "riders", "median", "p90")
    return out.select(
        "platform", "riders",
        (F.col("median") / F.lit(float(MICROS_PER_DAY))).alias("median_days"),
        (F.col("p90") / F.lit(float(MICROS_PER_DAY))).alias("p90_days"),
    )


def monthly_rider_retention(t: Tables) -> DataFrame:
    """Riders active each month after the month of their first completed ride, per cohort."""
    active = t.ride_requests.where(F.col("dropoff_ts").isNotNull()).select(
        "user_id", F.trunc(F.to_date("dropoff_ts"), "month").alias("month")
    ).distinct()
    cohorts = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    joined = active.join(cohorts, "user_id").select(
        "cohort_month", "user_id", F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    per_month = joined.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).cast("bigint").alias("active_users"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("bigint").alias("cohort_users"))
    out = per_month.join(sizes, "cohort_month")
    return out.select(
        "cohort_month", "months_since", "active_users", "cohort_users",
        safe_percent(F.col("active_users"), F.col("cohort_users")).alias("retention_pct"),
    )


def top_spenders(t: Tables) -> DataFrame:
    """The hundred riders with the highest approved spend, ties included."""
    spend = t.transactions.where(approved() & F.col("purchase_amount_usd").isNotNull()).distinct()
    owners = t.ride_requests.select("ride_id", "user_id").distinct()
    # Decimal sums do not depend on the order of rows, so the ranking sees the same values as its threshold.
    joined = spend.select("ride_id", F.col("purchase_amount_usd").cast("decimal(18,4)").alias("purchase_amount_usd")).join(owners, "ride_id")
    per_user = joined.groupBy("user_id").agg(
        F.sum("purchase_amount_usd").cast("double").alias("approved_usd"), F.count_distinct("ride_id").cast("bigint").alias("rides_paid")
    )
    return top_with_ties(per_user, "approved_usd", 100, "spend_rank")


def top_routes(t: Tables) -> DataFrame:
    """The twenty most frequent pickup-to-dropoff zone pairs, ties included."""
    zoned = t.ride_requests.select(
        "ride_id", location_zone("pickup_location").alias("pickup_zone"),
        location_zone("dropoff_location").alias("dropoff_zone"),
    ).where(F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull()).distinct()
    pairs = zoned.groupBy("pickup_zone", "dropoff_zone").agg(F.count(F.lit(1)).cast("bigint").alias("rides"))
    return top_with_ties(pairs, "rides", 20, "route_rank")


def zone_hour_supply(t: Tables) -> DataFrame:
    """Demand against answered supply per pickup zone and hour of day, the inputs of a surge table.

    Each ride counts once, from its current row, when its pickup location
    parses and it has a request time. ``unanswered`` rides were never
    accepted; ``demand_ratio`` is requests per accepted ride, null when no
    ride in the cell was accepted. The current rows are chosen by a grouped
    max on ride_id, so the business account's rides spread over all tasks.
    """
    rides = current_rides(t.ride_requests).where(F.col("request_ts").isNotNull()).select(
        location_zone("pickup_location").alias("pickup_zone"), hour_of_day("request_ts").alias("request_hour"),
        F.col("accept_ts").isNotNull().alias("_accepted"),
    ).where(F.col("pickup_zone").isNotNull())
    cells = rides.groupBy("pickup_zone", "request_hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"), F.count_if("_accepted").cast("bigint").alias("accepted"),
    )
    return cells.select(
        "pickup_zone", "request_hour", "requests", "accepted",
        (F.col("requests") - F.col("accepted")).alias("unanswered"),
        safe_percent(F.col("accepted"), F.col("requests")).alias("acceptance_rate"),
        F.try_divide(F.col("requests").cast("double"), F.col("accepted").cast("double")).alias("demand_ratio"),
    )


def driver_supply_by_hour(t: Tables) -> DataFrame:
    """Drivers who accepted rides, accepted rides and rides per active driver, per request hour.

    Each ride counts once, from its current row, when it has a request time
    and was accepted by a known driver. Drivers are counted distinctly per
    hour of day over the whole period.
    """
    rides = current_rides(t.ride_requests).where(
        F.col("request_ts").isNotNull() & F.col("accept_ts").isNotNull() & F.col("driver_id").isNotNull()
    ).select(hour_of_day("request_ts").alias("request_hour"), "driver_id")
    per_driver = rides.groupBy("request_hour", "driver_id").agg(F.count(F.lit(1)).alias("_n"))
    out = per_driver.groupBy("request_hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("active_drivers"), F.sum("_n").cast("bigint").alias("accepted_rides")
    )
    return out.withColumn(
        "rides_per_driver", F.try_divide(F.col("accepted_rides").cast("double"), F.col("active_drivers").cast("double"))
    )


def review_ratings_by_segment(t: Tables) -> DataFrame:
    """Reviews, mean rating and share of one- and two-star ratings per reviewer platform and age range.

    Each review_id counts once. The reviewer's segment comes from their
    signup and its install, both reduced to one row per key before the join;
    reviews by unknown users fall in the null segment. A null rating counts
    as a review but not as a rating.
    """
    reviews = t.reviews.groupBy("review_id").agg(F.min("user_id").alias("user_id"), F.min("rating").alias("rating"))
    users = t.signups.groupBy("user_id").agg(F.min("session_id").alias("session_id"), F.min("age_range").alias("age_range"))
    installs = t.app_downloads.groupBy("app_download_key").agg(F.min("platform").alias("platform"))
    seg = users.join(installs, users.session_id == installs.app_download_key, "left").select("user_id", "platform", "age_range")
    rated = reviews.join(seg, "user_id", "left")
    out = rated.groupBy("platform", "age_range").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.count("rating").cast("bigint").alias("rated_reviews"),
        F.avg("rating").alias("mean_rating"),
        F.count_if(F.col("rating") <= 2).cast("bigint").alias("_low"),
    )
    return out.select(
        "platform", "age_range", "reviews", "rated_reviews", "mean_rating",
        safe_percent(F.col("_low"), F.col("rated_reviews")).alias("low_rating_share"),
    )


WEEK_STEPS = ["downloads", "signups", "ride_requested", "ride_accepted", "ride_completed", "payment", "review"]


def weekly_funnel_trend(t: Tables) -> DataFrame:
    """The segmented user funnel with the install week (its Monday) as the only segment."""
    ts = F.col("download_ts")
    week = F.date_sub(F.to_date(ts), weekday_iso(ts) - 1)
    wide = reports.segment_totals(t, {"download_week": week}).where(F.col("download_week").isNotNull())
    rows = [F.struct(F.lit(i).cast("int").alias("funnel_step"), F.lit(n).alias("funnel_name"),
                     F.col(c).cast("bigint").alias("users")) for i, (n, c) in enumerate(zip(WEEK_STEPS, reports.SEGMENT_USER_COLS))]
    long = wide.select("download_week", F.inline(F.array(*rows)))
    top = F.first("users").over(Window.partitionBy("download_week").orderBy("funnel_step"))
    return long.withColumn("percent_of_top", safe_percent(F.col("users"), top))


def ride_status_by_day(t: Tables) -> DataFrame:
    """Rides per request date and final status, from each ride's current row."""
    cur = current_rides(t.ride_requests).where(F.col("request_ts").isNotNull())
    return cur.groupBy(F.to_date("request_ts").alias("request_date"), ride_status().alias("status")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rides")
    )


def rides_per_user_histogram(t: Tables) -> DataFrame:
    """Riders by number of completed rides, with the share of completed rides each bucket holds."""
    per_ride = t.ride_requests.groupBy("user_id", "ride_id").agg(F.bool_or(F.col("dropoff_ts").isNotNull()).alias("_d"))
    per_user = per_ride.groupBy("user_id").agg(F.count_if("_d").cast("bigint").alias("completed_rides"))
    buckets = per_user.groupBy("completed_rides").agg(F.count(F.lit(1)).cast("bigint").alias("users"))
    held = F.col("completed_rides") * F.col("users")
    return buckets.withColumn("share_of_completed", safe_percent(held, F.sum(held).over(Window.partitionBy())))


# Reference SQL (DuckDB dialect) stating what each report returns.

STRICT_USER_FUNNEL_SQL = f"""
WITH linked AS (
    SELECT s.session_id, rr.ride_id, rr.request_ts, rr.accept_ts, rr.dropoff_ts FROM signups s
    LEFT JOIN ride_requests rr ON s.user_id = rr.user_id
), flags AS (
    SELECT ad.app_download_key,
        BOOL_OR(l.session_id IS NOT NULL) AS s1,
        COALESCE(BOOL_OR(l.request_ts IS NOT NULL), FALSE) AS f2,
        COALESCE(BOOL_OR(l.accept_ts IS NOT NULL), FALSE) AS f3,
        COALESCE(BOOL_OR(l.dropoff_ts IS NOT NULL), FALSE) AS f4,
        COALESCE(BOOL_OR(l.ride_id IN (SELECT ride_id FROM transactions WHERE charge_status = '{APPROVED}')), FALSE) AS f5,
        COALESCE(BOOL_OR(l.ride_id IN (SELECT ride_id FROM reviews)), FALSE) AS f6
    FROM (SELECT DISTINCT app_download_key FROM app_downloads) ad
    LEFT JOIN linked l ON l.session_id = ad.app_download_key
    GROUP BY ad.app_download_key
), c AS (
    SELECT COUNT(*) AS c0, COUNT(*) FILTER (WHERE s1) AS c1, COUNT(*) FILTER (WHERE s1 AND f2) AS c2,
        COUNT(*) FILTER (WHERE s1 AND f2 AND f3) AS c3, COUNT(*) FILTER (WHERE s1 AND f2 AND f3 AND f4) AS c4,
        COUNT(*) FILTER (WHERE s1 AND f2 AND f3 AND f4 AND f5) AS c5,
        COUNT(*) FILTER (WHERE s1 AND f2 AND f3 AND f4 AND f5 AND f6) AS c6 FROM flags
), s AS (
    SELECT 0 AS funnel_step, 'download' AS funnel_name, c0 AS users FROM c
    UNION ALL SELECT 1, 'signup', c1 FROM c UNION ALL SELECT 2, 'ride_requested', c2 FROM c
    UNION ALL SELECT 3, 'ride_accepted', c3 FROM c UNION ALL SELECT 4, 'ride_completed', c4 FROM c
    UNION ALL SELECT 5, 'payment', c5 FROM c UNION ALL SELECT 6, 'review', c6 FROM c
)
SELECT funnel_step::INTEGER AS funnel_step, funnel_name, users::BIGINT AS users,
    users::DOUBLE / NULLIF(LAG(users) OVER (ORDER BY funnel_step), 0) * 100 AS percent_of_previous FROM s
"""

DAILY_SIGNUP_CONVERSION_SQL = """
WITH k AS (SELECT DISTINCT app_download_key, download_ts::DATE AS download_date FROM app_downloads WHERE download_ts IS NOT NULL)
SELECT download_date, COUNT(*)::BIGINT AS downloads,
    COUNT(*) FILTER (WHERE app_download_key IN (SELECT session_id FROM signups WHERE session_id IS NOT NULL))::BIGINT AS signed_up,
    COUNT(*) FILTER (WHERE app_download_key IN (SELECT s.session_id FROM signups s JOIN ride_requests rr ON s.user_id = rr.user_id WHERE s.session_id IS NOT NULL))::BIGINT AS riders,
    COUNT(*) FILTER (WHERE app_download_key IN (SELECT session_id FROM signups WHERE session_id IS NOT NULL))::DOUBLE / COUNT(*) * 100 AS signup_rate
FROM k GROUP BY download_date
"""

HOURLY_DEMAND_BY_WEEKDAY_SQL = """
WITH c AS (SELECT ISODOW(request_ts)::INTEGER AS weekday, HOUR(request_ts)::INTEGER AS request_hour,
    COUNT(DISTINCT ride_id)::BIGINT AS requests FROM ride_requests WHERE request_ts IS NOT NULL GROUP BY 1, 2)
SELECT *, requests::DOUBLE / SUM(requests) OVER () * 100 AS share_of_week FROM c
"""

PEAK_HOURS_BY_PLATFORM_SQL = """
WITH up AS (SELECT DISTINCT s.user_id, ad.platform FROM signups s JOIN app_downloads ad ON s.session_id = ad.app_download_key),
rp AS (SELECT DISTINCT rr.ride_id, HOUR(rr.request_ts)::INTEGER AS request_hour, up.platform
    FROM ride_requests rr LEFT JOIN up ON rr.user_id = up.user_id WHERE rr.request_ts IS NOT NULL),
c AS (SELECT platform, request_hour, COUNT(*)::BIGINT AS requests FROM rp GROUP BY ALL)
SELECT * FROM (SELECT *, RANK() OVER (PARTITION BY platform ORDER BY requests DESC)::INTEGER AS hour_rank FROM c)
WHERE hour_rank <= 3
"""

WAIT_TIME_BY_HOUR_SQL = """
WITH u AS (SELECT DISTINCT ride_id, request_ts, accept_ts FROM ride_requests
    WHERE request_ts IS NOT NULL AND accept_ts IS NOT NULL AND accept_ts >= request_ts),
w AS (SELECT HOUR(request_ts)::INTEGER AS request_hour, (epoch_us(accept_ts) - epoch_us(request_ts))::DOUBLE / 1000000 AS wait FROM u)
SELECT request_hour, COUNT(*)::BIGINT AS rides, AVG(wait) AS mean_wait_s,
    QUANTILE_DISC(wait, 0.5) AS median_wait_s, QUANTILE_DISC(wait, 0.9) AS p90_wait_s
FROM w GROUP BY request_hour
"""

CANCELLATION_RATE_BY_HOUR_SQL = """
WITH r AS (SELECT HOUR(request_ts)::INTEGER AS request_hour, ride_id,
    BOOL_OR(cancel_ts IS NOT NULL) AS c, BOOL_OR(cancel_ts IS NOT NULL AND accept_ts IS NULL) AS cu
    FROM ride_requests WHERE request_ts IS NOT NULL GROUP BY 1, 2)
SELECT request_hour, COUNT(*)::BIGINT AS requested, COUNT(*) FILTER (WHERE c)::BIGINT AS cancelled,
    COUNT(*) FILTER (WHERE cu)::BIGINT AS cancelled_unaccepted,
    (COUNT(*) FILTER (WHERE c))::DOUBLE / COUNT(*) * 100 AS cancel_rate
FROM r GROUP BY request_hour
"""

DRIVER_SUMMARY_SQL = """
WITH d AS (SELECT driver_id, COUNT(DISTINCT CASE WHEN accept_ts IS NOT NULL THEN ride_id END)::BIGINT AS rides_accepted,
    COUNT(DISTINCT CASE WHEN dropoff_ts IS NOT NULL THEN ride_id END)::BIGINT AS rides_completed
    FROM ride_requests WHERE driver_id IS NOT NULL GROUP BY driver_id),
r AS (SELECT driver_id, COUNT(DISTINCT review_id) AS reviews, AVG(rating) AS avg_rating
    FROM (SELECT DISTINCT * FROM reviews) GROUP BY driver_id)
SELECT d.driver_id, rides_accepted, rides_completed, COALESCE(reviews, 0)::BIGINT AS reviews, avg_rating
FROM d LEFT JOIN r ON d.driver_id = r.driver_id
"""

REVENUE_BY_DAY_SQL = f"""
SELECT transaction_ts::DATE AS transaction_date,
    COUNT(*) FILTER (WHERE charge_status = '{APPROVED}')::BIGINT AS approved_transactions,
    SUM(purchase_amount_usd) FILTER (WHERE charge_status = '{APPROVED}') AS approved_usd,
    COUNT(*) FILTER (WHERE charge_status = '{DECLINED}')::BIGINT AS declined_transactions
FROM (SELECT DISTINCT * FROM transactions) WHERE transaction_ts IS NOT NULL GROUP BY 1
"""

PAYMENT_RETRY_OUTCOMES_SQL = f"""
WITH r AS (SELECT ride_id, COALESCE(BOOL_OR(charge_status = '{APPROVED}'), FALSE) AS a,
    COALESCE(BOOL_OR(charge_status = '{DECLINED}'), FALSE) AS d FROM transactions GROUP BY ride_id),
o AS (SELECT CASE WHEN a AND NOT d THEN 'approved_clean' WHEN a AND d THEN 'approved_after_decline'
    WHEN d THEN 'declined_only' ELSE 'other' END AS outcome FROM r),
names AS (SELECT * FROM (VALUES ('approved_clean'), ('approved_after_decline'), ('declined_only'), ('other')) v(outcome))
SELECT n.outcome, COUNT(o.outcome)::BIGINT AS rides,
    COUNT(o.outcome)::DOUBLE / NULLIF((SELECT COUNT(*) FROM r), 0) * 100 AS share_pct
FROM names n LEFT JOIN o ON n.outcome = o.outcome GROUP BY n.outcome
"""

TIME_TO_FIRST_RIDE_BY_PLATFORM_SQL = """
WITH f AS (SELECT s.session_id, MIN(rr.request_ts) AS first_ts FROM signups s JOIN ride_requests rr ON s.user_id = rr.user_id
    WHERE rr.request_ts IS NOT NULL GROUP BY s.session_id),
u AS (SELECT DISTINCT app_download_key, platform, download_ts FROM app_downloads WHERE download_ts IS NOT NULL),
d AS (SELECT u.platform, (epoch_us(f.first_ts) - epoch_us(u.download_ts))::DOUBLE / 86400000000 AS days
    FROM u JOIN f ON u.app_download_key = f.session_id)
SELECT platform, COUNT(*)::BIGINT AS riders, QUANTILE_DISC(days, 0.5) AS median_days, QUANTILE_DISC(days, 0.9) AS p90_days
FROM d GROUP BY platform
"""

MONTHLY_RIDER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, DATE_TRUNC('month', dropoff_ts)::DATE AS month FROM ride_requests WHERE dropoff_ts IS NOT NULL),
c AS (SELECT user_id, MIN(month) AS cohort_month FROM a GROUP BY user_id),
s AS (SELECT cohort_month, COUNT(*) AS cohort_users FROM c GROUP BY cohort_month)
SELECT c.cohort_month, DATEDIFF('month', c.cohort_month, a.month)::INTEGER AS months_since,
    COUNT(*)::BIGINT AS active_users, MIN(s.cohort_users)::BIGINT AS cohort_users,
    COUNT(*)::DOUBLE / MIN(s.cohort_users) * 100 AS retention_pct
FROM a JOIN c ON a.user_id = c.user_id JOIN s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2
"""

TOP_SPENDERS_SQL = f"""
WITH sp AS (SELECT DISTINCT * FROM transactions WHERE charge_status = '{APPROVED}' AND purchase_amount_usd IS NOT NULL),
o AS (SELECT DISTINCT ride_id, user_id FROM ride_requests),
u AS (SELECT o.user_id, SUM(sp.purchase_amount_usd) AS approved_usd, COUNT(DISTINCT sp.ride_id)::BIGINT AS rides_paid
    FROM sp JOIN o ON sp.ride_id = o.ride_id GROUP BY o.user_id)
SELECT * FROM (SELECT *, RANK() OVER (ORDER BY approved_usd DESC)::INTEGER AS spend_rank FROM u) WHERE spend_rank <= 100
"""

ZONE_SQL = """CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?,-?[0-9]+(\\.[0-9]+)?') THEN
    printf('%.2f', ROUND(split_part({c}, ',', 1)::DECIMAL(38,10), 2)) || ',' ||
    printf('%.2f', ROUND(split_part({c}, ',', 2)::DECIMAL(38,10), 2)) END"""

TOP_ROUTES_SQL = f"""
WITH z AS (SELECT DISTINCT ride_id, {ZONE_SQL.format(c='pickup_location')} AS pickup_zone,
    {ZONE_SQL.format(c='dropoff_location')} AS dropoff_zone FROM ride_requests),
p AS (SELECT pickup_zone, dropoff_zone, COUNT(*)::BIGINT AS rides FROM z
    WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL GROUP BY 1, 2)
SELECT * FROM (SELECT *, RANK() OVER (ORDER BY rides DESC)::INTEGER AS route_rank FROM p) WHERE route_rank <= 20
"""

WEEKLY_FUNNEL_TREND_SQL = f"""{reports.SEGMENT_MARKS},
weeks AS (SELECT date_trunc('week', download_date)::DATE AS week, list(DISTINCT (step, person)) FILTER (person IS NOT NULL) AS reached
    FROM marks WHERE download_date IS NOT NULL GROUP BY week),
sizes AS (SELECT week, step, len(list_filter(reached, lambda x: x[1] = step)) AS n FROM weeks, range(7) AS r(step))
SELECT week, step, {list(WEEK_STEPS)}[step + 1], n, 100 * (n / nullif(first(n ORDER BY step) OVER (PARTITION BY week), 0)) FROM sizes
"""

RIDE_STATUS_BY_DAY_SQL = """
SELECT request_ts::DATE AS request_date,
    CASE WHEN dropoff_ts IS NOT NULL THEN 'completed' WHEN cancel_ts IS NOT NULL THEN 'cancelled'
         WHEN pickup_ts IS NOT NULL THEN 'in_progress' WHEN accept_ts IS NOT NULL THEN 'accepted'
         ELSE 'unanswered' END AS status, COUNT(*)::BIGINT AS rides
FROM ({current}) WHERE request_ts IS NOT NULL GROUP BY 1, 2
""".format(current=quality.CURRENT_RIDES_SQL)

RIDES_PER_USER_HISTOGRAM_SQL = """
WITH u AS (SELECT user_id, COUNT(DISTINCT CASE WHEN dropoff_ts IS NOT NULL THEN ride_id END)::BIGINT AS completed_rides
    FROM ride_requests GROUP BY user_id),
b AS (SELECT completed_rides, COUNT(*)::BIGINT AS users FROM u GROUP BY 1)
SELECT *, (completed_rides * users)::DOUBLE / NULLIF(SUM(completed_rides * users) OVER (), 0) * 100 AS share_of_completed FROM b
"""

ZONE_HOUR_SUPPLY_SQL = f"""
WITH c AS ({quality.CURRENT_RIDES_SQL}),
z AS (SELECT {ZONE_SQL.format(c='pickup_location')} AS pickup_zone,
    EXTRACT(HOUR FROM request_ts)::INTEGER AS request_hour, accept_ts IS NOT NULL AS accepted
    FROM c WHERE request_ts IS NOT NULL)
SELECT pickup_zone, request_hour, COUNT(*)::BIGINT AS requests, COUNT(*) FILTER (WHERE accepted)::BIGINT AS accepted,
    (COUNT(*) - COUNT(*) FILTER (WHERE accepted))::BIGINT AS unanswered,
    COUNT(*) FILTER (WHERE accepted)::DOUBLE / COUNT(*) * 100 AS acceptance_rate,
    COUNT(*)::DOUBLE / NULLIF(COUNT(*) FILTER (WHERE accepted), 0) AS demand_ratio
FROM z WHERE pickup_zone IS NOT NULL GROUP BY 1, 2
"""

REVIEW_RATINGS_BY_SEGMENT_SQL = """
WITH r AS (SELECT review_id, MIN(user_id) AS user_id, MIN(rating) AS rating FROM reviews GROUP BY review_id),
u AS (SELECT user_id, MIN(session_id) AS session_id, MIN(age_range) AS age_range FROM signups GROUP BY user_id),
d AS (SELECT app_download_key, MIN(platform) AS platform FROM app_downloads GROUP BY app_download_key),
s AS (SELECT u.user_id, d.platform, u.age_range FROM u LEFT JOIN d ON u.session_id = d.app_download_key)
SELECT s.platform, s.age_range, COUNT(*)::BIGINT AS reviews, COUNT(r.rating)::BIGINT AS rated_reviews,
    AVG(r.rating)::DOUBLE AS mean_rating,
    COUNT(*) FILTER (WHERE r.rating <= 2)::DOUBLE / NULLIF(COUNT(r.rating), 0) * 100 AS low_rating_share
FROM r LEFT JOIN s ON r.user_id = s.user_id GROUP BY 1, 2
"""

DRIVER_SUPPLY_BY_HOUR_SQL = f"""
WITH c AS ({quality.CURRENT_RIDES_SQL})
SELECT EXTRACT(HOUR FROM request_ts)::INTEGER AS request_hour, COUNT(DISTINCT driver_id)::BIGINT AS active_drivers,
    COUNT(*)::BIGINT AS accepted_rides, COUNT(*)::DOUBLE / COUNT(DISTINCT driver_id) AS rides_per_driver
FROM c WHERE request_ts IS NOT NULL AND accept_ts IS NOT NULL AND driver_id IS NOT NULL GROUP BY 1
"""
