"""The funnel reports and dashboard feeds.

Each report keeps its own definition of a stage, because the feeds disagree
on purpose: the overview counts payments of any status, the segmented user
feed calls a ride completed when it was not cancelled, some feeds count rows
and others distinct keys. The docstrings state each definition.

Plans count from per-ride and per-user facts (``waypoint.operators.journey``)
rather than from the row-by-row journey, so the largest table is shuffled on
ride_id and reduced before any join on the user key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypoint.functions.columns import (
    approved,
    cohort_date,
    day_start,
    fill_unknown,
    hour_of_day,
    stage_keys,
)
from waypoint.operators import journey as J
from waypoint.operators.joins import outer_join_routed
from waypoint.operators.rates import with_percent_rates, with_rounded_rates
from waypoint.operators.stages import (
    Measure,
    Stage,
    append_stages,
    count_entities,
    count_rows,
    merge_totals,
    order_by_segment,
    stage_counts,
    unpivot_stages,
)
from waypoint.sources.tables import Tables


def _reachable_users(t: Tables) -> DataFrame:
    """Distinct signups.user_id whose session_id is some download key."""
    keys = t.app_downloads.select("app_download_key").distinct()
    s = t.signups.select("user_id", "session_id")
    return s.join(keys, s.session_id == keys.app_download_key, "left_semi").select("user_id").distinct()


OVERVIEW_STEPS = [
    (0, "download"), (1, "signup"), (2, "ride_requested"), (3, "ride_accepted"),
    (4, "ride_completed"), (5, "payment"), (6, "review"),
]


def funnel_overview(t: Tables) -> DataFrame:
    """Seven-stage user funnel over the download-rooted journey.

    Journey: downloads, their signups, those users' rides and the reviews of
    those rides. Stages count distinct users: installs, signed-up users,
    riders, riders with an accepted ride, with a dropped-off ride, with a
    charge of any status on any ride, and reviewers. Rows not reachable from
    a download never count.
    """
    reach = _reachable_users(t)
    downloads = t.app_downloads.agg(F.count_distinct("app_download_key").alias("s0"))
    signed = reach.agg(F.count(F.lit(1)).alias("s1"))
    riders = J.user_summary(t).join(reach, "user_id", "left_semi").agg(
        F.count(F.lit(1)).alias("s2"),
        F.count_if("accepted").alias("s3"),
        F.count_if("dropped_off").alias("s4"),
        F.count_if("charged").alias("s5"),
    )
    pairs = J.reviewer_pairs(t)
    reviewers = pairs.join(reach, pairs.ride_user_id == reach.user_id, "left_semi").agg(
        F.count_distinct("reviewer_id").alias("s6")
    )
    totals = merge_totals(downloads, signed, riders, reviewers)
    stages = [Stage(step, name, {"total_users": Measure()}) for step, name in OVERVIEW_STEPS]
    wide = totals.select(*[F.col(f"s{s.step}").alias(f"s{s.step}_total_users") for s in stages])
    out = with_percent_rates(unpivot_stages(wide, stages), "total_users")
    return out.select("funnel_step", "funnel_name", "total_users", "percent_of_previous", "percent_of_top").orderBy(
        "funnel_step"
    )


DROPOFF_STEPS = [
    (1, "app downloads"), (2, "signups"), (3, "ride requests"), (4, "ride accepted"),
    (5, "ride completed"), (6, "payment completed"), (7, "reviews"),
]


def user_funnel_dropoff(t: Tables) -> DataFrame:
    """Seven-stage user funnel counted table by table, rates as two-decimal fractions.

    Steps 1-2 count stored rows of downloads and signups (repeats included);
    3-5 distinct riders, with an accepted and with a dropped-off ride; 6
    riders of rides with an exactly 'Approved' charge; 7 distinct reviewers
    over all reviews. ``drop_off`` is the previous step's count, not the
    number lost; the rates are rounded half away from zero from the exact
    ratio, each on its own.
    """
    downloads = t.app_downloads.agg(F.count(F.lit(1)).alias("s1"))
    signups = t.signups.agg(F.count(F.lit(1)).alias("s2"))
    riders = J.user_summary(t).agg(
        F.count(F.lit(1)).alias("s3"),
        F.count_if("accepted").alias("s4"),
        F.count_if("dropped_off").alias("s5"),
        F.count_if("paid").alias("s6"),
    )
    reviewers = t.reviews.agg(F.count_distinct("user_id").alias("s7"))
    totals = merge_totals(downloads, signups, riders, reviewers)
    stages = [Stage(step, name, {"user_count": Measure()}) for step, name in DROPOFF_STEPS]
    wide = totals.select(*[F.col(f"s{s.step}").alias(f"s{s.step}_user_count") for s in stages])
    long = unpivot_stages(wide, stages, name_col="step_name")
    out = with_rounded_rates(long, "user_count")
    return out.select(
        "funnel_step", "step_name", "user_count", "drop_off", "drop_off_rate", "conversion_rate"
    ).orderBy("funnel_step")


RIDE_DROPOFF_STEPS = [
    (1, "ride requests"), (2, "ride accepted"), (3, "ride pickup"), (4, "ride dropoff"),
    (5, "ride payment completed"), (6, "ride reviews"),
]


def ride_funnel_dropoff(t: Tables) -> DataFrame:
    """Six-stage ride funnel, rates as whole percents.

    Steps 1-4 count distinct rides whose request, accept, pickup or dropoff
    time is set on some row; 5 rides with an exactly 'Approved' charge; 6
    distinct reviewed ride ids over all reviews, including rides missing from
    ride_requests. Each rate is rounded to two decimals before scaling, so
    the two may sum to 99 or 101.
    """
    rides = J.ride_flags(t).agg(
        F.count_if("requested").alias("s1"),
        F.count_if("accepted").alias("s2"),
        F.count_if("picked_up").alias("s3"),
        F.count_if("dropped_off").alias("s4"),
        F.count_if("paid").alias("s5"),
    )
    reviewed = t.reviews.agg(F.count_distinct("ride_id").alias("s6"))
    totals = merge_totals(rides, reviewed)
    stages = [Stage(step, name, {"ride_count": Measure()}) for step, name in RIDE_DROPOFF_STEPS]
    wide = totals.select(*[F.col(f"s{s.step}").alias(f"s{s.step}_ride_count") for s in stages])
    long = unpivot_stages(wide, stages, name_col="step_name")
    out = with_rounded_rates(
        long, "ride_count", percent=True,
        drop_col="drop_off_rate_percentage", conv_col="conversion_rate_percentage",
    )
    return out.select(
        "funnel_step", "step_name", "ride_count", "drop_off", "drop_off_rate_percentage",
        "conversion_rate_percentage",
    ).orderBy("funnel_step")


def general_funnel(t: Tables) -> DataFrame:
    """User and ride counts side by side per stage, each stage from its own table.

    A stage whose input has no rows is absent; one with rows but only null
    keys shows 0. Payment counts approved charges looked up to their rides:
    users of matched rides, and matched rides of charges that have an id.
    """
    d = t.app_downloads.agg(count_entities("app_download_key").alias("u0"), count_rows().alias("n0"))
    s = t.signups.agg(count_entities("user_id").alias("u1"), count_rows().alias("n1"))
    users = J.user_summary(t).agg(
        F.count_if("requested").alias("u2"),
        F.count_if("accepted").alias("u3"),
        F.count_if("dropped_off").alias("u4"),
        F.count_if("paid").alias("u5"),
    )
    rides = J.ride_flags(t).agg(
        F.count_if("requested").alias("r2"),
        F.count_if("accepted").alias("r3"),
        F.count_if("dropped_off").alias("r4"),
        F.count_if("paid_with_id").alias("r5"),
    )
    charges = J.charges_by_ride(t).agg(F.sum("approved_rows").alias("n5"))
    rv = t.reviews.agg(
        count_entities("user_id").alias("u6"), count_entities("ride_id").alias("r6"), count_rows().alias("n6"),
    )
    tot = merge_totals(d, s, users, rides, charges, rv)
    # Steps 2 to 4 are stages of ride rows, so they exist as soon as a ride reached them.
    wide = tot.select(*[F.col(f"u{i}").alias(f"s{i}_user_count") for i, _ in OVERVIEW_STEPS], *[F.col(f"r{i}").alias(f"s{i}_ride_count") for i in range(2, 7)],
                      *[F.coalesce(f"r{i}" if 2 <= i <= 4 else f"n{i}", F.lit(0)).alias(f"s{i}__rows") for i, _ in OVERVIEW_STEPS])
    stages = [Stage(i, name, {"user_count": Measure(), "ride_count": Measure() if i >= 2 else None}) for i, name in OVERVIEW_STEPS]
    return unpivot_stages(wide, stages, nonempty=True).orderBy("funnel_step")


SEGMENT_STEPS = [
    (0, "downloads"), (1, "signups"), (2, "ride_requested"), (3, "ride_accepted"),
    (4, "ride_completed"), (5, "payment"), (6, "review"),
]
SEGMENT = ["platform", "age_ranges", "download_date"]


def day_segment() -> dict:
    """The columns of ``SEGMENT`` over ``platform``, ``age_range`` and ``download_ts``."""
    return {"platform": F.col("platform"), "age_ranges": fill_unknown("age_range"), "download_date": cohort_date("download_ts")}


def segment_totals(t: Tables, segment: dict | None = None, marks: list[str] = ()) -> DataFrame:
    """One row per user-level segment with every user and ride stage total.

    Journey: the full outer join chain of the five tables, so unmatched rows
    of every table stay and fall into the segment of null platform, 'Unknown'
    age and null date. Users are distinct per segment; ride totals count
    journey rows (a second charge or review counts the ride again), and a
    ride is completed when it has no cancellation time. ``segment`` maps
    output column names to expressions over ``platform``, ``age_range`` and
    ``download_ts``; the default is platform, age range and download date.
    ``fact_rows`` counts the rows that put the segment on the map, so totals
    of separate customers add up to the totals of all of them. ``marks`` are
    further columns of charges and reviews for ``segment``, which has them only
    where a charge or review has no ride.
    """
    segment = segment or day_segment()
    return _segment_counts(segment_facts(t, segment, marks), list(segment))


def segment_facts(t: Tables, segment: dict, marks: list[str] = ()) -> DataFrame:
    """The rows behind ``segment_totals``: who is in a segment, what they reached and their ride totals."""
    segs = J.signup_segments(t)
    users = J.user_summary(t)
    joined = outer_join_routed(segs, users, "signup_user_id", "user_id", "full", right_nullable=False)
    lone = J.unsigned_downloads(t).select("app_download_key", "platform", "download_ts")
    people = joined.unionByName(lone, allowMissingColumns=True)
    pairs = J.reviewer_pairs(t)
    reviewed = pairs.join(
        segs.select("signup_user_id", "platform", "age_range", "download_ts"),
        pairs.ride_user_id == segs.signup_user_id, "left",
    ).select("platform", "age_range", "download_ts", "reviewer_id")
    lone_reviews = J.orphan_reviews(t).select(F.col("user_id").alias("reviewer_id"), *marks)
    lone_tx = (
        J.orphan_transactions(t).groupBy(*marks).agg(F.count(F.lit(1)).alias("fact_rows")).where("fact_rows > 0")
    )
    return (
        people.unionByName(reviewed, allowMissingColumns=True)
        .unionByName(lone_reviews, allowMissingColumns=True)
        .unionByName(lone_tx, allowMissingColumns=True)
        .select(
            *[c.alias(name) for name, c in segment.items()],
            "app_download_key", "signup_user_id", "user_id", "reviewer_id",
            "accepted", "uncancelled", "paid",
            "journey_rides", "journey_accepted", "journey_uncancelled", "journey_paid",
            F.coalesce("fact_rows", F.lit(1)).alias("fact_rows"),
        )
    )


# Distinct-id measures of the segment totals: output column, id column, and
# the flag that must hold for the id to count (None counts every id).
SEGMENT_USER_MEASURES = [
    ("users_downloaded", "app_download_key", None),
    ("users_signed_up", "signup_user_id", None),
    ("users_requested", "user_id", None),
    ("users_accepted", "user_id", "accepted"),
    ("users_completed", "user_id", "uncancelled"),
    ("users_paid", "user_id", "paid"),
    ("users_reviewed", "reviewer_id", None),
]
SEGMENT_RIDE_MEASURES = [
    ("rides_requested", "journey_rides"), ("rides_accepted", "journey_accepted"),
    ("rides_completed", "journey_uncancelled"), ("rides_paid", "journey_paid"), ("fact_rows", "fact_rows"),
]


def _segment_counts(facts: DataFrame, segment: list[str]) -> DataFrame:
    """Distinct users per measure and summed ride totals per segment, in two aggregations.

    Each fact row becomes one row per non-null id it carries, tagged with its
    measure, plus one row with its ride totals. The first aggregation groups
    by segment, measure and id, so a repeated id collapses map-side and the
    ride rows of a segment fold into one; the second counts ids per measure.
    This counts the seven distinct measures without copying every fact row
    once per measure.
    """
    no_s, no_l = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    no_user = F.lit(None).cast(facts.schema["user_id"].dataType)
    items = []
    for i, (_, key, flag) in enumerate(SEGMENT_USER_MEASURES):
        k = F.col(key) if flag is None else stage_keys(key, F.col(flag))
        is_text = key == "app_download_key"
        items.append(F.struct(
            F.lit(i).alias("m"), (k if is_text else no_s).alias("ks"), (no_user if is_text else k).alias("kl"),
            *[no_l.alias(c) for _, c in SEGMENT_RIDE_MEASURES],
        ))
    items.append(F.struct(
        F.lit(len(SEGMENT_USER_MEASURES)).alias("m"), no_s.alias("ks"), no_user.alias("kl"),
        *[F.col(c).cast("bigint").alias(c) for _, c in SEGMENT_RIDE_MEASURES],
    ))

    def keep(x):
        return x.ks.isNotNull() | x.kl.isNotNull() | (x.m == F.lit(len(SEGMENT_USER_MEASURES)))

    exploded = facts.select(*segment, F.explode(F.filter(F.array(*items), keep)).alias("_x")).select(*segment, "_x.*")
    ids = exploded.groupBy(*segment, "m", "ks", "kl").agg(*[F.sum(c).alias(c) for _, c in SEGMENT_RIDE_MEASURES])
    return ids.groupBy(*segment).agg(
        *[F.count_if(F.col("m") == i).alias(name) for i, (name, _, _) in enumerate(SEGMENT_USER_MEASURES)],
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name) for name, c in SEGMENT_RIDE_MEASURES],
    )


def segment_funnel_wide(t: Tables) -> DataFrame:
    """One wide row per platform, age range and download date with every stage total."""
    return segment_totals(t).drop("fact_rows")


SEGMENT_USER_COLS = ["users_downloaded", "users_signed_up", "users_requested", "users_accepted",
                     "users_completed", "users_paid", "users_reviewed"]
SEGMENT_RIDE_COLS = [None, None, "rides_requested", "rides_accepted", "rides_completed", "rides_paid", "rides_paid"]


def user_funnel_by_segment(t: Tables, ordered: bool = True) -> DataFrame:
    """Main dashboard feed: user and ride counts per stage, platform, age range and download date.

    Seven rows per segment, zeros kept. ``ride_count`` is 0 before any ride
    and repeats the paid-ride total at the review step. Sorted by step and
    segment, nulls last, unless ``ordered`` is false (for further work).
    """
    out = segment_funnel_rows(segment_totals(t))
    return order_by_segment(out, ["funnel_step", *SEGMENT]) if ordered else out


def segment_funnel_rows(wide: DataFrame) -> DataFrame:
    """The seven feed rows of every segment in ``segment_totals``."""
    rows = [
        F.struct(
            F.lit(step).cast("int").alias("funnel_step"), F.lit(name).alias("funnel_name"),
            F.col(SEGMENT_USER_COLS[step]).alias("user_count"),
            (F.col(SEGMENT_RIDE_COLS[step]) if SEGMENT_RIDE_COLS[step] else F.lit(0)).cast("bigint").alias("ride_count"),
        )
        for step, name in SEGMENT_STEPS
    ]
    out = wide.select(*SEGMENT, F.inline(F.array(*rows)))
    return out.select("funnel_step", "funnel_name", *SEGMENT, "user_count", "ride_count")


RIDE_SEGMENT_STEPS = [
    (1, "Ride requested", None), (2, "Ride accepted", "accepted"), (3, "Ride started", "picked_up"),
    (4, "Ride completed", "dropped_off"), (5, "Ride payment", "paid"), (6, "Ride review", "reviewed"),
]


def _ride_stages() -> list[Stage]:
    return [
        Stage(step, name, {"ride_count": Measure("ride_id", where=F.col(flag) if flag else None)})
        for step, name, flag in RIDE_SEGMENT_STEPS
    ]


def _ride_segment_funnel(facts: DataFrame, by: list[str]) -> DataFrame:
    stages = _ride_stages()
    wide = stage_counts(facts, stages, by)
    return unpivot_stages(wide, stages, by)


FLAG_COLS = ["accepted", "picked_up", "dropped_off", "paid", "reviewed"]


def ride_funnel_by_segment(t: Tables) -> DataFrame:
    """Ride-level feed: distinct rides per stage and platform, age range, download day.

    Journey: downloads left-joined to signups, rides, charges and reviews;
    rides not reachable from a download are ignored. Platform and age are as
    stored (nulls are values), the day is the download's midnight as a
    timestamp. Segments with downloads but no rides get six zero rows.
    """
    segs = J.download_segments(t).select(
        "signup_user_id", "platform", "age_range", day_start("download_ts").alias("download_date")
    )
    by = ["platform", "age_range", "download_date"]
    rides = J.ride_flags(t, by_user=True)
    matched = rides.join(segs, rides.user_id == segs.signup_user_id, "inner").select(*by, "ride_id", *FLAG_COLS)
    present = segs.select(*by).distinct().select(
        *by, F.lit(None).cast("bigint").alias("ride_id"), *[F.lit(False).alias(c) for c in FLAG_COLS]
    )
    out = _ride_segment_funnel(matched.unionByName(present), by)
    return out.select("funnel_step", "funnel_name", *by, "ride_count")


def ride_funnel_by_hour(t: Tables, ordered: bool = True) -> DataFrame:
    """Hourly feed: distinct rides per stage and platform, age range, hour of request.

    Same journey and stages as the ride segment feed; every stage of a ride
    row is attributed to the hour of that row's request. Rows without a
    request time are dropped. Sorted by platform, age, hour and step.
    """
    segs = J.download_segments(t).select("signup_user_id", "platform", "age_range")
    rollup = J.ride_rollup(t).where(F.col("request_ts").isNotNull())
    rides = rollup.groupBy("ride_id", "user_id", hour_of_day("request_ts").alias("request_hour")).agg(
        F.bool_or(F.col("accept_ts").isNotNull()).alias("accepted"),
        F.bool_or(F.col("pickup_ts").isNotNull()).alias("picked_up"),
        F.bool_or(F.col("dropoff_ts").isNotNull()).alias("dropped_off"),
        F.bool_or(F.col("approved_rows") > 0).alias("paid"),
        F.bool_or(F.col("review_rows") > 0).alias("reviewed"),
    )
    by = ["platform", "age_range", "request_hour"]
    matched = rides.join(segs, rides.user_id == segs.signup_user_id, "inner").select(*by, "ride_id", *FLAG_COLS)
    out = _ride_segment_funnel(matched, by).select("funnel_step", "funnel_name", *by, "ride_count")
    return order_by_segment(out, [*by, "funnel_step"]) if ordered else out


PAYMENT_COLUMNS = [
    "ride_id", "user_id", "driver_id", "request_ts", "accept_ts", "pickup_location", "pickup_ts",
    "dropoff_location", "dropoff_ts", "cancel_ts", "purchase_amount_usd", "charge_status",
]


def download_journey(t: Tables) -> DataFrame:
    """The customer journey as reached from installs, one row per matched combination.

    Installs, signups and rides that lead no further appear once, with nulls
    after them; rows that no install leads to are absent.
    """
    return J.journey_left(t).select(
        "app_download_key", "platform", day_start("download_ts").alias("download_date"), "signup_user_id", "age_range",
        "ride_id", "ride_user_id", "request_ts", hour_of_day("request_ts").alias("request_hour"), "accept_ts", "pickup_ts",
        "dropoff_ts", "transaction_ride_id", "charge_status", "review_ride_id", "review_user_id",
    )


def ride_payments(t: Tables) -> DataFrame:
    """Detail feed: one row per pair of a ride row and a charge row of the same ride."""
    return J.rides_with_transactions(t).select(*PAYMENT_COLUMNS)


def attributed_payments(t: Tables) -> DataFrame:
    """Approved charges with the rider of each matching ride row, null when the ride is missing."""
    return J.attribute_payments(t)


def transacting_users(t: Tables) -> DataFrame:
    """Riders with at least one charge of any status on any of their rides."""
    return J.transacting_users(t)


def journey_table(t: Tables) -> DataFrame:
    """The full five-table journey, unmatched rows of every table kept."""
    return J.journey_full(t)


def custom_stage_counts(journey: DataFrame, stages: list[Stage], by: list[str] = ()) -> DataFrame:
    """Caller-defined stages counted in one aggregation over a journey, in long form."""
    wide = stage_counts(journey, stages, by)
    return unpivot_stages(wide, stages, by)


def example_custom_stages() -> list[Stage]:
    """A platform funnel that needs a pickup and an approved payment, as an example of caller stages."""
    return [
        Stage(0, "installed", {"users": Measure("app_download_key"), "rides": 0}),
        Stage(1, "signed_up", {"users": Measure("signup_user_id"), "rides": 0}),
        Stage(2, "picked_up", {"users": Measure("ride_user_id", where=F.col("pickup_ts").isNotNull()),
                               "rides": Measure("ride_id", where=F.col("pickup_ts").isNotNull())}),
        Stage(3, "paid", {"users": Measure("ride_user_id", where=approved()),
                          "rides": Measure("ride_id", where=approved())}),
        Stage(4, "reviewed", {"users": Measure("review_user_id"), "rides": Measure("review_ride_id")}),
    ]


def stage_counts_custom(t: Tables) -> DataFrame:
    """Example caller-defined stages counted per platform over the full journey."""
    return custom_stage_counts(journey_table(t), example_custom_stages(), ["platform"])


# Reference SQL (DuckDB dialect): an independent statement of each report. Every
# report lists marks, one per stage and id that reached it, and counts them once.


def _named(stages: list[str], first: int) -> str:
    """The stages as a table ``stage(step, label)``."""
    return "stage(step, label) AS (VALUES " + ", ".join(f"({i}, '{name}')" for i, name in enumerate(stages, first)) + ")"


# Who signed up from an install that landed, and the rides of these riders.
_LINKED = """
linked AS (SELECT * FROM signups SEMI JOIN app_downloads ON session_id = app_download_key),
trips AS (SELECT * FROM ride_requests SEMI JOIN linked USING (user_id))"""

FUNNEL_OVERVIEW_SQL = f"""
WITH {_LINKED}, {_named(["download", "signup", "ride_requested", "ride_accepted", "ride_completed", "payment", "review"], 0)},
marks(step, id) AS (
    SELECT 0, app_download_key FROM app_downloads
    UNION SELECT 1, user_id::VARCHAR FROM linked
    UNION SELECT unnest([2, if(accept_ts IS NULL, 2, 3), if(dropoff_ts IS NULL, 2, 4)]), user_id::VARCHAR FROM trips
    UNION SELECT 5, user_id::VARCHAR FROM linked SEMI JOIN (FROM ride_requests SEMI JOIN transactions USING (ride_id)) USING (user_id)
    UNION SELECT 6, user_id::VARCHAR FROM reviews SEMI JOIN trips USING (ride_id)
),
sizes AS (SELECT step, label, count(id) AS n FROM stage LEFT JOIN marks USING (step) GROUP BY ALL)
SELECT step, label, n, 100 * (n / nullif(lag(n) OVER by_step, 0)), 100 * (n / nullif(max(n) FILTER (step = 0) OVER (), 0))
FROM sizes WINDOW by_step AS (ORDER BY step)
"""


def _rated(marks: str, stages: list[str], scale: int) -> str:
    """Stage sizes with drop-off and conversion, rounded half up to hundredths in whole numbers."""
    return f"""
WITH {_named(stages, 1)}, marks(step, id) AS ({marks}),
sizes AS (SELECT step, label, count(DISTINCT id) AS n FROM stage LEFT JOIN marks USING (step) GROUP BY ALL),
pairs AS (SELECT a.*, b.n AS p, nullif(b.n, 0) AS d FROM sizes a LEFT JOIN sizes b ON b.step = a.step - 1)
SELECT step, label, n, p, sign(p - n) * ((200 * abs(p - n) + d) // (2 * d)) / {scale}, ((200 * n + d) // (2 * d)) / {scale} FROM pairs
"""


USER_FUNNEL_DROPOFF_SQL = _rated("""
    SELECT 1, row_number() OVER () FROM app_downloads UNION ALL SELECT 2, row_number() OVER () FROM signups
    UNION ALL SELECT unnest([3, if(accept_ts IS NULL, 3, 4), if(dropoff_ts IS NULL, 3, 5)]), user_id FROM ride_requests
    UNION ALL SELECT 6, user_id FROM ride_requests SEMI JOIN (FROM transactions WHERE charge_status = 'Approved') USING (ride_id)
    UNION ALL SELECT 7, user_id FROM reviews
""", ["app downloads", "signups", "ride requests", "ride accepted", "ride completed", "payment completed", "reviews"], 100)

RIDE_FUNNEL_DROPOFF_SQL = _rated("""
    SELECT i, ride_id FROM (SELECT ride_id, unnest([request_ts, accept_ts, pickup_ts, dropoff_ts]) AS moment, generate_subscripts([1, 2, 3, 4], 1) AS i
        FROM ride_requests) WHERE moment IS NOT NULL
    UNION ALL SELECT 5, ride_id FROM ride_requests SEMI JOIN (FROM transactions WHERE charge_status = 'Approved') USING (ride_id)
    UNION ALL SELECT 6, ride_id FROM reviews
""", ["ride requests", "ride accepted", "ride pickup", "ride dropoff", "ride payment completed", "ride reviews"], 1)

GENERAL_FUNNEL_SQL = f"""
WITH {_named(["download", "signup", "ride_requested", "ride_accepted", "ride_completed", "payment", "review"], 0)},
marks(step, person, ride) AS (
    SELECT 0, app_download_key, NULL FROM app_downloads UNION ALL SELECT 1, user_id::VARCHAR, NULL FROM signups
    UNION ALL SELECT i, user_id::VARCHAR, ride_id FROM (SELECT *, unnest([request_ts, accept_ts, dropoff_ts]) AS moment,
        generate_subscripts([1, 2, 3], 1) + 1 AS i FROM ride_requests) WHERE moment IS NOT NULL
    UNION ALL SELECT 5, r.user_id::VARCHAR, if(t.transaction_id IS NULL, NULL, r.ride_id)
        FROM (FROM transactions WHERE charge_status = 'Approved') t LEFT JOIN ride_requests r USING (ride_id)
    UNION ALL SELECT 6, user_id::VARCHAR, ride_id FROM reviews
)
SELECT step, label, count(DISTINCT person), if(step < 2, NULL, count(DISTINCT ride)) FROM marks JOIN stage USING (step) GROUP BY step, label
"""

# The user-level feed counts a ride once for each pair of its charges and
# reviews, so each ride carries these numbers as a weight instead of being joined.
SEGMENT_MARKS = """
WITH seats AS (
    SELECT app_download_key, user_id, platform, ifnull(age_range, 'Unknown') AS age_ranges, download_ts::DATE AS download_date
    FROM signups FULL JOIN app_downloads ON app_download_key = session_id
),
charged AS (SELECT ride_id, count(*) AS charges, count_if(charge_status = 'Approved') AS approved FROM transactions GROUP BY ride_id),
reviewed AS (SELECT ride_id, count(*) AS notes FROM reviews GROUP BY ride_id),
trips AS (
    SELECT r.*, platform, ifnull(age_ranges, 'Unknown') AS age_ranges, download_date, ifnull(approved, 0) AS approved,
        ifnull(charges, 1) * ifnull(notes, 1) AS times, ifnull(approved, 0) * ifnull(notes, 1) AS paid_times
    FROM ride_requests r LEFT JOIN seats USING (user_id) LEFT JOIN charged USING (ride_id) LEFT JOIN reviewed USING (ride_id)
),
marks(platform, age_ranges, download_date, step, person, rides) AS (
    SELECT platform, age_ranges, download_date, 0, app_download_key, 0 FROM seats
    UNION ALL SELECT platform, age_ranges, download_date, 1, user_id::VARCHAR, 0 FROM seats
    UNION ALL SELECT platform, age_ranges, download_date, unnest([2, if(accept_ts IS NULL, NULL, 3), if(cancel_ts IS NULL, 4, NULL)]), user_id::VARCHAR, times FROM trips
    UNION ALL SELECT platform, age_ranges, download_date, unnest([5, 6]), unnest([user_id::VARCHAR, NULL]), paid_times FROM trips WHERE approved > 0
    UNION ALL SELECT platform, ifnull(age_ranges, 'Unknown'), download_date, 6, v.user_id::VARCHAR, 0 FROM reviews v LEFT JOIN trips USING (ride_id)
    UNION ALL SELECT NULL, 'Unknown', NULL, NULL, NULL, 0 FROM transactions ANTI JOIN ride_requests USING (ride_id)
)"""

USER_FUNNEL_BY_SEGMENT_SQL = f"""{SEGMENT_MARKS},
{_named(["downloads", "signups", "ride_requested", "ride_accepted", "ride_completed", "payment", "review"], 0)}
SELECT s.step AS funnel_step, label AS funnel_name, platform, age_ranges, download_date,
    count(DISTINCT person) FILTER (m.step = s.step) AS user_count, ifnull(sum(rides) FILTER (m.step = s.step), 0)::BIGINT AS ride_count
FROM marks m, stage s GROUP BY ALL
"""

SEGMENT_FUNNEL_WIDE_SQL = SEGMENT_MARKS + "\nSELECT platform, age_ranges, download_date, " + ", ".join(
    [f"count(DISTINCT person) FILTER (step = {i})" for i in range(7)] + [f"ifnull(sum(rides) FILTER (step = {i}), 0)::BIGINT" for i in range(2, 6)]
) + " FROM marks GROUP BY ALL"


def _ride_stage_sizes(segment: str, value: str, only: str) -> str:
    """Distinct rides per stage and segment, over installs with or without rides."""
    return f"""
WITH {_named(["Ride requested", "Ride accepted", "Ride started", "Ride completed", "Ride payment", "Ride review"], 1)},
journeys AS (
    SELECT platform, age_range, {value} AS {segment}, r.*, [true, accept_ts IS NOT NULL, pickup_ts IS NOT NULL, dropoff_ts IS NOT NULL,
        ride_id IN (SELECT ride_id FROM transactions WHERE charge_status = 'Approved'), ride_id IN (SELECT ride_id FROM reviews)] AS reached
    FROM app_downloads LEFT JOIN signups s ON session_id = app_download_key LEFT JOIN ride_requests r ON r.user_id = s.user_id
)
SELECT step AS funnel_step, label AS funnel_name, platform, age_range, {segment}, count(DISTINCT ride_id) FILTER (reached[step]) AS ride_count
FROM journeys, stage WHERE {only} GROUP BY ALL
"""


RIDE_FUNNEL_BY_SEGMENT_SQL = _ride_stage_sizes("download_date", "download_ts::DATE::TIMESTAMP", "true")
RIDE_FUNNEL_BY_HOUR_SQL = _ride_stage_sizes("request_hour", "hour(request_ts)", "request_hour IS NOT NULL")

TABLE_ROW_COUNTS_SQL = """
SELECT 'app_downloads' AS table_name, COUNT(*)::BIGINT AS row_count FROM app_downloads
UNION ALL SELECT 'signups', COUNT(*) FROM signups
UNION ALL SELECT 'ride_requests', COUNT(*) FROM ride_requests
UNION ALL SELECT 'transactions', COUNT(*) FROM transactions
UNION ALL SELECT 'reviews', COUNT(*) FROM reviews
"""

DASHBOARD_FEED_COUNTS_SQL = (
    "SELECT 'general_funnel' AS dataset, COUNT(*)::BIGINT AS row_count FROM (" + GENERAL_FUNNEL_SQL + ")\n"
    "UNION ALL SELECT 'user_funnel_by_segment', COUNT(*) FROM (" + USER_FUNNEL_BY_SEGMENT_SQL + ")\n"
    "UNION ALL SELECT 'ride_funnel_by_segment', COUNT(*) FROM (" + RIDE_FUNNEL_BY_SEGMENT_SQL + ")\n"
    "UNION ALL SELECT 'ride_funnel_by_hour', COUNT(*) FROM (" + RIDE_FUNNEL_BY_HOUR_SQL + ")\n"
    "UNION ALL SELECT 'ride_payments', ifnull(sum(charges), 0)::BIGINT\n"
    "    FROM ride_requests JOIN (SELECT ride_id, count(*) AS charges FROM transactions GROUP BY ride_id) USING (ride_id)"
)
