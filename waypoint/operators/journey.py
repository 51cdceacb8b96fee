"""Journey building blocks: ride- and user-level facts and the joined journeys.

The funnel reports count users and rides over the five-table journey. Joining
all five tables row by row multiplies each ride by its charges and reviews
and sends every ride of one account to one task. These facts instead reduce
charges and reviews to one row per ride, then rides to one row per ride or
per user, and only then join on the user key, so every user-keyed join sees
one row per user on the ride side. All counts stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypoint.functions.columns import approved
from waypoint.operators.joins import anti_join, outer_join_routed
from waypoint.sources.tables import Tables


def charges_by_ride(t: Tables) -> DataFrame:
    """One row per charged ride_id: charge rows, approved rows and approved rows with an id."""
    tx = t.transactions
    return tx.groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("tx_rows"),
        F.count_if(approved()).alias("approved_rows"),
        F.count_if(approved() & F.col("transaction_id").isNotNull()).alias("approved_id_rows"),
    )


def reviews_by_ride(t: Tables) -> DataFrame:
    """One row per reviewed ride_id with its number of review rows."""
    return t.reviews.groupBy("ride_id").agg(F.count(F.lit(1)).alias("review_rows"))


def ride_rollup(t: Tables) -> DataFrame:
    """Every ride_requests row with its ride's charge and review totals.

    ``journey_rows`` is how many rows the row-by-row journey gives this ride
    row (one per charge and review combination, at least one), and
    ``approved_journey_rows`` how many of those carry an approved charge.
    All three inputs are partitioned by ride_id, so the joins add no shuffle.
    """
    if t.rides is not None:
        return t.rides
    rr = t.ride_requests.select(
        "ride_id", "user_id", "request_ts", "accept_ts", "pickup_ts", "dropoff_ts", "cancel_ts"
    )
    out = rr.join(charges_by_ride(t), "ride_id", "left").join(reviews_by_ride(t), "ride_id", "left")
    tx_rows = F.coalesce("tx_rows", F.lit(0))
    rv_rows = F.coalesce("review_rows", F.lit(0))
    return out.withColumns(
        {
            "tx_rows": tx_rows,
            "approved_rows": F.coalesce("approved_rows", F.lit(0)),
            "approved_id_rows": F.coalesce("approved_id_rows", F.lit(0)),
            "review_rows": rv_rows,
            "journey_rows": F.greatest(tx_rows, F.lit(1)) * F.greatest(rv_rows, F.lit(1)),
            "approved_journey_rows": F.coalesce("approved_rows", F.lit(0)) * F.greatest(rv_rows, F.lit(1)),
        }
    )


def ride_flags(t: Tables, by_user: bool = False) -> DataFrame:
    """One row per ride_id (or per ride_id and user_id) with what the ride reached on any row."""
    keys = ["ride_id", "user_id"] if by_user else ["ride_id"]
    return ride_rollup(t).groupBy(*keys).agg(
        F.bool_or(F.col("request_ts").isNotNull()).alias("requested"),
        F.bool_or(F.col("accept_ts").isNotNull()).alias("accepted"),
        F.bool_or(F.col("pickup_ts").isNotNull()).alias("picked_up"),
        F.bool_or(F.col("dropoff_ts").isNotNull()).alias("dropped_off"),
        F.bool_or(F.col("tx_rows") > 0).alias("charged"),
        F.bool_or(F.col("approved_rows") > 0).alias("paid"),
        F.bool_or(F.col("approved_id_rows") > 0).alias("paid_with_id"),
        F.bool_or(F.col("review_rows") > 0).alias("reviewed"),
    )


def user_summary(t: Tables) -> DataFrame:
    """One row per ride_requests.user_id: what any of the user's rides reached.

    The weighted sums give the non-distinct ride counts of the row-by-row
    journey for one pairing of the user with a segment row. Partial
    aggregation collapses a very large account before the shuffle.
    """
    w = F.col("journey_rows")
    return ride_rollup(t).groupBy("user_id").agg(
        F.bool_or(F.col("request_ts").isNotNull()).alias("requested"),
        F.bool_or(F.col("accept_ts").isNotNull()).alias("accepted"),
        F.bool_or(F.col("dropoff_ts").isNotNull()).alias("dropped_off"),
        F.bool_or(F.col("cancel_ts").isNull()).alias("uncancelled"),
        F.bool_or(F.col("tx_rows") > 0).alias("charged"),
        F.bool_or(F.col("approved_rows") > 0).alias("paid"),
        F.bool_or(F.col("review_rows") > 0).alias("reviewed"),
        F.sum(w).alias("journey_rides"),
        F.sum(F.when(F.col("accept_ts").isNotNull(), w).otherwise(0)).alias("journey_accepted"),
        F.sum(F.when(F.col("cancel_ts").isNull(), w).otherwise(0)).alias("journey_uncancelled"),
        F.sum("approved_journey_rows").alias("journey_paid"),
    )


def ride_owners(t: Tables) -> DataFrame:
    """Distinct (ride_id, ride_user_id) pairs of ride_requests.

    Review attribution and the orphan checks all read this one table, so a
    plan that needs several of them scans and shuffles the rides once. A null
    ride_id matches no equi-join, so it is dropped here explicitly: an inner
    join would infer that filter and an anti join would not, and the two
    uses would then stop sharing one exchange.
    """
    rides = (t.ride_requests if t.rides is None else t.rides).where(F.col("ride_id").isNotNull())
    return rides.select("ride_id", F.col("user_id").alias("ride_user_id")).distinct()


def reviewer_pairs(t: Tables) -> DataFrame:
    """Distinct (ride owner, reviewer) pairs of reviews whose ride is in ride_requests."""
    reviewers = t.reviews.select("ride_id", F.col("user_id").alias("reviewer_id"))
    return reviewers.join(ride_owners(t), "ride_id").select("ride_user_id", "reviewer_id").distinct()


def orphan_reviews(t: Tables) -> DataFrame:
    """Reviews whose ride_id is in no ride_requests row."""
    return anti_join(t.reviews, ride_owners(t), "ride_id")


def orphan_transactions(t: Tables) -> DataFrame:
    """Transactions whose ride_id is in no ride_requests row."""
    return anti_join(t.transactions, ride_owners(t), "ride_id")


def signup_segments(t: Tables) -> DataFrame:
    """Every signups row paired with each matching download, or with none.

    Columns: signup_user_id, age_range, app_download_key, platform,
    download_ts. Signups without an install id skip the shuffle.
    """
    if t.segments is not None:
        return t.segments
    s = t.signups.select(F.col("user_id").alias("signup_user_id"), "session_id", "age_range")
    d = t.app_downloads.select("app_download_key", "platform", "download_ts")
    joined = outer_join_routed(s, d, "session_id", "app_download_key", "left", right_nullable=False)
    return joined.drop("session_id")


def unsigned_downloads(t: Tables) -> DataFrame:
    """Download rows whose key is no signups.session_id."""
    keys = t.signups.select(F.col("session_id")).where(F.col("session_id").isNotNull()).distinct()
    return anti_join(t.app_downloads, keys, "app_download_key", "session_id")


def download_segments(t: Tables) -> DataFrame:
    """Downloads left-joined to signups: every download row, with each matching signup."""
    s = t.signups.select(F.col("user_id").alias("signup_user_id"), "session_id", "age_range")
    d = t.app_downloads.select("app_download_key", "platform", "download_ts")
    return d.join(s, d.app_download_key == s.session_id, "left").drop("session_id")


def rides_with_transactions(t: Tables) -> DataFrame:
    """Inner join of ride rows and charge rows on ride_id."""
    return t.ride_requests.join(t.transactions.drop("transaction_ts"), "ride_id", "inner")


def attribute_payments(t: Tables) -> DataFrame:
    """Each approved charge with the user of each matching ride row, or a null user."""
    tx = t.transactions.where(approved()).select("transaction_id", "ride_id", "purchase_amount_usd")
    rides = t.ride_requests.select(F.col("ride_id").alias("_ride_id"), "user_id")
    joined = tx.join(rides, tx.ride_id == rides._ride_id, "left")
    return joined.select("transaction_id", "ride_id", "purchase_amount_usd", "user_id")


def transacting_users(t: Tables) -> DataFrame:
    """Distinct riders owning at least one ride with a charge of any status."""
    charged = t.transactions.select("ride_id").distinct()
    return t.ride_requests.join(charged, "ride_id", "left_semi").select("user_id").where(
        F.col("user_id").isNotNull()
    ).distinct()


def flag_transacting_users(journey: DataFrame, t: Tables, user_col: str = "ride_user_id") -> DataFrame:
    """Adds ``transacting``: whether the row's user owns a ride with a charge of any status.

    The distinct set of such users is joined once, so the left join cannot
    multiply journey rows; users without a charge get False.
    """
    users = transacting_users(t).withColumnRenamed("user_id", "_tx_user").withColumn("_tx", F.lit(True))
    joined = journey.join(users, journey[user_col] == users._tx_user, "left")
    return joined.withColumn("transacting", F.coalesce("_tx", F.lit(False))).drop("_tx_user", "_tx")


JOURNEY_COLUMNS = [
    "app_download_key", "platform", "download_ts", "signup_user_id", "age_range",
    "ride_id", "ride_user_id", "request_ts", "accept_ts", "pickup_ts", "dropoff_ts", "cancel_ts",
    "transaction_id", "transaction_ride_id", "charge_status", "review_ride_id", "review_user_id",
]


def _ride_rows(t: Tables, how: str) -> DataFrame:
    """Ride rows joined to their charges and reviews (``how`` = left or inner on neither)."""
    rr = t.ride_requests.select(
        "ride_id", F.col("user_id").alias("ride_user_id"), "request_ts", "accept_ts", "pickup_ts", "dropoff_ts",
        "cancel_ts",
    )
    tx = t.transactions.select(
        "transaction_id", F.col("ride_id").alias("transaction_ride_id"), "charge_status"
    )
    rv = t.reviews.select(F.col("ride_id").alias("review_ride_id"), F.col("user_id").alias("review_user_id"))
    out = rr.join(tx, rr.ride_id == tx.transaction_ride_id, how)
    return out.join(rv, out.ride_id == rv.review_ride_id, how)


def journey_full(t: Tables) -> DataFrame:
    """The full outer join chain of the five tables, built without a skewed full join.

    Equal to downloads FULL JOIN signups (key = session_id) FULL JOIN rides
    (user_id) FULL JOIN transactions (ride_id) FULL JOIN reviews (ride_id).
    It is assembled as the union of: ride rows with their charges, reviews
    and segment rows; segment rows whose user has no ride; charges and reviews
    whose ride is missing. Only the ride part is large, and it joins the
    segment rows as the streamed side of a left join.
    """
    segs = signup_segments(t)
    rides = _ride_rows(t, "left")
    with_segs = rides.join(segs, rides.ride_user_id == segs.signup_user_id, "left")
    riders = t.ride_requests.select(F.col("user_id").alias("_uid")).distinct()
    idle_signups = segs.join(riders, segs.signup_user_id == riders._uid, "left_anti")
    lone_downloads = unsigned_downloads(t).select("app_download_key", "platform", "download_ts")
    lone_tx = orphan_transactions(t).select(
        "transaction_id", F.col("ride_id").alias("transaction_ride_id"), "charge_status"
    )
    lone_rv = orphan_reviews(t).select(
        F.col("ride_id").alias("review_ride_id"), F.col("user_id").alias("review_user_id")
    )
    parts = [with_segs, idle_signups, lone_downloads, lone_tx, lone_rv]
    out = parts[0].select(*JOURNEY_COLUMNS)
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out.select(*JOURNEY_COLUMNS)


def journey_left(t: Tables) -> DataFrame:
    """The download-rooted left join chain: rows not reachable from a download are absent."""
    segs = download_segments(t)
    rides = _ride_rows(t, "left")
    matched = rides.join(segs, rides.ride_user_id == segs.signup_user_id, "inner")
    riders = t.ride_requests.select(F.col("user_id").alias("_uid")).distinct()
    idle = segs.join(riders, segs.signup_user_id == riders._uid, "left_anti")
    return matched.select(*JOURNEY_COLUMNS).unionByName(idle, allowMissingColumns=True).select(*JOURNEY_COLUMNS)
