"""Data-quality reports and ride-state jobs over the raw journey tables.

The feeds arrive dirty: repeated deliveries, stale copies of a ride, null and
dangling keys, odd spellings. These jobs measure that, pick one current row
per ride, and summarise rides and users. Every per-key count is aggregated
before it meets another table, so the one very large account never lands in
a single task with all of its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypoint.functions.columns import APPROVED, approved, ride_status, seconds_between
from waypoint.operators import journey as J
from waypoint.operators.components import connected_components
from waypoint.operators.current import current_rides
from waypoint.sources.snapshots import read_snapshot, upsert
from waypoint.sources.tables import TABLE_NAMES, Tables

# Journey links checked for dangling keys: child table and column, parent table and column.
LINKS = [
    ("signups", "session_id", "app_downloads", "app_download_key"),
    ("ride_requests", "user_id", "signups", "user_id"),
    ("transactions", "ride_id", "ride_requests", "ride_id"),
    ("reviews", "ride_id", "ride_requests", "ride_id"),
    ("reviews", "user_id", "signups", "user_id"),
]

# The identifying column of each table, checked for repeats.
TABLE_KEYS = {
    "app_downloads": "app_download_key",
    "signups": "user_id",
    "ride_requests": "ride_id",
    "transactions": "transaction_id",
    "reviews": "review_id",
}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def orphan_report(t: Tables) -> DataFrame:
    """Per journey link: child rows, rows with a null key, rows whose key has no parent.

    The child side is first reduced to one row per key with its row count,
    so the lookup join moves one row per key value however often it occurs.
    """
    parts = []
    for child, ckey, parent, pkey in LINKS:
        per_key = getattr(t, child).groupBy(F.col(ckey).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        parents = (
            getattr(t, parent).select(F.col(pkey).alias("_k")).where(F.col("_k").isNotNull()).distinct()
            .withColumn("_found", F.lit(True))
        )
        checked = per_key.join(parents, "_k", "left")
        parts.append(
            checked.agg(
                F.sum("_n").alias("child_rows"),
                F.sum(F.when(F.col("_k").isNull(), F.col("_n"))).alias("null_key_rows"),
                F.sum(F.when(F.col("_k").isNotNull() & F.col("_found").isNull(), F.col("_n"))).alias("orphan_rows"),
            ).select(
                F.lit(f"{child}.{ckey}->{parent}.{pkey}").alias("link"),
                *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                  for c in ("child_rows", "null_key_rows", "orphan_rows")],
            )
        )
    return _union(parts)


def duplicate_report(t: Tables) -> DataFrame:
    """Per table: stored rows, distinct rows, keys on several rows and keys with differing rows.

    Rows are first collapsed to distinct rows with their multiplicity, then
    to keys with their number of rows and of distinct variants.
    """
    parts = []
    for name in TABLE_NAMES:
        df = getattr(t, name)
        key = TABLE_KEYS[name]
        variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = variants.groupBy(key).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_variants"))
        k = F.col(key)
        parts.append(
            per_key.agg(
                F.sum("_rows").alias("row_count"),
                F.sum("_variants").alias("distinct_rows"),
                F.count_if(k.isNotNull() & (F.col("_rows") >= 2)).alias("repeated_keys"),
                F.count_if(k.isNotNull() & (F.col("_variants") >= 2)).alias("conflicting_keys"),
                F.sum(F.when(k.isNull(), F.col("_rows"))).alias("null_keys"),
            ).select(
                F.lit(name).alias("table_name"),
                *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                  for c in ("row_count", "distinct_rows", "repeated_keys", "conflicting_keys", "null_keys")],
            )
        )
    return _union(parts)


def charge_status_audit(t: Tables) -> DataFrame:
    """Every stored charge status spelling with its rows, distinct rides and whether it counts as approved."""
    per_ride = t.transactions.groupBy("charge_status", "ride_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_ride.groupBy("charge_status").agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        F.count("ride_id").cast("bigint").alias("distinct_rides"),
    ).select(
        "charge_status", "row_count", "distinct_rides",
        F.coalesce(approved(), F.lit(False)).alias("counted_as_approved"),
    )


# Milestone rules as SQL conditions; a comparison with a null value never fires.
VIOLATION_RULES = [
    ("accept_before_request", "accept_ts < request_ts"),
    ("pickup_before_accept", "pickup_ts < accept_ts"),
    ("dropoff_before_pickup", "dropoff_ts < pickup_ts"),
    ("cancel_before_request", "cancel_ts < request_ts"),
    ("completed_and_cancelled", "dropoff_ts IS NOT NULL AND cancel_ts IS NOT NULL"),
    ("pickup_without_accept", "pickup_ts IS NOT NULL AND accept_ts IS NULL"),
    ("dropoff_without_pickup", "dropoff_ts IS NOT NULL AND pickup_ts IS NULL"),
]


def violations_column():
    """Array of the names of the rules a ride row breaks."""
    names = [F.when(F.coalesce(F.expr(cond), F.lit(False)), F.lit(name)) for name, cond in VIOLATION_RULES]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def ride_milestone_violations(t: Tables) -> DataFrame:
    """One row per ride and broken milestone rule found on any of its rows."""
    flagged = t.ride_requests.select("ride_id", F.explode(violations_column()).alias("violation"))
    return flagged.distinct()


def quarantined_rides(t: Tables) -> DataFrame:
    """The ride_requests rows that break at least one milestone rule, with the rules they break."""
    rows = t.ride_requests.withColumn("violations", violations_column())
    return rows.where(F.size("violations") > 0)


def ride_outcomes(t: Tables) -> DataFrame:
    """Final status and acceptance wait of every ride, from its current row."""
    cur = current_rides(t.ride_requests)
    return cur.select(
        "ride_id", "user_id", ride_status().alias("status"),
        seconds_between("request_ts", "accept_ts").alias("wait_seconds"),
    )


def user_journey_facts(t: Tables) -> DataFrame:
    """One row per signed-up user with distinct ride counts by outcome and first and last request."""
    rides = J.ride_flags(t, by_user=True)
    times = t.ride_requests.groupBy("user_id").agg(
        F.min("request_ts").alias("first_request_ts"), F.max("request_ts").alias("last_request_ts")
    )
    per_user = rides.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rides_requested"),
        F.count_if("dropped_off").alias("rides_completed"),
        F.count_if("paid").alias("rides_paid"),
        F.count_if("reviewed").alias("rides_reviewed"),
    ).join(times, "user_id")
    users = t.signups.select("user_id").distinct()
    out = users.join(per_user, "user_id", "left")
    return out.select(
        "user_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("rides_requested", "rides_completed", "rides_paid", "rides_reviewed")],
        "first_request_ts", "last_request_ts",
    )


def unpaid_completed_rides(t: Tables) -> DataFrame:
    """Completed rides without a charge whose status is exactly 'Approved'."""
    rollup = J.ride_rollup(t)
    per_ride = rollup.groupBy("ride_id").agg(
        F.max("user_id").alias("user_id"),
        F.max("dropoff_ts").alias("dropoff_ts"),
        F.max("approved_rows").alias("_approved"),
    )
    return per_ride.where(F.col("dropoff_ts").isNotNull() & (F.col("_approved") == 0)).select(
        "ride_id", "user_id", "dropoff_ts"
    )


def first_ride_times(t: Tables) -> DataFrame:
    """Per rider: signup time, first request, first completed ride and hours from signup to first request."""
    rides = t.ride_requests.groupBy("user_id").agg(
        F.min("request_ts").alias("first_request_ts"), F.min("dropoff_ts").alias("first_completed_ts")
    )
    signed = t.signups.groupBy("user_id").agg(F.min("signup_ts").alias("signup_ts"))
    out = rides.join(signed, "user_id", "left")
    return out.select(
        "user_id", "signup_ts", "first_request_ts", "first_completed_ts",
        (seconds_between("signup_ts", "first_request_ts") / F.lit(3600.0)).alias("hours_to_first_request"),
    )


ORPHAN_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{ck}->{p}.{pk}' AS link, COUNT(*)::BIGINT AS child_rows,
    COUNT(*) FILTER (WHERE {ck} IS NULL)::BIGINT AS null_key_rows,
    COUNT(*) FILTER (WHERE {ck} IS NOT NULL AND {ck} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL))::BIGINT AS orphan_rows
FROM {c}"""
    for c, ck, p, pk in LINKS
)

_TABLE_COLUMNS = {
    "app_downloads": "app_download_key, platform, download_ts",
    "signups": "user_id, session_id, age_range, signup_ts",
    "ride_requests": "ride_id, user_id, driver_id, request_ts, accept_ts, pickup_location, pickup_ts, "
                     "dropoff_location, dropoff_ts, cancel_ts",
    "transactions": "transaction_id, ride_id, purchase_amount_usd, charge_status, transaction_ts",
    "reviews": "review_id, ride_id, driver_id, user_id, rating, review_text, review_ts",
}

DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM {name})::BIGINT AS row_count,
    (SELECT COUNT(*) FROM (SELECT DISTINCT {cols} FROM {name}))::BIGINT AS distinct_rows,
    (SELECT COUNT(*) FROM (SELECT {key} FROM {name} WHERE {key} IS NOT NULL GROUP BY {key} HAVING COUNT(*) >= 2))::BIGINT AS repeated_keys,
    (SELECT COUNT(*) FROM (SELECT {key} FROM (SELECT DISTINCT {cols} FROM {name}) WHERE {key} IS NOT NULL
        GROUP BY {key} HAVING COUNT(*) >= 2))::BIGINT AS conflicting_keys,
    (SELECT COUNT(*) FROM {name} WHERE {key} IS NULL)::BIGINT AS null_keys"""
    for name, key in TABLE_KEYS.items()
    for cols in [_TABLE_COLUMNS[name]]
)

CHARGE_STATUS_AUDIT_SQL = f"""
SELECT charge_status, COUNT(*)::BIGINT AS row_count, COUNT(DISTINCT ride_id)::BIGINT AS distinct_rides,
    COALESCE(charge_status = '{APPROVED}', FALSE) AS counted_as_approved
FROM transactions GROUP BY charge_status
"""

RIDE_MILESTONE_VIOLATIONS_SQL = "\nUNION\n".join(
    f"SELECT DISTINCT ride_id, '{name}' AS violation FROM ride_requests WHERE {cond}"
    for name, cond in VIOLATION_RULES
)

CURRENT_RIDES_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY ride_id ORDER BY
        (request_ts IS NOT NULL)::INT + (accept_ts IS NOT NULL)::INT + (pickup_ts IS NOT NULL)::INT
            + (dropoff_ts IS NOT NULL)::INT + (cancel_ts IS NOT NULL)::INT DESC,
        dropoff_ts DESC NULLS LAST, cancel_ts DESC NULLS LAST, pickup_ts DESC NULLS LAST,
        accept_ts DESC NULLS LAST, request_ts DESC NULLS LAST, driver_id DESC NULLS LAST,
        user_id DESC NULLS LAST, pickup_location COLLATE "C" DESC NULLS LAST,
        dropoff_location COLLATE "C" DESC NULLS LAST) AS rn
    FROM ride_requests
) WHERE rn = 1
"""

RIDE_OUTCOMES_SQL = f"""
SELECT ride_id, user_id,
    CASE WHEN dropoff_ts IS NOT NULL THEN 'completed' WHEN cancel_ts IS NOT NULL THEN 'cancelled'
         WHEN pickup_ts IS NOT NULL THEN 'in_progress' WHEN accept_ts IS NOT NULL THEN 'accepted'
         ELSE 'unanswered' END AS status,
    (epoch_us(accept_ts) - epoch_us(request_ts))::DOUBLE / 1000000 AS wait_seconds
FROM ({CURRENT_RIDES_SQL})
"""

USER_JOURNEY_FACTS_SQL = f"""
WITH paid AS (SELECT DISTINCT ride_id FROM transactions WHERE charge_status = '{APPROVED}'),
reviewed AS (SELECT DISTINCT ride_id FROM reviews),
per_user AS (
    SELECT rr.user_id, COUNT(DISTINCT rr.ride_id) AS rides_requested,
        COUNT(DISTINCT CASE WHEN rr.dropoff_ts IS NOT NULL THEN rr.ride_id END) AS rides_completed,
        COUNT(DISTINCT CASE WHEN rr.ride_id IN (SELECT ride_id FROM paid) THEN rr.ride_id END) AS rides_paid,
        COUNT(DISTINCT CASE WHEN rr.ride_id IN (SELECT ride_id FROM reviewed) THEN rr.ride_id END) AS rides_reviewed,
        MIN(rr.request_ts) AS first_request_ts, MAX(rr.request_ts) AS last_request_ts
    FROM ride_requests rr GROUP BY rr.user_id
)
SELECT u.user_id, COALESCE(rides_requested, 0)::BIGINT AS rides_requested,
    COALESCE(rides_completed, 0)::BIGINT AS rides_completed, COALESCE(rides_paid, 0)::BIGINT AS rides_paid,
    COALESCE(rides_reviewed, 0)::BIGINT AS rides_reviewed, first_request_ts, last_request_ts
FROM (SELECT DISTINCT user_id FROM signups) u LEFT JOIN per_user p ON u.user_id = p.user_id
"""

UNPAID_COMPLETED_RIDES_SQL = f"""
SELECT ride_id, MAX(user_id) AS user_id, MAX(dropoff_ts) AS dropoff_ts FROM ride_requests
WHERE ride_id NOT IN (SELECT ride_id FROM transactions WHERE charge_status = '{APPROVED}')
GROUP BY ride_id HAVING MAX(dropoff_ts) IS NOT NULL
"""

FIRST_RIDE_TIMES_SQL = """
SELECT r.user_id, s.signup_ts, r.first_request_ts, r.first_completed_ts,
    (epoch_us(r.first_request_ts) - epoch_us(s.signup_ts))::DOUBLE / 3600000000 AS hours_to_first_request
FROM (SELECT user_id, MIN(request_ts) AS first_request_ts, MIN(dropoff_ts) AS first_completed_ts
      FROM ride_requests GROUP BY user_id) r
LEFT JOIN (SELECT user_id, MIN(signup_ts) AS signup_ts FROM signups GROUP BY user_id) s ON r.user_id = s.user_id
"""


def shared_device_clusters(t: Tables) -> DataFrame:
    """Accounts linked through shared installs: each account's cluster and its size.

    The graph joins every signed-up account to the install it signed up from;
    a cluster is a connected component, named by its smallest account id.
    """
    s = t.signups
    nodes = s.select(F.col("user_id").alias("node"))
    edges = s.select(F.col("user_id").alias("node"), F.col("session_id").alias("via"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_users"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("cluster_id"), "cluster_users"
    )


SHARED_DEVICE_CLUSTERS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT user_id, session_id FROM signups WHERE session_id IS NOT NULL),
pairs AS (SELECT DISTINCT a.user_id AS u, b.user_id AS v FROM e a JOIN e b ON a.session_id = b.session_id),
reach(u, v) AS (
    SELECT u, v FROM pairs
    UNION
    SELECT r.u, p.v FROM reach r JOIN pairs p ON r.v = p.u
),
users AS (SELECT DISTINCT user_id FROM signups),
c AS (SELECT users.user_id, LEAST(users.user_id, COALESCE(MIN(reach.v), users.user_id)) AS cluster_id
    FROM users LEFT JOIN reach ON reach.u = users.user_id GROUP BY users.user_id)
SELECT user_id, cluster_id, COUNT(*) OVER (PARTITION BY cluster_id)::BIGINT AS cluster_users FROM c
"""


def ride_snapshot(batch: DataFrame, path: str, merge_after: int = 16) -> DataFrame:
    """Upsert a batch of ride_requests rows into the table at ``path`` and return the table."""
    upsert(batch, path, current_rides, merge_after)
    return read_snapshot(batch.sparkSession, path, batch.schema, current_rides)
