"""How installs and riders fare over time: retries, lost customers, revenue by cohort, falling conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypoint.functions.columns import APPROVED, approved, micros_between, safe_percent
from waypoint.operators import journey as J
from waypoint.operators.joins import with_scalars
from waypoint.operators.quantiles import exact_quantiles
from waypoint.plans.reports import RIDE_SEGMENT_STEPS
from waypoint.sources.tables import Tables

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE
# What happens in a customer's journey; events at the same time follow each other in this order.
EVENTS = ["download", "signup", "request", "accept", "pickup", "dropoff", "cancel", "payment", "review"]


def _attempts(rides: DataFrame, key: list[str], minutes: int) -> DataFrame:
    """Join consecutive rows ``(key..., first_ts, last_ts, rides, completed)`` that are at most ``minutes`` apart."""
    w = Window.partitionBy(*key).orderBy("first_ts", "last_ts")
    gap = micros_between(F.lag("last_ts").over(w), "first_ts")
    numbered = rides.withColumn("attempt", F.when(gap <= minutes * MICROS_PER_MINUTE, 0).otherwise(1)).withColumn(
        "attempt", F.sum("attempt").over(w))
    return numbered.groupBy(*key, "attempt").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("rides").alias("rides"), F.bool_or("completed").alias("completed"))


def trip_attempts(t: Tables, minutes: int = 30, part: str = "yyyyMMdd") -> DataFrame:
    """How many requests riders make before they get a ride or give up.

    A ride requested at most ``minutes`` after the rider's last one continues
    the same attempt. A rider's requests are joined within each ``part`` of
    time first (a date pattern, by default a day), so an account with very many
    rides is spread over many tasks. Only the first and the last attempt of a
    part can go on in another one; these few are joined again per rider. The
    result does not depend on ``part``.
    """
    rides = t.ride_requests.groupBy("ride_id").agg(
        F.max("user_id").alias("user_id"), F.min("request_ts").alias("first_ts"), F.bool_or(F.col("dropoff_ts").isNotNull()).alias("completed"),
    ).where("first_ts IS NOT NULL").withColumns({"last_ts": F.col("first_ts"), "rides": F.lit(1)})
    key = ["user_id", "part"]
    local = _attempts(rides.withColumn("part", F.date_format("first_ts", part)), key, minutes)
    last = F.max("attempt").over(Window.partitionBy(*key))
    local = local.withColumn("at_border", (F.col("attempt") == 1) | (F.col("attempt") == last)).drop("attempt")
    joined = _attempts(local.where("at_border"), ["user_id"], minutes)
    attempts = local.where("NOT at_border").select("rides", "completed").union(joined.select("rides", "completed"))
    return attempts.groupBy(F.col("rides").alias("requests_made")).agg(
        F.count("*").alias("attempts"), F.count_if("completed").alias("completed_attempts")).withColumn(
        "completion_pct", safe_percent("completed_attempts", "attempts"))


def ride_conversion_alerts(t: Tables, days: int = 28, deviations: float = 3.0) -> DataFrame:
    """Daily conversion of every ride step against the ``days`` calendar days before.

    A ride belongs to the date of its earliest request. An alert is a
    conversion more than ``deviations`` standard errors below the usual one.
    Dates without rides are absent and do not shift the days looked back on.
    """
    reached = [F.lit(True), *[F.bool_or(F.col(c).isNotNull()) for c in ("accept_ts", "pickup_ts", "dropoff_ts")],
               F.bool_or(F.col("approved_rows") > 0), F.bool_or(F.col("review_rows") > 0)]
    rides = J.ride_rollup(t).groupBy("ride_id").agg(
        F.to_date(F.min("request_ts")).alias("request_date"), *[c.alias(f"s{i}") for i, c in enumerate(reached, 1) if i > 1]).withColumn("s1", F.lit(True))
    steps = range(2, len(reached) + 1)
    daily = rides.where("request_date IS NOT NULL").groupBy("request_date").agg(
        *[F.count_if(f"s{i - 1}").alias(f"before{i}") for i in steps], *[F.count_if(F.col(f"s{i - 1}") & F.col(f"s{i}")).alias(f"through{i}") for i in steps])
    names = {step: name for step, name, _ in RIDE_SEGMENT_STEPS}
    rows = daily.select("request_date", F.inline(F.array(*[
        F.struct(F.lit(i).alias("funnel_step"), F.lit(names[i]).alias("funnel_name"), F.col(f"before{i}").alias("rides_before"),
                 F.col(f"through{i}").alias("rides_through")) for i in steps])))
    w = Window.partitionBy("funnel_step").orderBy(F.unix_date("request_date")).rangeBetween(-days, -1)
    usual = F.try_divide(F.sum("rides_through").over(w).cast("double"), F.sum("rides_before").over(w).cast("double"))
    rows = rows.withColumns({"conversion": F.try_divide(F.col("rides_through").cast("double"), F.col("rides_before").cast("double")), "usual_conversion": usual})
    p, n = F.col("usual_conversion"), F.col("rides_before")
    return rows.withColumn("is_alert", F.coalesce(p - F.col("conversion") > deviations * F.sqrt(F.try_divide(p * (1 - p), n)), F.lit(False)))


def install_cohort_revenue(t: Tables) -> DataFrame:
    """Approved revenue per install as each monthly cohort of installs ages, per platform.

    A charge counts once for every install whose sign-ups lead to its ride.
    Charges are summed per rider and month before they meet the installs, so a
    very large account is a few rows; only rides that name several riders are
    looked up one by one, as two of them may share an install.
    """
    charges = t.transactions.where(approved()).distinct().groupBy("ride_id", F.trunc("transaction_ts", "month").alias("month")).agg(
        F.sum("purchase_amount_usd").alias("usd"))
    owners = t.ride_requests.where("user_id IS NOT NULL").groupBy("ride_id").agg(F.min("user_id").alias("user_id"), F.max("user_id").alias("_other"))
    links = t.signups.select("user_id", F.col("session_id").alias("app_download_key")).dropna().distinct()
    owned = charges.join(owners, "ride_id")
    alone = owned.where("user_id = _other").groupBy("user_id", "month").agg(F.sum("usd").alias("usd")).join(links, "user_id")
    shared = owned.where("user_id <> _other").select("ride_id", "month", "usd").join(
        t.ride_requests.select("ride_id", "user_id").distinct(), "ride_id").join(links, "user_id").select(
        "ride_id", "month", "usd", "app_download_key").distinct()
    spent = alone.select("app_download_key", "month", "usd").union(shared.select("app_download_key", "month", "usd")).groupBy(
        "app_download_key", "month").agg(F.sum("usd").alias("usd"))

    installs = t.app_downloads.where("download_ts IS NOT NULL").select(
        "app_download_key", "platform", F.trunc("download_ts", "month").alias("install_month")).distinct()
    cohort = ["platform", "install_month"]
    since = (F.year("month") - F.year("install_month")) * 12 + F.month("month") - F.month("install_month")
    revenue = installs.join(spent, "app_download_key").select(*cohort, F.greatest(since, F.lit(0)).alias("months_since"), "usd")
    # One row of nothing for each install puts month 0 on the map and counts the cohort.
    months = installs.select(*cohort, F.lit(0).alias("months_since"), F.lit(None).cast("double").alias("usd"), F.lit(1).alias("one")).unionByName(
        revenue, allowMissingColumns=True).groupBy(*cohort, "months_since").agg(F.sum("usd").alias("usd"), F.sum("one").alias("one"))
    w = Window.partitionBy(*cohort).orderBy("months_since")
    out = months.select(*cohort, "months_since", F.sum("one").over(w).alias("installs"), F.coalesce(F.sum("usd").over(w), F.lit(0.0)).alias("revenue_usd"))
    return out.withColumn("revenue_per_install", F.col("revenue_usd") / F.col("installs"))


def stalled_installs(t: Tables) -> DataFrame:
    """Installs without a completed ride, the step they stopped at and their last activity.

    Riders with a completed ride go first, and with them the largest accounts;
    only the rides of the others are joined to installs.
    """
    links = t.signups.where("session_id IS NOT NULL").select("user_id", "session_id", "signup_ts")
    riders = t.ride_requests.where("dropoff_ts IS NOT NULL").select("user_id").distinct()
    done = links.join(riders, "user_id", "left_semi").select("session_id").distinct()
    installs = t.app_downloads.groupBy("app_download_key").agg(F.min("platform").alias("platform"), F.max("download_ts").alias("download_ts")).join(
        done, F.col("app_download_key") == F.col("session_id"), "left_anti")
    rides = t.ride_requests.join(riders, "user_id", "left_anti").select(
        "user_id", "ride_id", F.col("accept_ts").isNotNull().alias("accepted"), F.greatest("request_ts", "accept_ts", "pickup_ts", "cancel_ts").alias("ride_ts"))
    active = links.join(rides, "user_id", "left").groupBy("session_id").agg(
        F.count_distinct("ride_id").alias("requests"), F.bool_or("accepted").alias("accepted"), F.max(F.greatest("signup_ts", "ride_ts")).alias("seen_ts"))
    stage = F.when(F.col("accepted"), "ride_accepted").when(F.col("requests") > 0, "ride_requested").when(
        F.col("session_id").isNotNull(), "signup").otherwise("download")
    return installs.join(active, F.col("app_download_key") == F.col("session_id"), "left").select(
        "app_download_key", "platform", stage.alias("stalled_after"), F.coalesce("requests", F.lit(0)).alias("requests"),
        F.greatest("download_ts", "seen_ts").alias("last_active_ts"))


def first_ride_curve(t: Tables) -> DataFrame:
    """Share of installs with a completed ride within so many days of the download, per platform.

    Installs too recent to have had the time count only up to their age at the
    end of the data (the Kaplan-Meier estimate), so new installs do not pull
    the curve down.
    """
    dropoffs = t.ride_requests.groupBy("user_id").agg(F.min("dropoff_ts").alias("ride_ts")).where("ride_ts IS NOT NULL")
    first = t.signups.where("session_id IS NOT NULL").join(dropoffs, "user_id").groupBy(
        F.col("session_id").alias("app_download_key")).agg(F.min("ride_ts").alias("ride_ts"))
    installs = t.app_downloads.where("download_ts IS NOT NULL").groupBy("app_download_key").agg(
        F.min("platform").alias("platform"), F.min("download_ts").alias("download_ts")).join(first, "app_download_key", "left")
    end = t.app_downloads.select(F.col("download_ts").alias("at")).union(t.ride_requests.select("dropoff_ts")).agg(F.max("at").alias("end_ts"))
    age = F.floor(micros_between("download_ts", F.coalesce("ride_ts", "end_ts")) / MICROS_PER_DAY)
    days = with_scalars(installs, end).groupBy("platform", F.greatest(age, F.lit(0)).cast("int").alias("days_since_download")).agg(
        F.count("*").alias("installs"), F.count("ride_ts").alias("first_rides"))
    every = days.groupBy("platform").agg(F.max("days_since_download").alias("last")).select(
        "platform", F.explode(F.sequence(F.lit(0), "last")).alias("days_since_download"), F.lit(0).alias("installs"), F.lit(0).alias("first_rides"))
    days = days.union(every).groupBy("platform", "days_since_download").agg(F.sum("installs").alias("installs"), F.sum("first_rides").alias("first_rides"))
    w = Window.partitionBy("platform").orderBy("days_since_download")
    days = days.withColumn("at_risk", F.sum("installs").over(w.rowsBetween(0, Window.unboundedFollowing)))
    # The logarithm has no value where every install left had its first ride that day.
    waiting = F.exp(F.sum(F.log1p(-F.col("first_rides") / F.col("at_risk"))).over(w))
    everyone = F.bool_or(F.col("first_rides") == F.col("at_risk")).over(w)
    return days.select("platform", "days_since_download", "at_risk", "first_rides",
                       F.when(everyone, 100.0).otherwise(100 * (1 - waiting)).alias("converted_pct"))


def journey_events(t: Tables) -> DataFrame:
    """Every dated event ``user_id, at, step, item`` of every account; ``step`` is its place in ``EVENTS``.

    ``item`` is the install or the ride that the event belongs to. Repeated rows repeat their events.
    """
    def events(df: DataFrame, item: str, **times: str) -> DataFrame:
        return df.select("user_id", F.col(item).cast("string").alias("item"), F.inline(F.array(*[
            F.struct(F.lit(EVENTS.index(name)).alias("step"), F.col(at).alias("at")) for name, at in times.items()])))

    riders = t.ride_requests.select("user_id", "ride_id").distinct()
    installs = t.signups.select("user_id", "session_id").join(t.app_downloads, F.col("session_id") == F.col("app_download_key"))
    found = events(installs, "session_id", download="download_ts").union(events(t.signups, "session_id", signup="signup_ts")).union(
        events(t.ride_requests, "ride_id", **{name: f"{name}_ts" for name in EVENTS[2:7]})).union(
        events(t.transactions.where(approved()).select("ride_id", "transaction_ts").join(riders, "ride_id"), "ride_id", payment="transaction_ts")).union(
        events(t.reviews.select("ride_id", "review_ts").join(riders, "ride_id"), "ride_id", review="review_ts"))
    return found.where("user_id IS NOT NULL AND at IS NOT NULL")


def journey_transitions(t: Tables) -> DataFrame:
    """Which event follows which in the journeys of all accounts, how often and after how long.

    Events are put in order within each day of an account, then each day's last
    event is linked to the next day's first, so an account with very many
    rides is spread over many tasks.
    """
    w = Window.partitionBy("user_id", "day").orderBy("at", "step", "item")
    event = F.struct("at", "step", "item")
    ordered = journey_events(t).withColumn("day", F.to_date("at"))
    ordered = ordered.withColumn("again", event.eqNullSafe(F.lag(event).over(w))).where("NOT again")
    within = ordered.withColumn("then", F.lead(F.struct("at", "step")).over(w)).where("then IS NOT NULL").select("user_id", "at", "step", "then")
    days = ordered.groupBy("user_id", "day").agg(F.min(F.struct("at", "step")).alias("first"), F.max(F.struct("at", "step")).alias("last"))
    between = days.select("user_id", "last.*", F.lead("first").over(Window.partitionBy("user_id").orderBy("day")).alias("then"))
    names = F.array(*map(F.lit, EVENTS))
    pairs = within.union(between).select(
        "user_id", F.get(names, F.col("step")).alias("from_event"), F.coalesce(F.get(names, F.col("then.step")), F.lit("end")).alias("to_event"),
        micros_between("at", "then.at").alias("micros"))
    key = ["from_event", "to_event"]
    counts = pairs.groupBy(*key, "user_id").agg(F.count("*").alias("n")).groupBy(*key).agg(
        F.sum("n").alias("transitions"), F.count("*").alias("accounts"))
    medians = exact_quantiles(pairs, key, "micros", {"median": 50}, MICROS_PER_MINUTE)
    return counts.join(medians, key, "left").select(
        *key, "transitions", "accounts", safe_percent("transitions", F.sum("transitions").over(Window.partitionBy("from_event"))).alias("share_pct"),
        (F.col("median") / 1e6).alias("median_seconds"))


# Reference SQL (DuckDB dialect).

TRIP_ATTEMPTS_SQL = """
WITH ride AS (SELECT ride_id, max(user_id) AS u, min(request_ts) AS ts, count(dropoff_ts) > 0 AS done FROM ride_requests GROUP BY ride_id HAVING ts IS NOT NULL),
start AS (SELECT *, ifnull(ts - lag(ts) OVER (PARTITION BY u ORDER BY ts) > INTERVAL 30 MINUTE, true) AS fresh FROM ride),
attempt AS (SELECT u, count_if(fresh) OVER (PARTITION BY u ORDER BY ts, ride_id) AS k, done FROM start),
size AS (SELECT count(*) AS n, bool_or(done) AS done FROM attempt GROUP BY u, k)
SELECT n, count(*), count_if(done), 100 * count_if(done) / count(*) FROM size GROUP BY n
"""

RIDE_CONVERSION_ALERTS_SQL = f"""
WITH ride AS (
    SELECT min(request_ts)::DATE AS day, [true, count(accept_ts) > 0, count(pickup_ts) > 0, count(dropoff_ts) > 0,
        ride_id IN (SELECT ride_id FROM transactions WHERE charge_status = '{APPROVED}'), ride_id IN (SELECT ride_id FROM reviews)] AS was
    FROM ride_requests GROUP BY ride_id HAVING day IS NOT NULL
),
size AS (SELECT day, step, count_if(was[step - 1]) AS n, count_if(was[step - 1] AND was[step]) AS k FROM ride, range(2, 7) r(step) GROUP BY ALL),
rate AS (
    SELECT a.*, a.k / nullif(a.n, 0) AS now, (SELECT sum(k) / nullif(sum(n), 0) FROM size b WHERE b.step = a.step AND b.day BETWEEN a.day - 28 AND a.day - 1) AS usual
    FROM size a
)
SELECT day, step, {[name for _, name, _ in RIDE_SEGMENT_STEPS]}[step], n, k, now, usual, ifnull(usual - now > 3 * sqrt(usual * (1 - usual) / nullif(n, 0)), false) FROM rate
"""

INSTALL_COHORT_REVENUE_SQL = f"""
WITH install AS (SELECT DISTINCT app_download_key AS k, platform, date_trunc('month', download_ts)::DATE AS born FROM app_downloads WHERE download_ts IS NOT NULL),
charge AS (SELECT row_number() OVER () AS i, * FROM (SELECT DISTINCT * FROM transactions WHERE charge_status = '{APPROVED}')),
paid AS (SELECT DISTINCT session_id AS k, i, purchase_amount_usd AS usd, transaction_ts AS ts FROM charge JOIN ride_requests USING (ride_id) JOIN signups USING (user_id)),
aged AS (SELECT platform, born, greatest(datediff('month', born, ts), 0) AS age, usd FROM install JOIN paid USING (k)),
cell AS (SELECT platform, born, age FROM aged UNION SELECT platform, born, 0 FROM install)
SELECT *, usd / installs FROM (SELECT c.*, (SELECT count(DISTINCT k) FROM install i WHERE i.platform IS NOT DISTINCT FROM c.platform AND i.born = c.born) AS installs,
    ifnull((SELECT sum(usd) FROM aged a WHERE a.platform IS NOT DISTINCT FROM c.platform AND a.born = c.born AND a.age <= c.age), 0) AS usd FROM cell c)
"""

STALLED_INSTALLS_SQL = """
WITH seen AS (
    SELECT app_download_key AS k, platform, download_ts, s.user_id, signup_ts, r.*
    FROM app_downloads LEFT JOIN signups s ON session_id = app_download_key LEFT JOIN ride_requests r ON r.user_id = s.user_id
)
SELECT k, min(platform), CASE WHEN count(accept_ts) > 0 THEN 'ride_accepted' WHEN count(ride_id) > 0 THEN 'ride_requested'
    WHEN count(user_id) > 0 THEN 'signup' ELSE 'download' END, count(DISTINCT ride_id),
    greatest(max(download_ts), max(signup_ts), max(request_ts), max(accept_ts), max(pickup_ts), max(cancel_ts))
FROM seen GROUP BY k HAVING count(dropoff_ts) = 0
"""

FIRST_RIDE_CURVE_SQL = """
WITH ride AS (SELECT session_id AS k, min(dropoff_ts) AS first FROM signups JOIN ride_requests USING (user_id) GROUP BY k),
install AS (
    SELECT DISTINCT app_download_key, platform, first IS NOT NULL AS rode, greatest(0, floor((epoch_us(ifnull(first, greatest(
        (SELECT max(download_ts) FROM app_downloads), (SELECT max(dropoff_ts) FROM ride_requests)))) - epoch_us(download_ts)) / 86400e6))::INT AS age
    FROM app_downloads LEFT JOIN ride ON k = app_download_key WHERE download_ts IS NOT NULL
),
day AS (SELECT platform, unnest(range(max(age) + 1))::INT AS d FROM install GROUP BY platform),
risk AS (
    SELECT day.platform, d, count_if(age >= d) AS n, count_if(age = d AND rode) AS rides
    FROM day JOIN install ON install.platform IS NOT DISTINCT FROM day.platform GROUP BY ALL
)
SELECT *, 100 * (1 - product(1 - rides / n) OVER (PARTITION BY platform ORDER BY d)) FROM risk
"""

JOURNEY_TRANSITIONS_SQL = """
WITH event AS (
    SELECT user_id AS u, 1 AS step, 'download' AS name, download_ts AS ts, session_id AS item
    FROM signups JOIN app_downloads ON session_id = app_download_key
    UNION SELECT user_id, 2, 'signup', signup_ts, session_id FROM signups
    UNION SELECT user_id, 3, 'request', request_ts, ride_id::VARCHAR FROM ride_requests
    UNION SELECT user_id, 4, 'accept', accept_ts, ride_id::VARCHAR FROM ride_requests
    UNION SELECT user_id, 5, 'pickup', pickup_ts, ride_id::VARCHAR FROM ride_requests
    UNION SELECT user_id, 6, 'dropoff', dropoff_ts, ride_id::VARCHAR FROM ride_requests
    UNION SELECT user_id, 7, 'cancel', cancel_ts, ride_id::VARCHAR FROM ride_requests
    UNION SELECT user_id, 8, 'payment', transaction_ts, ride_id::VARCHAR FROM ride_requests JOIN transactions USING (ride_id) WHERE charge_status = 'Approved'
    UNION SELECT r.user_id, 9, 'review', review_ts, ride_id::VARCHAR FROM ride_requests r JOIN reviews USING (ride_id)
),
pair AS (
    SELECT u, name, ifnull(lead(name) OVER w, 'end') AS follower, epoch_us(lead(ts) OVER w) - epoch_us(ts) AS gap
    FROM event WHERE u IS NOT NULL AND ts IS NOT NULL WINDOW w AS (PARTITION BY u ORDER BY ts, step, item)
)
SELECT name, follower, count(*), count(DISTINCT u), 100 * count(*) / sum(count(*)) OVER (PARTITION BY name), quantile_disc(gap, 0.5) / 1e6
FROM pair GROUP BY name, follower
"""
