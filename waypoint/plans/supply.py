"""Driver supply from shifts: how well drivers are used and where they are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypoint.functions.columns import hour_of_day, location_zone, safe_percent
from waypoint.operators.current import current_rides
from waypoint.operators.intervals import MICROS_PER_HOUR, edges, hours_touched, open_until_next
from waypoint.plans.analytics import ZONE_SQL
from waypoint.plans.quality import CURRENT_RIDES_SQL


def _hours(micros) -> F.Column:
    return micros.cast("double") / MICROS_PER_HOUR


def driver_utilisation(rides: DataFrame, shifts: DataFrame) -> DataFrame:
    """Share of each driver's time on shift spent with a rider aboard, and rides accepted off shift.

    Time counts once, however many shifts or rides overlap, and riding counts
    only while a shift is open. A shift holds its start but not its end.
    Shifts without a length or with a null time only keep their driver's row.
    """
    online = shifts.select("driver_id", F.lit(True).alias("has_shift"), F.inline(edges("start_ts", "end_ts", "shifts")))
    aboard = rides.select("driver_id", F.inline(edges("pickup_ts", "dropoff_ts", "rides"))).where("at IS NOT NULL")
    accepted = rides.where("accept_ts IS NOT NULL").select("driver_id", "ride_id", F.col("accept_ts").alias("at"))
    events = online.unionByName(aboard, allowMissingColumns=True).unionByName(accepted, allowMissingColumns=True).where(
        "driver_id IS NOT NULL").fillna(0, ["shifts", "rides"])
    time = open_until_next(events, ["driver_id"], ["shifts", "rides"])
    on_shift = F.coalesce(F.sum(F.when(F.col("shifts") > 0, F.col("micros"))), F.lit(0))
    riding = F.coalesce(F.sum(F.when((F.col("shifts") > 0) & (F.col("rides") > 0), F.col("micros"))), F.lit(0))
    return time.groupBy("driver_id").agg(
        _hours(on_shift).alias("shift_hours"), _hours(riding).alias("ride_hours"), safe_percent(riding, on_shift).alias("utilisation_pct"),
        F.count_distinct(F.when(F.col("shifts") == 0, F.col("ride_id"))).alias("rides_off_shift"), F.bool_or("has_shift").alias("has_shift"),
    ).where("has_shift").drop("has_shift")


def surge_supply_gap(rides: DataFrame, shifts: DataFrame) -> DataFrame:
    """Ride requests against driver time on shift, per pickup zone and hour of the day.

    A shift belongs to the zone it starts in and counts in every hour for the
    time it covers. Several open shifts of one driver in one zone count once.
    """
    asked = rides.where("request_ts IS NOT NULL").select(
        location_zone("pickup_location").alias("pickup_zone"), hour_of_day("request_ts").alias("hour_of_day"), "ride_id")
    requests = asked.where("pickup_zone IS NOT NULL").groupBy("pickup_zone", "hour_of_day").agg(F.count_distinct("ride_id").alias("requests"))
    online = shifts.where("end_ts > start_ts").select(
        "driver_id", location_zone("start_location").alias("pickup_zone"), F.inline(edges("start_ts", "end_ts", "shifts")))
    time = open_until_next(online.where("pickup_zone IS NOT NULL"), ["driver_id", "pickup_zone"], ["shifts"])
    hours = time.where("shifts > 0 AND micros > 0").select("pickup_zone", F.inline(hours_touched("at", "until"))).groupBy(
        "pickup_zone", "hour_of_day").agg(F.sum("micros").alias("micros"))
    n = F.coalesce("requests", F.lit(0))
    driver_hours = _hours(F.coalesce("micros", F.lit(0)))
    return requests.join(hours, ["pickup_zone", "hour_of_day"], "full").select(
        "pickup_zone", "hour_of_day", n.alias("requests"), driver_hours.alias("driver_hours"),
        F.try_divide(n.cast("double"), driver_hours).alias("requests_per_driver_hour"))


def free_drivers(rides: DataFrame, shifts: DataFrame, places: int) -> DataFrame:
    """Times ``(area, at, until)`` at which one driver is on shift, without a ride, and last seen in ``area``.

    A driver is seen where a shift starts and where a ride ends. The times of
    one driver never overlap. ``rides`` holds one row per ride.
    """
    def seen(at: str, kind: int, key: str, location: str) -> F.Column:
        area = location_zone(location, places)
        return F.when(area.isNotNull(), F.struct(F.col(at).alias("at"), F.lit(kind).alias("kind"), F.col(key).alias("id"), area.alias("area")))

    end = F.coalesce("dropoff_ts", "cancel_ts")
    online = shifts.select("driver_id", F.inline(edges("start_ts", "end_ts", "shifts")))
    busy = rides.withColumn("end_ts", end).select("driver_id", F.inline(edges("accept_ts", "end_ts", "rides")))
    places_seen = shifts.select("driver_id", seen("start_ts", 0, "shift_id", "start_location").alias("seen")).union(
        rides.select("driver_id", seen("dropoff_ts", 1, "ride_id", "dropoff_location").alias("seen"))).withColumn("at", F.col("seen.at"))
    events = online.unionByName(busy, allowMissingColumns=True).unionByName(places_seen, allowMissingColumns=True).where(
        "driver_id IS NOT NULL AND at IS NOT NULL").fillna(0, ["shifts", "rides"])
    latest = F.max("seen").over(Window.partitionBy("driver_id").orderBy("at"))
    states = open_until_next(events.withColumn("area", latest["area"]), ["driver_id"], ["shifts", "rides"])
    return states.where("shifts > 0 AND rides = 0 AND micros > 0 AND area IS NOT NULL").select("area", "at", "until")


def unserved_requests(rides: DataFrame, shifts: DataFrame, places: int = 1) -> DataFrame:
    """Requests that no driver accepted, each with the number of drivers who were free in its area.

    None free means that drivers were missing; several free point to failed
    matching. An area is a location rounded to ``places`` decimal places. Each
    day of an area is counted on its own, starting from the drivers free at
    midnight, so a busy area is spread over many tasks.
    """
    rides = current_rides(rides)
    asked = rides.where("accept_ts IS NULL AND request_ts IS NOT NULL").select(
        location_zone("pickup_location", places).alias("area"), F.col("request_ts").alias("at"), F.lit(0).alias("free"), "ride_id")
    free = free_drivers(rides, shifts, places).select("area", F.inline(edges("at", "until", "free")))
    events = asked.where("area IS NOT NULL").unionByName(free, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    before = Window.partitionBy("area").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    midnight = events.groupBy("area", "day").agg(F.sum("free").alias("free")).select(
        "area", "day", F.col("day").cast("timestamp_ntz").alias("at"), F.coalesce(F.sum("free").over(before), F.lit(0)).alias("free"))
    count = F.sum("free").over(Window.partitionBy("area", "day").orderBy("at"))
    return events.unionByName(midnight, allowMissingColumns=True).withColumn("free_drivers", count).where("ride_id IS NOT NULL").select(
        "ride_id", F.col("at").alias("request_ts"), F.col("area").alias("pickup_area"), "free_drivers")


# Reference SQL (DuckDB dialect). It cuts time at every edge and asks for each
# piece which intervals hold it.

DRIVER_UTILISATION_SQL = """
WITH shift AS (SELECT DISTINCT driver_id AS d, start_ts AS a, end_ts AS b FROM driver_shifts WHERE end_ts > start_ts),
trip AS (SELECT DISTINCT driver_id AS d, pickup_ts AS a, dropoff_ts AS b FROM ride_requests WHERE dropoff_ts > pickup_ts),
cut AS (SELECT DISTINCT d, unnest([a, b]) AS a FROM (FROM shift UNION ALL FROM trip)),
piece AS (SELECT d, a, lead(a) OVER (PARTITION BY d ORDER BY a) AS b FROM cut),
spent AS (
    SELECT d, epoch_us(b) - epoch_us(a) AS t, EXISTS (FROM trip r WHERE r.d = p.d AND r.a <= p.a AND r.b >= p.b) AS riding
    FROM piece p WHERE EXISTS (FROM shift s WHERE s.d = p.d AND s.a <= p.a AND s.b >= p.b)
),
used AS (SELECT d, sum(t)::DOUBLE AS online, ifnull(sum(t) FILTER (riding), 0)::DOUBLE AS aboard FROM spent GROUP BY d),
off AS (
    SELECT driver_id AS d, count(DISTINCT ride_id) AS n FROM ride_requests r
    WHERE accept_ts IS NOT NULL AND NOT EXISTS (FROM shift s WHERE s.d = r.driver_id AND accept_ts >= s.a AND accept_ts < s.b) GROUP BY d
)
SELECT d, ifnull(online, 0) / 3.6e9, ifnull(aboard, 0) / 3.6e9, 100 * aboard / online, ifnull(n, 0)
FROM (SELECT DISTINCT driver_id AS d FROM driver_shifts) LEFT JOIN used USING (d) LEFT JOIN off USING (d)
"""

SURGE_SUPPLY_GAP_SQL = f"""
WITH shift AS (
    SELECT DISTINCT driver_id AS d, {ZONE_SQL.format(c='start_location')} AS zone, start_ts AS a, end_ts AS b FROM driver_shifts WHERE end_ts > start_ts
),
cut AS (
    SELECT DISTINCT d, zone, unnest([a, b] || generate_series(date_trunc('hour', a) + INTERVAL 1 HOUR, b, INTERVAL 1 HOUR)) AS a
    FROM shift WHERE zone IS NOT NULL
),
piece AS (SELECT *, lead(a) OVER (PARTITION BY d, zone ORDER BY a) AS b FROM cut),
supply AS (
    SELECT zone, hour(a) AS h, sum(epoch_us(b) - epoch_us(a)) / 3.6e9 AS hours FROM piece p
    WHERE EXISTS (FROM shift s WHERE s.d = p.d AND s.zone = p.zone AND s.a <= p.a AND s.b >= p.b) GROUP BY ALL
),
demand AS (
    SELECT zone, h, count(DISTINCT ride_id) AS n
    FROM (SELECT {ZONE_SQL.format(c='pickup_location')} AS zone, hour(request_ts) AS h, ride_id FROM ride_requests)
    WHERE zone IS NOT NULL AND h IS NOT NULL GROUP BY zone, h
)
SELECT zone, h, ifnull(n, 0), ifnull(hours, 0), ifnull(n, 0) / hours FROM demand FULL JOIN supply USING (zone, h)
"""

AREA_SQL = ZONE_SQL.replace("%.2f", "%.1f").replace(", 2))", ", 1))")

UNSERVED_REQUESTS_SQL = f"""
WITH ride AS ({CURRENT_RIDES_SQL}),
ask AS (
    SELECT ride_id, request_ts AS t, {AREA_SQL.format(c='pickup_location')} AS area FROM ride
    WHERE accept_ts IS NULL AND request_ts IS NOT NULL AND area IS NOT NULL
),
seen AS (
    SELECT driver_id AS d, start_ts AS ts, 0 AS kind, shift_id AS id, {AREA_SQL.format(c='start_location')} AS area FROM driver_shifts
    UNION ALL SELECT driver_id, dropoff_ts, 1, ride_id, {AREA_SQL.format(c='dropoff_location')} FROM ride
),
online AS (SELECT DISTINCT ride_id, t, driver_id AS d FROM ask JOIN driver_shifts ON t >= start_ts AND t < end_ts),
busy AS (SELECT o.ride_id, o.d FROM online o JOIN ride r ON r.driver_id = o.d AND t >= accept_ts AND t < ifnull(dropoff_ts, cancel_ts)),
free AS (
    SELECT o.ride_id, o.d, arg_max(area, (ts, kind, id)) AS area FROM online o ANTI JOIN busy USING (ride_id, d)
    JOIN seen s ON s.d = o.d AND ts <= t WHERE area IS NOT NULL GROUP BY ALL
)
SELECT ride_id, t, area, count(d) FROM ask LEFT JOIN free USING (ride_id, area) GROUP BY ALL
"""
