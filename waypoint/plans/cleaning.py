"""Cleaned copies of the five journey tables, with bad rows quarantined.

Each table is reduced to one row per key (identical repeats collapse; for
rides the current row is kept), its spellings are normalised to the declared
values, and every row is checked against a list of rules. A row breaking any
rule gets the names of the rules it breaks and lands in the quarantine part
instead of the clean part. Columns whose values are normalised keep the stored
value beside them, with ``_raw`` after their name. Each table is
computed and written once, partitioned by ``row_status``, so the clean and
quarantined rows come from the same pass over the raw table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waypoint.functions.columns import LOCATION_PATTERN
from waypoint.operators.current import current_rides, current_rows
from waypoint.plans.quality import VIOLATION_RULES
from waypoint.sources import feeds
from waypoint.sources.tables import TABLE_NAMES, Tables

# Declared values of the categorical columns, in their canonical spelling.
PLATFORMS = ["ios", "android", "web"]
AGE_RANGES = ["18-24", "25-34", "35-44", "45-54", "55-64", "Unknown"]
CHARGE_STATUSES = ["Approved", "Declined", "Pending", "Refunded"]

STATUS_COL = "row_status"
REASONS_COL = "quarantine_reasons"


def normalized_platform(c: str = "platform") -> Column:
    """Lower case without surrounding spaces; null when not a declared platform."""
    p = F.lower(F.trim(F.col(c)))
    return F.when(p.isin(PLATFORMS), p)


def normalized_age_range(c: str = "age_range") -> Column:
    """Spaces removed and 'unknown' in any case read as 'Unknown'; null when not a declared range."""
    a = F.regexp_replace(F.col(c), r"\s+", "")
    a = F.when(F.lower(a) == F.lit("unknown"), F.lit("Unknown")).otherwise(a)
    return F.when(a.isin(AGE_RANGES), a)


def normalized_status(c: str = "charge_status") -> Column:
    """Capitalised without surrounding spaces; null when not a declared status."""
    s = F.initcap(F.trim(F.col(c)))
    return F.when(s.isin(CHARGE_STATUSES), s)


def parsed_location(c: str) -> Column:
    """The location when it is exactly 'lat,lon'; null otherwise (free text, spaces, null)."""
    return F.when(F.col(c).rlike(LOCATION_PATTERN), F.col(c))


def _reasons(rules: list[tuple[str, Column]]) -> Column:
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def _with_status(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    out = df.withColumn(REASONS_COL, _reasons(rules))
    return out.withColumn(
        STATUS_COL, F.when(F.size(REASONS_COL) > 0, F.lit("quarantined")).otherwise(F.lit("clean"))
    )


def _one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key: identical repeats collapse, and conflicting rows resolve to the greatest row."""
    rest = [c for c in df.columns if c != key]
    return current_rows(df, key, F.struct(*[F.col(c) for c in rest]))


def clean_tables(t: Tables) -> dict[str, DataFrame]:
    """Each table's rows with ``row_status`` and ``quarantine_reasons``."""
    ride_ids = t.ride_requests.select("ride_id").distinct()
    known = ride_ids.withColumn("_known_ride", F.lit(True))

    downloads = _one_per_key(t.app_downloads, "app_download_key").withColumns({
        "platform_raw": F.col("platform"), "platform": normalized_platform(),
    })
    downloads = _with_status(downloads, [
        ("missing_download_ts", F.col("download_ts").isNull()),
        ("unknown_platform", F.col("platform").isNull()),
    ])

    signups = _one_per_key(t.signups, "user_id").withColumns({
        "age_range_raw": F.col("age_range"), "age_range": normalized_age_range(),
    })
    signups = _with_status(signups, [
        ("missing_session_id", F.col("session_id").isNull()),
        ("missing_signup_ts", F.col("signup_ts").isNull()),
        ("unknown_age_range", F.col("age_range").isNull()),
    ])

    rides = current_rides(t.ride_requests).withColumns({
        "pickup_location_raw": F.col("pickup_location"), "dropoff_location_raw": F.col("dropoff_location"),
        "pickup_location": parsed_location("pickup_location"),
        "dropoff_location": parsed_location("dropoff_location"),
    })
    unreadable = [(f"unreadable_{c}", F.col(f"{c}_raw").isNotNull() & F.col(c).isNull()) for c in ("pickup_location", "dropoff_location")]
    rides = _with_status(rides, [("missing_request_ts", F.col("request_ts").isNull()), *unreadable]
                         + [(name, F.expr(cond)) for name, cond in VIOLATION_RULES])

    charges = t.transactions.distinct().withColumns({
        "charge_status_raw": F.col("charge_status"), "charge_status": normalized_status(),
    }).join(known, "ride_id", "left")
    charges = _with_status(charges, [
        ("missing_transaction_id", F.col("transaction_id").isNull()),
        ("missing_amount", F.col("purchase_amount_usd").isNull()),
        ("unknown_charge_status", F.col("charge_status").isNull()),
        ("unknown_ride", F.col("_known_ride").isNull()),
    ]).drop("_known_ride")

    reviews = _one_per_key(t.reviews, "review_id").join(known, "ride_id", "left")
    reviews = _with_status(reviews, [
        ("unknown_ride", F.col("_known_ride").isNull()),
        ("missing_rating", F.col("rating").isNull()),
        ("rating_out_of_range", ~F.col("rating").between(1, 5)),
    ]).drop("_known_ride")

    return dict(zip(TABLE_NAMES, [downloads, signups, rides, charges, reviews]))


def write_clean_tables(spark: SparkSession, t: Tables, out: str) -> DataFrame:
    """Write every cleaned table to ``out/<table>`` and return rows per table and status as written.

    The five writes are independent jobs, submitted together from driver
    threads so they share the executors instead of running one after another.
    """
    out = out.rstrip("/")
    tables = clean_tables(t)
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(lambda item: feeds.export_dataset(item[1], f"{out}/{item[0]}", partition_by=[STATUS_COL]),
                      tables.items()))
    parts = [
        spark.read.parquet(f"{out}/{name}").groupBy(F.lit(name).alias("table_name"), STATUS_COL).agg(
            F.count(F.lit(1)).cast("bigint").alias("rows")
        )
        for name in tables
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
