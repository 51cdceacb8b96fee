"""Streaming versions of the demand, funnel, revenue and conversion reports.

Each report is a transformation of streaming DataFrames read from the raw
table folders, so new files are picked up as they land. Distinct counts are
kept exact by deduplicating (group, key) pairs in the state store before a
plain count; the state is checkpointed, so a restarted stream neither loses
nor double counts rows. No watermark is set: every row counts however late
it arrives, which means the deduplication state grows with the number of
distinct keys (use the RocksDB state store provider for large streams).

The transformations also accept batch DataFrames, which is how their results
are compared with the batch reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypoint.functions.columns import APPROVED, hour_of_day, hour_start
from waypoint.sources.tables import SCHEMAS, read_table_stream
from waypoint.streaming.sinks import (
    additive_sink,
    default_paths,
    read_latest,
    run_available,
    snapshot_sink,
)

RIDE_STEPS = [
    (1, "ride requests", "request_ts"), (2, "ride accepted", "accept_ts"),
    (3, "ride pickup", "pickup_ts"), (4, "ride dropoff", "dropoff_ts"),
]

HOURLY_DEMAND_SCHEMA = "request_hour int, requests bigint"
RIDE_FUNNEL_SCHEMA = "funnel_step int, step_name string, ride_count bigint"
REVENUE_SCHEMA = "transaction_date date, approved_transactions bigint, approved_usd double"
WINDOWS_SCHEMA = "window_start timestamp_ntz, requests bigint"
CONVERSION_SCHEMA = "download_date date, downloads bigint, signed_up bigint"


def hourly_demand_counts(rides: DataFrame) -> DataFrame:
    """Distinct rides requested per hour of day."""
    pairs = rides.where(F.col("request_ts").isNotNull()).select(
        hour_of_day("request_ts").alias("request_hour"), "ride_id"
    )
    return pairs.dropDuplicates(["request_hour", "ride_id"]).groupBy("request_hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests")
    )


def ride_funnel_counts(rides: DataFrame) -> DataFrame:
    """Distinct rides with each of the request, accept, pickup and dropoff milestones set.

    A row contributes one (step, ride) pair per milestone it carries, so a
    stale row missing a milestone adds nothing and removes nothing.
    """
    steps = F.array(*[
        F.when(F.col(c).isNotNull(), F.struct(F.lit(step).alias("funnel_step"), F.lit(name).alias("step_name")))
        for step, name, c in RIDE_STEPS
    ])
    pairs = rides.select("ride_id", F.explode(F.filter(steps, lambda s: s.isNotNull())).alias("_s")).select(
        "_s.funnel_step", "_s.step_name", "ride_id"
    )
    return pairs.dropDuplicates(["funnel_step", "ride_id"]).groupBy("funnel_step", "step_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("ride_count")
    )


def revenue_counts(transactions: DataFrame) -> DataFrame:
    """Approved charges and their revenue per calendar day, each distinct full row once."""
    approved = transactions.where(F.col("charge_status") == F.lit(APPROVED)).dropDuplicates()
    return approved.groupBy(F.to_date("transaction_ts").alias("transaction_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("approved_transactions"),
        F.sum("purchase_amount_usd").alias("approved_usd"),
    )


def request_window_counts(rides: DataFrame) -> DataFrame:
    """Distinct rides per clock hour of request time (wall time)."""
    pairs = rides.where(F.col("request_ts").isNotNull()).select(
        hour_start("request_ts").alias("window_start"), "ride_id"
    )
    return pairs.dropDuplicates(["window_start", "ride_id"]).groupBy("window_start").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests")
    )


def distinct_rows(rides: DataFrame) -> DataFrame:
    """Each distinct full row once; nulls compare equal."""
    return rides.dropDuplicates()


def conversion_events(downloads: DataFrame, signups: DataFrame) -> DataFrame:
    """First-time facts per install date: a new (key, date) install, or a new signed-up install.

    Both sides are deduplicated, so the stream-stream join emits each signed
    up (key, date) exactly once, whichever side arrives first; the join keeps
    both sides in its state until the match.
    """
    keys = downloads.where(F.col("app_download_key").isNotNull() & F.col("download_ts").isNotNull()).select(
        "app_download_key", F.to_date("download_ts").alias("download_date")
    ).dropDuplicates(["app_download_key", "download_date"])
    sessions = signups.where(F.col("session_id").isNotNull()).select("session_id").dropDuplicates(["session_id"])
    matched = keys.join(sessions, keys.app_download_key == sessions.session_id, "inner")
    new_keys = keys.select("download_date", F.lit(1).cast("bigint").alias("downloads"), F.lit(0).cast("bigint").alias("signed_up"))
    new_matches = matched.select(
        "download_date", F.lit(0).cast("bigint").alias("downloads"), F.lit(1).cast("bigint").alias("signed_up")
    )
    return new_keys.unionByName(new_matches)


def _aggregate_job(
    spark: SparkSession, name: str, location: str, table: str, build, schema: str,
    out: str | None, checkpoint: str | None, max_files_per_trigger: int | None,
) -> DataFrame:
    default_out, default_ck = default_paths(spark, name, location)
    out, checkpoint = out or default_out, checkpoint or default_ck
    source = read_table_stream(spark, location, table, max_files_per_trigger)
    writer = build(source).writeStream.outputMode("complete").foreachBatch(snapshot_sink(out))
    run_available(writer, checkpoint)
    return read_latest(spark, out, schema)


def hourly_demand_stream(spark, location, out=None, checkpoint=None, max_files_per_trigger=None) -> DataFrame:
    """Stream ride requests into the requests-per-hour-of-day table and return it."""
    return _aggregate_job(spark, "hourly_demand", location, "ride_requests", hourly_demand_counts,
                          HOURLY_DEMAND_SCHEMA, out, checkpoint, max_files_per_trigger)


def ride_funnel_stream(spark, location, out=None, checkpoint=None, max_files_per_trigger=None) -> DataFrame:
    """Stream ride requests into the four-step ride funnel table and return it."""
    return _aggregate_job(spark, "ride_funnel", location, "ride_requests", ride_funnel_counts,
                          RIDE_FUNNEL_SCHEMA, out, checkpoint, max_files_per_trigger)


def revenue_stream(spark, location, out=None, checkpoint=None, max_files_per_trigger=None) -> DataFrame:
    """Stream charges into the approved revenue per day table and return it."""
    return _aggregate_job(spark, "revenue_by_day", location, "transactions", revenue_counts,
                          REVENUE_SCHEMA, out, checkpoint, max_files_per_trigger)


def request_windows_stream(spark, location, out=None, checkpoint=None, max_files_per_trigger=None) -> DataFrame:
    """Stream ride requests into the requests-per-clock-hour table and return it."""
    return _aggregate_job(spark, "request_windows", location, "ride_requests", request_window_counts,
                          WINDOWS_SCHEMA, out, checkpoint, max_files_per_trigger)


def ride_dedup_stream(spark, location, out=None, checkpoint=None, max_files_per_trigger=None) -> DataFrame:
    """Land the ride request stream once per distinct row in a Parquet table and return the table.

    The file sink records committed files in its own log, so a replayed batch
    never adds a file twice and readers see only committed files.
    """
    default_out, default_ck = default_paths(spark, "ride_dedup", location)
    out, checkpoint = out or default_out, checkpoint or default_ck
    source = read_table_stream(spark, location, "ride_requests", max_files_per_trigger)
    writer = distinct_rows(source).writeStream.outputMode("append").format("parquet").option("path", out)
    run_available(writer, checkpoint)
    return spark.read.schema(SCHEMAS["ride_requests"]).parquet(out)


def signup_conversion_stream(spark, location, out=None, checkpoint=None, max_files_per_trigger=None) -> DataFrame:
    """Join the install and signup streams into installs and signed-up installs per install date."""
    default_out, default_ck = default_paths(spark, "signup_conversion", location)
    out, checkpoint = out or default_out, checkpoint or default_ck
    downloads = read_table_stream(spark, location, "app_downloads", max_files_per_trigger)
    signups = read_table_stream(spark, location, "signups", max_files_per_trigger)
    sink = additive_sink(out, ["download_date"], ["downloads", "signed_up"], CONVERSION_SCHEMA)
    writer = conversion_events(downloads, signups).writeStream.outputMode("append").foreachBatch(sink)
    run_available(writer, checkpoint)
    return read_latest(spark, out, CONVERSION_SCHEMA)


# Reference SQL (DuckDB, over the tables as views) for what each stream ends with.
HOURLY_DEMAND_STREAM_SQL = """
SELECT EXTRACT(HOUR FROM request_ts)::INTEGER AS request_hour, COUNT(DISTINCT ride_id)::BIGINT AS requests
FROM ride_requests WHERE request_ts IS NOT NULL GROUP BY 1
"""

RIDE_FUNNEL_STREAM_SQL = """
SELECT 1 AS funnel_step, 'ride requests' AS step_name, COUNT(DISTINCT ride_id) FILTER (WHERE request_ts IS NOT NULL)::BIGINT AS ride_count FROM ride_requests
UNION ALL SELECT 2, 'ride accepted', COUNT(DISTINCT ride_id) FILTER (WHERE accept_ts IS NOT NULL) FROM ride_requests
UNION ALL SELECT 3, 'ride pickup', COUNT(DISTINCT ride_id) FILTER (WHERE pickup_ts IS NOT NULL) FROM ride_requests
UNION ALL SELECT 4, 'ride dropoff', COUNT(DISTINCT ride_id) FILTER (WHERE dropoff_ts IS NOT NULL) FROM ride_requests
"""

REVENUE_STREAM_SQL = f"""
SELECT transaction_ts::DATE AS transaction_date, COUNT(*)::BIGINT AS approved_transactions,
    SUM(purchase_amount_usd)::DOUBLE AS approved_usd
FROM (SELECT DISTINCT * FROM transactions WHERE charge_status = '{APPROVED}') GROUP BY 1
"""

RIDE_DEDUP_STREAM_SQL = "SELECT DISTINCT * FROM ride_requests"

REQUEST_WINDOWS_STREAM_SQL = """
SELECT DATE_TRUNC('hour', request_ts)::TIMESTAMP AS window_start, COUNT(DISTINCT ride_id)::BIGINT AS requests
FROM ride_requests WHERE request_ts IS NOT NULL GROUP BY 1
"""

SIGNUP_CONVERSION_STREAM_SQL = """
WITH k AS (SELECT DISTINCT app_download_key, download_ts::DATE AS download_date FROM app_downloads
    WHERE app_download_key IS NOT NULL AND download_ts IS NOT NULL),
s AS (SELECT DISTINCT session_id FROM signups WHERE session_id IS NOT NULL)
SELECT download_date, COUNT(*)::BIGINT AS downloads, COUNT(s.session_id)::BIGINT AS signed_up
FROM k LEFT JOIN s ON k.app_download_key = s.session_id GROUP BY 1
"""
