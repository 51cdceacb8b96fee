"""The five journey tables: declared schemas, checked loading and row counts.

Tables are read by name from a location (a folder holding ``<name>.parquet``
or a catalog database). A table missing a declared column, or holding it with
another type, fails the load instead of being coerced; extra columns are
ignored and values pass through exactly as stored.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _schema(ddl: str) -> StructType:
    """A nullable schema from ``"name type, name type, ..."`` text."""
    fields = []
    for item in ddl.split(","):
        name, kind = item.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


# Declared column names and types of the journey tables, in stored order.
SCHEMAS: dict[str, StructType] = {
    "app_downloads": _schema(
        "app_download_key string, platform string, download_ts timestamp_ntz"
    ),
    "signups": _schema(
        "user_id bigint, session_id string, age_range string, signup_ts timestamp_ntz"
    ),
    "ride_requests": _schema(
        "ride_id bigint, user_id bigint, driver_id bigint, request_ts timestamp_ntz, "
        "accept_ts timestamp_ntz, pickup_location string, pickup_ts timestamp_ntz, "
        "dropoff_location string, dropoff_ts timestamp_ntz, cancel_ts timestamp_ntz"
    ),
    "transactions": _schema(
        "transaction_id bigint, ride_id bigint, purchase_amount_usd double, "
        "charge_status string, transaction_ts timestamp_ntz"
    ),
    "reviews": _schema(
        "review_id bigint, ride_id bigint, driver_id bigint, user_id bigint, rating int, "
        "review_text string, review_ts timestamp_ntz"
    ),
}

TABLE_NAMES = tuple(SCHEMAS)

# Tables beside the customer journey.
SUPPLY_SCHEMAS: dict[str, StructType] = {
    "driver_shifts": _schema(
        "shift_id bigint, driver_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, start_location string"
    ),
}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


@dataclass(frozen=True)
class Tables:
    """The five journey tables as DataFrames with their declared columns.

    ``rides`` and ``segments`` may hold the stored results of ``ride_rollup``
    and ``signup_segments`` over these tables, for jobs that need them several
    times.
    """

    app_downloads: DataFrame
    signups: DataFrame
    ride_requests: DataFrame
    transactions: DataFrame
    reviews: DataFrame
    rides: DataFrame | None = None
    segments: DataFrame | None = None

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self) if f.name in SCHEMAS]


def table_path(location: str, name: str) -> str:
    """Path of one table's Parquet data under a location folder."""
    return f"{location.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema of table ``name`` and keep only its columns."""
    declared = (SCHEMAS | SUPPLY_SCHEMAS)[name]
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


def read_table(spark: SparkSession, location: str, name: str, format: str = "parquet") -> DataFrame:
    """Read one table with its declared schema.

    ``format`` is ``parquet`` (a folder or file per table), ``table`` (a catalog
    table ``<location>.<name>``) or ``csv`` (a folder per table with a header).
    """
    if format == "table":
        df = spark.table(f"{location}.{name}")
    elif format == "csv":
        df = (
            spark.read.schema((SCHEMAS | SUPPLY_SCHEMAS)[name])
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
            .csv(f"{location.rstrip('/')}/{name}")
        )
    else:
        df = spark.read.format(format).load(table_path(location, name))
    return conform(df, name)


def load_tables(spark: SparkSession, location: str, format: str = "parquet") -> Tables:
    """Read the five journey tables from ``location``; nothing is filtered or cleaned."""
    return Tables(**{name: read_table(spark, location, name, format) for name in TABLE_NAMES})


def tables_from_frames(frames: dict[str, DataFrame]) -> Tables:
    """Build a table bundle from DataFrames that already exist, checking each schema."""
    return Tables(**{name: conform(frames[name], name) for name in TABLE_NAMES})


def table_row_counts(t: Tables) -> DataFrame:
    """Rows stored per table, repeats, null keys and orphans included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in t.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def stream_source_pattern(path: str) -> str:
    """A path pattern that a file stream source accepts for a file or a folder.

    A file stream source lists the files matching a pattern; a bracketed last
    character turns a plain path into a pattern that matches only that path.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


# Spark skips files much older than the newest one it has seen, seven days by
# default. Backfills and copies keep old times, so no file is too old here.
ANY_AGE = "36500d"


def read_table_stream(spark: SparkSession, location: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one journey table as a stream of new files, with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_pattern(table_path(location, name)))
