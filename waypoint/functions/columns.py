"""Column expressions used across the funnel reports.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "APPROVED",
    "UNKNOWN_AGE",
    "approved",
    "fill_unknown",
    "cohort_date",
    "day_start",
    "hour_of_day",
    "weekday_iso",
    "hour_start",
    "safe_percent",
    "rounded_ratio",
    "conversion_rate",
    "drop_off_rate",
    "micros_between",
    "seconds_between",
    "ride_status",
    "location_zone",
    "stage_keys",
    "pad_measure",
    "cast_measure",
]

# The one charge status the funnel reports count as a payment, compared exactly.
APPROVED = "Approved"
# Label given to a missing age range in the user-level segments.
UNKNOWN_AGE = "Unknown"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def approved(status="charge_status") -> Column:
    """True when the charge status is exactly 'Approved' (case and spaces matter)."""
    return _c(status) == F.lit(APPROVED)


def stage_keys(key, pred) -> Column:
    """The key where the stage predicate holds, otherwise null (so distinct counts skip the row)."""
    return F.when(_c(pred), _c(key))


def pad_measure(fill) -> Column:
    """A constant measure (null or zero) for stages that come before the measured entity exists."""
    return F.lit(fill).cast("long")


# Casts the reports apply to measures: floating rates, exact decimal operands,
# 64-bit and 32-bit counts.
MEASURE_TYPES = {"float": "double", "numeric": "decimal(19,0)", "bigint": "bigint", "int": "int"}


def cast_measure(c, kind: str) -> Column:
    """Cast a measure to one of ``MEASURE_TYPES``."""
    return _c(c).cast(MEASURE_TYPES[kind])


def fill_unknown(c) -> Column:
    """Replaces a null segment value with 'Unknown'."""
    return F.coalesce(_c(c), F.lit(UNKNOWN_AGE))


def cohort_date(ts) -> Column:
    """Calendar date of a wall-time timestamp."""
    return F.to_date(_c(ts))


def day_start(ts) -> Column:
    """Midnight of the timestamp's day, still a zone-free timestamp."""
    return _c(ts).cast("date").cast("timestamp_ntz")


def hour_of_day(ts) -> Column:
    """Hour 0-23 of a wall-time timestamp, independent of the session zone."""
    return F.hour(_c(ts)).cast("int")


def weekday_iso(ts) -> Column:
    """ISO weekday, 1 for Monday to 7 for Sunday."""
    return ((F.dayofweek(_c(ts)) + 5) % 7 + 1).cast("int")


def hour_start(ts) -> Column:
    """The timestamp truncated to its clock hour, still zone-free (``date_trunc`` would pass
    through the session time zone and move hours that a daylight-saving change skips)."""
    t = _c(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def safe_percent(n, d) -> Column:
    """``n / d * 100`` in double precision; null when ``d`` is null or zero."""
    return F.try_divide(_c(n).cast("double"), _c(d).cast("double")) * F.lit(100.0)


def rounded_ratio(n, d, scale: int = 2) -> Column:
    """Exact ratio ``n / d`` rounded half away from zero; decimal, null for a zero divisor."""
    num = cast_measure(n, "numeric")
    den = cast_measure(F.when(_c(d) != 0, _c(d)), "numeric")
    return F.round(num / den, scale)


def conversion_rate(n, p, percent: bool = False) -> Column:
    """``n / p`` rounded to two decimals, optionally scaled to a whole percent after rounding."""
    r = rounded_ratio(n, p)
    return (r * 100 if percent else r).cast("double")


def drop_off_rate(n, p, percent: bool = False) -> Column:
    """``1 - n / p`` rounded to two decimals on its own, optionally scaled to a whole percent."""
    r = rounded_ratio(_c(p) - _c(n), p)
    return (r * 100 if percent else r).cast("double")


def micros_between(start, end) -> Column:
    """Wall-clock ``end - start`` in microseconds; null if either is null.

    The difference is taken on the zone-free values, so it does not depend on
    the session time zone or its daylight-saving changes.
    """
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds with microseconds as the fraction; null if either is null."""
    return micros_between(start, end).cast("double") / F.lit(1_000_000.0)


def ride_status(dropoff="dropoff_ts", cancel="cancel_ts", pickup="pickup_ts", accept="accept_ts") -> Column:
    """Final status of a ride from its milestones, the most advanced first."""
    return (
        F.when(_c(dropoff).isNotNull(), F.lit("completed"))
        .when(_c(cancel).isNotNull(), F.lit("cancelled"))
        .when(_c(pickup).isNotNull(), F.lit("in_progress"))
        .when(_c(accept).isNotNull(), F.lit("accepted"))
        .otherwise(F.lit("unanswered"))
    )


# A location parses when its whole text is two decimal numbers joined by one comma.
LOCATION_PATTERN = r"^(-?[0-9]+)(?:\.([0-9]+))?,(-?[0-9]+)(?:\.([0-9]+))?\z"


def location_zone(loc, places: int = 2) -> Column:
    """Zone of a 'lat,lon' location: each number rounded half away from zero to ``places`` places.

    Rounding depends only on one fraction digit more than is kept, so the text
    is cut there before an exact decimal round. Null when the text does not
    parse (null, free text, spaces or other forms).
    """
    c = _c(loc)
    ok = c.rlike(LOCATION_PATTERN)

    def part(whole: int, frac: int) -> Column:
        digits = F.substring(F.concat(F.regexp_extract(c, LOCATION_PATTERN, frac), F.lit("0" * (places + 1))), 1, places + 1)
        text = F.concat(F.regexp_extract(c, LOCATION_PATTERN, whole), F.lit("."), digits)
        return F.round(text.try_cast(f"decimal(38,{places + 1})"), places).cast(f"decimal(38,{places})").cast("string")

    return F.when(ok, F.concat(part(1, 2), F.lit(","), part(3, 4)))
