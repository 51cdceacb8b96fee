"""Time covered by intervals that may overlap, from one ordered pass over their edges.

Every interval gives two edges, one that opens it and one that closes it. In
order of time, running sums tell how many intervals of each kind are open until
the next edge. Unions, intersections and points inside intervals then need no
join between intervals, and overlaps never count twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypoint.functions.columns import micros_between

MICROS_PER_HOUR = 3_600_000_000


def edges(start: str, end: str, kind: str) -> Column:
    """Two structs ``(at, <kind>)`` for the interval from ``start`` to ``end``, end excluded.

    An interval with a null time or without length gives one edge at no time,
    so that its key keeps a row.
    """
    def edge(at: Column, step: int) -> Column:
        return F.struct(at.alias("at"), F.lit(step).alias(kind))

    return F.when(F.col(end) > F.col(start), F.array(edge(F.col(start), 1), edge(F.col(end), -1))).otherwise(
        F.array(edge(F.lit(None).cast("timestamp_ntz"), 0)))


def open_until_next(events: DataFrame, key: Sequence[str], kinds: Sequence[str]) -> DataFrame:
    """``events(key..., at, kinds...)`` with the number of open intervals of each kind from ``at`` on.

    The state holds for ``micros`` microseconds, until the next event of the
    key; of several events at one time only one has a length above 0.
    """
    w = Window.partitionBy(*key).orderBy("at")
    return events.withColumns({kind: F.sum(kind).over(w) for kind in kinds} | {
        "until": F.lead("at").over(w), "micros": micros_between("at", F.lead("at").over(w))})


def hours_touched(start: str, end: str) -> Column:
    """Structs ``(hour_of_day, micros)``: how long the interval lies in each hour of the day it touches.

    The time of all days is added up, so a very long interval gives at most 24 structs.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    a, b = micros_between(epoch, start), micros_between(epoch, end)
    first, last = F.floor(a / MICROS_PER_HOUR), F.floor((b - 1) / MICROS_PER_HOUR)
    day = 24 * MICROS_PER_HOUR

    def until(t: Column, hour: Column) -> Column:
        """Time in that hour of the day from the epoch to ``t``."""
        within = F.pmod(t, F.lit(day)) - hour * MICROS_PER_HOUR
        return F.floor(t / day) * MICROS_PER_HOUR + F.least(F.greatest(within, F.lit(0)), F.lit(MICROS_PER_HOUR))

    return F.transform(
        F.sequence(F.lit(0), F.least(last - first, F.lit(23)).cast("int")),
        lambda i: F.struct(F.pmod(first + i, F.lit(24)).cast("int").alias("hour_of_day"),
                           (until(b, F.pmod(first + i, F.lit(24))) - until(a, F.pmod(first + i, F.lit(24)))).alias("micros")))
