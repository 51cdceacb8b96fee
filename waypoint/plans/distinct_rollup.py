"""Exact distinct users for any set of segments, from one stored summary.

Users who fall in several segments count once in their union, so the counts of
segments cannot be added up. The summary therefore keeps who was there, as a
bitmap for each segment and funnel step; bitmaps are merged with "or" and then
counted. Users are numbered so that those of one segment have neighbouring
numbers, which keeps a segment in few bitmaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypoint.functions.columns import stage_keys
from waypoint.plans import reports
from waypoint.sources.tables import Tables

# Ranges of numbers per segment, so that one very large segment is numbered by several tasks.
SPREAD = 8
GRAIN = ["platform", "age_ranges", "download_month"]


def _numbered(users: DataFrame) -> DataFrame:
    """``key, number`` for every distinct ``key``, without gaps and ordered by the first segment of each."""
    home = ["home", "part"]
    keys = users.groupBy("key").agg(F.min(F.struct("download_date", "platform", "age_ranges")).alias("home")).withColumn(
        "part", F.pmod(F.xxhash64("key"), F.lit(SPREAD)))
    # One row for each segment and part: it grows with dates and platforms, not with users.
    starts = keys.groupBy(*home).agg(F.count("*").alias("n")).select(
        *home, (F.sum("n").over(Window.orderBy(*home).rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("start"))
    ranked = keys.withColumn("place", F.row_number().over(Window.partitionBy(*home).orderBy("key")))
    return ranked.join(starts, home).select("key", (F.col("start") + F.col("place")).alias("number"))


def user_summary(t: Tables) -> DataFrame:
    """``platform, age_ranges, download_date, funnel_step, bucket, users``: who reached a step, as bitmaps.

    Every segment has all seven steps; one that nobody reached has a null bitmap.
    """
    steps = F.array(*[
        F.struct(F.lit(i).alias("funnel_step"), (F.col(key) if flag is None else stage_keys(key, F.col(flag))).cast("string").alias("key"))
        for i, (_, key, flag) in enumerate(reports.SEGMENT_USER_MEASURES)])
    seen = reports.segment_facts(t, reports.day_segment()).select(*reports.SEGMENT, F.inline(steps)).distinct()
    numbers = _numbered(seen.where("key IS NOT NULL"))
    return seen.join(numbers, "key", "left").groupBy(*reports.SEGMENT, "funnel_step", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("users")).withColumn(
        "users", F.when(F.col("bucket").isNotNull(), F.col("users")))


def distinct_users(summary: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Distinct users per step and the ``by`` columns over all segments in ``summary``; filter it first for a set of your own."""
    names = [F.col(c) if isinstance(c, str) else c for c in by]
    merged = summary.groupBy(*names, "funnel_step", "bucket").agg(F.bitmap_or_agg("users").alias("users"))
    return merged.groupBy(*merged.columns[:-2]).agg(F.sum(F.when(F.col("bucket").isNull(), 0).otherwise(F.bitmap_count("users"))).alias("users"))


def rollup(summary: DataFrame) -> DataFrame:
    """Distinct users per step for every combination of platform, age range and month, named by ``grain``."""
    rows = summary.withColumn("download_month", F.trunc("download_date", "month"))
    # Each row goes to the eight grains it belongs to, with nulls for the columns outside a grain.
    grains = F.array(*[F.struct(
        F.lit("+".join(n for n, used in zip(("platform", "age", "month"), mask, strict=True) if used) or "total").alias("grain"),
        *[(F.col(c) if used else F.lit(None).cast(dict(rows.dtypes)[c])).alias(c) for c, used in zip(GRAIN, mask, strict=True)])
        for mask in [(p, a, m) for p in (False, True) for a in (False, True) for m in (False, True)]])
    spread = rows.select("funnel_step", "bucket", "users", F.inline(grains))
    names = F.element_at(F.array(*[F.lit(name) for _, name in reports.SEGMENT_STEPS]), F.col("funnel_step") + 1)
    return distinct_users(spread, ["grain", *GRAIN]).select("grain", *GRAIN, "funnel_step", names.alias("funnel_name"), "users")


# Reference SQL (DuckDB dialect): a recount of the marks behind the segmented funnel.
DISTINCT_FUNNEL_ROLLUP_SQL = f"""{reports.SEGMENT_MARKS},
mark AS (SELECT platform AS p, age_ranges AS a, date_trunc('month', download_date)::DATE AS m, step, person FROM marks)
SELECT ['total', 'month', 'age', 'age+month', 'platform', 'platform+month', 'platform+age', 'platform+age+month'][8 - grouping(p, a, m)] AS grain,
    p, a, m, s.step, {[name for _, name in reports.SEGMENT_STEPS]}[s.step + 1], count(DISTINCT person) FILTER (mark.step = s.step)
FROM mark, range(7) s(step) GROUP BY s.step, CUBE (p, a, m)
"""
