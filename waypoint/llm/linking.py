"""Groups of linked rows: the smallest id reachable from every linked id.

Alternates two star steps. In the first, every id points its larger
neighbours at its smallest neighbour; in the second, it points its smaller
ones there. Components shrink to stars in a number of rounds that grows with
the logarithm of their size, not with their diameter. Each step is a grouped
minimum and a join, so one id with very many links is reduced map-side and
its join partition can be split. Each round is checkpointed to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypoint.session import checkpoint_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """``links(a, b)`` in any order and number; returns ``(id, component)``.

    Only ids with a link to another id appear, except the smallest id of
    each component: callers treat absent ids as their own component.
    """
    checkpoint_dir(links.sparkSession)
    stars = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component"))
        .distinct()
        .checkpoint()
    )
    before = None
    while (now := _fingerprint(stars)) != before:
        before = now
        both = stars.select(F.col("id").alias("u"), F.col("component").alias("v")).union(stars.select("component", "id"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(lowest, "u").where("v > u").select(F.col("v").alias("id"), F.col("m").alias("component"))
        larger = larger.distinct()
        root = larger.groupBy("id").agg(F.min("component").alias("m"))
        moved = larger.join(root, "id").where("component <> m").select(F.col("component").alias("id"), "m")
        stars = moved.union(root).distinct().select("id", F.col("m").alias("component")).checkpoint()
    return stars


def _fingerprint(stars: DataFrame) -> tuple:
    code = F.xxhash64("id", "component").cast("decimal(20,0)")
    return tuple(stars.agg(F.count("*"), F.sum(code)).first())
