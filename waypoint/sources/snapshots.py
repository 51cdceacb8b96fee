"""A keyed Parquet table kept current by upserting batches of rows.

Every batch is reduced to one row per key and lands in a numbered folder of
its own, so an upsert costs the size of the batch. Readers take one row per
key over all folders, by a total order over whole rows: batch boundaries,
arrival order and repeated batches change nothing. After some batches the
whole table is written into one new folder, which from then on stands for all
folders with lower numbers.

A folder counts only once Spark has committed it. An upsert therefore shows in
one step, and one that was stopped leaves the table as it was and can be
rerun. Nothing is overwritten or removed: readers keep their files, and
folders below the last ``merged`` one may be deleted when no reader is left.
One upsert runs at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from waypoint.sources import feeds

FOLDER = re.compile(r"(batch|merged)-([0-9]+)")


def _folders(spark: SparkSession, path: str) -> tuple[list[str], int]:
    """The folders that make up the table now, and the highest number in use."""
    found = [(int(m[2]), m[1]) for m in map(FOLDER.fullmatch, feeds.names_in(spark, path)) if m]
    current = []
    for number, kind in sorted(found, reverse=True):
        folder = f"{path}/{kind}-{number}"
        if feeds.is_complete(spark, folder):
            current.append(folder)
            if kind == "merged":
                break
    return current, max(found, default=(0, ""))[0]


def read_snapshot(spark: SparkSession, path: str, schema: StructType, pick: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The table's rows, one per key by ``pick``; empty when nothing was written yet."""
    folders, _ = _folders(spark, path.rstrip("/"))
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*folders)
    return pick(rows) if len(folders) > 1 else rows


def upsert(batch: DataFrame, path: str, pick: Callable[[DataFrame], DataFrame], merge_after: int = 16) -> None:
    """Merge ``batch`` into the table at ``path``; ``pick`` keeps one row per key.

    When more than ``merge_after`` folders make up the table, it is written anew as one.
    """
    spark, path = batch.sparkSession, path.rstrip("/")
    _, last = _folders(spark, path)
    pick(batch).write.parquet(f"{path}/batch-{last + 1}")
    if len(_folders(spark, path)[0]) > merge_after:
        read_snapshot(spark, path, batch.schema, pick).write.parquet(f"{path}/merged-{last + 2}")
