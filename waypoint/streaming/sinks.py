"""Output tables for streaming jobs and the runner that drives a stream.

Aggregated stream results are small (one row per hour, day or stage), so each
micro-batch writes a complete new version of the table to
``<root>/batch=<id>``. A version is committed when its ``_SUCCESS`` marker
exists, and readers take the highest committed version. Writing a version is
idempotent: when a micro-batch is replayed after a failure it rewrites the
same folder with the same rows, so nothing is lost or counted twice. Each
version is built only from the stream's own state or from the previous
version, never from the version being written. A sink removes the older
versions it wrote itself in the same run as newer ones commit, keeping the
newest two, so a long-running stream holds a bounded number of versions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from waypoint.session import checkpoint_dir
from waypoint.sources import feeds

VERSION_PREFIX = "batch="


def _fs(spark: SparkSession, path: str):
    return feeds._fs_path(spark, path)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids of the committed versions under ``root``, ascending."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def version_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{batch_id:012d}"


def read_latest(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """The highest committed version (below ``before`` if given); empty with ``schema`` if none."""
    ids = [i for i in committed_versions(spark, root) if before is None or i < before]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, ids[-1]))


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one complete version of a small table, replacing a partial earlier attempt.

    The shuffle leaves the stage that holds the stream's state all its tasks.
    """
    df.repartition(1).write.mode("overwrite").parquet(version_path(root, batch_id))


# Versions a sink keeps of those it wrote itself: the newest, and the one
# before it for readers that opened it just before the newest committed.
KEEP_VERSIONS = 2


class _OwnVersions:
    """The versions one sink wrote in this run; older ones are removed as new ones commit.

    Only folders this sink created in this run are deleted, so a long-running
    stream keeps a bounded number of versions, and versions left by earlier
    runs (which a replayed batch may read) are never touched.
    """

    def __init__(self, root: str):
        self.root = root
        self.written: list[int] = []

    def committed(self, spark, batch_id: int) -> None:
        if batch_id not in self.written:
            self.written.append(batch_id)
        while len(self.written) > KEEP_VERSIONS:
            old = self.written.pop(0)
            fs, p = _fs(spark, version_path(self.root, old))
            fs.delete(p, True)


def snapshot_sink(root: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function for complete-mode aggregates: each batch is the whole table."""
    own = _OwnVersions(root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, root, batch_id)
        own.committed(batch.sparkSession, batch_id)

    return sink


def additive_sink(root: str, keys: list[str], measures: list[str], schema: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function for append-mode streams of per-key increments.

    The batch's increments are summed per key and added to the previous
    committed version; the sum becomes this batch's version.
    """

    own = _OwnVersions(root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        delta = batch.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
        prev = read_latest(spark, root, schema, before=batch_id)
        merged = prev.unionByName(delta).groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])
        write_version(merged, root, batch_id)
        own.committed(spark, batch_id)

    return sink


def stream_name(name: str, location: str) -> str:
    """A folder name for a stream over the tables at ``location``."""
    return f"{name}-{hashlib.sha256(location.encode()).hexdigest()[:12]}"


def default_paths(spark: SparkSession, name: str, location: str) -> tuple[str, str]:
    """Output and checkpoint folders of a named stream, under the session's shared folders.

    The output's name depends on the checkpoint's: a stream that starts anew
    from another checkpoint counts its batches from 0 again, and must not find
    versions of the earlier one.
    """
    folder = stream_name(name, location)
    checkpoint = f"{checkpoint_dir(spark).rstrip('/')}/streams/{folder}"
    return f"{feeds.output_dir(spark)}/streams/{stream_name(folder, checkpoint)}", checkpoint


def run_available(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> None:
    """Run a stream from its checkpoint over every file that has arrived, then stop.

    With the default ``availableNow`` trigger the job is an incremental batch:
    each run processes only files not yet in the checkpoint, so a stopped run
    restarts where it left off. Pass ``trigger={"processingTime": "1 minute"}``
    to keep a stream running instead.
    """
    q = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    if trigger is None:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
