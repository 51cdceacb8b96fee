"""Writing dashboard feeds to folders that a BI tool imports.

A feed is written with Spark's file committer: task output is staged in the
folder's hidden ``_temporary`` area and moved into place at job commit, and
``_SUCCESS`` is written last. A reader that requires ``_SUCCESS`` never sees a
partial feed, and a rerun replaces the earlier output instead of adding to it.

``refresh_feeds`` writes several feeds from one read of the tables and can be
restarted after a stop: a feed is skipped only when it is complete and was
built from exactly the same input files, so a restarted run ends equal to a
fresh one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypoint.session import checkpoint_dir

OUTPUT_DIR_CONF = "spark.waypoint.output.dir"


def output_dir(spark: SparkSession) -> str:
    """Folder for written feeds: the session's ``spark.waypoint.output.dir``, else under the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/waypoint-feeds"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    fs, p = _fs_path(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when the folder holds a committed dataset (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


# CSV as spreadsheets and BI tools read it: a quote inside quotes is doubled, an
# empty text is quoted and a null is not, and nothing is trimmed.
_CSV = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"}


def export_dataset(df: DataFrame, path: str, format: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path``, replacing earlier output; CSV gets a header row and loses nothing."""
    writer = df.write.mode("overwrite").format(format)
    if format == "csv":
        writer = writer.options(**_CSV, nullValue="", emptyValue='""')
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_dataset(spark: SparkSession, path: str, like: DataFrame, format: str = "parquet") -> DataFrame:
    """Read a committed feed back with the schema of the frame it was written from."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"no complete dataset at {path}")
    reader = spark.read.schema(like.schema).format(format)
    if format == "csv":
        # The reader turns unquoted nothing into its null value; no text equals a name made up for this read.
        reader = reader.options(**_CSV, multiLine=True, nullValue=uuid4().hex, emptyValue="", mode="FAILFAST")
    return reader.load(path)


def column_manifest(dataset: str, df: DataFrame) -> DataFrame:
    """Rows, nulls and distinct non-null values of every column of ``df``, zeros if it has no rows.

    All columns are counted together: values are grouped by column first, so
    repeated ones are combined before the shuffle.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), F.lit(1).alias("n")) for c in df.columns])
    none = df.sparkSession.createDataFrame([(c, None, 0) for c in df.columns], "column_name string, value string, n int")
    values = df.select(F.inline(cells)).union(none).groupBy("column_name", "value").agg(F.sum("n").alias("n"))
    return values.groupBy(F.lit(dataset).alias("dataset"), "column_name").agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"))


def input_fingerprint(spark: SparkSession, frames: Mapping[str, DataFrame]) -> str:
    """A digest of the files behind the given frames: names, sizes and modification times.

    The file system is asked once for each folder, however many files it holds.
    """
    items = []
    for name in sorted(frames):
        files = {unquote(f).rpartition("/")[::2] for f in frames[name].inputFiles()}
        for folder in sorted({folder for folder, _ in files}):
            fs, p = _fs_path(spark, folder)
            for st in fs.listStatus(p):
                if (folder, file := st.getPath().getName()) in files:
                    items.append(f"{name}|{folder}/{file}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(items)).encode()).hexdigest()[:20]


MARKER = "dataset string, row_count bigint, source string"


def refresh_feeds(
    spark: SparkSession,
    feeds: Mapping[str, Callable[[], DataFrame]],
    out: str,
    fingerprint: str,
    format: str = "parquet",
) -> DataFrame:
    """Write every feed under ``out/<name>`` and return (dataset, row_count) per feed.

    The marker ``out/_state/<name>`` names the input a feed was built from and
    its row count. It is cleared before the feed is written again and set once
    the feed is complete, so it never speaks for rows of another input. On a
    rerun with the same input and format a feed that has its marker is kept.
    The feeds are independent, so their jobs are submitted together from
    driver threads and share the executors: one feed's small final stages do
    not leave the cluster idle.
    """
    out = out.rstrip("/")
    built_from = f"{fingerprint}-{format}"

    def mark(name: str, source: str, rows: int) -> None:
        spark.createDataFrame([(name, rows, source)], MARKER).coalesce(1).write.mode("overwrite").parquet(f"{out}/_state/{name}")

    def refresh(name: str, build: Callable[[], DataFrame]) -> str:
        target, marker = f"{out}/{name}", f"{out}/_state/{name}"
        known = is_complete(spark, target) and is_complete(spark, marker)
        if not known or spark.read.schema(MARKER).parquet(marker).where(F.col("source") == built_from).isEmpty():
            df = build()
            mark(name, "", 0)
            export_dataset(df, target, format)
            mark(name, built_from, read_dataset(spark, target, df, format).count())
        return marker

    with ThreadPoolExecutor(max_workers=max(1, len(feeds))) as pool:
        markers = list(pool.map(lambda item: refresh(*item), feeds.items()))
    counts = [spark.read.parquet(marker) for marker in markers]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result.select("dataset", F.col("row_count").cast("bigint"))


def location_digest(location: str) -> str:
    """A short stable name for an input location, to keep outputs of different inputs apart."""
    return hashlib.sha256(location.encode()).hexdigest()[:12]
