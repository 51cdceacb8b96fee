"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from waypoint.session import checkpoint_dir


def stored(frame: DataFrame) -> DataFrame:
    """Write ``frame`` once to a new folder under ``spark.checkpoint.dir`` and read it from there.

    Later steps then start from the files: they neither repeat the work
    behind ``frame`` nor lose it with an executor.
    """
    path = f"{checkpoint_dir(frame.sparkSession)}/table-{uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
