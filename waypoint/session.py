"""Session settings the reports are designed for.

The plans rely on adaptive query execution: it coalesces small shuffle
partitions, turns joins with a small measured side into broadcast joins at
run time (a size-checked broadcast with sort-merge as the fallback) and splits
skewed partitions, such as the rides of one very large business account.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# State store for the streaming jobs: keeps deduplication state on local disk
# instead of the executor heap, so it can grow with the number of distinct keys.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Target size of one task's input split and of one shuffle partition after
# adaptive coalescing: large enough to keep task overhead small, small enough
# to aggregate and sort in executor memory without spilling much.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024
# Share of the input bytes a report shuffles: scans keep the id and time
# columns (not locations or review text) and partial aggregation runs first.
SHUFFLED_FRACTION = 0.25


def cluster_conf(input_bytes: int, total_cores: int, max_partitions: int | None = None) -> dict[str, str]:
    """Settings for a cluster run over ``input_bytes`` of journey tables on ``total_cores`` cores.

    The initial shuffle partition count aims at 256 MB of shuffled data per
    partition, with at least two waves over the cores and, if given,
    at most ``max_partitions``; adaptive execution then coalesces partitions
    that turn out small and splits skewed ones (such as the business
    account's rides). Apply the result to the session builder together with
    ``RECOMMENDED_CONF``.
    """
    wanted = -(-int(input_bytes * SHUFFLED_FRACTION) // TARGET_PARTITION_BYTES)
    shuffle = max(2 * total_cores, wanted)
    if max_partitions:
        shuffle = min(shuffle, max_partitions)
    return {
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * TARGET_PARTITION_BYTES),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    }


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "waypoint") -> SparkSession:
    """A local session with the recommended settings, for tests and local runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, ``spark.checkpoint.dir``.

    On a cluster the folder must be on storage every executor can reach. Only
    a local session without the setting gets a new local folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        current = tempfile.mkdtemp(prefix="waypoint-checkpoint-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


ensure_checkpoint_dir = checkpoint_dir
