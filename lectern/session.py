"""Session settings and shared storage locations.

Jobs that write tables (quarantines, word lists, partitioned copies, stream sinks and
checkpoints) put them under the cluster's shared checkpoint folder, named by the
``spark.checkpoint.dir`` setting of the running session, so that every executor sees the
same files and a lost executor can be replaced without losing written output.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every lectern job relies on: UTC calendar days, adaptive execution (runtime
# broadcast of small sides, partition coalescing, skew splitting), ANSI arithmetic, and a
# RocksDB state store so that streaming state larger than executor memory spills to disk.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "lectern") -> SparkSession:
    """A local session for running jobs on one machine (tests, command line)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_recommended_conf(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs assume (safe to call on a shared session)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: a machine-local fallback would lose data as soon
    as an executor goes away.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir")
    if not root:
        current = sc.getCheckpointDir()
        root = os.path.dirname(current) if current else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running this job"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder.

    The folder is not created here; Spark writers create it.
    """
    return f"{checkpoint_root(spark)}/lectern/{purpose}-{uuid.uuid4().hex[:12]}"
