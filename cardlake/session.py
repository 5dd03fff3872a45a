"""Session helpers: the shared work folder and the settings the jobs rely on."""

from __future__ import annotations

import logging
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Session settings the jobs assume. Library code never changes the shuffle width;
# adaptive execution sizes it and splits skewed join partitions at run time.
# For large inputs, set spark.sql.shuffle.partitions to about the shuffled bytes
# divided by 200 MB and let adaptive execution coalesce from there.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Streaming state (per-category totals, hourly windows, seen ids) in RocksDB,
    # so large state spills to local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a location every executor can reach (HDFS, object
    store), and a cluster session without it is refused. Only a local-mode
    session that names none gets a fresh local folder, registered as its
    checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach; "
                "the jobs write their layers and checkpoints under it"
            )
        root = tempfile.mkdtemp(prefix="cardlake-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/cardlake/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
