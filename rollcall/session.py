"""Session helpers: building a session and finding the shared working folder."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every rollcall session wants: adaptive execution re-plans joins and
# coalesces/splits shuffle partitions from runtime sizes, and skewed join
# partitions are split instead of landing in one task.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Folder listings of partitioned tables run as one small job, not one task per folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "rollcall", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with rollcall's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Checkpoints, staged batches, run tables and archives live below it, so every
    executor can reach them. Only a local-mode session without the setting gets a
    fresh temporary folder; a cluster session without it is a configuration error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollcall-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def run_root(spark: SparkSession, dataset: str) -> str:
    """A new, unique folder for one run of one dataset's load."""
    stamp = _dt.datetime.now().strftime("%Y%m%d%H%M%S")
    return f"{shared_dir(spark)}/rollcall-runs/{dataset}-{stamp}-{uuid.uuid4().hex[:8]}"
