"""Session helpers: where intermediate tables live, and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import SparkConf
from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Settings the operators are designed for. AQE turns sort-merge joins into
# broadcast joins when a side proves small at run time, splits skewed join
# partitions (a hot customer holding a large share of all lines), and
# coalesces small shuffle partitions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app_name: str = "tillroll", **conf: str) -> SparkSession:
    """A session with the recommended settings, for local runs and tests.

    A local session without ``spark.checkpoint.dir`` gets a fresh temporary
    folder; on a cluster the setting must name shared storage.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    merged = {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}
    if master.startswith("local") and CHECKPOINT_DIR not in merged:
        preset = SparkConf().get(CHECKPOINT_DIR, None)
        merged[CHECKPOINT_DIR] = preset or tempfile.mkdtemp(prefix="tillroll-")
    for key, value in merged.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master.startswith("local") and not master.startswith("local-cluster")


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach. Only
    a local session without the setting gets a fresh temporary folder.
    """
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="tillroll-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared work folder if unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root = work_root(spark)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root + "/rdd-checkpoints")
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the work root for one run's tables."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size range buckets."""
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    except ValueError:
        return 200
