"""Session settings and shared storage locations.

Operators never create a session or change its settings: the caller owns the
session. ``build_session`` is a convenience for scripts and tests and carries
the settings the jobs are tuned for.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around. Adaptive execution re-plans joins
# and coalesces small shuffle partitions at run time, and splits skewed join
# partitions (a few questions and users draw a large share of all answers).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.ui.enabled": "false",
    # Streaming state (per-key counters) lives in RocksDB on local disk
    # instead of the JVM heap, and each micro-batch checkpoints only the
    # changed keys.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Iterative jobs checkpoint every round; let Spark remove a round's
    # checkpoint files once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "threadlens",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with ``RECOMMENDED_CONF`` applied.

    ``shuffle_partitions`` should follow the data size: roughly one partition
    per 128-256 MB of shuffled data on a cluster, or the core count locally.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


# Local-mode fallback folders, one per application, for sessions started
# without spark.checkpoint.dir.
_LOCAL_BASES: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage (HDFS, object store).
    Without it, a checkpoint directory set on the context is used; only a
    local-mode session with neither gets a fresh local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    sc = spark.sparkContext
    if sc.applicationId in _LOCAL_BASES:
        return _LOCAL_BASES[sc.applicationId]
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "so jobs can checkpoint and store intermediate tables"
        )
    _LOCAL_BASES[sc.applicationId] = tempfile.mkdtemp(prefix="threadlens-")
    return _LOCAL_BASES[sc.applicationId]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable directory to write to."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = shared_dir(spark)
    sc.setCheckpointDir(f"{base}/rdd")
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared directory for one run of a job."""
    return f"{shared_dir(spark)}/threadlens/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared directory and read it back."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
