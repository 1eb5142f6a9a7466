"""Session construction and shared working folders.

Jobs that write (streaming checkpoints, sinks, text reports, lineage cuts)
put their files under the folder the cluster names in ``spark.checkpoint.dir``.
That setting is read from the running session; :func:`ensure_checkpoint_dir`
only fills it in when it is unset, which is what local runs and tests want.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, AQE for runtime re-planning
# and skew splitting, Arrow for the few pandas-based steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "sensorflow",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when it is unset: a job must never fall back to a machine-local
    temporary folder on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return ``spark.checkpoint.dir``, setting it only when it is unset.

    The fallback (or a fresh temporary folder) is meant for local runs and tests.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = fallback or tempfile.mkdtemp(prefix="sensorflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str, run_dir: str | None = None) -> str:
    """A folder for one run of a job: ``name`` in ``run_dir``, which a later call can continue.

    Without ``run_dir``, a fresh, unique (not yet existing) sub-folder of the checkpoint root.
    """
    if run_dir:
        return f"{run_dir.rstrip('/')}/{name}"
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
