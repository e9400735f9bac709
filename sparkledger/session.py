"""Spark session settings and the shared work folder.

Jobs that write intermediate or result tables put them under the folder the
cluster names in ``spark.checkpoint.dir``: a shared file system every
executor sees, so a lost executor's output can be recomputed or re-read.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of this library relies on: exact ANSI arithmetic, UTC
# dates, adaptive execution (runtime broadcast of measured-small sides,
# skew splits, partition coalescing) and Arrow for the Python stages.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Target bytes per task for scans and shuffles: large enough to amortise task
# overhead, small enough to sort and aggregate in executor memory without spill.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def scale_conf(input_bytes: int, cores: int, target_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Partition settings for a job reading ``input_bytes`` on ``cores`` executor cores.

    Shuffles start with enough partitions for about ``target_bytes`` each (at
    least two waves over the cores) and adaptive execution coalesces them to
    the advisory size once the real sizes are known; scan splits use the same
    target.
    """
    partitions = max(2 * cores, -(-input_bytes // target_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
    }


def build_session(master: str | None = None, app_name: str = "sparkledger", **conf: str) -> SparkSession:
    """Create or get a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local-mode session without one gets a fresh temporary
    folder; on a cluster a machine-local folder would not survive a lost
    executor, so an unset value is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running this job")
    local = tempfile.mkdtemp(prefix="sparkledger-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def ship_to_workers(*modules) -> None:
    """Send these modules' code to Python workers with each task.

    Functions and classes of a registered module are pickled by value, so
    executors run them without the package being installed there.
    """
    from pyspark import cloudpickle

    for module in modules:
        if module.__name__ not in cloudpickle.list_registry_pickle_by_value():
            cloudpickle.register_pickle_by_value(module)
