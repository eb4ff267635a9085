"""Spark session settings and the shared working folder.

Jobs that persist intermediate tables (checkpoints, stream state, exports)
write below the folder the cluster names in ``spark.checkpoint.dir``.  That
setting is read from the session; only a local-mode session without it gets a
private folder of its own, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Adaptive execution re-plans joins and
# coalesces shuffle partitions at run time; skew-join splitting backs up the
# explicit hot-key handling in ``stocksync.plans.skew``.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let adaptive execution coalesce partitions of cached intermediates too
    # (the feed stream caches its candidates across a batch's writes).
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Scan splits and post-shuffle partitions of about 256 MB: large enough to
    # keep task counts sane at 100 TB, small enough to sort without heavy spill.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}

_LOCAL_DIRS: dict[str, str] = {}


def build_session(
    master: str | None = None,
    app_name: str = "stocksync",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Folder for tables the jobs write themselves, shared by all executors.

    Uses ``spark.checkpoint.dir``.  When it is unset, a local-mode session gets
    a fresh private folder (set as its checkpoint folder too); on a cluster the
    setting is required, because a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    app = sc.applicationId
    if app in _LOCAL_DIRS:
        return _LOCAL_DIRS[app]
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="stocksync-")
    sc.setCheckpointDir(f"{folder}/checkpoints")
    _LOCAL_DIRS[app] = folder
    return folder


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}/run-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: it needs a checkpoint folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")
