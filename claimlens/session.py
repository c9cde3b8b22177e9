"""Session and shared-folder helpers.

Jobs that write (snapshots, exports, checkpoints) place their output under
the cluster's shared checkpoint folder, read from ``spark.checkpoint.dir``.
Only when the setting is absent, as in a local run, does a job make a fresh
folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_FALLBACK_ROOT: dict[str, str] = {}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "claimlens") -> SparkSession:
    """A local session with the settings the analyses are tuned for."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output: ``spark.checkpoint.dir`` when the cluster names one.

    Otherwise a checkpoint folder already set on the context is used.  When
    neither exists, a local run makes a fresh folder once per session and
    registers it as the checkpoint folder; on a cluster that is an error,
    since no other machine could read it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            # Set at run time rather than at start-up: checkpoints go to the same shared folder.
            spark.sparkContext.setCheckpointDir(f"{configured.rstrip('/')}/checkpoints")
        return configured.rstrip("/")
    already = spark.sparkContext.getCheckpointDir()
    if already:
        return already.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    key = spark.sparkContext.applicationId
    if key not in _FALLBACK_ROOT:
        root = tempfile.mkdtemp(prefix="claimlens-")
        spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
        _FALLBACK_ROOT[key] = root
    return _FALLBACK_ROOT[key]


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/claimlens/{job}/{uuid.uuid4().hex}"
