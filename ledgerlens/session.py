"""Session helpers: a recommended session for batch jobs and the shared scratch location.

Jobs that write intermediate tables or streaming checkpoints put them under the directory the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a real cluster), never under a
machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution (runtime broadcast decisions, partition
# coalescing, skew-join splitting), a session time zone independent of the host, and no web UI.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory of the session.

    Reads ``SparkContext.getCheckpointDir()`` (set from ``spark.checkpoint.dir`` or
    ``setCheckpointDir``). When none is configured, a session with a local master (one
    machine) gets a fresh temporary folder; on a cluster it raises, because a machine-local
    folder is not visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        conf_value = spark.conf.get("spark.checkpoint.dir", None)
        if conf_value:
            sc.setCheckpointDir(conf_value)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-checkpoint-"))
        else:
            raise ValueError("spark.checkpoint.dir is not set; jobs that stage tables or "
                             "checkpoint need a shared directory")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path under the checkpoint directory for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(label: str) -> str:
    """A catalog-safe unique identifier, for per-run databases and stream query names."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """Materialize ``df`` in the checkpoint directory (eagerly) and cut its lineage, so later
    steps read the stored rows and a lost executor never recomputes them differently."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
