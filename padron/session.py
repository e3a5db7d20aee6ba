"""Session settings and shared work folders.

Jobs that write intermediate files (text exports, stream checkpoints, lineage cuts) put them under
the folder the cluster names in ``spark.checkpoint.dir``, which is shared by all executors. The
folder is read from the session. A local session that has none gets one under its warehouse folder; on a
cluster it must be set, as no other folder is known to be shared.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit these jobs at any scale: adaptive execution re-plans joins and coalesces
# partitions from runtime sizes, splits skewed sort-merge partitions, timestamps are UTC, and
# checkpoint files of rounds no longer referenced are removed by Spark.
RECOMMENDED_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "padron", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the warehouse folder for local sessions without one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path for one run of a job, under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/padron/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog identifier that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
