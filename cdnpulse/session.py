"""Session helpers: settings the jobs rely on and the shared work folder.

Intermediate tables and job outputs that are not given a path go under the
cluster's shared checkpoint folder (`spark.checkpoint.dir`), never a folder
local to one machine, so a lost executor never takes a needed file with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a deployment should have; `build_session` applies them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cdnpulse", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings (for command-line use and tests)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder. A local run that has none gets a fresh temporary
    folder; on a cluster, where machines don't share such a folder, this is an error."""
    d = checkpoint_dir(spark)
    if d:
        return d.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    d = tempfile.mkdtemp(prefix="cdnpulse-")
    spark.sparkContext.setCheckpointDir(d)
    return d


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder (not yet created) under the shared checkpoint folder, one per call."""
    return f"{ensure_checkpoint_dir(spark)}/cdnpulse/{name}-{uuid.uuid4().hex[:12]}"
