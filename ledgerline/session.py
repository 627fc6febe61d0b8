"""Session settings and the shared working folder.

Jobs that store tables (the warehouse, stream checkpoints, quarantined lines)
write below the folder the cluster names in ``spark.checkpoint.dir`` (or the
one set with ``SparkContext.setCheckpointDir``), which must be shared storage
that survives the loss of any executor. Only a session whose driver and
executors are one local process may leave it unset; it then gets a temporary
folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for a standalone run; a cluster's own settings take precedence.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerline", **conf: str) -> SparkSession:
    """A session with AQE (coalescing, skew joins) on and the UTC time zone."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when a cluster's session names none."""
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        path = tempfile.mkdtemp(prefix="ledgerline-")
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to shared storage"
        )
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared folder for one job's tables."""
    return f"{shared_dir(spark)}/ledgerline/{purpose}-{uuid.uuid4().hex[:12]}"
