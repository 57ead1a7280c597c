"""Spark session settings and the shared work folder.

Jobs that write (table versions, snapshots, logs, stream checkpoints) put their
output under the folder the cluster names in ``spark.checkpoint.dir``. That
folder must be on storage every executor can reach; it is read from the
session and never invented here.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package assumes: UTC wall-clock timestamps, adaptive
# execution (runtime coalescing, skew-join splitting, broadcast of small
# runtime sides) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "dataward",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the package defaults, plus any ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide work folder (``spark.checkpoint.dir``).

    On a cluster an unset folder is an error, because writing to a
    machine-local folder would lose data when an executor is replaced. A
    single-machine session (``local`` master), whose local disk is the only
    storage, gets a fresh scratch folder instead.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dataward-", dir="/tmp"))
        folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set: jobs that write need a shared folder")
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/dataward/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
