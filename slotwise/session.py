"""Session settings and the shared work folder used for written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs rely on.

    All instants in the tables are UTC, and the jobs derive local wall-clock
    times explicitly per business zone, so the session zone is pinned to UTC.
    Adaptive execution stays on so joins re-plan from runtime sizes and skewed
    partitions are split.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def build_session(app_name: str = "slotwise", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings of :func:`prepare`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC")
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables and streaming checkpoints live under it, so that they
    survive the loss of any executor. Without the setting they go to the
    warehouse folder (``spark.sql.warehouse.dir``), which is shared too.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/work")
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the shared folder."""
    return f"{shared_dir(spark)}/slotwise/{name}-{uuid.uuid4().hex[:12]}"
