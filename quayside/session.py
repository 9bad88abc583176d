"""Session helpers: a UTC session builder and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "quayside", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes.

    Timestamps are handled in UTC, AQE re-plans joins and coalesces shuffle partitions at run time,
    and the web UI stays off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Staged tables, job state and lineage cuts live here, never on a machine-local disk.
    Raises when the session names no such folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder for their state")
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder path under the shared folder (not created)."""
    suffix = "/".join(p.strip("/") for p in parts if p)
    return f"{shared_dir(spark)}/quayside/{suffix}/{uuid.uuid4().hex}"
