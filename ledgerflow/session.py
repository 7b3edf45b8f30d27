"""Session settings the jobs rely on, and where they keep working files."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Statement times carry no zone and are read as UTC; keys and calendar
# attributes depend on it, so every job pins the session zone.
SESSION_TIME_ZONE = "UTC"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job depends on: UTC session time zone, ANSI
    casts (an out-of-range amount must fail, not wrap) and adaptive
    execution (runtime coalescing, broadcast of small sides and skew-join
    splitting)."""
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    spark.conf.set("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared working folder: ``spark.checkpoint.dir``.

    Only a local-mode session (tests, a single machine) that names none gets
    a fresh temporary folder; on a cluster a machine-local folder would not
    be visible to the other executors, so the setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir must name a folder shared by all executors; ledgerflow writes checkpoints, "
            "snapshots and intermediate tables there"
        )
    local = tempfile.mkdtemp(prefix="ledgerflow-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/ledgerflow/{purpose}-{uuid.uuid4().hex[:12]}"


def utc_now() -> dt.datetime:
    """The current instant as a naive UTC datetime, taken once per run."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def utc_stamp(instant: dt.datetime) -> str:
    """Compact UTC stamp used in snapshot folder names, e.g. 20240131T120000Z."""
    return instant.strftime("%Y%m%dT%H%M%SZ")
