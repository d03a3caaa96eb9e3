"""Session-level helpers: where durable intermediate data lives.

Nothing here creates a session for library callers; jobs receive the caller's
``SparkSession``.  Two locations are resolved from the session:

* the checkpoint folder (``spark.checkpoint.dir``), used to cut lineage where
  a job needs a materialised, replayable intermediate;
* the lake folder, where the jobs write their managed tables.  A job that is
  not given one writes to a new folder under the session's warehouse directory,
  so jobs running side by side share no state and always see the current input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse folder, which the driver and the executors share."""
    return spark.conf.get("spark.sql.warehouse.dir")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it if needed.

    The configured ``spark.checkpoint.dir`` wins.  Only when nothing is
    configured does the job fall back to a folder under the warehouse
    directory (shared storage on a cluster, never a machine-local temp dir).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = _join(warehouse_dir(spark), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def lake_dir(spark: SparkSession, lake: str | None = None) -> str:
    """Folder for a job's managed layers: the caller's, kept from run to run, or a new one."""
    return lake or _join(warehouse_dir(spark), "tabular_insights", uuid.uuid4().hex)


def table_path(lake: str, *parts: str) -> str:
    return _join(lake, *parts)
