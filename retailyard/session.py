"""Session settings the engine relies on, and the shared folder jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job depends on.

    Days and ISO weeks are cut in UTC, so the session zone must be UTC.  AQE
    stays on so joins are re-planned from runtime sizes (broadcast only when a
    side is measured small, skew splitting for hot keys such as the walk-in
    customer or the carrier bag).  Tables are stored with zstd, which takes
    much less room than the default for uids.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    conf.set("spark.sql.parquet.compression.codec", "zstd")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and checkpoints only there, never to a
    machine-local temporary folder, so a lost executor cannot take them along.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no cluster to share with; give it its
        # own folder once and record it, so every later job uses the same one.
        import tempfile
        path = tempfile.mkdtemp(prefix="retailyard-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/retailyard/{purpose}-{uuid.uuid4().hex[:12]}"
