"""Spark session settings the jobs are designed for, and the shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing and skew
# splitting of joins), UTC session time for any zoned conversion, and no UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "learnscope", conf: dict | None = None) -> SparkSession:
    """Get or create a session with the recommended settings plus `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in `spark.checkpoint.dir`.

    Jobs that cut lineage or keep state write there, so their files survive the
    loss of any executor. A session that runs in one process shares its temporary
    folder with itself and gets one of its own; any other must name a folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        path = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="learnscope-"))
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or set `fallback` when none is named."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not current:
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        current = fallback
    return current.rstrip("/")
