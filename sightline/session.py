"""Session construction for the command line and shared-folder resolution."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

# Settings this library is tuned for. A session built elsewhere keeps its own.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "sightline", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session with the recommended settings (explicit ``conf`` wins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared scratch folder: ``spark.checkpoint.dir``, else the warehouse.

    Raises ``ValueError`` on a cluster whose warehouse is a local folder, which
    each machine would look for on its own disk.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir")
        if not re.match(r"local(\[|$)", spark.sparkContext.master) and (folder.startswith("file:") or ":/" not in folder):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    return folder.rstrip("/")
