"""Session helpers: a local session for development and shared scratch locations.

Jobs that cut lineage or keep streaming progress need a folder that every executor
can reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``; this
module reads it from the session and only falls back to a folder inside the session's
warehouse directory when nothing is configured.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "starforge", extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a local session tuned for small development runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream progress and scratch files.

    Uses the session's checkpoint directory when one is set (``spark.checkpoint.dir``
    or ``SparkContext.setCheckpointDir``).  Without one, a local session gets a folder below
    its warehouse directory and a cluster session fails, as executors would not share it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_starforge_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def warehouse_root(spark: SparkSession) -> str:
    """Folder that holds the published Parquet tables of a session."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
