"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(
    cores: int | str = "*", partitions: int = 8, app: str = "pagemill", folder: str | None = None
) -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, no UI).

    Checkpoints and written tables go to ``folder``, which can only be chosen before the session starts.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "512")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = (builder.config(CHECKPOINT_KEY, folder) if folder else builder).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    When the setting is absent, checkpoints and written tables go below the warehouse folder
    (``spark.sql.warehouse.dir``). A cluster must set one of the two to a folder that all executors share: Spark's own default
    for the warehouse is a local folder.
    """
    conf = spark.sparkContext.getConf()
    path = spark.conf.get(CHECKPOINT_KEY, None) or conf.get(CHECKPOINT_KEY, None)
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_shared"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` inside the shared folder.

    Each run writes its tables under its own folder, so a run never overwrites
    a path that another run (or its own input) is reading.
    """
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = "/" + base.removeprefix("file:").lstrip("/")
    return f"{base}/pagemill/{job}/{uuid.uuid4().hex}"


def table_dir(spark: SparkSession, job: str) -> str:
    """Where ``job`` keeps the tables that its next run replaces or goes on from, if the caller names no folder."""
    return f"{run_dir(spark, 'tables').rpartition('/')[0]}/{job}"
