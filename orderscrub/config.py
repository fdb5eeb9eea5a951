"""Session defaults, the shared work folder and the run clock."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job relies on for correct results.  They are applied only where a
# session leaves them unset, so a cluster's own tuning always wins.
REQUIRED_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app_name: str = "orderscrub", cores: str = "*", shuffle_partitions: int = 8,
                  work_folder: str | None = None) -> SparkSession:
    """A single-machine session for tests, examples and benchmarks.

    ``work_folder`` becomes ``spark.checkpoint.dir`` when given; otherwise the
    installation's default, if any, is kept.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in REQUIRED_DEFAULTS.items():
        builder = builder.config(key, value)
    if work_folder:
        builder = builder.config(CHECKPOINT_CONF, work_folder)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Fill in the settings above where the session has no value of its own."""
    for key, value in REQUIRED_DEFAULTS.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder where jobs write their tables and streaming checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Only a
    local session without that setting gets a fresh folder of its own, set as
    the context's checkpoint folder so that every later job shares it.  A
    cluster session without the setting is an error: a machine-local folder
    would not be visible to the executors.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderscrub-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    """Location of a named table inside the shared work folder."""
    return f"{work_dir(spark)}/tables/{name}"


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job (streaming checkpoints, scratch output)."""
    return f"{work_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def run_clock() -> _dt.datetime:
    """UTC wall-clock time of the run start, as a timezone-free value.

    Taken once on the driver and passed to Spark as a literal so that a task
    retried after a lost executor stamps exactly the same value.
    """
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def data_path(data_dir: str, table: str) -> str:
    """Path of one table inside a folder of Parquet tables."""
    return os.path.join(data_dir, f"{table}.parquet")
