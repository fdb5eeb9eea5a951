"""Reading the corpus tables, and settings that the text jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscrub import config

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder; the session gets the settings that text jobs rely on."""
    config.apply_defaults(spark)
    config.work_dir(spark)
    bound_batches(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def bound_batches(spark: SparkSession, rows: int = 2000) -> None:
    """Hand texts to Python at most ``rows`` at a time, so that long documents fit in a worker's memory."""
    now = int(spark.conf.get(_BATCH_ROWS, "10000"))
    if not 0 < now <= rows:
        spark.conf.set(_BATCH_ROWS, str(rows))


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and keep it in the cluster's shared checkpoint folder."""
    config.work_dir(df.sparkSession)
    return df.checkpoint()


def text_bytes(docs: DataFrame) -> int:
    """UTF-8 bytes of all texts together."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
