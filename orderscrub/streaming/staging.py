"""Stream landed export files into the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderscrub.schemas import LANDING_SCHEMA, RAW_TEXT_COLUMNS
from orderscrub.sources import staging, tables


def landing_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Export rows arriving as Parquet files in ``landing_dir``, oldest file first."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def start_stage_landing(spark: SparkSession, landing_dir: str, staging_path: str, checkpoint: str,
                        stream_name: str, files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Copy every arriving landing row into staging exactly once, stamped with its batch time.

    Each micro-batch becomes the staging segment ``stream-<stream name>-<batch id>``;
    a batch replayed after a restart has the same rows and rewrites the same
    segment.  Streams into one staging table need different names: a segment
    written from another checkpoint is never overwritten, the stream fails instead.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = tables.stamp_loaded_at(batch.select(*RAW_TEXT_COLUMNS))
        staging.write_segment(rows, staging_path, f"stream-{stream_name}-{batch_id:012d}", owner=checkpoint)

    writer = (
        landing_stream(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
