"""Raise an alert for every order line that stays pending too long, while staged rows stream in.

Time is the latest ``loaded_at`` that the stream has brought.  The current status of each
line and since when it holds are kept in a change log.  A line that becomes pending is also
noted under the day on which it will have waited long enough.  A batch therefore looks at
two kinds of lines only: those it has rows of, and those whose day has come.

Rows come in order of ``loaded_at``, and those of one time in one batch.  A row that isn't
newer than the latest change of its line is ignored.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderscrub.functions import registry
from orderscrub.plans import insights
from orderscrub.sources import tables
from orderscrub.streaming import change_log
from orderscrub.streaming.clean import claim, staged_stream

_LINE = [T.StructField(k, T.StringType()) for k in insights.LINE_KEYS]
_STATE = T.StructType([*_LINE, T.StructField("order_status", T.StringType()), T.StructField("loaded_at", T.TimestampNTZType()),
                       T.StructField("batch", T.LongType())])
ALERT_SCHEMA = T.StructType([*_LINE, T.StructField("pending_since", T.TimestampNTZType()), T.StructField("alert_at", T.TimestampNTZType())])


def _time(moment: _dt.datetime) -> F.Column:
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def _clock(spark: SparkSession, out_dir: str, batch_id: int, newest: _dt.datetime | None) -> tuple[_dt.datetime, _dt.datetime]:
    """The stream's time before and after a batch, the same when the batch is repeated."""
    path, first = f"{out_dir}/_clock", _dt.datetime.min.isoformat()
    known = json.loads(tables.read_text(spark, path)) if tables.path_exists(spark, path) else {"batch": -1, "before": first, "after": first}
    before = _dt.datetime.fromisoformat(known["before" if known["batch"] == batch_id else "after"])
    after = max(before, newest or before)
    tables.write_marker(spark, path, json.dumps({"batch": batch_id, "before": before.isoformat(), "after": after.isoformat()}))
    return before, after


def _due(spark: SparkSession, folder: str, before: _dt.datetime, after: _dt.datetime) -> DataFrame:
    """Lines that were noted under the days from ``before`` to ``after``."""
    days = [d for d in tables.list_folders(spark, folder) if f"day={before.date()}" <= d <= f"day={after.date()}"]
    schema = T.StructType(_LINE)
    return spark.read.schema(schema).parquet(*[f"{folder}/{d}" for d in days]) if days else spark.createDataFrame([], schema)


def start_stalled_orders(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, status: str = "Pending",
                         limit: _dt.timedelta = _dt.timedelta(days=7), files_per_batch: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the watch for lines that keep ``status`` for more than ``limit``.

    Each such period gives one alert, which is never taken back.  A batch repeated
    after a stop gives the same alerts again, in the same place.
    """
    claim(spark, out_dir, checkpoint)
    registry.register_all(spark)
    keys, states, waiting = insights.LINE_KEYS, f"{out_dir}/states", f"{out_dir}/waiting"

    def watch(batch: DataFrame, batch_id: int) -> None:
        # The rows are handed to the caller's session: that of a batch has no adaptive execution, and every small step would take
        # all shuffle partitions.
        scratch, session = f"{out_dir}/scratch/batch={batch_id}", spark
        batch.select("order_id", "customer_id", "product_id", "order_status", "loaded_at").write.mode("overwrite").parquet(f"{scratch}/rows")
        rows = session.read.parquet(f"{scratch}/rows")
        before, after = _clock(session, out_dir, batch_id, rows.agg(F.max("loaded_at")).first()[0])
        loads = insights.line_statuses(rows).withColumn("product_key", F.coalesce("product_key", F.lit("")))
        loads.unionByName(_due(session, waiting, before, after), allowMissingColumns=True).transform(
            change_log.with_bucket, keys).write.mode("overwrite").parquet(f"{scratch}/lines")
        lines = session.read.parquet(f"{scratch}/lines")

        known = change_log.before(lines, states, batch_id, _STATE, keys).drop("batch").withColumn("known", F.lit(True))
        since = known.select(*keys, F.col("loaded_at").alias("since"))
        new = lines.where("loaded_at IS NOT NULL").join(since, keys, "left").where("since IS NULL OR loaded_at > since")
        both = known.unionByName(new.select(*keys, "order_status", "loaded_at", F.lit(False).alias("known")))
        insights.status_periods(both, "known").write.mode("overwrite").parquet(f"{scratch}/periods")

        periods = session.read.parquet(f"{scratch}/periods").withColumn("alert_at", F.col("valid_from") + F.lit(limit))
        pending = periods.where(F.col("order_status") == status)
        told = F.col("known") & (F.col("alert_at") < _time(before))
        late = pending.where((F.col("alert_at") < F.coalesce("valid_to", _time(after))) & ~told)
        late.select(*keys[:2], F.nullif("product_key", F.lit("")).alias("product_key"), F.col("valid_from").alias("pending_since"), "alert_at").write.mode(
            "overwrite").parquet(f"{out_dir}/alerts/batch={batch_id}")

        current = periods.where("valid_to IS NULL")
        change_log.append(current.select(*keys, "order_status", F.col("valid_from").alias("loaded_at")), states, batch_id, keys)
        ahead = pending.where(F.col("valid_to").isNull() & ~F.col("known") & (F.col("alert_at") >= _time(after)))
        noted = ahead.select(*keys, F.to_date("alert_at").alias("day")).hint("rebalance", "day")
        noted.write.mode("append").partitionBy("day").parquet(waiting)  # a line that is noted twice is looked at once
        change_log.merge_runs(session, states, batch_id, _STATE, keys)
        tables.delete_path(session, scratch)

    writer = staged_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(watch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts given so far."""
    if not tables.list_folders(spark, f"{out_dir}/alerts"):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{out_dir}/alerts").select(*ALERT_SCHEMA.names)
