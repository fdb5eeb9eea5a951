"""Dense surrogate ids 1..n without a global sort.

A global ``row_number`` moves every row into one partition, and
``monotonically_increasing_id`` leaves gaps.  Instead rows are hashed into a
fixed number of buckets, numbered inside each bucket in key order, and shifted
by the running total of the bucket sizes.  The bucket-size table has one row
per bucket, so broadcasting it is bounded by the bucket count, not the data.
Numbering follows the keys, so a task recomputed after a lost executor gives
every row the same id again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TASK_BITS = 33  # monotonically_increasing_id counts the rows of a task in its lower bits; the upper ones number the tasks

_BUCKET, _RANK, _SIZE, _OFFSET = "__id_bucket", "__id_rank", "__id_size", "__id_offset"


# Buckets are hashed into partitions, so a partition should get many small ones rather than none or several large ones.
_BUCKETS_PER_PARTITION = 16


def _bucket_count(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return _BUCKETS_PER_PARTITION * max(1, int(conf))


def _bucket_of(keys: list[Column], n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets))


def assign_dense_ids(
    df: DataFrame,
    order_by: Sequence[str],
    id_col: str = "id",
    start: int | Column = 1,
    buckets: int | None = None,
    keys_only: DataFrame | None = None,
) -> DataFrame:
    """Add ``id_col`` with the integers ``start .. start+n-1``, each used once.

    ``order_by`` names columns that identify rows uniquely; it fixes which row
    gets which id.  ``keys_only`` may hold exactly the same key values from a
    cheaper plan (for example a distinct over two scanned columns); bucket sizes
    are then counted from it instead of evaluating ``df`` a second time.
    """
    n_buckets = buckets or _bucket_count(df)
    keys = [F.col(k) for k in order_by]
    in_bucket = Window.partitionBy(_BUCKET).orderBy(*keys)
    numbered = df.withColumn(_BUCKET, _bucket_of(keys, n_buckets)).withColumn(
        _RANK, F.row_number().over(in_bucket)
    )
    size_source = df if keys_only is None else keys_only
    sizes = (
        size_source.select(_bucket_of(keys, n_buckets).alias(_BUCKET))
        .groupBy(_BUCKET)
        .agg(F.count(F.lit(1)).alias(_SIZE))
    )
    # One row per bucket: a single-partition running sum over at most n_buckets rows.
    offsets = sizes.select(
        _BUCKET,
        F.coalesce(
            F.sum(_SIZE).over(Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFFSET),
    )
    base = start if isinstance(start, Column) else F.lit(start)
    return (
        numbered.join(F.broadcast(offsets), _BUCKET)
        .withColumn(id_col, (F.col(_OFFSET) + F.col(_RANK) - F.lit(1) + base).cast("bigint"))
        .drop(_BUCKET, _RANK, _OFFSET)
    )


def ids_from_numbers(df: DataFrame, numbers: DataFrame, number: str, id_col: str = "id") -> DataFrame:
    """Add ``id_col`` with the integers 1..n, made from a stored ``monotonically_increasing_id`` without a shuffle of rows.

    ``numbers`` has the column ``number`` of every row of ``df``, as written.  A
    task's numbers have no gaps, so how many rows each task wrote is all that has
    to be known: one row per task.
    """
    task = F.shiftright(number, _TASK_BITS).alias(_BUCKET)
    sizes = numbers.groupBy(task).agg(F.count(F.lit(1)).alias(_SIZE), F.min(number).alias(_RANK))
    before = F.sum(_SIZE).over(Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(_BUCKET, (F.coalesce(before, F.lit(0)) - F.col(_RANK) + 1).alias(_OFFSET))
    placed = df.withColumn(_BUCKET, task).join(F.broadcast(offsets), _BUCKET)
    return placed.withColumn(id_col, (F.col(number) + F.col(_OFFSET)).cast("bigint")).drop(_BUCKET, _OFFSET)
