"""Table lifecycle: read, ingest, stage, rebuild, snapshot, describe.

Tables are Parquet folders.  Every read passes an explicit schema, so text
columns stay text (postal codes keep their leading zeros) and no job pays for
schema inference.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderscrub import config
from orderscrub.schemas import LANDING_SCHEMA, POSTCODE_SCHEMA, RAW_TEXT_COLUMNS, STAGING_SCHEMA


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A Parquet table, with a declared schema where one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging table of raw export rows (15 text columns and ``loaded_at``)."""
    return read_parquet(spark, config.data_path(data_dir, "staged_orders"), STAGING_SCHEMA)


def read_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """A landed export drop (the 15 text columns)."""
    return read_parquet(spark, config.data_path(data_dir, "landed_orders"), LANDING_SCHEMA)


def read_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city postal-code lookup."""
    return read_parquet(spark, config.data_path(data_dir, "city_postcodes"), POSTCODE_SCHEMA)


def ingest_export_file(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a raw CSV order export into 15 nullable text columns.

    The file has a header line and quoted fields.  Nothing is trimmed, parsed
    or inferred; an empty field reads as NULL.  A line with the wrong number of
    fields fails the read.  Lines are read by several tasks; an export whose
    quoted fields hold line breaks needs ``multi_line``, which reads each file as a whole.
    """
    return (
        spark.read.schema(LANDING_SCHEMA)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_export_file(df: DataFrame, path: str) -> None:
    """Write rows as a CSV export: header line, every field quoted, NULL as an empty field."""
    (
        df.select(*RAW_TEXT_COLUMNS)
        .write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def stamp_loaded_at(df: DataFrame, now: _dt.datetime | None = None, col: str = "loaded_at") -> DataFrame:
    """Add the load time, one value for the whole run (UTC wall clock)."""
    stamp = now or config.run_clock()
    return df.withColumn(col, F.lit(stamp.isoformat(sep=" ")).cast("timestamp_ntz"))


def insert_columns(df: DataFrame, schema: T.StructType, defaults: dict | None = None) -> DataFrame:
    """Shape ``df`` to ``schema``: missing columns get their default or NULL."""
    defaults = defaults or {}
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def snapshot_table(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Copy a table's schema and rows to a separate backup folder and read the copy.

    The backup is a physical copy, so rewriting or dropping the source later
    leaves it unchanged.
    """
    spark.read.parquet(src).write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)


def describe_columns(df: DataFrame) -> DataFrame:
    """Each column's name, 1-based position, type name and non-null count.

    All counts come from a single aggregate over the table; the labels come
    from the schema.
    """
    spark = df.sparkSession
    counts = df.agg(*[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(df.schema.fields)])
    labels = spark.createDataFrame(
        [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "column_name string, ordinal_position int, data_type string",
    )
    stacked = counts.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(i + 1).alias("ordinal_position"), F.col(f"c{i}").alias("non_null_count"))
                for i in range(len(df.schema.fields))
            ])
        ).alias("s")
    ).select("s.*")
    return labels.join(F.broadcast(stacked), "ordinal_position").select(
        "column_name", "ordinal_position", "data_type", F.col("non_null_count").cast("bigint")
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created in the current run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file (used to record committed steps)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file (such as a manifest) on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
