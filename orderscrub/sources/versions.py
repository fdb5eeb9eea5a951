"""Tables that are replaced as a whole: a reader sees the old version or the new one, never a part.

Each version is a folder of its own, and counts once a marker beside it says
that it is complete.  Older versions stay, to go back to.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderscrub.sources import tables


def _complete(spark: SparkSession, path: str) -> list[int]:
    numbers = [int(name[1:]) for name in tables.list_folders(spark, path) if name.startswith("v")]
    return sorted(n for n in numbers if tables.path_exists(spark, f"{path}/v{n}.done"))


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete version of a table."""
    return spark.read.parquet(f"{path}/v{_complete(spark, path)[-1]}")


def _next_folder(spark: SparkSession, path: str) -> str:
    return f"{path}/v{max(_complete(spark, path), default=0) + 1}"


def write_version(df: DataFrame, path: str) -> None:
    """Make ``df`` the latest version of a table; it may be computed from the one before."""
    folder = _next_folder(df.sparkSession, path)
    df.write.mode("overwrite").parquet(folder)
    tables.write_marker(df.sparkSession, f"{folder}.done")


def convert_table(spark: SparkSession, path: str, types: Mapping[str, str], drop: Sequence[str], rejected_path: str) -> dict[str, int]:
    """Change column types of a stored table for good and remove the columns ``drop``.

    A value survives if it equals itself after the way to the new type and back.
    Rows in which a value wouldn't are not converted; they are written to
    ``rejected_path`` with their old types and all columns.  Returns the number
    of rows (``rows``), of rejected ones (``rejected``), and for each converted
    column of the rows that it rejects.  The counts are taken while the new
    version is written, so the table is scanned again only if rows are rejected.
    """
    stored = read_latest(spark, path)
    lost = {c: ~F.col(c).try_cast(kind).cast(stored.schema[c].dataType).eqNullSafe(F.col(c)) for c, kind in types.items()}
    rejected = F.exists(F.array(*lost.values()), lambda found: found)
    seen = Observation()
    counts = [F.count(F.lit(1)).alias("rows"), F.count_if(rejected).alias("rejected"), *[F.count_if(test).alias(c) for c, test in lost.items()]]
    kept = stored.observe(seen, *counts).where(~rejected).withColumns({c: F.col(c).try_cast(kind) for c, kind in types.items()}).drop(*drop)
    folder = _next_folder(spark, path)
    kept.write.mode("overwrite").parquet(folder)
    if seen.get["rejected"]:
        stored.where(rejected).write.mode("overwrite").parquet(rejected_path)
    else:
        stored.limit(0).write.mode("overwrite").parquet(rejected_path)
    tables.write_marker(spark, f"{folder}.done")
    return dict(seen.get)
