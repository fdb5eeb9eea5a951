"""orderscrub: clean, profile and summarise raw e-commerce order exports on Spark.

The package is organised by what a piece of code works on:

* ``functions``  -- Column -> Column cleaners (dates, money, labels, cities, text).
* ``operators``  -- DataFrame -> DataFrame building blocks (survivor choice,
  keyed updates, profiling, dense ids, lookups, approximate summaries).
* ``sources``    -- reading and writing tables: raw exports, staging, snapshots.
* ``plans``      -- whole jobs: the cleaning pipeline, sales reports, merges, and
  one ``(spark, data_dir)`` function per named query.
* ``streaming``  -- Structured Streaming versions of the staging and cleaning jobs.

Everything is expressed with built-in Spark SQL functions so Catalyst can push
filters and column pruning into the Parquet scans and keep work inside
whole-stage code generation.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
