"""DataFrame -> DataFrame building blocks.

Submodules: ``relational`` (projections, filters, keyed updates, sorting),
``survivors`` (one row per key), ``ids`` (dense surrogate ids), ``lookup``
(small-table joins), ``profiling`` (counts, distinct values, reports),
``approx`` (sketch-based summaries) and ``fuzzy`` (edit-distance matching).
"""
