"""Whole jobs built from the functions and operators.

``cleaning`` turns staged raw rows into the typed clean table, ``reports``
computes the sales summaries, ``merge`` upserts a new export drop, ``profiles``
holds the inspection queries, and ``jobs`` exposes one ``(spark, data_dir)``
function per named query.
"""
