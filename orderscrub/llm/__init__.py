"""Preparing text for language-model training: counting, cleaning, deduplicating, scoring and packing documents.

Each module holds one operation on a table of documents (or web pages) and the
job that applies it to a folder of Parquet tables.
"""
