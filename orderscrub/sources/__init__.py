"""Reading and writing tables: raw exports, staging, clean tables and snapshots."""
