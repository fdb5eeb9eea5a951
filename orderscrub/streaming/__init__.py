"""Structured Streaming versions of the load and cleaning jobs.

``staging`` copies export files arriving in a landing folder into the staging
table; ``clean`` keeps the clean order table and monthly revenue up to date as
staged rows arrive.  Both checkpoint their progress and write each
micro-batch under a name derived from its batch id, so a restart replays
unfinished batches onto the same output instead of duplicating them.
"""
