"""Streaming and incremental versions of the daily jobs.

The raw tables are read as Structured Streaming file sources; every
micro-batch is appended to a bronze copy of the raw rows and the report rows
it can change are recomputed and merged into the report table. Progress is
Spark's streaming checkpoint; every write is keyed by the micro-batch id, so
a batch replayed after a stop is applied exactly once.
"""
