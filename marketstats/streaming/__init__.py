"""Structured Streaming versions of the feed and tape jobs.

Each job reads a file stream, keeps its per-key state either in Spark's state store (the
trade reductions) or in partitioned Parquet tables merged batch by batch (the bar tables),
and writes every batch idempotently: a batch replayed after a restart overwrites exactly
what its first attempt wrote. Progress lives in the query's checkpoint folder.
"""
