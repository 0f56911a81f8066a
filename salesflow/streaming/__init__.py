"""Structured Streaming jobs: order validation, daily payment totals, catalogue upserts.

Each job reads landed Parquet files as a stream, keeps its progress in a checkpoint
folder, and writes every micro-batch under its batch id with overwrite semantics,
so a batch replayed after a restart produces the same files again.
"""
