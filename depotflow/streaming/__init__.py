"""Structured Streaming jobs.

Sources are folders of Parquet files read as append-only streams.  Every job keeps
its progress in a checkpoint folder, so a stopped query restarts where it left
off, and updates its result table after each micro-batch with an idempotent
write (a replayed batch writes the same table again).
"""
