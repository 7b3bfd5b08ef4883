"""Structured Streaming jobs that update tables as Parquet files arrive in a landing directory.

Late rows and corrections are accepted regardless of age, so no job sets a watermark. Each job
stores its checkpoint next to its output and keys its writes by micro-batch ID, so a restart neither
loses nor duplicates rows. A job returns its table, or None if no file has arrived yet. Each query
replays a raw table through its job as a backfill.
"""
