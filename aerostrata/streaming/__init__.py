"""Structured Streaming jobs that update tables incrementally as events arrive.

Events can arrive days late and must not be dropped, so no job uses a watermark. Per-key state is kept in Spark's
RocksDB state store, and rows are stored in tables partitioned by day. A micro-batch reads only the partitions that
contain its keys and shuffles only the rows for those keys. Every micro-batch is idempotent.

Each job takes raw streaming DataFrames and returns a configured writer, to be run by :mod:`.runner`.
"""
