"""Structured Streaming jobs that incrementally update tables as extract files arrive.

Late rows must never be dropped, so watermarks cannot be used to evict state. Per-event state is
therefore kept in tables partitioned by day instead of the executors' state stores, and each
micro-batch reads only the partitions it needs.

Spark replays interrupted micro-batches. Every batch handler here is idempotent, which gives the
stored results exactly-once semantics.
"""
