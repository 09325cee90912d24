"""Structured Streaming over the feed folder: raw layer, silver, marts and file quality.

Feed files are picked up by a file-source stream with the fixed schema and processed in
``foreachBatch``. There is no watermark: no row is ever dropped for lateness. Progress is
checkpointed, and every batch's writes are idempotent (hour partitions replaced, events
inserted only if absent, per-batch outputs overwritten by batch id), so a batch replayed
after a failure or restart changes nothing.
"""
