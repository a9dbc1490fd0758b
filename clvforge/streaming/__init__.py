"""Structured Streaming: continuous ingestion and incremental analyses.

Sinks are written from ``foreachBatch`` into tables partitioned by the
micro-batch id.  A batch that is re-run after a failure overwrites its own
partition (dynamic partition overwrite), so each batch lands exactly once, and
the checkpoint lets a stopped query resume where it left off.
"""
