"""Structured Streaming versions of the continuous jobs.

Each function takes a streaming DataFrame and output locations and returns a
started ``StreamingQuery``.  Progress and operator state live in the
checkpoint folder, so a stopped query restarts where it left off; sinks are
either exactly-once file sinks or ``foreachBatch`` writers that overwrite
their own batch partition on replay.
"""
