"""Structured Streaming jobs.

Sales can be restated weeks later and late rows must never be dropped, so an event-time watermark
could never evict state. State is therefore kept in append-only tables partitioned by tenant and week
instead of a state store. Every micro-batch is idempotent.
"""
