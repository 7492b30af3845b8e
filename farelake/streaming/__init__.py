"""Structured Streaming jobs that keep a lake's tables up to date.

Rows and duplicates may arrive weeks late, so no watermark is safe, and without one streaming
deduplication would keep every trip in state. Instead, idempotent jobs deduplicate each micro-batch
against the stored tables. Only small aggregates are kept as state.
"""
