"""Batch jobs that build and update a lake's tables. Each is safe to rerun after an interruption."""
