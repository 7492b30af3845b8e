"""Lightweight statistical trip models, fitted by aggregation and applied as column expressions."""
