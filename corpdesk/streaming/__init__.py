"""Streaming ingests and continuously updated aggregates."""
