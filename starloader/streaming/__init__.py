"""Structured Streaming versions of the delivery-driven jobs."""
