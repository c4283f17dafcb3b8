"""Structured Streaming jobs that keep live tables correct despite late, duplicate and out-of-order events."""
