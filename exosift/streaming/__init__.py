"""Structured Streaming building blocks: restartable sinks and stateful aggregations."""
