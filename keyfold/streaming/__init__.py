"""Structured Streaming jobs and their idempotent micro-batch sinks."""
