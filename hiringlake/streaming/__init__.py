"""Structured Streaming jobs. Results do not depend on batching, arrival order or restarts."""
