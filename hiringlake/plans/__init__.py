"""Batch jobs that wire sources to operators. Each is safe to rerun after an interruption."""
