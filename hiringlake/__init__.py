"""Spark jobs that turn a forum's monthly hiring threads into job-market tables."""
