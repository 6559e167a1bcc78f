"""Readers, writers and clients for storage and external services."""
