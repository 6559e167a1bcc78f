"""Fault injection for failing a job at a given step."""

from contextlib import contextmanager
from unittest import mock

import pytest


@contextmanager
def stopped_at(owner, step: str, after: bool = False):
    """Inject a failure just before or after ``owner.step`` runs and expect the block to raise."""
    original = getattr(owner, step)

    def inject_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with mock.patch.object(owner, step, inject_failure), pytest.raises(
        Exception, match="by the test"
    ):
        yield
