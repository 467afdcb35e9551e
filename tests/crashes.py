"""Fault injection helpers that crash a job after it writes but before it commits."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from unittest.mock import patch

from tagtide.sources.topics import FolderTopic


@dataclass(frozen=True)
class CrashingTopic(FolderTopic):
    """A topic that fails once, after a batch is published but before the job commits it."""

    crashed: list = field(default_factory=list)

    def publish(self, messages, tag):
        super().publish(messages, tag)
        if not self.crashed:
            self.crashed.append(tag)
            raise ConnectionError("simulated crash")


@contextmanager
def crashing_after(owner: type, method: str) -> Iterator[None]:
    """Temporarily patch a method so that every call runs to completion and then raises."""
    original = getattr(owner, method)

    def call_then_raise(*args, **kwargs):
        original(*args, **kwargs)
        raise ConnectionError("simulated crash")

    with patch.object(owner, method, call_then_raise):
        yield
