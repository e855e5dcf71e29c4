"""Helpers for the Python side of a task: small batches and bounded memories."""

from __future__ import annotations

import weakref
from collections.abc import Iterator

import pyarrow as pa


def small_batches(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """A batch in parts, so that few texts are Python strings at a time."""
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


class Remembered(dict):
    """Results of ``owner.method(key)`` for the keys met lately.

    When ``entries`` keys are held, they become the old half, and the old half before
    them is forgotten; a key that is met again moves back to the new half. Keys of
    ``longest`` letters or more are not remembered. The owner is held weakly, so that
    both are freed as soon as a task ends.
    """

    def __init__(self, owner: object, method: str, entries: int, longest: int = 100):
        self._owner, self._method = weakref.proxy(owner), method
        self._entries, self._longest = entries, longest
        self._old: dict = {}

    def __missing__(self, key):
        value = self._old.get(key, self)
        if value is self:
            value = getattr(self._owner, self._method)(key)
            if len(key) >= self._longest:
                return value
        if len(self) >= self._entries:
            self._old = dict(self)
            self.clear()
        self[key] = value
        return value
