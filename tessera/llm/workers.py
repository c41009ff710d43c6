"""What Python workers keep between tasks, and memory that they give back.

A worker process runs many tasks, also of later stages and other operators. Its
allocators hold on to what a task has freed, which adds up over the workers of
an executor, so every task ends by returning that memory to the system.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps
from typing import TypeVar

import pyarrow as pa

_Kept = TypeVar("_Kept")
_kept: dict[str, object] = {}


def kept(name: str, build: Callable[[], _Kept]) -> _Kept:
    """What earlier tasks of this worker built under ``name``, or a new one."""
    if name not in _kept:
        _kept[name] = build()
    return _kept[name]  # type: ignore[return-value]


def start_task(keep: str | None) -> None:
    """Drop what other operators left in this worker."""
    for name in [n for n in _kept if n != keep]:
        del _kept[name]


def give_back() -> None:
    """Return freed memory to the system, where its C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def small_batches(batches: Iterator[pa.Array], max_bytes: int = 6_000_000) -> Iterator[pa.Array]:
    """The same rows in batches of about ``max_bytes``, so that what is built from one stays small and is given back."""
    for batch in batches:
        rows = max(1, len(batch) * max_bytes // max(batch.nbytes, 1))
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)
            give_back()


def worker_task(keep: str | None = None) -> Callable:
    """Decorate a function over a task's batches; only the state kept as ``keep`` outlives other operators' tasks."""

    def decorate(function: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
        @wraps(function)
        def run(batches):
            start_task(keep)
            try:
                yield from function(batches)
            finally:
                give_back()

        return run

    return decorate
