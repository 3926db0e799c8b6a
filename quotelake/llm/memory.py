"""What a reused Python worker may keep between tasks: the tables of one kind of work at a time."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa

_held: dict[str, Callable[[], None]] = {}


def hold(kind: str, release: Callable[[], None]) -> None:
    """Say that this worker now keeps tables of ``kind``; those of any other kind are released."""
    if kind in _held:
        return
    for free in _held.values():
        free()
    _held.clear()
    _held[kind] = release
    pa.default_memory_pool().release_unused()
