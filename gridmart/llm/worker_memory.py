"""Python workers serve many tasks; these functions give freed memory back to the machine in between."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa


def give_back() -> None:
    """Return freed memory that Arrow and the C library hold on to, where the library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


_kept: dict[str, tuple[object, object]] = {}


def kept_alone(make: Callable[[str], object]) -> Callable[[str], object]:
    """Keep the last model that ``make`` built, until any function so marked builds another: a worker needs one at a time."""

    def get(path: str) -> object:
        known = _kept.get("model")
        if known is None or known[0] != (make, path):
            _kept.clear()  # before the next is built, so that the two never stand side by side
            known = None
            _kept["model"] = (make, path), make(path)
        return _kept["model"][1]

    return get


def lean(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that gives memory back when its partition ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        give_back()

    return run
