"""Python worker memory management. Spark reuses workers, so memory retained by one task raises the next task's peak."""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa


def release_unused_memory() -> None:
    """Return freed memory still held by Arrow and the C allocator to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
