"""Memory management for Python workers, which Spark reuses across tasks and jobs."""

import ctypes
import sys
from collections.abc import Callable, Hashable
from functools import lru_cache
from typing import TypeVar

import pyarrow as pa

Kept = TypeVar("Kept")


@lru_cache(maxsize=1)
def kept(build: Callable[..., Kept], *arguments: Hashable) -> Kept:
    """Return ``build(*arguments)``, cached across a worker's tasks until ``reset_worker_memory``."""
    return build(*arguments)


def reset_worker_memory() -> None:
    """Clear the worker cache and free memory, so usage does not accumulate across operators."""
    kept.cache_clear()
    release_unused_memory()


def release_unused_memory() -> None:
    """Release unused pages held by the Arrow and C library allocators to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
