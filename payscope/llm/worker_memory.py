"""Caching and memory cleanup between tasks in Python workers.

An executor keeps idle workers for each kind of Python function it has run. Without cleanup, each
would stay at its peak memory usage, and the total would grow with every pipeline stage.
"""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa

# Maps each cached function to its `cache_info()` at the end of the previous task.
_last_memory_stats: dict[Callable, tuple | None] = {}


def kept_while_used(make: Callable) -> Callable:
    """Cache a function's results across tasks, evicting them after a task that does not call it."""
    cached_fn = lru_cache(maxsize=2)(make)
    _last_memory_stats[cached_fn] = None
    return cached_fn


def with_memory_release(results: Iterable) -> Iterator:
    """Yield a task's results and, if there were any, clear idle caches and free unused memory."""
    has_results = False
    for result in results:
        has_results = True
        yield result
    if not has_results:
        return
    for cached_fn, previous_stats in _last_memory_stats.items():
        if cached_fn.cache_info() == previous_stats:
            cached_fn.cache_clear()
        _last_memory_stats[cached_fn] = cached_fn.cache_info()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
