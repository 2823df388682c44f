"""Reduce Python worker memory usage between batches.

Spark reuses workers across stages, and their allocators retain freed memory. Without an explicit
release, each worker on an executor would keep the memory footprint of its largest batch.
"""

import ctypes
import platform

import pyarrow as pa

from tonewire.operators.shipping import register_pickle_by_value


def release_freed_memory() -> None:
    """Return the memory that Arrow and NumPy have freed to the operating system."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


register_pickle_by_value(__name__)
