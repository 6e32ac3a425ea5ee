"""Limit Python worker memory between tasks, since workers share their executor's memory."""

import pyarrow as pa


def release_memory() -> None:
    """Release unused Arrow pool memory so a reused worker does not stay at its peak footprint."""
    pa.default_memory_pool().release_unused()
