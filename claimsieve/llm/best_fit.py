"""Best-fit decreasing bin packing over a histogram of chunk lengths.

Chunks of equal length are interchangeable, as are windows with equal remaining capacity. Placing
chunks in runs gives exactly the same packing as placing them individually, with time and memory
that depend on the window size rather than the number of chunks.
"""

from collections.abc import Mapping
from typing import NamedTuple


class PlacementRun(NamedTuple):
    """A run of `count` chunks of equal `length`, assigned to consecutive sequences.

    The run starts at chunk `first_piece` and sequence `first_sequence`. Every sequence receives
    `each` chunks, starting at token offset `first_offset`.
    """

    length: int
    first_piece: int
    count: int
    first_sequence: int
    each: int
    first_offset: int


class OpenWindows:
    """Ranges of sequence ids, indexed by remaining capacity in a segment tree."""

    def __init__(self, window: int) -> None:
        self._leaves = 1 << window.bit_length()
        self._occupied = [False] * (2 * self._leaves)
        self._sequences: dict[int, list[range]] = {}

    def add(self, capacity: int, sequences: range) -> None:
        """Register sequences with `capacity` tokens left, ignoring full ones and empty ranges."""
        if capacity and sequences:
            self._sequences.setdefault(capacity, []).append(sequences)
            self._refresh(capacity)

    def take(self, capacity: int) -> range:
        """Remove and return one range of sequences with exactly `capacity` tokens left."""
        sequences = self._sequences[capacity].pop()
        self._refresh(capacity)
        return sequences

    def tightest(self, length: int) -> int | None:
        """Return the smallest remaining capacity that fits `length`, or None if none does."""
        node = self._leaves + length
        while not self._occupied[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._occupied[2 * node] else 2 * node + 1
        return node - self._leaves

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._occupied[node] = bool(self._sequences[capacity])
        while node := node // 2:
            self._occupied[node] = (
                self._occupied[2 * node] or self._occupied[2 * node + 1]
            )


def best_fit_runs(
    counts_by_length: Mapping[int, int], window: int
) -> list[PlacementRun]:
    """Place chunks longest first in the best-fitting window, opening a new one if none fits."""
    windows = OpenWindows(window)
    num_opened = 0
    runs = []
    for length, num_chunks in sorted(counts_by_length.items(), reverse=True):
        remaining = num_chunks
        while remaining:
            capacity = windows.tightest(length)
            if capacity is None:
                num_new = -(-remaining // (window // length))
                capacity = window
                sequences = range(num_opened, num_opened + num_new)
                num_opened = num_opened + num_new
            else:
                sequences = windows.take(capacity)
            per_sequence = min(capacity // length, remaining)
            assigned = sequences[: remaining // per_sequence]
            count = len(assigned) * per_sequence
            runs.append(
                PlacementRun(
                    length,
                    num_chunks - remaining,
                    count,
                    assigned.start,
                    per_sequence,
                    window - capacity,
                )
            )
            windows.add(capacity, sequences[len(assigned) :])
            windows.add(capacity - per_sequence * length, assigned)
            remaining -= count
    return runs
