"""Best-fit bin packing using a balanced search tree ordered by remaining capacity."""

from __future__ import annotations

import random
from collections.abc import Iterable
from dataclasses import dataclass

# (remaining capacity, bin id)
Bin = tuple[int, int]


@dataclass(slots=True)
class _TreapNode:
    entry: Bin
    priority: float
    tighter: _TreapNode | None = None
    roomier: _TreapNode | None = None


def _split(
    node: _TreapNode | None, pivot: Bin
) -> tuple[_TreapNode | None, _TreapNode | None]:
    """Split a treap into entries less than ``pivot`` and entries greater than or equal to it."""
    if node is None:
        return None, None
    if node.entry < pivot:
        node.roomier, right = _split(node.roomier, pivot)
        return node, right
    left, node.tighter = _split(node.tighter, pivot)
    return left, node


def _merge(left: _TreapNode | None, right: _TreapNode | None) -> _TreapNode | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.roomier = _merge(left.roomier, right)
        return left
    right.tighter = _merge(left, right.tighter)
    return right


class BinTreap:
    """A treap of bins that places an item in O(log n) time for n bins."""

    def __init__(self, bins: Iterable[Bin] = ()) -> None:
        self._root: _TreapNode | None = None
        self._priorities = random.Random(0)
        for capacity, bin_id in bins:
            self.add(capacity, bin_id)

    def add(self, capacity: int, bin_id: int) -> None:
        """Insert a bin with the given remaining capacity."""
        left, right = _split(self._root, (capacity, bin_id))
        self._root = _merge(
            _merge(left, _TreapNode((capacity, bin_id), self._priorities.random())),
            right,
        )

    def place(self, size: int) -> int | None:
        """Place an item in the best-fit bin and return its id, or None if it fits in no bin.

        Ties are broken by the lowest bin id.
        """
        best_fit, node = None, self._root
        while node:
            if node.entry[0] >= size:
                best_fit, node = node.entry, node.tighter
            else:
                node = node.roomier
        return None if best_fit is None else self._fill(best_fit, size)

    def overfill(self, size: int) -> int:
        """Place an item in the bin with the most remaining capacity and return its id.

        The item is placed even if it exceeds that capacity.
        """
        node = self._root
        while node.roomier:
            node = node.roomier
        return self._fill(node.entry, size)

    def _fill(self, entry: Bin, size: int) -> int:
        capacity, bin_id = entry
        left, right = _split(self._root, entry)
        self._root = _merge(left, _split(right, (capacity, bin_id + 1))[1])
        self.add(capacity - size, bin_id)
        return bin_id
