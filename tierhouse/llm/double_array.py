"""A double-array trie over bytes (Aoe, 1989), with lookups vectorized across start positions."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

NOT_FOUND = -1
_ROOT = 0
_FAN_OUT = 256


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie where node ``n`` transitions on byte ``b`` to ``t = base[n] + b`` if ``check[t] == n``.

    ``value`` holds the id of the key that ends at each node, or ``NOT_FOUND``.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find every key that begins at one of ``starts`` and ends at or before its limit.

        Returns the matches' starts, ends and values, shorter matches first.
        """
        results = [(starts[:0], starts[:0], self.value[:0])]
        nodes, depth = np.full(len(starts), _ROOT), 0
        while len(starts):
            children = self.base[nodes] + data[starts + depth]
            depth += 1
            exists = self.check[children] == nodes
            terminal = np.flatnonzero(exists & (self.value[children] != NOT_FOUND))
            results.append(
                (
                    starts[terminal],
                    starts[terminal] + depth,
                    self.value[children[terminal]],
                )
            )
            active = np.flatnonzero(exists & (starts + depth < limits))
            starts = starts[active]
            limits = limits[active]
            nodes = children[active]
        return tuple(map(np.concatenate, zip(*results)))


def build_trie(keys: Mapping[bytes, int]) -> DoubleArrayTrie:
    """Build a trie from non-empty keys, using first-fit allocation for each node's children."""
    bases, parents, values = {}, {}, {}
    # Reserve the first slots so that no base is negative.
    occupied = bytearray([1] * _FAN_OUT)
    cursors = {True: _FAN_OUT, False: _FAN_OUT}
    queue = deque([(_ROOT, 0, sorted(keys))])
    while queue:
        node, depth, subtree_keys = queue.popleft()
        if subtree_keys and len(subtree_keys[0]) == depth:
            values[node] = keys[subtree_keys.pop(0)]
        children = {
            byte: list(group)
            for byte, group in groupby(subtree_keys, lambda key: key[depth])
        }
        if not children:
            continue
        # Single-child nodes use a separate cursor so they can fill gaps left by branching nodes.
        has_single_child = len(children) == 1
        bases[node] = _find_free_base(
            occupied, list(children), cursors[has_single_child]
        )
        cursors[has_single_child] = bases[node] + min(children)
        for byte, group in children.items():
            child = bases[node] + byte
            occupied[child], parents[child] = 1, node
            queue.append((child, depth + 1, group))

    def to_array(slots: dict[int, int], default: int = NOT_FOUND) -> np.ndarray:
        array = np.full(len(occupied), default, np.intp)
        array[list(slots)] = list(slots.values())
        return array

    return DoubleArrayTrie(to_array(bases, 0), to_array(parents), to_array(values))


def _find_free_base(occupied: bytearray, labels: list[int], slot: int) -> int:
    """Return the lowest base that maps all labels to free slots, starting at ``slot`` or later."""
    while True:
        occupied.extend(bytes(max(slot + _FAN_OUT - len(occupied), 0)))
        base = slot - labels[0]
        if not any(occupied[base + label] for label in labels):
            return base
        slot += 1
