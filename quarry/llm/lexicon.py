"""Lookup tables and a minimal acyclic transducer, as plain arrays that can be memory-mapped."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

EMPTY = -1


class PairTable:
    """A hash table from whole numbers to whole numbers that looks up arrays of keys at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values
        self.mask = len(keys) - 1

    @staticmethod
    def _slots(keys: np.ndarray, mask: int) -> np.ndarray:
        mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        mixed >>= np.uint64(32)
        mixed &= np.uint64(mask)
        return mixed.view(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> PairTable:
        """Distinct keys, none of them negative, in at least twice as many slots."""
        size = 1 << max(4, int(2 * len(keys)).bit_length())
        table, held = np.full(size, EMPTY, dtype=np.int64), np.full(size, EMPTY, dtype=np.int32)
        slots, waiting = cls._slots(keys, size - 1), np.arange(len(keys))
        while len(waiting):
            free = waiting[table[slots[waiting]] == EMPTY]
            _, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            table[slots[placed]], held[slots[placed]] = keys[placed], values[placed]
            waiting = waiting[table[slots[waiting]] != keys[waiting]]
            slots[waiting] = (slots[waiting] + 1) & (size - 1)
        return cls(table, held)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or -1."""
        slots = self._slots(keys, self.mask)
        held, found = self.keys.take(slots), self.values.take(slots)  # empty slots hold the value -1
        waiting = np.flatnonzero((held != keys) & (held != EMPTY))
        found[waiting] = EMPTY
        while len(waiting):
            slots[waiting] = (slots[waiting] + 1) & self.mask
            held = self.keys[slots[waiting]]
            hit = held == keys[waiting]
            found[waiting[hit]] = self.values[slots[waiting[hit]]]
            waiting = waiting[~hit & (held != EMPTY)]
        return found


def minimal_automaton(words: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The smallest acyclic automaton of sorted distinct words, which shares prefixes and suffixes.

    Returns per transition the key ``state << 8 | byte``, the next state and the output, and per
    state whether a word may end there. The outputs along a word add up to its position.
    """
    known: dict[tuple, int] = {}
    finals, sizes, edges = [], [], []  # of finished states

    def finish(final: bool, children: list[tuple[int, int]]) -> int:
        """The number of the finished state that is equal to this one."""
        signature = (final, *children)
        state = known.get(signature)
        if state is None:
            state = known[signature] = len(finals)
            finals.append(final)
            sizes.append(final + sum(sizes[child] for _, child in children))
            edges.append(children)
        return state

    path: list[list] = [[False, []]]  # the open states along the last word
    last = b""
    for word in words:
        shared = 0
        while shared < min(len(last), len(word)) and last[shared] == word[shared]:
            shared += 1
        for depth in range(len(last), shared, -1):
            state = finish(*path.pop())
            path[-1][1].append((last[depth - 1], state))
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = True
        last = word
    for depth in range(len(last), 0, -1):
        state = finish(*path.pop())
        path[-1][1].append((last[depth - 1], state))
    root = finish(*path.pop())
    keys, following, outputs = [], [], []
    new = np.arange(len(finals))
    new[[0, root]] = root, 0  # words start in state 0
    for state, children in enumerate(edges):
        passed = int(finals[state])
        for byte, child in children:
            keys.append(int(new[state]) << 8 | byte)
            following.append(int(new[child]))
            outputs.append(passed)
            passed += sizes[child]
    ends = np.array(finals, dtype=bool)
    ends[[0, root]] = ends[[root, 0]]
    return np.array(keys, np.int64), np.array(following, np.int32), np.array(outputs, np.int32), ends
