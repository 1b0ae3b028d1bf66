"""How to pack pieces of known lengths into sequences: a configuration linear program.

A configuration is a multiset of lengths that fits one sequence.  The program covers the
length histogram with as few sequences as possible.  It is solved in rounds of
multiplicative weights: a knapsack over all capacities prices the configurations, lengths
that are covered ahead of time get cheaper, those behind dearer.  Rounding keeps the whole
multiples and packs what is left best-fit, longest first.  The work depends on the capacity
only, not on the number of pieces.
"""

from __future__ import annotations

import numpy as np

ROUNDS = 6


def _knapsack(value: np.ndarray, capacity: int) -> np.ndarray:
    """For every room 0..capacity, the length to put in first for the most value (0: nothing fits)."""
    best = np.zeros(capacity + 1)
    first = np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        total = best[room - 1::-1] + value[1:room + 1]
        at = room - 1 - int(total[::-1].argmax())  # of equal values the longest piece
        if total[at] > 0:
            best[room], first[room] = total[at], at + 1
    return first


def _fractional(counts: np.ndarray, capacity: int) -> dict[tuple[int, ...], float]:
    """Configurations and how often to use each, by multiplicative weights."""
    use: dict[tuple[int, ...], float] = {}
    covered = np.zeros(capacity + 1)
    demand = np.maximum(counts, 1)
    lengths = [int(x) for x in np.flatnonzero(counts)[::-1]]
    weight = np.where(counts > 0, 1.0, 0.0)
    for turn in range(1, ROUNDS + 1):
        first = _knapsack(np.where(counts > 0, np.arange(capacity + 1) * weight, -np.inf), capacity)
        goal = counts * (turn / ROUNDS)
        for length in lengths:
            behind = goal[length] - covered[length]
            if behind <= 0:
                continue
            config, room = [length], capacity - length
            while room and first[room]:
                config.append(int(first[room]))
                room -= config[-1]
            times = behind / config.count(length)
            key = tuple(sorted(config, reverse=True))
            use[key] = use.get(key, 0.0) + times
            for x in config:
                covered[x] += times
        ahead = covered / demand - turn / ROUNDS
        weight = np.where(counts > 0, np.exp(-0.2 * np.clip(ahead, -1, 1)), 0.0)
    return use


def plan(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Configurations with whole multiples that hold every piece of the histogram exactly once.

    ``counts[length]`` pieces have the given length, for lengths 1 to ``capacity``.
    """
    left = counts.astype(np.int64).copy()
    out: list[tuple[tuple[int, ...], int]] = []
    use = _fractional(counts, capacity)
    for config, times in sorted(use.items(), key=lambda c: (sum(c[0]), c[1]), reverse=True):
        kinds, copies = np.unique(config, return_counts=True)
        whole = min(int(times), int((left[kinds] // copies).min()))
        if whole:
            left[kinds] -= whole * copies
            out.append((config, whole))
    while left.any():
        present = np.flatnonzero(left)
        config, room, spare = [], capacity, left.copy()
        while True:
            present = present[(present <= room) & (spare[present] > 0)]
            if not len(present):
                break
            config.append(int(present[-1]))
            spare[config[-1]] -= 1
            room -= config[-1]
        kinds, copies = np.unique(config, return_counts=True)
        whole = int((left[kinds] // copies).min())
        left[kinds] -= whole * copies
        out.append((tuple(config), whole))
    return out
