"""Deficit round-robin scheduling over token queues, with random access to any window.

Each window is one round. Queues are visited in order, and each is credited its weighted share of the remaining
capacity. It is granted the integer part of that credit and carries the remainder to the next window as its deficit::

    deficit += capacity * weight
    granted, deficit = divmod(deficit, weight of this and all later queues)
    capacity -= granted

The last queue takes all remaining capacity, so every window is full. Because no credit is lost, a queue's cumulative
grant can be computed by applying the same division to the cumulative capacity. A task that starts at window ``k``
can therefore derive the exact deficits left by earlier tasks without waiting for them. When a queue is exhausted,
a new *phase* begins: its weight is redistributed among the remaining queues and their deficits are reset.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_WEIGHT_UNITS = 1 << 30
_SEARCH_POINTS = 1024


class Grants(NamedTuple):
    """Parallel arrays mapping a queue's token ranges ``[starts, ends)`` to ``offsets`` within ``windows``."""

    windows: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class RoundRobin:
    """Weighted schedule that packs queues of ``totals`` tokens into windows of ``window`` tokens.

    Shares below one token per window are raised to that minimum. The schedule has at most one phase per queue, so
    its size is independent of the token count.
    """

    def __init__(self, totals: Sequence[int], weights: Sequence[float], window: int):
        self._window = window
        self._totals = np.array(totals, np.int64)
        shares = np.where(self._totals > 0, np.array(weights, float), 0)
        int_weights = np.ceil(
            np.maximum(shares / (shares.sum() or 1), 1 / window) * _WEIGHT_UNITS
        ).astype(np.int64)

        self._phases: list[_SchedulePhase] = []
        remaining, self.window_count = self._totals, 0
        while remaining.any():
            phase = _SchedulePhase(
                self.window_count, remaining, np.where(remaining > 0, int_weights, 0)
            )
            length = bisect_left(
                range(remaining.sum() // window + 2),
                True,
                key=lambda k: phase.drains_a_queue(k * window),
            )
            self._phases.append(phase)
            remaining = remaining - phase.granted(length * window)
            self.window_count = self.window_count + length

    def grants(self, queue: int, start: int, end: int) -> Grants:
        """Return the non-empty grants that cover the token range ``[start, end)`` of ``queue``."""
        windows = np.arange(
            self._window_of(queue, start), self._window_of(queue, end - 1) + 2
        )
        preceding, served = self._served(queue, windows)
        non_empty = np.diff(served) > 0
        return Grants(
            windows[:-1][non_empty],
            np.diff(preceding)[non_empty],
            served[:-1][non_empty],
            served[1:][non_empty],
        )

    def _served(self, queue: int, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cumulative tokens served to the preceding queues, and to ``queue``, before each window.

        ``windows`` must be in ascending order.
        """
        preceding, served = np.zeros((2, len(windows)), np.int64)
        phase_indices = (
            np.searchsorted(
                [phase.first_window for phase in self._phases], windows, "right"
            )
            - 1
        )
        for phase_idx in np.unique(phase_indices):
            phase, mask = self._phases[phase_idx], phase_indices == phase_idx
            consumed = self._totals - phase.left
            capacity = free = np.minimum(
                (windows[mask] - phase.first_window) * self._window, phase.left.sum()
            )
            for prev_queue in range(queue):
                free = free - phase.grant(prev_queue, free)
            preceding[mask], served[mask] = consumed[
                :queue
            ].sum() + capacity - free, consumed[queue] + phase.grant(queue, free)
        return preceding, served

    def _window_of(self, queue: int, token_idx: int) -> int:
        low, high = 0, self.window_count
        while high - low > 1:
            windows = np.unique(np.linspace(low, high, _SEARCH_POINTS).astype(np.int64))
            upper_idx = np.searchsorted(
                self._served(queue, windows)[1], token_idx, "right"
            )
            low = windows[upper_idx - 1]
            high = windows[upper_idx]
        return low


class _SchedulePhase:
    """A range of windows that starts at ``first_window`` and ends when any queue is exhausted.

    ``left`` holds each queue's remaining token count at the start of the phase.
    """

    def __init__(self, first_window: int, remaining: np.ndarray, weights: np.ndarray):
        self.first_window = first_window
        self.left = remaining
        self._weights = weights
        self._weights_from = np.maximum(np.cumsum(weights[::-1])[::-1], 1)
        self._left_behind = remaining.sum() - np.cumsum(remaining)

    def grant(self, queue: int, capacity: np.ndarray) -> np.ndarray:
        """Return the queue's weighted share of cumulative ``capacity``, or more if later queues cannot fill the rest."""
        weight = self._weights[queue]
        total_weight = self._weights_from[queue]
        rounds, remainder = np.divmod(capacity, total_weight)
        return np.clip(
            rounds * weight + remainder * weight // total_weight,
            capacity - self._left_behind[queue],
            self.left[queue],
        )

    def granted(self, capacity: int) -> np.ndarray:
        """Return each queue's cumulative grant after the first ``capacity`` tokens of this phase."""
        granted = np.zeros_like(self.left)
        capacity = min(capacity, self.left.sum())
        for queue in np.flatnonzero(self.left):
            granted[queue] = self.grant(queue, capacity)
            capacity -= granted[queue]
        return granted

    def drains_a_queue(self, capacity: int) -> bool:
        return bool(((self.granted(capacity) == self.left) & (self.left > 0)).any())
