"""Best-fit-decreasing bin packing, with a segment tree over the bins' remaining capacities.

Remaining capacity has at most `capacity` distinct values regardless of the number of bins, so the
best-fit bin for an item is found in O(log capacity). See Ding et al., "Fewer Truncations Improve
Language Modeling" (2024).
"""

from collections.abc import Sequence


class _CapacitySegmentTree:
    """Max segment tree where leaf `r` stores `r` if any bin has exactly that remaining capacity."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_idx: int, remaining: int) -> None:
        self._bins[remaining].append(bin_idx)
        self._set(remaining, remaining)

    def pop_tightest(self, item_length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin and return its index and remaining capacity, or None if none fits."""
        tree, node = self._most, 1
        if tree[node] < item_length:
            return None
        while node < self._leaves:
            node = 2 * node + (tree[2 * node] < item_length)
        remaining = node - self._leaves
        bin_idx = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set(remaining, 0)
        return bin_idx, remaining

    def _set(self, remaining: int, value: int) -> None:
        tree, node = self._most, self._leaves + remaining
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node //= 2


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Return the item indices packed into each bin. Equal-length items are placed in input order."""
    if lengths and not 0 < min(lengths) <= max(lengths) <= capacity:
        raise ValueError(f"lengths must be from 1 to {capacity}")
    bins: list[list[int]] = []
    open_bins = _CapacitySegmentTree(capacity)
    for item_idx in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        bin_idx, remaining = open_bins.pop_tightest(lengths[item_idx]) or (
            len(bins),
            capacity,
        )
        if bin_idx == len(bins):
            bins.append([])
        bins[bin_idx].append(item_idx)
        if remaining > lengths[item_idx]:
            open_bins.add(bin_idx, remaining - lengths[item_idx])
    return bins
