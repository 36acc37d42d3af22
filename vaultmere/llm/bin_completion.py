"""Bin completion: branch and bound over whole bins rather than single items.

See Korf, "An Improved Algorithm for Optimal Bin Packing" (2003). Each search node opens a bin with
the largest remaining item and branches over its undominated completions, fullest first. Best fit
decreasing provides the initial incumbent, and a branch is pruned as soon as its wasted space
exceeds what a packing with one bin fewer allows.

Items of equal length are interchangeable, so the search works on counts per length. Sets of
lengths and of sums are stored as integer bitsets.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, islice

import numpy as np

from vaultmere.llm.best_fit import best_fit_decreasing

BinCompletion = tuple[int, ...]


def pack_bins(
    lengths: Sequence[int], capacity: int, max_steps: float
) -> list[list[int]]:
    """Return the item indices in each bin of the best packing found within `max_steps`.

    Every item is packed regardless of the limit, in no more bins than best fit decreasing needs.
    With an infinite limit the packing is optimal.
    """
    incumbent = best_fit_decreasing(lengths, capacity)
    improved = _BinCompletionSearch(lengths, capacity, max_steps).beat(len(incumbent))
    if improved is None:
        return incumbent
    indices_by_length = defaultdict(list)
    for idx in reversed(range(len(lengths))):
        indices_by_length[lengths[idx]].append(idx)
    return [
        [indices_by_length[length].pop() for length in completion]
        for completion in improved
    ]


def bin_count_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins, based on unavoidable wasted space.

    Each item larger than half the capacity needs its own bin. Any residual capacity in those bins
    that exceeds the total size of the items small enough to fit counts as waste.
    """
    sizes = np.asarray(lengths, np.int64)
    gaps = capacity - sizes[2 * sizes > capacity]
    small = sizes[2 * sizes <= capacity]
    unfilled = np.bincount(gaps, gaps, capacity + 1) - np.bincount(
        small, small, capacity + 1
    )
    return -(-(int(sizes.sum()) + int(np.cumsum(unfilled).max())) // capacity)


class _BinCompletionSearch:
    def __init__(self, lengths: Sequence[int], capacity: int, max_steps: float):
        self._capacity = capacity
        self._steps_left = max_steps
        self._total = sum(lengths)
        self._fewest = bin_count_lower_bound(lengths, capacity)
        self._counts = Counter(lengths)
        self._present = sum(1 << length for length in self._counts)

    def beat(self, upper_bound: int) -> list[BinCompletion] | None:
        """Return the best packing found with fewer than `upper_bound` bins, or None."""
        best, packed_size, branch = None, 0, 0
        # Store only each bin's branch index and re-enumerate its completions when backtracking.
        path: list[tuple[BinCompletion, int]] = []
        while upper_bound > self._fewest and self._steps_left > 0:
            waste = len(path) * self._capacity - packed_size
            max_waste = (upper_bound - 1) * self._capacity - self._total - waste
            if completion := self._filling(branch, max_waste):
                self._change(completion, -1)
                path.append((completion, branch))
                packed_size = packed_size + sum(completion)
                branch = 0
                if packed_size == self._total:
                    best = [completion for completion, _ in path]
                    upper_bound = len(path)
            elif path:
                completion, branch = path.pop()
                self._change(completion, +1)
                packed_size = packed_size - sum(completion)
                branch = branch + 1
            else:
                break
        return best

    def _filling(self, branch: int, max_waste: int) -> BinCompletion | None:
        """Return the `branch`-th candidate bin for the largest item within `max_waste`, or None."""
        self._steps_left -= 1
        if max_waste < 0:
            return None
        largest = self._present.bit_length() - 1
        self._change((largest,), -1)
        completions = self._completions(self._capacity - largest, max_waste)
        subset = next(islice(completions, branch, None), None)
        self._change((largest,), +1)
        return None if subset is None else (largest, *subset)

    def _completions(self, residual: int, max_waste: int) -> Iterator[BinCompletion]:
        if self._counts[residual]:
            # An exact fit dominates all other completions.
            yield (residual,)
            return
        pairs = self._exact_pairs(residual)
        yield from pairs
        lengths = [length for length in range(1, residual + 1) if self._counts[length]]
        sums = self._subset_sums(lengths, residual)
        for total in range(residual, max(residual - max_waste, 0) - 1, -1):
            if sums[-1] >> total & 1:
                for subset in self._subsets(lengths, sums, total):
                    if subset not in pairs and not self._is_dominated(
                        subset, residual - total
                    ):
                        yield subset

    def _exact_pairs(self, residual: int) -> list[BinCompletion]:
        """Find the most balanced pair that sums to `residual`, saving small items for later."""
        for smaller in range(residual // 2, 0, -1):
            larger = residual - smaller
            if self._counts[smaller] > (smaller == larger) and self._counts[larger]:
                return [(larger, smaller)]
        return []

    def _subset_sums(self, lengths: list[int], residual: int) -> list[int]:
        """Return, for each i, the bitset of sums up to `residual` reachable with `lengths[:i]`."""
        sums, residual_mask = [1], (2 << residual) - 1
        for length in lengths:
            reachable = sums[-1]
            for _ in range(min(self._counts[length], residual // length)):
                reachable |= reachable << length
            sums.append(reachable & residual_mask)
        self._steps_left -= len(lengths) // 16
        return sums

    def _subsets(
        self, lengths: list[int], sums: list[int], total: int
    ) -> Iterator[BinCompletion]:
        """Yield the item multisets that sum to `total`, pruning infeasible branches with `sums`."""
        stack = [iter([((), len(lengths), total)])]
        while stack and self._steps_left > 0:
            self._steps_left -= 1
            match next(stack[-1], None):
                case None:
                    stack.pop()
                case subset, _, 0:
                    yield subset
                case subset, end, remaining:
                    stack.append(
                        self._extensions(lengths, sums, subset, end, remaining)
                    )

    def _extensions(
        self,
        lengths: list[int],
        sums: list[int],
        subset: BinCompletion,
        end: int,
        remaining: int,
    ) -> Iterator[tuple[BinCompletion, int, int]]:
        for idx in reversed(range(end)):
            length = lengths[idx]
            for copies in range(min(self._counts[length], remaining // length), 0, -1):
                if sums[idx] >> (remaining - copies * length) & 1:
                    yield subset + (length,) * copies, idx, remaining - copies * length

    def _is_dominated(self, subset: BinCompletion, slack: int) -> bool:
        """Check whether an excluded item could be added to the bin or replace some of its items."""
        single_sums = group_sums = 0
        for length in subset:
            group_sums |= (group_sums | single_sums) << length
            single_sums |= 1 << length
        subset_sums = group_sums | single_sums | 1
        exhausted = sum(
            1 << n for n, count in Counter(subset).items() if count == self._counts[n]
        )
        excluded = self._present ^ exhausted
        replacements = chain(
            [group_sums], (subset_sums << gain for gain in range(1, slack + 1))
        )
        return any(excluded & lengths for lengths in replacements)

    def _change(self, completion: BinCompletion, delta: int) -> None:
        for length in completion:
            was_present = self._counts[length] > 0
            self._counts[length] += delta
            if was_present != (self._counts[length] > 0):
                self._present ^= 1 << length
