"""Branch-and-bound bin packing for one bounded group of items, using bin completion (Korf, 2002).

Best-fit decreasing provides the initial incumbent. The search then puts the largest remaining item
into a new bin and branches on that bin's undominated completions, fullest first. A branch is pruned
once its wasted capacity rules out a packing with fewer bins than the incumbent.

Sets of item sizes and subset sums are stored as integer bitsets.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate

Bins = list[list[int]]

# Search budget. Once exhausted, the incumbent is returned: complete, but not proven optimal.
STEPS_PER_ITEM = 40
MIN_STEPS = 100_000


def pack_bins(
    sizes: Sequence[int], capacity: int, steps_per_item: int = STEPS_PER_ITEM
) -> Bins:
    """Pack ``sizes`` (each from 1 to ``capacity``) using no more bins than best-fit decreasing."""
    incumbent = best_fit_decreasing(sizes, capacity)
    search = _BinCompletionSearch(
        sizes, capacity, max(MIN_STEPS, steps_per_item * len(sizes))
    )
    return search.improve(incumbent, bin_count_lower_bound(sizes, capacity))


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> Bins:
    """Assign each item, in descending size order, to the fullest bin that can fit it."""
    bins: Bins = []
    residuals: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        pos = bisect_left(residuals, (size, 0))
        residual, bin_index = (
            residuals.pop(pos) if pos < len(residuals) else (capacity, len(bins))
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(size)
        insort(residuals, (residual - size, bin_index))
    return bins


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Compute a lower bound from total size plus the unavoidable waste in bins with large items."""
    small_sizes = sorted(size for size in sizes if 2 * size <= capacity)
    prefix_sums = [0, *accumulate(small_sizes)]
    residuals = sorted(capacity - size for size in sizes if 2 * size > capacity)
    waste_bounds = [
        total - prefix_sums[bisect_left(small_sizes, residual + 1)]
        for residual, total in zip(residuals, accumulate(residuals))
    ]
    return -(-(sum(sizes) + max([0, *waste_bounds])) // capacity)


class _BinCompletionSearch:
    """Depth-first search whose active branches reserve items from a shared multiset, ``stock``."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int) -> None:
        self.capacity = capacity
        self.steps = max_steps
        self.volume = sum(sizes)
        self.stock = Counter(sizes)
        self.in_stock = sum(1 << size for size in self.stock)
        self.allowed_waste = 0

    def improve(self, incumbent: Bins, lower_bound: int) -> Bins:
        """Return the best packing on reaching ``lower_bound`` or exhausting the tree or budget."""
        branches = [self._fillings(0)]
        bins = []
        cumulative_waste = [0]
        while branches and len(incumbent) > lower_bound and self.steps > 0:
            self.allowed_waste = (len(incumbent) - 1) * self.capacity - self.volume
            del bins[len(branches) - 1 :], cumulative_waste[len(branches) :]
            if (completion := next(branches[-1], None)) is None:
                branches.pop()
                continue
            bins.append(completion)
            cumulative_waste.append(
                cumulative_waste[-1] + self.capacity - sum(completion)
            )
            if self.in_stock:
                branches.append(self._fillings(cumulative_waste[-1]))
            elif len(bins) < len(incumbent):
                incumbent = list(bins)
        return incumbent

    def _fillings(self, prior_waste: int) -> Iterator[list[int]]:
        """Yield the undominated completions of a bin containing the largest remaining item.

        The items of each completion stay reserved until the generator resumes.
        """
        largest = self.in_stock.bit_length() - 1
        self._move(largest, -1)
        residual = self.capacity - largest
        size_limits, sums = self._subset_sums(residual)
        targets = sums[-1]
        while targets and self.steps > 0:
            target = targets.bit_length() - 1
            targets ^= 1 << target
            if prior_waste + residual - target > self.allowed_waste:
                break
            for subset in self._subsets(target, size_limits, sums):
                if not self._is_dominated(subset, residual - target):
                    yield [largest, *subset]
        self._move(largest, 1)

    def _subset_sums(self, residual: int) -> tuple[list[int], list[int]]:
        """Return ascending sizes and, for each, a bitset of sums reachable with smaller items.

        A final bitset covers all items. Stops early once every sum from the current size up to
        ``residual`` is reachable, since larger items cannot add new sums.
        """
        mask = (2 << residual) - 1
        size_limits = []
        sums = [1]
        pending = self.in_stock & mask
        while pending:
            size = (pending & -pending).bit_length() - 1
            reachable = sums[-1]
            if reachable >> size == mask >> size:
                break
            for _ in range(min(self.stock[size], residual // size)):
                reachable |= reachable << size & mask
            size_limits.append(size)
            sums.append(reachable)
            pending &= pending - 1
        self.steps -= 1 + len(size_limits)
        return size_limits, sums

    def _subsets(
        self, target: int, size_limits: list[int], sums: list[int]
    ) -> Iterator[list[int]]:
        """Yield each subset of available items that sums to ``target``, largest items first.

        The items of each subset stay reserved until the generator resumes.
        """
        subset: list[int] = []
        max_size = target
        while self.steps > 0:
            self.steps -= 1
            if target == 0:
                yield subset
            size = (self.in_stock & (2 << min(max_size, target)) - 1).bit_length() - 1
            if (
                size > 0
                and sums[bisect_left(size_limits, size + 1)] >> target - size & 1
            ):
                self._move(size, -1)
                subset.append(size)
                target, max_size = target - size, size
            elif size > 0:
                max_size = size - 1
            elif subset:
                self._move(size := subset.pop(), 1)
                target, max_size = target + size, size - 1
            else:
                return

    def _is_dominated(self, subset: list[int], waste: int) -> bool:
        """Check if an available item could be added, or replace a smaller item or set of items."""
        item_sizes = multi_sums = 0
        for size in subset:
            multi_sums |= (multi_sums | item_sizes) << size
            item_sizes |= 1 << size
        dominating = _dilate_bitset(1 | multi_sums, waste) | _dilate_bitset(
            item_sizes << 1, waste - 1
        )
        return bool(dominating & self.in_stock)

    def _move(self, size: int, delta: int) -> None:
        if 0 in (self.stock[size], self.stock[size] + delta):
            self.in_stock ^= 1 << size
        self.stock[size] += delta


def _dilate_bitset(bitset: int, max_shift: int) -> int:
    """Return the bitset of all ``n + d`` with ``n`` in ``bitset`` and ``0 <= d <= max_shift``."""
    total_shift = 0
    while total_shift < max_shift:
        step = min(total_shift + 1, max_shift - total_shift)
        bitset |= bitset << step
        total_shift += step
    return bitset if max_shift >= 0 else 0
