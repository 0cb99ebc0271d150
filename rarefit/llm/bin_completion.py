"""Bin packing by bin completion (Korf, 2002), for a bounded batch of lengths within a single task.

The search fills one bin at a time, starting from the largest remaining item, and branches only on undominated
completions. A branch is pruned once its wasted space rules out using fewer bins than the best known solution, which
is initialized with best-fit decreasing.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

# Each bin is a list of item sizes.
Bins = list[list[int]]


def best_fit(sizes: Sequence[int], capacity: int) -> Bins:
    """Pack with best-fit decreasing: place each item, largest first, in the fullest bin that can hold it."""
    bins: Bins = []
    bins_by_residual: dict[int, Bins] = defaultdict(list)
    residual_mask = 0
    for size in sorted(sizes, reverse=True):
        if feasible_mask := residual_mask >> size:
            residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_residual[residual - size].append(target_bin)
        residual_mask |= 1 << (residual - size)
    return bins


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return the Martello-Toth lower bound: space next to large items that small items cannot fill counts as waste."""
    counts, waste, carry = Counter(sizes), 0, 0
    for residual in range((capacity + 1) // 2):
        carry += residual * (counts[residual] - counts[capacity - residual])
        waste = waste + max(-carry, 0)
        carry = max(carry, 0)
    return -(-(sum(sizes) + waste) // capacity)


def pack(sizes: Sequence[int], capacity: int, max_steps: int) -> Bins:
    """Return the best packing found within ``max_steps``: never worse than best fit, and optimal if steps remain."""
    return _BinCompletionSearch(sizes, capacity, max_steps).improve(
        best_fit(sizes, capacity), bin_count_lower_bound(sizes, capacity)
    )


class _BinCompletionSearch:
    """Branch-and-bound search. Unplaced items are counted by size; bit s of ``_present`` is set if any has size s."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self._capacity = capacity
        self._total = sum(sizes)
        self._steps = max_steps
        self._counts = [0] * (capacity + 1)
        self._present = 0
        for size in sizes:
            self._put_back(size)

    def improve(self, best: Bins, lower_bound: int) -> Bins:
        """Improve ``best`` depth-first. ``stack`` has a completion iterator per bin in ``path``, plus the next bin."""
        self._allow(len(best) - 1)
        path: Bins = []
        stack = [self._completions(0)]
        while stack and len(best) > lower_bound:
            candidate = next(stack[-1], None)
            del path[len(stack) - 1 :]
            if candidate is None and self._steps <= 0:
                return min(best, path + best_fit(self._left(), self._capacity), key=len)
            if candidate is None:
                stack.pop()
                continue
            items, waste = candidate
            path.append(items)
            if self._present:
                stack.append(self._completions(waste))
            else:
                best = list(path)
                self._allow(len(best) - 1)
        return best

    def _allow(self, max_bins: int) -> None:
        self._max_waste = max_bins * self._capacity - self._total

    def _completions(self, waste: int) -> Iterator[tuple[list[int], int]]:
        """Yield bins containing the largest remaining item, fullest first, with the cumulative waste.

        A yielded bin's items stay removed from the unplaced counts until the generator resumes.
        """
        largest = self._present.bit_length() - 1
        self._take(largest)
        residual = self._capacity - largest
        if self._counts[residual]:
            self._take(residual)
            yield [largest, residual], waste
            self._put_back(residual)
        else:
            sizes, sums = self._reachable_sums(residual)
            totals_mask = sums[-1]
            while totals_mask and self._steps > 0:
                total = totals_mask.bit_length() - 1
                totals_mask ^= 1 << total
                if waste + residual - total > self._max_waste:
                    break
                for completion in self._fillings(total, sizes, sums):
                    if waste + residual - total > self._max_waste:
                        break
                    for size in completion:
                        self._take(size)
                    if not self._is_dominated(completion, residual - total):
                        yield [largest, *completion], waste + residual - total
                    for size in completion:
                        self._put_back(size)
        self._put_back(largest)

    def _reachable_sums(self, residual: int) -> tuple[list[int], list[int]]:
        """Return the sizes that fit the residual capacity, in descending order, and their subset-sum bitsets.

        Bit t of ``sums[i]`` is set if items of the first i sizes can sum to t.
        """
        capacity_mask = (2 << residual) - 1
        sizes = []
        sums = [1]
        remaining_mask = self._present & capacity_mask
        while remaining_mask:
            size = remaining_mask.bit_length() - 1
            remaining_mask ^= 1 << size
            reachable = sums[-1]
            copies = min(self._counts[size], residual // size)
            batch = 1
            while copies > 0:
                reachable |= reachable << size * min(batch, copies)
                copies, batch = copies - batch, 2 * batch
            sizes.append(size)
            sums.append(reachable & capacity_mask)
        self._steps -= len(sizes) + 1
        return sizes, sums

    def _fillings(
        self, total: int, sizes: list[int], sums: list[int]
    ) -> Iterator[list[int]]:
        """Yield each multiset of unplaced items that sums to ``total``, starting with those that avoid small items."""
        stack: list[tuple[int, int, list[int]]] = [(len(sizes), total, [])]
        while stack and self._steps > 0:
            self._steps -= 1
            n_sizes, residual, chosen = stack.pop()
            if not residual:
                yield chosen
                continue
            size = sizes[n_sizes - 1]
            if (
                size <= residual
                and sums[n_sizes] >> (residual - size) & 1
                and chosen.count(size) < self._counts[size]
            ):
                stack.append((n_sizes, residual - size, [*chosen, size]))
            if sums[n_sizes - 1] >> residual & 1:
                stack.append((n_sizes - 1, residual, chosen))

    def _is_dominated(self, completion: list[int], slack: int) -> bool:
        """True if an unplaced item could be added, or could replace one smaller item or several of no greater total."""
        single_item_sums, multi_item_sums = 0, 0
        for size in completion:
            multi_item_sums |= (single_item_sums | multi_item_sums) << size
            single_item_sums |= 1 << size
        dominating_mask = multi_item_sums
        for extra in range(1, slack + 1):
            dominating_mask |= (1 | single_item_sums | multi_item_sums) << extra
        return bool(dominating_mask & self._present)

    def _left(self) -> list[int]:
        return [size for size, count in enumerate(self._counts) for _ in range(count)]

    def _take(self, size: int) -> None:
        self._steps -= 1
        self._counts[size] -= 1
        if not self._counts[size]:
            self._present ^= 1 << size

    def _put_back(self, size: int) -> None:
        self._counts[size] += 1
        self._present |= 1 << size
