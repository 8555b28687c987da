"""Bin completion: branch and bound over whole bins (Korf, 2002 and 2003).

Each level of the search takes the largest remaining item and tries the undominated completions of
its bin, in order of increasing waste. A branch is pruned once it wastes too much capacity to beat
the incumbent. Incumbents come from best-fit decreasing, run on all items and on the items left by
partial packings. Items of equal size are interchangeable, so the search tracks counts per size.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from contextlib import suppress

Bin = tuple[int, ...]

_BEST_FITS_PER_DESCENT = 8


class _StepLimitExceededError(Exception):
    """Raised when the search exceeds its step budget."""


class ItemInventory:
    """Multiset of unpacked items, with ``counts`` per size and the sorted distinct ``sizes``."""

    def __init__(self, items: Iterable[int]) -> None:
        self.counts = Counter(items)
        self.sizes = sorted(self.counts)

    def take(self, items: Bin) -> None:
        """Remove items from the inventory."""
        for size in items:
            self.counts[size] -= 1
            if not self.counts[size]:
                del self.sizes[bisect_left(self.sizes, size)]

    def put_back(self, items: Bin) -> None:
        """Restore items removed by :meth:`take`."""
        for size in items:
            if not self.counts[size]:
                insort(self.sizes, size)
            self.counts[size] += 1

    def between(self, min_size: int, max_size: int) -> list[int]:
        """Return the available sizes from ``min_size`` to ``max_size``, inclusive."""
        return self.sizes[
            bisect_left(self.sizes, min_size) : bisect_right(self.sizes, max_size)
        ]


def best_fit_decreasing(inventory: ItemInventory, capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    residuals: list[int] = []
    bins_by_residual: defaultdict[int, list[Bin]] = defaultdict(list)
    for size in reversed(inventory.sizes):
        for _ in range(inventory.counts[size]):
            index = bisect_left(residuals, size)
            residual = residuals.pop(index) if index < len(residuals) else capacity
            items = bins_by_residual[residual].pop() if residual < capacity else ()
            bins_by_residual[residual - size].append((*items, size))
            insort(residuals, residual - size)
    return [items for bins in bins_by_residual.values() for items in bins]


def waste_lower_bound(inventory: ItemInventory, capacity: int) -> int:
    """Return a lower bound on waste: the space next to large items that small items cannot fill."""
    small_sizes = iter(inventory.between(1, capacity // 2))
    waste = 0
    carry = 0
    next_small = next(small_sizes, capacity)
    for size in reversed(inventory.between(capacity // 2 + 1, capacity)):
        while next_small <= capacity - size:
            carry += next_small * inventory.counts[next_small]
            next_small = next(small_sizes, capacity)
        carry -= (capacity - size) * inventory.counts[size]
        waste = waste + max(-carry, 0)
        carry = max(carry, 0)
    return waste


class _BinCompletionSearch:
    def __init__(self, items: list[int], capacity: int, steps: int) -> None:
        self._stock = ItemInventory(items)
        self._capacity = capacity
        self._total = sum(items)
        self._steps = steps
        self.incumbent = best_fit_decreasing(self._stock, capacity)

    def _spend(self, steps: int = 1) -> None:
        self._steps -= steps
        if self._steps < 0:
            raise _StepLimitExceededError

    def _allowed_waste(self) -> int:
        """Return the unused capacity of a packing with one bin fewer than the incumbent."""
        return (len(self.incumbent) - 1) * self._capacity - self._total

    def _exact_sums(self, target: int) -> Iterator[Bin]:
        """Yield the subsets that sum to ``target``, fewest items and most balanced sizes first."""
        inventory = self._stock
        if not target:
            yield ()
        for count in range(
            1, target // inventory.sizes[0] + 1 if inventory.sizes else 0
        ):
            stack: list[tuple[Bin, int]] = [((), target)]
            while stack:
                self._spend()
                chosen, remainder = stack.pop()
                items_needed = count - len(chosen)
                max_size = min(
                    (*chosen[-1:], remainder - (items_needed - 1) * inventory.sizes[0])
                )
                sizes = inventory.between(-(-remainder // items_needed), max_size)
                if items_needed > 2:
                    available = [
                        size
                        for size in sizes
                        if inventory.counts[size] > chosen.count(size)
                    ]
                    stack += [
                        ((*chosen, size), remainder - size)
                        for size in reversed(available)
                    ]
                    continue
                for size in sizes:
                    if size == remainder or inventory.counts.get(remainder - size):
                        items = (*chosen, size, remainder - size)[:count]
                        if all(
                            inventory.counts[item] >= items.count(item)
                            for item in items[-2:]
                        ):
                            yield items

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Return whether another item can replace a possibly empty subset without adding waste."""
        multi_item_sums, subset_sums = set(), set()
        for size in completion:
            multi_item_sums |= {total + size for total in subset_sums}
            subset_sums |= multi_item_sums | {size}
        swap_ranges = [(total, total + waste) for total in multi_item_sums]
        swap_ranges += [(size + 1, size + waste) for size in {0, *completion}]
        return any(
            self._stock.counts[size] > completion.count(size)
            for min_size, max_size in swap_ranges
            for size in self._stock.between(min_size, max_size)
        )

    def _completions(self, total_waste: int) -> Iterator[tuple[Bin, int]]:
        """Yield (bin, cumulative waste) for each undominated bin containing the largest item.

        The bin's items stay removed from the inventory until the generator resumes.
        """
        largest = self._stock.sizes[-1]
        self._stock.take((largest,))
        residual = self._capacity - largest
        feasible_sizes = self._stock.between(1, residual)
        # If no two items fit together, the largest one that fits dominates all others.
        is_forced = not feasible_sizes or 2 * feasible_sizes[0] > residual
        for waste in (
            [residual - max(feasible_sizes, default=0)]
            if is_forced
            else range(residual)
        ):
            if total_waste + waste > self._allowed_waste():
                break
            for completion in self._exact_sums(residual - waste):
                self._spend()
                if not self._is_dominated(completion, waste):
                    self._stock.take(completion)
                    yield (largest, *completion), total_waste + waste
                    self._stock.put_back(completion)
                    if completion == (residual,):
                        self._stock.put_back((largest,))
                        return
        self._stock.put_back((largest,))

    def _is_promising(self, packed_bins: list[Bin], total_waste: int) -> bool:
        """Return whether a partial packing may still beat the incumbent, based on its waste bound.

        If so, also complete it with best-fit decreasing and update the incumbent if that is better.
        """
        self._spend(len(self._stock.sizes))
        if (
            total_waste + waste_lower_bound(self._stock, self._capacity)
            > self._allowed_waste()
        ):
            return False
        self._spend(self._stock.counts.total())
        candidate = packed_bins + best_fit_decreasing(self._stock, self._capacity)
        self.incumbent = min(self.incumbent, candidate, key=len)
        return True

    def run(self) -> None:
        min_waste = waste_lower_bound(self._stock, self._capacity)
        check_interval = max(len(self.incumbent) // _BEST_FITS_PER_DESCENT, 1)
        stack, packed_bins = [self._completions(0)], []
        while stack and min_waste <= self._allowed_waste():
            del packed_bins[len(stack) - 1 :]
            items, total_waste = next(stack[-1], (None, 0))
            if items is None:
                stack.pop()
                continue
            packed_bins.append(items)
            if not self._stock.sizes:
                self.incumbent = min(self.incumbent, list(packed_bins), key=len)
            elif len(packed_bins) % check_interval or self._is_promising(
                packed_bins, total_waste
            ):
                stack.append(self._completions(total_waste))


def solve_bin_packing(items: list[int], capacity: int, steps: int) -> list[Bin]:
    """Pack items of size 1 to ``capacity`` into the fewest bins found in ``steps`` search steps.

    The result is optimal if the search finishes within the step budget, and is never worse than
    best-fit decreasing.
    """
    search = _BinCompletionSearch(
        [size for size in items if size < capacity], capacity, steps
    )
    with suppress(_StepLimitExceededError):
        search.run()
    return [(capacity,)] * items.count(capacity) + search.incumbent
