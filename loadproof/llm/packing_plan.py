"""Plan sequence packing from a length histogram alone (Krell et al., "Efficient sequence packing", 2021).

The cost depends on the window size, not the corpus size. A *position* is a global token offset into the
concatenation of all sequences.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Maximum number of cells per window. A piece's size is its length rounded up to whole cells.
CELLS = 256


class PlacementRun(NamedTuple):
    """Pieces of one ``length`` with ranks in [``first_rank``, ``end_rank``), placed ``stride`` positions apart."""

    length: int
    first_rank: int
    end_rank: int
    position: int
    stride: int


def plan_packing(
    histogram: dict[int, int], window_size: int, max_depth: int
) -> list[PlacementRun]:
    """Assign a position to every piece.

    A packing strategy is a combination of up to ``max_depth`` sizes that fills a window. Its repeat count comes
    from non-negative least squares, rounded and capped by the available pieces. Remaining pieces are concatenated
    longest first, and are the only ones that can span two sequences.
    """
    cell_size = -(-window_size // CELLS)
    num_cells = window_size // cell_size
    remaining = Counter(histogram)
    runs = []
    position = 0

    def get_lengths(size: int) -> range:
        return range(
            window_size if size == num_cells else size * cell_size,
            (size - 1) * cell_size,
            -1,
        )

    def count_available(size: int) -> int:
        return sum(remaining[length] for length in get_lengths(size))

    def add_run(length: int, count: int, start: int, stride: int) -> None:
        if count:
            first_rank = histogram[length] - remaining[length]
            runs.append(
                PlacementRun(length, first_rank, first_rank + count, start, stride)
            )
            remaining[length] -= count

    size_counts = np.array([0, *map(count_available, range(1, num_cells + 1))], float)
    strategies = np.array(
        list(combinations(np.flatnonzero(size_counts).tolist(), num_cells, max_depth)),
        int,
    ).reshape(-1, max_depth)
    repeats = non_negative_least_squares(strategies, size_counts)
    for strategy_index in sorted(
        np.flatnonzero(repeats >= 0.5), key=lambda i: -repeats[i]
    ):
        sizes = [size for size in strategies[strategy_index].tolist() if size]
        count = min(
            round(repeats[strategy_index]),
            *(
                count_available(size) // occurrences
                for size, occurrences in Counter(sizes).items()
            )
        )
        for slot, size in enumerate(sizes):
            num_placed = 0
            for length in get_lengths(size):
                run_size = min(remaining[length], count - num_placed)
                add_run(
                    length,
                    run_size,
                    position + num_placed * window_size + sum(sizes[:slot]) * cell_size,
                    window_size,
                )
                num_placed += run_size
        position += count * window_size

    for length, count in sorted(remaining.items(), reverse=True):
        add_run(length, count, position, length)
        position += count * length
    return runs


def combinations(
    sizes: list[int], total: int, max_depth: int
) -> Iterator[tuple[int, ...]]:
    """Yield each zero-padded combination of up to ``max_depth`` sizes summing to ``total``. Sizes must be ascending."""
    if total in sizes:
        yield (total,) + (0,) * (max_depth - 1)
    for index, size in enumerate(sizes if max_depth > 1 else []):
        if 2 * size > total:
            break
        for rest in combinations(sizes[index:], total - size, max_depth - 1):
            yield (size, *rest)


def non_negative_least_squares(
    strategies: np.ndarray, size_counts: np.ndarray
) -> np.ndarray:
    """Solve for the strategy repeat counts that best match ``size_counts``. Size 0 is padding and is ignored.

    Uses the Lawson-Hanson active-set method. It selects no more strategies than there are sizes, which keeps the
    rounding error small, and never materialises the full packing matrix.
    """
    repeats = np.zeros(len(strategies))
    active = np.zeros(0, int)
    active_matrix, residual = np.zeros((0, len(size_counts))), size_counts.copy()
    slots = np.ascontiguousarray(strategies.T)
    for _ in range(4 * len(size_counts) if len(strategies) else 0):
        gains = sum(residual[sizes] for sizes in slots)
        best = gains.argmax()
        if gains[best] < 1e-3 + 1e-9 * size_counts.max():
            break
        active = np.append(active, best)
        active_matrix = np.vstack(
            [
                active_matrix,
                np.bincount(strategies[best], strategies[best] > 0, len(size_counts)),
            ]
        )
        while True:
            solution = np.linalg.solve(
                active_matrix @ active_matrix.T + 1e-12 * np.eye(len(active)),
                active_matrix @ size_counts,
            )
            if (solution >= 0).all():
                break
            # Step towards the unconstrained solution until a count reaches zero, then drop that strategy.
            current = repeats[active]
            negative = np.flatnonzero(solution < 0)
            step_sizes = current[negative] / (current[negative] - solution[negative])
            keep_mask = np.arange(len(active)) != negative[step_sizes.argmin()]
            repeats[active] = (
                np.maximum(current + step_sizes.min() * (solution - current), 0)
                * keep_mask
            )
            active = active[keep_mask]
            active_matrix = active_matrix[keep_mask]
        repeats[active] = solution
        residual = size_counts - solution @ active_matrix
    return repeats
