"""Building and searching the suffix array of one shard of text, inside a task."""

import numpy as np

from tickloom.llm.word_arrays import run_start_mask


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in sorted order, by prefix doubling. The last symbol must occur nowhere else.

    The first sort compares as many symbols as fit in 63 bits. Later ones touch only the suffixes that still tie.
    """
    count = len(symbols)
    bits = max(int(symbols.max()).bit_length(), 1)
    depth = min(63 // bits, count)
    keys = np.zeros(count, dtype=np.int64)
    for step in range(depth):
        keys <<= bits
        keys[: count - step] |= symbols[step:]

    suffixes = np.arange(count)
    tied = np.arange(count)
    ranks = np.empty(count, dtype=np.int64)
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = suffixes[tied[order]]
        heads = run_start_mask(keys[order])
        ranks[suffixes[tied]] = np.maximum.accumulate(np.where(heads, tied, 0))
        tied = tied[~(heads & np.roll(heads, -1))]
        keys = ranks[suffixes[tied]] * count + ranks[suffixes[tied] + depth]
        depth *= 2
    return suffixes


def search_suffixes(
    symbols: np.ndarray, suffixes: np.ndarray, query: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Binary-search every suffix of ``query``, in which a negative symbol matches nothing and must come last.

    Returns how many symbols of each occur in a row, up to ``max_length``, and the range of ``suffixes`` that start so.
    """
    lengths = np.zeros_like(query)
    low = np.zeros_like(query)
    high = np.full_like(query, len(suffixes))
    active = np.arange(len(query))
    for depth in range(max_length):
        active = active[query[active + depth] >= 0]
        wanted = query[active + depth]
        first = _lower_bound(
            symbols[depth:], suffixes, low[active], high[active], wanted
        )
        last = _lower_bound(
            symbols[depth:], suffixes, first.copy(), high[active], wanted + 1
        )
        active, first, last = (values[first < last] for values in (active, first, last))
        lengths[active], low[active], high[active] = depth + 1, first, last
    return lengths, low, high


def _lower_bound(
    symbols: np.ndarray,
    suffixes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    wanted: np.ndarray,
) -> np.ndarray:
    """In each range, the first suffix whose symbol is not below the wanted one. The ranges are used up."""
    open_ranges = np.arange(len(wanted))
    while len(open_ranges := open_ranges[low[open_ranges] < high[open_ranges]]):
        middle = (low[open_ranges] + high[open_ranges]) // 2
        is_below = symbols[suffixes[middle]] < wanted[open_ranges]
        low[open_ranges[is_below]] = middle[is_below] + 1
        high[open_ranges[~is_below]] = middle[~is_below]
    return low
