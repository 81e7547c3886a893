"""Duplicate substring detection within a shard, using the Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) values are computed following Beller, Gog, Ohlebusch and Schnattinger
(2013). The algorithm yields them in increasing order, so it can stop at the minimum match length.
"""

from __future__ import annotations

import numpy as np

from wardsignal.llm.batches import concat_ranges, find_run_starts

_TERMINATOR = 0
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7


def find_first_occurrences(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted positions in ``data`` where each ``length``-byte window first occurs.

    ``offsets`` splits ``data`` into strings. Windows never cross a string boundary.
    """
    text = np.insert(data.astype(np.uint16) + 1, offsets[1:], _TERMINATOR)
    suffixes = build_suffix_array(text)
    lcp = build_bounded_lcp_array(text[suffixes - 1], length)
    first_suffixes = np.sort(
        np.minimum.reduceat(suffixes, np.flatnonzero(lcp < length))
    )
    string_ids = (
        np.searchsorted(offsets + np.arange(len(offsets)), first_suffixes, "right") - 1
    )
    positions = first_suffixes - string_ids
    return positions[positions + length <= offsets[string_ids + 1]]


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    size = len(text)
    padded = np.concatenate([text + 1, np.zeros(_SYMBOLS_PER_KEY, np.int64)])
    keys = np.zeros(size, np.int64)
    for shift in range(_SYMBOLS_PER_KEY):
        keys = keys << _SYMBOL_BITS | padded[shift : shift + size]

    suffixes = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    tied = np.arange(size)
    prefix_length = _SYMBOLS_PER_KEY
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = suffixes[tied[order]]
        run_starts = find_run_starts(keys[order])
        run_lengths = np.diff(run_starts, append=len(tied))
        rank[suffixes[tied]] = np.repeat(tied[run_starts] + 1, run_lengths)
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        positions = suffixes[tied]
        keys = (
            rank[positions] * (size + 1)
            + rank[np.minimum(positions + prefix_length, size)]
        )
        prefix_length *= 2
    return suffixes


def build_bounded_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    Suffixes that share a prefix form an interval. Backward extension of the intervals for prefixes
    of length d gives those for length d + 1. If such an interval ends at a row whose LCP is unset,
    that LCP is d. Only those intervals are extended further. A terminator never matches any symbol,
    including another terminator.
    """
    size = len(bwt)
    rows = np.argsort(bwt, kind="stable")
    first_column = bwt[rows].astype(np.int64)
    occurrence_keys = first_column * size + rows
    lf_mapping = np.empty(size, np.int64)
    lf_mapping[rows] = np.arange(size)
    next_occurrence = np.full(size, size)
    has_next = first_column[1:] == first_column[:-1]
    next_occurrence[rows[:-1][has_next]] = rows[1:][has_next]
    next_occurrence[bwt == _TERMINATOR] = -1

    low = find_run_starts(
        np.where(first_column == _TERMINATOR, -1 - rows, first_column)
    )
    high = np.append(low[1:], size)
    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[0] = lcp[high] = 0
    for prefix_length in range(1, max_lcp):
        # An interval has one extension per distinct symbol, found at the symbol's last occurrence.
        widths = high - low
        bwt_rows = concat_ranges(low, widths)
        interval_ids = np.repeat(np.arange(len(low)), widths)
        last_indices = np.flatnonzero(next_occurrence[bwt_rows] >= high[interval_ids])
        ends = lf_mapping[bwt_rows[last_indices]] + 1
        is_unset = lcp[ends] == max_lcp
        high = ends[is_unset]
        parent_low = low[interval_ids[last_indices[is_unset]]]
        symbols = first_column[high - 1]
        order = np.argsort(symbols.astype(np.uint16), kind="stable")
        high = high[order]
        low = np.searchsorted(occurrence_keys, (symbols * size + parent_low)[order])
        lcp[high] = prefix_length
    return lcp[:size]
