"""Find maximal repeats in a set of short byte strings using an enhanced suffix array.

The array stores the sorted suffixes, each with its preceding byte and the length of its longest
common prefix (LCP) with the previous suffix. Suffixes that share a prefix form an LCP interval.
These intervals nest into a tree, which is traversed bottom-up in one pass using a stack. An
interval's prefix is right-maximal. It is a maximal repeat if it is also left-maximal, that is, if
its suffixes are not all preceded by the same byte (Abouelhoda, Kurtz and Ohlebusch, "Replacing
suffix trees with enhanced suffix arrays", 2004).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tripweave.llm.arrays import TextBuffer, sizes_to_bounds, segment_ids, concat_ranges

# Sentinel for the byte before a string's start. Treated as unequal to every value, including itself.
START = -1


class SuffixArray(NamedTuple):
    """Sorted suffixes: string index, offset, LCP length (`common`) and preceding byte (`left`)."""

    string: np.ndarray
    offset: np.ndarray
    common: np.ndarray
    left: np.ndarray


def build_enhanced_suffix_array(
    texts: TextBuffer, string_ids: np.ndarray, offsets: np.ndarray
) -> SuffixArray:
    """Build an enhanced suffix array of the suffixes given by `string_ids` and `offsets`.

    Each suffix extends to the end of its own string. The strings are short, so the suffixes are
    sorted directly as fixed-width, zero-padded rows.
    """
    starts = texts.bounds[string_ids] + offsets
    lengths = texts.bounds[string_ids + 1] - starts
    width = int(lengths.max()) + 1
    # Break ties by length, shortest first, to distinguish padding from actual zero bytes.
    order = np.argsort(lengths, kind="stable")
    padded = np.concatenate([texts.data, np.zeros(width, np.uint8)])
    suffixes = sliding_window_view(padded, width)[starts[order]]
    suffixes *= np.tri(width, k=-1, dtype=np.uint8)[lengths[order]]
    lex_order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    suffixes = suffixes[lex_order]
    order = order[lex_order]
    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, -1] = True
    max_lcp = np.minimum(lengths[order[1:]], lengths[order[:-1]])
    lcp = np.concatenate([[0], np.minimum(mismatches.argmax(axis=1), max_lcp)])
    prev_bytes = np.where(offsets > 0, texts.data[starts - 1].astype(np.int16), START)
    return SuffixArray(string_ids[order], offsets[order], lcp, prev_bytes[order])


def lcp_intervals(lcp: list[int]) -> Iterator[tuple[int, int, int]]:
    """Yield (prefix length, start rank, exclusive end rank) for each LCP interval in post-order."""
    depth, start, stack = 0, 0, []
    for rank, prefix_length in enumerate([*lcp, 0]):
        left_bound = rank - 1
        while prefix_length < depth:
            yield depth, start, rank
            left_bound = start
            depth, start = stack.pop()
        if prefix_length > depth:
            stack.append((depth, start))
            depth, start = prefix_length, left_bound


def find_maximal_repeats(
    suffix_array: SuffixArray, min_length: int
) -> tuple[np.ndarray, ...]:
    """Return the repeat id, length, string index and offset of every maximal repeat occurrence."""
    lcp = np.where(suffix_array.common >= min_length, suffix_array.common, 0)
    prev_bytes = suffix_array.left
    change_counts = sizes_to_bounds(
        (prev_bytes[1:] != prev_bytes[:-1]) | (prev_bytes[1:] == START)
    )
    # Scan only subtrees with differing preceding bytes; the others contain no maximal repeats.
    roots = np.flatnonzero(np.append(lcp, 0) == 0)
    ranks = np.flatnonzero(
        np.repeat(
            change_counts[roots[1:] - 1] > change_counts[roots[:-1]], np.diff(roots)
        )
    )
    intervals = np.array([*lcp_intervals(lcp[ranks].tolist())], np.int64).reshape(-1, 3)
    lengths = intervals[:, 0]
    first_ranks = ranks[intervals[:, 1]]
    last_ranks = ranks[intervals[:, 2] - 1]
    is_left_diverse = change_counts[last_ranks] > change_counts[first_ranks]
    n_occurrences = (last_ranks - first_ranks + 1)[is_left_diverse]
    repeat_ids = segment_ids(sizes_to_bounds(n_occurrences))
    members = concat_ranges(first_ranks[is_left_diverse], n_occurrences)
    return (
        repeat_ids,
        lengths[is_left_diverse][repeat_ids],
        suffix_array.string[members],
        suffix_array.offset[members],
    )
