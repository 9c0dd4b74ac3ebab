"""Split texts into overlapping segments so that identical windows get the same key.

A window's minimizer is its k-gram with the smallest hash, so it depends only on the window's
content. Consecutive windows usually share a minimizer, and each such run forms a segment.
"""

from __future__ import annotations

import numpy as np

from tripweave.llm.arrays import TextBuffer, combine_hashes, run_bounds

# Sized so that the arrays of one pass fit in the CPU cache.
_WINDOWS_PER_PASS = 1 << 15

_PLACE_MASK = np.uint64((1 << 24) - 1)
_BYTE_HASHES = np.random.default_rng(0).integers(1 << 64, size=256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def split_segments(texts: TextBuffer, window_size: int) -> tuple[np.ndarray, ...]:
    """Return `row`, `start`, `length` and minimizer `hash` of segments covering each window once."""
    n_windows = len(texts.data) - window_size + 1
    positions = np.empty(max(n_windows, 0), np.int64)
    kgram_hashes = np.empty(len(texts.data), np.uint64)
    for start in range(0, n_windows, _WINDOWS_PER_PASS):
        end = min(start + _WINDOWS_PER_PASS, n_windows)
        offsets, hashes = _find_minimizers(
            texts.data[start : end + window_size - 1], window_size
        )
        positions[start:end], kgram_hashes[start : start + len(hashes)] = (
            offsets + start,
            hashes,
        )
    # Also split segments where windows start or stop crossing a text boundary.
    text_breaks = np.concatenate([texts.bounds, texts.bounds - window_size + 1]).clip(
        0, len(positions)
    )
    segment_bounds = np.sort(np.concatenate([run_bounds(positions), text_breaks]))
    starts = segment_bounds[:-1]
    sizes = np.diff(segment_bounds)
    starts = starts[sizes > 0]
    sizes = sizes[sizes > 0]
    rows = np.searchsorted(texts.bounds, starts, side="right") - 1
    in_bounds = starts + window_size <= texts.bounds[rows + 1]
    rows = rows[in_bounds]
    starts = starts[in_bounds]
    sizes = sizes[in_bounds]
    hashes = combine_hashes(kgram_hashes[positions[starts]], np.uint64(0)).view(
        np.int64
    )
    return rows, starts - texts.bounds[rows], sizes + window_size - 1, hashes


def _find_minimizers(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimizer position (leftmost on ties) and the hash at each position."""
    hashes, k = _BYTE_HASHES[data], 1
    while 6 * k <= window_size:
        hashes = hashes[:-k] * np.uint64(pow(_BASE, k, 1 << 64)) + hashes[k:]
        k *= 2
    minima = hashes & ~_PLACE_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    kgrams_per_window = window_size - k + 1
    while covered < kgrams_per_window:
        step = min(covered, kgrams_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & _PLACE_MASK).view(np.int64), hashes
