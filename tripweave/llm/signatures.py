"""Word shingling and circulant MinHash signatures.

Classic MinHash needs one permutation per coordinate. C-MinHash (Li and Li, "C-MinHash:
Improving Minwise Hashing with Circulant Permutation", 2022) needs only two. The first randomizes a
set's positions in the universe. Coordinate k is the minimum, over those positions, of the second
permutation circularly shifted by k. An element's hash values for all coordinates are therefore a
contiguous slice of a single lookup table.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tripweave.llm.arrays import TextBuffer, combine_hashes

_UNIVERSE_BITS = 20
_ELEMENTS_PER_STEP = 512


def shingle_sets(texts: TextBuffer, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `shingle_size` words as sorted 64-bit hashes.

    ASCII letters are lowercased first. A text with fewer words yields a single shingle containing
    all of them, and a text with no words yields none.
    """
    word_hashes, bounds = texts.lower_ascii().word_hashes()
    # Zero-pad each text so a short text's shingle does not include words from the next text.
    padded = np.insert(word_hashes, np.repeat(bounds[1:], shingle_size - 1), 0)
    n_shingles = len(padded) - shingle_size + 1
    shingles = np.zeros(n_shingles, np.uint64)
    for offset in range(shingle_size):
        shingles = combine_hashes(shingles, padded[offset : offset + n_shingles])
    shingles, sets = shingles.view(np.int64), []
    for row, (word_start, word_end) in enumerate(pairwise(bounds.tolist())):
        start = word_start + row * (shingle_size - 1)
        n_words = word_end - word_start
        hashes = np.sort(
            shingles[start : start + max(n_words - shingle_size + 1, min(n_words, 1))]
        )
        sets.append(np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]))
    return sets


class CirculantMinHash:
    """Computes MinHash signatures of length `num_bands * rows_per_band` and their LSH band keys."""

    def __init__(self, num_bands: int, rows_per_band: int, seed: int):
        rng = np.random.default_rng(seed)
        self._bands, self._rows = num_bands, rows_per_band
        self._scatter = rng.permutation(1 << _UNIVERSE_BITS).astype(np.int32)
        ranks = rng.permutation(1 << _UNIVERSE_BITS).astype(np.int32)
        self._shifts = sliding_window_view(
            np.append(ranks, ranks[: num_bands * rows_per_band]),
            num_bands * rows_per_band,
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a shingle set.

        Two sets match in each coordinate with probability equal to their Jaccard similarity.
        """
        positions = self._scatter[shingles & ((1 << _UNIVERSE_BITS) - 1)]
        minhashes = np.full(self._bands * self._rows, 1 << _UNIVERSE_BITS, np.int32)
        for start in range(0, len(positions), _ELEMENTS_PER_STEP):
            ranks = self._shifts[positions[start : start + _ELEMENTS_PER_STEP]]
            np.minimum(minhashes, ranks.min(axis=0), out=minhashes)
        return minhashes

    def band_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one LSH key per set and band, hashed from the band's index and coordinates."""
        signatures = np.array(
            [self.signature(shingles) for shingles in sets], np.uint64
        )
        keys = np.arange(self._bands, dtype=np.uint64) << np.uint64(32)
        for coordinates in np.split(signatures, self._rows, axis=1):
            keys = combine_hashes(keys, coordinates)
        return keys.view(np.int64)
