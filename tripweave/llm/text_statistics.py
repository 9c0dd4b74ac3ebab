"""Compute word, symbol and repetition counts and the dominant script for each text in a batch.

- `n_words`: runs of characters other than ASCII whitespace.
- `word_chars`: code points in words.
- `n_symbols`: characters in `SYMBOLS`.
- `n_dup_lines`: non-blank lines that duplicate an earlier line.
- `n_repeat_words`: words covered by a repeated word 8-gram, including its first occurrence.
"""

from __future__ import annotations

import numpy as np
import regex

from tripweave.llm.arrays import (
    TextBuffer,
    combine_hashes,
    segment_ids,
    concat_ranges,
    segment_sums,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

# Unicode scripts to detect. Letters from all other scripts are grouped under "Other".
SCRIPTS = (
    "Latin",
    "Greek",
    "Cyrillic",
    "Armenian",
    "Hebrew",
    "Arabic",
    "Devanagari",
    "Bengali",
    "Tamil",
    "Thai",
    "Georgian",
    "Ethiopic",
    "Hangul",
    "Hiragana",
    "Katakana",
    "Han",
)

_REST, _SPACE, _SYMBOL, _LETTER = range(4)
_SCRIPT_NAMES = np.array(["Other", *SCRIPTS])
_MAX_LETTER_CODE_POINT = 0x33FFF

# Texts whose shingle sets have Jaccard similarity s share a digest with probability s ** 4.
_SHINGLE_WORDS = 5
_NUM_MINHASHES = 4


def character_classes() -> np.ndarray:
    """Build a lookup table classifying code points as whitespace, symbol, letter (by script) or other."""
    characters = "".join(map(chr, range(_MAX_LETTER_CODE_POINT + 2)))
    patterns = [r"[\x20\x09-\x0D]", f"[{regex.escape(SYMBOLS)}]", r"\p{L}"]
    patterns += [rf"\p{{Script={script}}}" for script in SCRIPTS]
    char_classes = np.full(len(characters), _REST, np.uint8)
    for class_id, pattern in enumerate(patterns, start=_SPACE):
        for match in regex.finditer(f"{pattern}+", characters):
            char_classes[match.start() : match.end()] = class_id
    return char_classes


def compute_text_statistics(
    texts: TextBuffer, char_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
    """Return each text's code point count, dominant script, `COUNT_COLUMNS` values and digest.

    The script is "None" for texts without letters. Exact duplicates always share a MinHash digest,
    and highly similar near-duplicates usually do.
    """
    class_counts = np.zeros((len(texts), _LETTER + len(_SCRIPT_NAMES)), np.int64)
    n_dup_lines = np.zeros(len(texts), np.int64)
    for row, text in enumerate(texts.to_arrow().to_pylist()):
        code_points = np.frombuffer(
            text.decode(errors="replace").encode("utf-32-le"), "<u4"
        )
        class_counts[row] = np.bincount(
            char_classes.take(code_points, mode="clip"), minlength=class_counts.shape[1]
        )
        lines = [line for line in text.split(b"\n") if line.strip()]
        n_dup_lines[row] = len(lines) - len(set(lines))
    n_chars = class_counts.sum(axis=1)
    letter_counts = class_counts[:, _LETTER:]
    scripts = np.where(
        letter_counts.any(axis=1), _SCRIPT_NAMES[letter_counts.argmax(axis=1)], "None"
    )
    word_hashes, bounds = texts.word_hashes()
    word_chars = n_chars - class_counts[:, _SPACE]
    n_symbols = class_counts[:, _SYMBOL]
    n_repeat_words = segment_sums(_in_repeated_window(word_hashes, bounds), bounds)
    counts = [np.diff(bounds), word_chars, n_symbols, n_dup_lines, n_repeat_words]
    return n_chars, scripts, counts, _minhash_digests(word_hashes, bounds)


def _minhash_digests(word_hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    word_counts = np.diff(bounds)
    word_positions = concat_ranges(0, word_counts)
    has_words = word_counts > 0
    shingles = np.zeros(len(word_hashes), np.uint64)
    for lag in range(_SHINGLE_WORDS):
        shingles = combine_hashes(
            shingles, np.roll(word_hashes, lag) * (word_positions >= lag)
        )
    digests = np.zeros(len(word_counts), np.uint64)
    for seed in np.arange(_NUM_MINHASHES, dtype=np.uint64):
        shingles = combine_hashes(shingles, seed)
        minhashes = np.minimum.reduceat(shingles, bounds[:-1][has_words])
        digests[has_words] = combine_hashes(digests[has_words], minhashes)
    return digests.view(np.int64)


def _in_repeated_window(word_hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    text_ids = segment_ids(bounds)
    n_windows = max(len(word_hashes) - REPEAT_WINDOW + 1, 0)
    window_hashes = text_ids[:n_windows].astype(np.uint64)
    for offset in range(REPEAT_WINDOW):
        window_hashes = combine_hashes(
            window_hashes, word_hashes[offset : offset + n_windows]
        )
    starts = np.flatnonzero(text_ids[:n_windows] == text_ids[REPEAT_WINDOW - 1 :])
    starts = starts[np.argsort(window_hashes[starts])]
    match_indices = np.flatnonzero(np.diff(window_hashes[starts]) == 0)
    repeat_starts = np.concatenate([starts[match_indices], starts[match_indices + 1]])
    is_covered = np.zeros(len(word_hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeat_starts + offset] = True
    return is_covered
