from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, index_by_doc_id, documents, random_text
from tripweave.llm import jobs
from tripweave.llm.arrays import TextBuffer, segment_ids, concat_ranges
from tripweave.llm.minimizers import split_segments
from tripweave.llm.repeats import remove_repeats, find_repeat_groups
from tripweave.llm.suffix_array import build_enhanced_suffix_array, find_maximal_repeats

short_strings = st.lists(st.sampled_from(b"\x00a\xff"), min_size=1, max_size=30).map(
    bytes
)


def brute_force_remove_repeats(rows, min_length) -> dict[int, dict]:
    seen, expected = set(), {}
    for doc_id, text in sorted(rows):
        content = (text or "").encode()
        removal_mask = bytearray(len(content))
        for start in range(len(content) - min_length + 1):
            if content[start : start + min_length] in seen:
                removal_mask[start : start + min_length] = b"x" * min_length
            seen.add(content[start : start + min_length])
        expected[doc_id] = {
            "doc_id": doc_id,
            "n_bytes": len(content),
            "n_removed": removal_mask.count(b"x"),
            "removed": [
                {"start": m.start(), "end": m.end()}
                for m in re.finditer(b"x+", removal_mask)
            ],
            "kept": bytes(
                byte
                for byte, is_removed in zip(content, removal_mask)
                if not is_removed
            ),
        }
    return expected


@settings(deadline=None)
@given(st.lists(short_strings, min_size=1, max_size=4), st.integers(1, 4))
def test_finds_all_maximal_repeats_with_all_occurrences(strings, min_length):
    occurrences_by_substring = defaultdict(set)
    for string_id, string in enumerate(strings):
        for start in range(len(string)):
            for end in range(start + min_length, len(string) + 1):
                occurrences_by_substring[string[start:end]].add((string_id, start))

    def is_diverse(occurrences, shift):
        in_bounds = [
            (n, start + shift)
            for n, start in occurrences
            if 0 <= start + shift < len(strings[n])
        ]
        return (
            len(in_bounds) < len(occurrences)
            or len({strings[n][pos] for n, pos in in_bounds}) > 1
        )

    expected = {
        repeat: occurrences
        for repeat, occurrences in occurrences_by_substring.items()
        if len(occurrences) > 1
        and is_diverse(occurrences, -1)
        and is_diverse(occurrences, len(repeat))
    }
    texts = TextBuffer.of(pa.array(strings))
    groups = defaultdict(set)
    suffix_array = build_enhanced_suffix_array(
        texts, segment_ids(texts.bounds), concat_ranges(0, np.diff(texts.bounds))
    )
    for _, length, string, offset in zip(
        *find_maximal_repeats(suffix_array, min_length)
    ):
        groups[strings[string][offset : offset + length]].add((string, offset))
    assert groups == expected


@settings(deadline=None)
@given(
    st.lists(short_strings | st.just(b""), min_size=1, max_size=5), st.integers(1, 14)
)
def test_segments_cover_each_window_once_and_equal_windows_share_hash(
    strings, window_size
):
    positions, key_by_window = [], {}
    for row, start, length, key in zip(
        *split_segments(TextBuffer.of(pa.array(strings)), window_size)
    ):
        for pos in range(start, start + length - window_size + 1):
            positions.append((row, pos))
            assert (
                key_by_window.setdefault(strings[row][pos : pos + window_size], key)
                == key
            )
    assert positions == [
        (n, pos)
        for n, s in enumerate(strings)
        for pos in range(len(s) - window_size + 1)
    ]


def test_sample_corpus_matches_brute_force(spark, medium, sample_docs):
    expected = brute_force_remove_repeats(
        [(doc["doc_id"], doc["text"]) for doc in sample_docs], 100
    )
    for row in expected.values():
        row["n_spans"] = len(row.pop("removed"))
        row["kept_sha256"] = hashlib.sha256(row.pop("kept")).hexdigest()
    assert sum(row["n_spans"] for row in expected.values()) > 100
    assert index_by_doc_id(jobs.deduplicated_passages(spark, medium)) == expected


def test_removes_repeats_from_edge_case_long_and_duplicate_rows(spark):
    passage = random_text(1, 60)
    long_text = random_text(2, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 99,
        "a" * 100,
        "a" * 5000,
        "éè" * 300,
        "\x00" * 250,
        long_text,
    ]
    texts += [
        f"<{passage[:99]}>",
        f"[{passage[:100]}]",
        passage,
        passage[:50],
        passage[50:],
    ]
    rows = list(
        enumerate([*texts, f"{long_text[:90_000]}!{long_text[90_000:]}"], start=-5)
    )
    docs_df = documents(spark, [*rows, *rows[-4:], (None, passage)])
    assert index_by_doc_id(remove_repeats(docs_df)) == brute_force_remove_repeats(
        rows, 100
    )


@pytest.mark.parametrize("max_variants", [3, 10_000])
def test_skewed_minimizers_do_not_change_results(cramped_spark, max_variants):
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 90)))) for n in range(120)]
    actual = index_by_doc_id(
        remove_repeats(documents(cramped_spark, rows), 14, max_variants)
    )
    assert actual == brute_force_remove_repeats(rows, 14)


def test_repeat_group_lists_all_occurrences(spark):
    passage = random_text(1, 40)[:100]
    rows = [(n, f"{str(n % 4) * (n % 4 + 1)}{passage}{n % 4}") for n in range(6)]
    groups_df = find_repeat_groups(documents(spark, rows)).filter(
        "length = 100 AND first_start = 1"
    )
    assert sorted(groups_df.filter("first_doc_id = 0").collect()) == [
        (0, 1, 100, n, n % 4 + 1) for n in range(6)
    ]


def test_long_repeat_is_not_split_by_more_frequent_nested_repeat(spark):
    prefix = random_text(1, 2000)
    notice = random_text(2, 400)
    suffix = random_text(3, 2000)
    long_repeat = f"{prefix}<{notice}>{suffix}"
    rows = [
        (1, long_repeat),
        (2, f"##{long_repeat}#"),
        (3, f"[{notice}]"),
        (4, None),
        (5, ""),
    ]
    groups_df = find_repeat_groups(
        documents(spark, [*rows, rows[0], (None, long_repeat)])
    )
    nested_group_key = (1, len(prefix) + 1, len(notice))
    assert sorted(groups_df.collect()) == [
        (1, 0, len(long_repeat), 1, 0),
        (1, 0, len(long_repeat), 2, 2),
        (*nested_group_key, 1, len(prefix) + 1),
        (*nested_group_key, 2, len(prefix) + 3),
        (*nested_group_key, 3, 1),
    ]


@pytest.mark.parametrize("max_variants", [3, 10_000])
def test_groups_are_maximal_complete_and_cover_all_repeated_windows(
    cramped_spark, max_variants
):
    rng = random.Random(0)
    fragments = ["".join(rng.choices("ab", k=rng.randint(5, 70))) for _ in range(12)]
    texts = ["a" * 80, *("".join(rng.choices(fragments, k=n % 5)) for n in range(40))]

    def find_occurrences(passage):
        starts = ((n, pos) for n, text in enumerate(texts) for pos in range(len(text)))
        return {(n, pos) for n, pos in starts if texts[n].startswith(passage, pos)}

    def extend_to_maximal_repeat(passage):
        occurrences = find_occurrences(passage)
        reversed_left_context = commonprefix(
            [texts[n][:pos][::-1] for n, pos in occurrences]
        )
        return reversed_left_context[::-1] + commonprefix(
            [texts[n][pos:] for n, pos in occurrences]
        )

    groups = defaultdict(list)
    groups_df = find_repeat_groups(
        documents(cramped_spark, enumerate(texts)), 14, max_variants
    )
    for first_id, first_start, length, *occurrence in sorted(groups_df.collect()):
        group = groups[texts[first_id][first_start : first_start + length]]
        group.append(tuple(occurrence))
        assert group[0] == (first_id, first_start)
    for passage, group in groups.items():
        assert len(group) > 1 and group == sorted(find_occurrences(passage))
        assert extend_to_maximal_repeat(passage) == passage
    window_counts = Counter(
        text[pos : pos + 14] for text in texts for pos in range(len(text) - 13)
    )
    assert {
        extend_to_maximal_repeat(window)
        for window, count in window_counts.items()
        if count > 1
    } <= groups.keys()


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
    assert find_repeat_groups(documents(spark, [])).count() == 0
