from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    random_text,
)
from tripweave.llm import jobs, line_chunks
from tripweave.llm.documents import doc_id, text_bytes
from tripweave.llm.line_chunks import (
    ChunkingConfig,
    chunk_bounds,
    content_defined_chunks,
    remove_repeated_chunks,
)


def random_lines(seed: int, count: int) -> list[str]:
    return [random_text(1000 * seed + n, 6) for n in range(count)]


def single_text_chunk_bounds(hashes: list[int]) -> list[int]:
    bounds = np.array([0, len(hashes)])
    return chunk_bounds(np.array(hashes, np.uint64), bounds, ChunkingConfig()).tolist()


@given(
    st.lists(
        st.lists(st.integers(0, 3), min_size=1, max_size=40), min_size=1, max_size=4
    )
)
def test_chunks_respect_size_limits_and_ignore_adjacent_texts(texts):
    starts = np.cumsum([0, *map(len, texts)])
    batched_bounds = chunk_bounds(
        np.concatenate(texts).astype(np.uint64), starts, ChunkingConfig()
    )
    per_text_bounds = {
        start + bound
        for start, text in zip(starts, texts)
        for bound in single_text_chunk_bounds(text)
    }
    assert batched_bounds.tolist() == sorted(per_text_bounds)
    for text in texts:
        assert all(
            min(2, len(text)) <= size <= 9
            for size in np.diff(single_text_chunk_bounds(text))
        )


@pytest.mark.parametrize("shift", [1, 2, 3, 7])
def test_chunk_boundaries_are_shift_resistant(shift):
    hashes = np.random.default_rng(0).integers(1 << 62, size=200).tolist()
    shifted_bounds = [
        bound + shift for bound in single_text_chunk_bounds(hashes[shift:])
    ]
    assert set(shifted_bounds) ^ set(single_text_chunk_bounds(hashes)) <= set(
        range(shift + 4)
    )


def test_removes_only_previously_seen_blocks_from_sample_corpus(
    spark, medium, sample_docs
):
    texts = jobs.read_table(spark, medium).select(doc_id(), text_bytes())
    bytes_by_doc = {doc["doc_id"]: doc["text"].encode() + b"\n" for doc in sample_docs}
    lines_by_doc = {
        document_id: text.split(b"\n")[:-1]
        for document_id, text in bytes_by_doc.items()
    }
    line_by_position = {
        (document_id, n): line
        for document_id in lines_by_doc
        for n, line in enumerate(lines_by_doc[document_id])
    }
    first_positions = {}
    matches = []
    matched_positions = set()
    for chunk in sorted(content_defined_chunks(texts, ChunkingConfig()).collect()):
        content = bytes_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        assert content.count(b"\n") == chunk.n_lines > 1
        position = chunk.doc_id, bytes_by_doc[chunk.doc_id].count(b"\n", 0, chunk.start)
        if first_positions.setdefault(content, position) != position:
            matches.append((*position, *first_positions[content], chunk.n_lines))
            matched_positions |= {
                (chunk.doc_id, position[1] + n) for n in range(chunk.n_lines)
            }
    removed_positions = set(matched_positions)
    for document_id, line, first_document_id, first_line, n_lines in matches:
        for n, step in ((-1, -1), (n_lines, 1)):
            while (
                position := (document_id, line + n)
            ) in line_by_position and position not in matched_positions:
                if line_by_position[position] != line_by_position.get(
                    (first_document_id, first_line + n)
                ):
                    break
                removed_positions.add(position)
                n += step
    result = index_by_doc_id(jobs.deduplicated_lines(spark, medium))
    assert sum(row["n_removed_chunks"] for row in result.values()) == len(matches) > 100
    for document_id, all_lines in lines_by_doc.items():
        remaining_lines = [
            line
            for n, line in enumerate(all_lines)
            if (document_id, n) not in removed_positions
        ]
        assert result[document_id]["text"].encode() == b"\n".join(remaining_lines)
        assert result[document_id]["n_removed_lines"] == len(all_lines) - len(
            remaining_lines
        )


@pytest.mark.parametrize(
    ("gap", "keep_first"), [("\n", True), ("\n\n", True), ("\n", False)]
)
def test_extends_matches_to_block_boundaries(cramped_spark, gap, keep_first):
    block = [f"né {line}" for line in random_lines(0, 20)]
    # Lines adjacent to the block are substrings of those in the first text, but not exact matches.
    context_lines = {
        n: ([*random_lines(n, n % 4), "x" * (30 - n)], ["y" * (30 - n)])
        for n in range(1, 20)
    }
    context_lines[20] = [], ["z"]
    rows = [
        (n, gap.join([*prefix, *block, *suffix]))
        for n, (prefix, suffix) in context_lines.items()
    ]
    result = index_by_doc_id(
        remove_repeated_chunks(documents(cramped_spark, rows), keep_first=keep_first)
    )
    expected = {
        n: gap.join(prefix + suffix) for n, (prefix, suffix) in context_lines.items()
    }
    if keep_first:
        expected[1] = rows[0][1]
    assert {document_id: row["text"] for document_id, row in result.items()} == expected
    assert result[2]["n_removed_lines"] == 20 * len(gap)


def test_removes_shared_block_at_any_offset_but_keeps_single_shared_line(cramped_spark):
    block = random_lines(0, 30)
    shared_line = "a single line that every document has"
    prefixes = {
        n: [*random_lines(n, n % 5), shared_line, *random_lines(n + 100, 3)]
        for n in range(1, 41)
    }
    rows = [
        (n, "\n".join([*prefix, *block, f"end of {n}"]))
        for n, prefix in prefixes.items()
    ]
    result = index_by_doc_id(remove_repeated_chunks(documents(cramped_spark, rows)))
    assert result[1]["text"] == rows[0][1]
    for document_id in range(2, 41):
        remaining_lines = result[document_id]["text"].split("\n")
        assert [line for line in remaining_lines if line not in block] == [
            *prefixes[document_id],
            f"end of {document_id}",
        ]
        assert (
            result[document_id]["n_removed_lines"]
            == 30 - len(set(remaining_lines) & set(block))
            >= 20
        )


@pytest.mark.parametrize("gap", ["\n\n", "\r\n \r\n", "\n" * 12])
def test_duplicate_with_blank_lines_between_paragraphs_is_emptied(spark, gap):
    texts = [
        gap * (n % 2) + gap.join(random_lines(n, n)) + gap * (n % 3)
        for n in range(2, 22)
    ]
    result = index_by_doc_id(
        remove_repeated_chunks(documents(spark, enumerate(texts * 2)))
    )
    assert [result[n]["text"] for n in range(40)] == texts + [""] * 20
    for document_id, text in enumerate(texts, start=20):
        assert result[document_id]["n_removed_lines"] == text.count("\n") + 1


def test_blank_texts_are_unchanged(spark):
    texts = [None, "", "\n" * 30, "\n" * 30]
    result = index_by_doc_id(remove_repeated_chunks(documents(spark, enumerate(texts))))
    assert [result[n]["text"] for n in range(4)] == texts


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    def chunk_with_constant_hash(texts, config):
        return content_defined_chunks(texts, config).withColumn(
            "hash", F.lit(7).cast("long")
        )

    monkeypatch.setattr(line_chunks, "content_defined_chunks", chunk_with_constant_hash)
    rows = [(n, "\n".join(random_lines(n % 3, 9))) for n in range(4)]
    result = index_by_doc_id(
        remove_repeated_chunks(documents(spark, rows), keep_first=False)
    )
    assert [result[n]["text"] for n in range(4)] == ["", rows[1][1], rows[2][1], ""]


def test_handles_edge_case_long_and_duplicate_rows(spark):
    duplicate_text = "\n".join(random_lines(1, 6))
    repeated_line = "the same line over and over"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, duplicate_text),
        (50, duplicate_text),
        (None, duplicate_text),
        (51, duplicate_text),
    ]
    rows += [
        (52, "\n".join([repeated_line] * 40_000)),
        (53, "\n" * 99),
        (54, "\n" * 99),
    ]
    result = index_by_doc_id(remove_repeated_chunks(documents(spark, rows)))
    expected = {
        50: duplicate_text,
        51: "",
        53: "\n" * 99,
        54: "\n" * 99,
        **dict(enumerate(EDGE_CASE_TEXTS)),
    }
    assert result.pop(52)["text"] == "\n".join([repeated_line] * 8)
    assert {document_id: row["text"] for document_id, row in result.items()} == expected
    assert result[51]["n_removed_bytes"] == len(duplicate_text)
    assert all(result[51][name] == "extra" for name in CONFLICTING_COLUMNS)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(documents(spark, [])).count() == 0
