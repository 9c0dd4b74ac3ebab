from __future__ import annotations

import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, tokenizer_path
from tripweave.llm import bins, jobs
from tripweave.llm.packing import pack_documents, build_token_sequences
from tripweave.llm.vocabulary import Vocabulary


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path(jobs.PACKING_VOCABULARY))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), checksum(piece_tokens)


def checksum(token_ids):
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))


def assert_packed(pieces, rows, capacity) -> int:
    """Validate piece contents and offsets, and return the number of sequences."""
    assert Counter(tuple(piece)[:5] for piece in pieces) == Counter(
        expected_pieces(rows, capacity)
    )
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_sample_corpus_packing_is_near_optimal(spark, medium, sample_docs):
    pieces = jobs.packed_sequences(spark, medium).collect()
    n_sequences = assert_packed(
        pieces, [(doc["doc_id"], doc["text"]) for doc in sample_docs], 2048
    )
    assert n_sequences <= 1.005 * sum(piece.length for piece in pieces) / 2048 + 1


def test_packs_edge_case_long_and_duplicate_rows_across_shards(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a " * 15, "a " * 16, random_text(1, 5000)]),
        (None, "no id"),
    ]
    rows += [(99, "the same row")] * 40
    vocabulary = Vocabulary(jobs.PACKING_VOCABULARY)
    packed_df = pack_documents(
        documents(spark, rows), vocabulary, 16, shard_pieces=20, with_ids=True
    )
    pieces = packed_df.collect()
    assert_packed(pieces, rows, 16)
    sequences = {
        row.sequence_id: row.ids for row in build_token_sequences(packed_df).collect()
    }
    for piece in pieces:
        piece_tokens = sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
        assert checksum(piece_tokens) == piece.ids_crc32


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(
            documents(spark, []), Vocabulary(jobs.PACKING_VOCABULARY)
        ).count()
        == 0
    )


def test_swap_refinement_uses_fewer_bins_than_best_fit():
    sizes = np.array([4, 4, 3, 3, 3, 3])
    assert len(set(bins.best_fit_decreasing(sizes, 10))) == 3
    assert len(set(bins.pack(sizes, 10))) == 2


def test_swap_refinement_narrows_best_fit_gap_to_lower_bound():
    sizes = np.random.default_rng(0).integers(450, 1000, 1500)
    lower_bound = sizes.sum() / 2048
    bins_before, bins_after = (
        len(set(pack(sizes, 2048))) for pack in (bins.best_fit_decreasing, bins.pack)
    )
    assert bins_after - lower_bound < 0.6 * (bins_before - lower_bound)


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=60))
def test_refinement_never_exceeds_capacity_or_reduces_sum_of_squared_loads(item_sizes):
    sizes = np.array(item_sizes)
    initial_assignment = np.arange(len(sizes))
    bin_loads = np.bincount(bins.refine_packing(sizes, initial_assignment, 30), sizes)
    assert bin_loads.max() <= 30
    assert np.square(bin_loads).sum() >= np.square(sizes).sum()
