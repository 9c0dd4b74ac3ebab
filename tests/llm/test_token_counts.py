from __future__ import annotations

import json
from collections import Counter
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    random_text,
    tokenizer_path,
)
from tripweave.llm import jobs
from tripweave.llm.arrays import TextBuffer, split_batches
from tripweave.llm.token_counts import count_tokens
from tripweave.llm.vocabulary import Vocabulary

TOKENIZER_FILES = ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model")
FRAGMENTS = [
    *" \n\t\r\u00a0\u2003\u0085▁aAé1.~'s\u0301中",
    "  ",
    "the",
    "<|endoftext|>",
]


@cache
def load_reference_encoder(path: str):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(path: str):
    return Vocabulary(path).encoder()


def encode_texts(path: str, texts: list[str]) -> list[list[int]]:
    token_ids, bounds = encoder(path).ids(
        TextBuffer.of(pa.array([text.encode() for text in texts]))
    )
    return [token_ids[start:end].tolist() for start, end in pairwise(bounds)]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_piecewise_encoding_matches_full_text_encoding(name, texts):
    path = tokenizer_path(name)
    assert encode_texts(path, texts) == [
        load_reference_encoder(path)(text) for text in texts
    ]


def test_tiktoken_file_matches_equivalent_json_vocabulary():
    texts = [text for text in EDGE_CASE_TEXTS if text and "<|" not in text]
    expected = [
        load_reference_encoder(tokenizer_path("byte_bpe_50k.json"))(text)
        for text in texts
    ]
    assert encode_texts(tokenizer_path("byte_bpe_50k.tiktoken"), texts) == expected


def test_falls_back_to_full_text_encoding_without_safe_split_boundaries(tmp_path):
    tokenizer_config = json.loads(Path(tokenizer_path("byte_bpe_50k.json")).read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(tokenizer_config))
    assert encode_texts(str(path), ["one\ntwo three"]) == [
        load_reference_encoder(str(path))("one\ntwo three")
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_tokens_in_edge_case_long_and_duplicate_rows(spark, name):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(1, 60_000), "x" * 20_000]),
        (None, "no id"),
        (4, "a"),
    ]
    counts_df = count_tokens(documents(spark, rows), Vocabulary(name), batch_bytes=64)
    encode = load_reference_encoder(tokenizer_path(name))
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    assert Counter(map(tuple, counts_df.collect())) == Counter(expected)


def test_sample_corpus_counts_match_reference_encoder(spark, medium, sample_docs):
    rows_by_doc_id = index_by_doc_id(jobs.token_counts(spark, medium))
    for doc in sample_docs:
        n_tokens = len(
            load_reference_encoder(tokenizer_path("byte_bpe_50k.json"))(doc["text"])
        )
        row = rows_by_doc_id[doc["doc_id"]]
        assert (row["n_tokens"], row["over_limit"]) == (n_tokens, n_tokens > 512)


def test_batches_are_balanced_by_bytes():
    batch = pa.record_batch({"text": [b"x" * size for size in (9, 9, 9, 9, 99, 9, 9)]})
    assert [len(sub_batch) for sub_batch in split_batches([batch], 20)] == [2, 2, 1, 2]


def test_empty_input_returns_no_counts(spark):
    assert (
        count_tokens(documents(spark, []), Vocabulary(TOKENIZER_FILES[0])).collect()
        == []
    )


def test_rejects_unsupported_file_extension():
    with pytest.raises(ValueError, match="ends in none"):
        Vocabulary("vocabulary.txt")
