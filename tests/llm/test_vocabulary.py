"""Tests for tokenizers that lowercase input and apply BPE per word. All texts are synthetic."""

from __future__ import annotations

import json
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, random_text, tokenizer_path
from tests.llm.test_token_counts import encode_texts, encoder, load_reference_encoder
from tripweave.llm.arrays import TextBuffer
from tripweave.llm.vocabulary import Vocabulary

TOKENIZER_FILE = "word_bpe_49k.json"
FRAGMENTS = [
    *" \n\t\u00a0aAJsSéÉßİΣςяЯ中1,.;:!?)\"'~<×\u0301\u030c\u0338\u037e\u1100\u1161",
    *("   ", "'s", "'LL", " The", "</w>", "<|endoftext|>", "<|ENDOFTEXT|>"),
]


def assert_matches_reference_encoder(path: str, texts: list[str]) -> None:
    assert encode_texts(path, texts) == [
        load_reference_encoder(path)(text) for text in texts
    ]


def test_bpe_runs_once_per_word_regardless_of_context(monkeypatch):
    words = sorted({f"wo{suffix}" for suffix in random_text(1, 500, "abcdéüя").split()})
    text = "".join(f" {w} {w.title()} {w}, {w}.\n{w.title()}!\n{w}" for w in words)
    fresh_encoder = Vocabulary(TOKENIZER_FILE).encoder()
    pack = fresh_encoder._packed_ids
    encode = fresh_encoder._encode
    merged_pieces = []
    normalized_texts = []
    monkeypatch.setattr(
        fresh_encoder,
        "_packed_ids",
        lambda pieces: merged_pieces.extend(pieces) or pack(pieces),
    )
    monkeypatch.setattr(
        fresh_encoder,
        "_encode",
        lambda texts: normalized_texts.extend(texts) or encode(texts),
    )
    token_ids, _ = fresh_encoder.ids(TextBuffer.of(pa.array([text.encode()])))
    assert token_ids.tolist() == load_reference_encoder(tokenizer_path(TOKENIZER_FILE))(
        text
    )
    assert len(merged_pieces) <= len(words) + len(",.!")
    assert not any(map(str.isalpha, "".join(normalized_texts)))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_word_and_punctuation_splitting_matches_full_text_encoding(texts):
    assert_matches_reference_encoder(tokenizer_path(TOKENIZER_FILE), texts)


def test_low_code_points_match_reference_encoder():
    texts = [f"{c}, a{c}. {c}a {c} J{c} W{c}'s a.{c} " for c in map(chr, range(0x900))]
    assert_matches_reference_encoder(tokenizer_path(TOKENIZER_FILE), texts)


def test_invalid_utf8_is_replaced_within_text_boundaries():
    # Synthetic input: invalid UTF-8 bytes and a multibyte character split across two texts.
    texts = [
        b"caf\xc3",
        b"\xa9. next",
        b"a \xff, A\x80 b\xc3. \xc1\x81, \xe0\xc3\xa9. end",
    ]
    path = tokenizer_path(TOKENIZER_FILE)
    token_ids, bounds = encoder(path).ids(TextBuffer.of(pa.array(texts)))
    actual = [token_ids[start:end].tolist() for start, end in pairwise(bounds)]
    assert actual == [
        load_reference_encoder(path)(text.decode(errors="replace")) for text in texts
    ]


@pytest.mark.parametrize(
    "change",
    [
        lambda config: config["normalizer"]["normalizers"].pop(),
        lambda config: config["pre_tokenizer"]["pretokenizers"][0].update(
            pattern={"Regex": r"\S+"}
        ),
        lambda config: config["added_tokens"][0].update(content="Stop."),
        lambda config: config["model"].update(end_of_word_suffix=None),
        lambda config: config["model"].update(ignore_merges=True),
    ],
    ids=[
        "keeps case",
        "splits at spaces",
        "adds a word",
        "marks no ends",
        "takes whole words",
    ],
)
def test_modified_tokenizer_config_matches_reference_encoder(tmp_path, change):
    tokenizer_config = json.loads(Path(tokenizer_path(TOKENIZER_FILE)).read_text())
    change(tokenizer_config)
    path = tmp_path / "changed.json"
    path.write_text(json.dumps(tokenizer_config))
    assert_matches_reference_encoder(
        str(path), ["The end, The End.\nStop. stop. x", *filter(None, EDGE_CASE_TEXTS)]
    )
