"""Batch-encode texts with a public tokenizer, matching its library's output exactly.

Texts are split at safe boundaries that no token can span: before whitespace that follows a
non-whitespace character. This turns text of any length into short pieces. Most pieces recur, so
each task caches their token ids and calls the library only on cache misses. For tokenizers that
merge only within lowercased words, each piece is a bare word, which further improves the hit rate.
"""

from __future__ import annotations

import base64
import json
import os
import re
from abc import ABC, abstractmethod
from array import array
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from tripweave.llm.arrays import TextBuffer, segment_sums

# Pre-tokenization pattern applied before the BPE merges of a tiktoken rank file.
_RANK_FILE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Splitting is disabled for a tokenizer if it changes the encoding of this text.
_PROBE_TEXT = "It's one of the  two,\n\n three.\nFour;\r\n\t5 6 é  中文 \u0301x (y)\n  z ".encode()

# SentencePiece's whitespace marker, which it also treats as a space in its input.
_WORD_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

_MARKER = " ~"
_SPACED_WORD = re.compile(rf" [^\s~{_WORD_MARK}]+")

# Normalizer and pre-tokenizer JSON config of a tokenizer that merges only within lowercased words.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_SPECIAL_TOKEN_PATTERN = re.compile(r"<\|\w+\|>")

# Smallest UTF-8 lead byte of any combining mark.
_FIRST_COMBINING_MARK_BYTE = 0xCC

_MAX_CACHE_BYTES = 32 << 20
_PIECES_PER_CALL = 2048
_WORDS_PER_RUN = 32


class Vocabulary:
    """A tokenizer file: `.json` (tokenizers), `.model` (SentencePiece) or `.tiktoken` (BPE ranks).

    A relative `path` is resolved against TOKENIZER_DIR, if set. The file is read on the driver and
    serialized with the tasks, so executors do not need a local copy.
    """

    def __init__(self, path: str):
        file_path = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        encoder_classes = {
            ".json": _JsonEncoder,
            ".model": _PieceEncoder,
            ".tiktoken": _RankEncoder,
        }
        if file_path.suffix not in encoder_classes:
            raise ValueError(f"{path} ends in none of {', '.join(encoder_classes)}")
        self._kind = encoder_classes[file_path.suffix]
        self._content = file_path.read_bytes()
        if self._kind is _JsonEncoder and _supports_word_encoder(
            json.loads(self._content)
        ):
            self._kind = _WordEncoder

    def encoder(self) -> Encoder:
        """Load the tokenizer. Call this once per task."""
        return self._kind(self._content)


class _PieceCache:
    """A size-bounded cache for a function that maps pieces to bytes.

    Entries are stored in two Arrow arrays, which use far less memory than a dict.
    """

    def __init__(self) -> None:
        self.forget()

    def forget(self) -> None:
        self._pieces = self._results = pa.array([], pa.large_binary())

    def get(
        self, unique_pieces: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        if self._pieces.nbytes + self._results.nbytes > _MAX_CACHE_BYTES:
            self.forget()
        cache_indices = np.full(len(unique_pieces) + 1, -1)
        request_indices = (
            pc.index_in(self._pieces, unique_pieces)
            .fill_null(len(unique_pieces))
            .to_numpy()
        )
        cache_indices[request_indices] = np.arange(len(self._pieces))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        new_pieces = unique_pieces.take(misses)
        results = [self._results]
        for start in range(0, len(new_pieces), _PIECES_PER_CALL):
            results.append(compute(new_pieces.slice(start, _PIECES_PER_CALL)))
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._results = pa.concat_arrays(results)
        return self._results.take(cache_indices[:-1])


class Encoder(ABC):
    """A loaded tokenizer that encodes without adding special tokens, truncating or padding."""

    _cut_before = b" \n"

    def __init__(self) -> None:
        self._ends_space = _whitespace_suffix_table()
        [self._marker] = self._encode([_MARKER])
        self._memo = _PieceCache()
        probe = TextBuffer.of(pa.array([_PROBE_TEXT]))
        [expected_ids] = self._encode([self._prepared(probe).data.tobytes().decode()])
        if self.ids(probe)[0].tolist() != expected_ids:
            self._cut_before = b""
            self._memo.forget()

    def lengths(self, texts: TextBuffer) -> np.ndarray:
        """Return the number of tokens in each text."""
        pieces, bounds = self._pieces(texts)
        packed = self._memo.get(pieces.dictionary, self._packed_ids)
        token_counts = pc.binary_length(packed).to_numpy() // 4
        return segment_sums(token_counts[pieces.indices.to_numpy()], bounds)

    def ids(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        pieces, bounds = self._pieces(texts)
        packed = TextBuffer.of(
            self._memo.get(pieces.dictionary, self._packed_ids).take(pieces.indices)
        )
        return packed.data.view(np.uint32), packed.bounds[bounds] // 4

    @abstractmethod
    def byte_fallbacks(self) -> np.ndarray:
        """Return a mask of the token ids that contain raw bytes of an incomplete character."""

    @abstractmethod
    def _encode(self, texts: list[str]) -> Sequence[list[int]]:
        """Encode each text with the underlying tokenizer library."""

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids packed as 32-bit integers."""
        texts = [
            piece.decode(errors="replace")
            for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        packed = (
            self._in_runs(texts) if self._cut_before and len(self._marker) == 1 else {}
        )
        remaining = [text for text in texts if text not in packed]
        packed.update(
            zip(
                remaining,
                (array("I", ids).tobytes() for ids in self._encode(remaining)),
            )
        )
        return pa.array(list(map(packed.get, texts)), pa.large_binary())

    def _in_runs(self, pieces: list[str]) -> dict[str, bytes]:
        """Return packed token ids for the pieces that consist of a space followed by a word.

        The library's per-input overhead is about the cost of encoding one word, so words are
        concatenated into chunks, with a delimiter token marking the end of each word.
        """
        words = list(filter(_SPACED_WORD.fullmatch, pieces))
        starts = range(0, len(words), _WORDS_PER_RUN)
        chunks = [
            _MARKER.join(words[start : start + _WORDS_PER_RUN]) + _MARKER
            for start in starts
        ]
        ids = np.fromiter(chain.from_iterable(self._encode(chunks)), np.uint32)
        ends = 4 * np.flatnonzero(ids == self._marker[0])
        packed = ids.tobytes()
        if len(ends) != len(words):
            return {}
        return dict(
            zip(
                words,
                (
                    packed[prev_end + 4 : end]
                    for prev_end, end in pairwise([-4, *ends.tolist()])
                ),
            )
        )

    def _prepared(self, texts: TextBuffer) -> TextBuffer:
        return texts

    def _is_safe(self, texts: TextBuffer, split_points: np.ndarray) -> np.ndarray:
        """Return a mask of the split points (each before a `_cut_before` byte) no token can span."""
        return ~self._ends_space[
            texts.data[split_points - 2], texts.data[split_points - 1]
        ]

    def _pieces(self, texts: TextBuffer) -> tuple[pa.DictionaryArray, np.ndarray]:
        texts = self._prepared(texts)
        data = texts.data
        is_split_point = np.zeros(len(data) + 1, bool)
        for byte in self._cut_before:
            is_split_point[2:-1] |= data[2:] == byte
        is_split_point[texts.bounds - 1] = False
        split_points = np.flatnonzero(is_split_point)
        pieces, bounds = texts.cut(split_points[self._is_safe(texts, split_points)])
        return pieces.to_arrow().dictionary_encode(), bounds


def _whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    table[:, :33] = True
    for space in [_WORD_MARK, *filter(str.isspace, map(chr, range(0x80, 0x3001)))]:
        table[tuple(space.encode()[-2:])] = True
    return table


class _JsonEncoder(Encoder):
    def __init__(self, content: bytes):
        # Disable parallelism by default because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            token.rstrip or token.content.split() != [token.content]
            for token in added_tokens
        ):
            self._cut_before = b""
        super().__init__()

    def byte_fallbacks(self) -> np.ndarray:
        ids = [[token_id] for token_id in range(self._tokenizer.get_vocab_size())]
        return np.array(
            [_REPLACEMENT_CHAR in text for text in self._tokenizer.decode_batch(ids)]
        )

    def _encode(self, texts: list[str]) -> Sequence[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def _supports_word_encoder(config: dict) -> bool:
    """Check whether a `.json` tokenizer config exactly matches the rules `_WordEncoder` requires."""
    added_tokens = [token["content"] for token in config.get("added_tokens", [])]
    return (
        (config.get("normalizer") or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config.get("pre_tokenizer") or {}).get("pretokenizers") == _WORD_SPLITTERS
        and bool(config["model"].get("end_of_word_suffix"))
        and all(map(_SPECIAL_TOKEN_PATTERN.fullmatch, added_tokens))
    )


class _WordEncoder(_JsonEncoder):
    """Encoder for tokenizers that lowercase, drop whitespace and never merge letters with punctuation.

    A word maps to the same piece even when it is capitalized, starts a line or precedes a comma.
    Already normalized words go directly to the BPE model, since normalization and pre-tokenization
    cost almost as much as the merges. All other pieces go through the full tokenizer pipeline.
    """

    _cut_before = b' ,.;:!?)"'

    @cached_property
    def _letters(self) -> str:
        """One- and two-byte letters that normalization leaves unchanged, even when adjacent."""
        normalize = self._tokenizer.normalizer.normalize_str
        return "".join(
            c for c in map(chr, range(0x800)) if c.isalpha() and normalize(c) == c
        )

    @cached_property
    def _ends_letter(self) -> np.ndarray:
        """Lookup table of the byte pairs that end a character in `_letters`."""
        table = np.zeros((256, 256), bool)
        for letter in self._letters:
            table[..., *letter.encode()] = True
        return table

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """Mask of the token ids that end a word."""
        vocab = self._tokenizer.get_vocab()
        suffix = self._tokenizer.model.end_of_word_suffix
        is_word_end = np.zeros(max(vocab.values()) + 1, bool)
        is_word_end[
            [token_id for token, token_id in vocab.items() if token.endswith(suffix)]
        ] = True
        return is_word_end

    @cached_property
    def _merger(self) -> tokenizers.Tokenizer:
        """Fast-path tokenizer for space-separated words made up of `_letters`."""
        tokenizer = tokenizers.Tokenizer(self._tokenizer.model)
        pre_tokenizers = tokenizers.pre_tokenizers
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        return tokenizer

    def _prepared(self, texts: TextBuffer) -> TextBuffer:
        data = texts.data.copy()
        data[data == ord("\n")] = ord(" ")
        upper_indices = 1 + np.flatnonzero(
            (data[1:-1] >= ord("A")) & (data[1:-1] <= ord("Z"))
        )
        # Preserve case in special tokens and before combining marks, some of which compose only
        # with the lowercase letter.
        can_lowercase = (data[upper_indices - 1] == ord(" ")) & (
            data[upper_indices + 1] < _FIRST_COMBINING_MARK_BYTE
        )
        data[upper_indices[can_lowercase]] += ord("a") - ord("A")
        return TextBuffer(data, texts.bounds)

    def _is_safe(self, texts: TextBuffer, split_points: np.ndarray) -> np.ndarray:
        data = texts.data
        # Do not split in the interior of a run of spaces.
        is_safe = (data[split_points - 1] != ord(" ")) | (
            data[split_points + 1] != ord(" ")
        )
        is_punct = data[split_points] != ord(" ")
        punct_indices = split_points[is_punct]
        follows_letter = self._ends_letter[
            data[punct_indices - 2], data[punct_indices - 1]
        ]
        # A byte pair that crosses a text boundary is not a letter.
        is_safe[is_punct] = follows_letter & ~np.isin(
            punct_indices - 1, texts.bounds, kind="table"
        )
        return is_safe

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        is_word = pc.match_substring_regex(
            pieces.view(pa.large_string()), f"^ [{self._letters}]+$"
        )
        words = TextBuffer.of(pieces.filter(is_word))
        chunks = TextBuffer(
            words.data, np.append(words.bounds[:-1:_WORDS_PER_RUN], len(words.data))
        )
        encodings = self._merger.encode_batch_fast(
            chunks.to_arrow().cast(pa.large_string()).to_pylist()
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        bounds = 4 * np.flatnonzero(np.append(True, self._ends_word[ids]))
        if len(bounds) != len(words.bounds):
            return super()._packed_ids(pieces)
        non_word_ids = super()._packed_ids(pieces.filter(pc.invert(is_word)))
        packed = pa.concat_arrays(
            [non_word_ids, TextBuffer(ids.view(np.uint8), bounds).to_arrow()]
        )
        return packed.take(pc.rank(is_word, tiebreaker="first").to_numpy() - 1)


class _PieceEncoder(Encoder):
    """Encoder for SentencePiece models.

    Every piece has a leading space, which is stripped before encoding because the model adds its own.
    """

    _cut_before = b" "

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        super().__init__()

    def byte_fallbacks(self) -> np.ndarray:
        is_fallback = np.zeros(len(self._model), bool)
        is_fallback[
            [self._model.piece_to_id(f"<0x{byte:02X}>") for byte in range(0x80, 0x100)]
        ] = True
        return is_fallback

    def _encode(self, texts: list[str]) -> Sequence[list[int]]:
        return self._model.encode([text[1:] for text in texts], num_threads=1)

    def _prepared(self, texts: TextBuffer) -> TextBuffer:
        starts = texts.bounds[:-1][np.diff(texts.bounds) > 0]
        bounds = texts.bounds + np.searchsorted(starts, texts.bounds)
        return TextBuffer(np.insert(texts.data, starts, ord(" ")), bounds)


class _RankEncoder(Encoder):
    def __init__(self, content: bytes):
        lines = map(bytes.split, content.splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            "ranks",
            pat_str=_RANK_FILE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )
        super().__init__()

    def byte_fallbacks(self) -> np.ndarray:
        is_fallback = np.zeros(self._encoding.n_vocab, bool)
        for token, rank in self._ranks.items():
            is_fallback[rank] = _REPLACEMENT_CHAR in token.decode(errors="replace")
        return is_fallback

    def _encode(self, texts: list[str]) -> Sequence[list[int]]:
        return list(map(self._encoding.encode_ordinary, texts))
