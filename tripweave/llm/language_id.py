"""Byte-level language identification with a recurrent network (see `gru`).

Each text is split into consecutive windows, which the network processes in batches. The network
classifies every byte, and a document's probabilities are the mean over all its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.llm import gru
from tripweave.llm.arrays import (
    Batches,
    TextBuffer,
    split_batches,
    sizes_to_bounds,
    map_batches,
    segment_ids,
    concat_ranges,
    run_bounds,
)
from tripweave.llm.documents import doc_id, text_bytes
from tripweave.operators.joins import lookup_join
from tripweave.storage.scratch import materialize

UNDETERMINED = "und"

# Sized so that the arrays for one time step fit in the CPU cache.
_WINDOWS_PER_PASS = 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and hyperparameters for training the network.

    The training sample contains excerpts of up to `excerpt_chars` characters from about
    `per_language` texts per language, capped at `max_examples` regardless of corpus size. Each of
    the `steps` trains on `batch` windows of `window` bytes, with languages sampled uniformly.
    Corpora with dozens of languages need more `hidden` units and more steps.
    """

    per_language: int = 1000
    max_examples: int = 20_000
    excerpt_chars: int = 512
    hidden: int = 16
    window: int = 64
    batch: int = 48
    steps: int = 200
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the `languages` that its label indices map to."""

    languages: Sequence[str]
    network: gru.Network
    window: int

    def pooled(self, texts: TextBuffer) -> np.ndarray:
        """Return each text's language probabilities, mean-pooled over its bytes (0 if empty)."""
        totals = np.zeros((len(texts), len(self.languages)))
        for text_indices, windows in self._passes(texts):
            np.add.at(
                totals,
                text_indices,
                gru.predict_probabilities(self.network, windows).sum(axis=0).T,
            )
        return np.minimum(totals / np.maximum(np.diff(texts.bounds), 1)[:, None], 1)

    def labels(self, texts: TextBuffer) -> np.ndarray:
        """Return the index of the most likely language for each byte of the texts."""
        labels = [np.empty(0, np.int32)]
        for _, windows in self._passes(texts):
            predictions = gru.predict_probabilities(self.network, windows).argmax(
                axis=1
            )
            labels.append(predictions.T[windows.T != gru.PAD].astype(np.int32))
        return np.concatenate(labels)

    def _passes(self, texts: TextBuffer) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of windows in order, with the index of each window's source text."""
        n_windows = -(-np.diff(texts.bounds) // self.window)
        text_indices = segment_ids(sizes_to_bounds(n_windows))
        starts = texts.bounds[text_indices] + concat_ranges(0, n_windows) * self.window
        for offset in range(0, len(text_indices), _WINDOWS_PER_PASS):
            batch = slice(offset, offset + _WINDOWS_PER_PASS)
            yield text_indices[batch], _extract_windows(
                texts, text_indices[batch], starts[batch], self.window
            )


def fit_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel | None:
    """Train a model on `text` and `lang`, ignoring rows with no language or no letters.

    Sampling is based on text hashes, so the sample is independent of ids and row order and
    contains no duplicate texts. Returns None if there are no training examples.
    """
    examples = _sample_excerpts(labelled_df, config).toArrow()
    if not len(examples):
        return None
    examples = examples.sort_by([("lang", "ascending"), ("rank", "ascending")])
    lang_codes = examples["lang"].to_numpy()
    lang_bounds = run_bounds(lang_codes)
    texts = TextBuffer.of(examples["text"].combine_chunks())
    rng = np.random.default_rng(config.seed)

    def generate_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        while True:
            labels = rng.integers(len(lang_bounds) - 1, size=config.batch)
            text_indices = rng.integers(lang_bounds[labels], lang_bounds[labels + 1])
            starts = rng.integers(
                texts.bounds[text_indices], texts.bounds[text_indices + 1]
            )
            yield _extract_windows(texts, text_indices, starts, config.window), labels

    network = gru.Network.initial(config.hidden, len(lang_bounds) - 1, rng)
    learning_rates = np.linspace(
        config.learning_rate, 0, config.steps, endpoint=False
    ).tolist()
    languages = lang_codes[lang_bounds[:-1]].tolist()
    return LanguageModel(
        languages, gru.train(network, generate_batches(), learning_rates), config.window
    )


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Return each row's `doc_id`, most likely language `lang_pred` and its probability `score`.

    Predictions use only the text, which is read in full in one pass without a shuffle. Ties go to
    the language that sorts first. Texts that are null or have no letters get "und" with score 0,
    as do all texts if `model` is None. Rows with null or duplicate ids are labelled as usual.
    """
    if model is None:
        return docs.select(doc_id()).withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        )

    def predict_languages(batches: Batches) -> Iterator[tuple]:
        lang_codes = pa.array([*model.languages, UNDETERMINED])
        for batch in split_batches(batches):
            probs = model.pooled(TextBuffer.of(batch["text"]))
            predictions = np.where(
                probs.any(axis=1), probs.argmax(axis=1), len(model.languages)
            )
            yield batch["doc_id"], lang_codes.take(predictions), probs.max(axis=1)

    input_text = F.when(_has_letter(), F.col("text")).otherwise("").cast("binary")
    texts = docs.select(doc_id(), input_text.alias("text"))
    return map_batches(
        texts, predict_languages, "doc_id long, lang_pred string, score double"
    )


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Split each text into byte spans with the same predicted language, to locate code-switching.

    Each row has `doc_id`, `start`, `end` and `lang_pred`, and a text's spans cover its UTF-8 bytes
    without gaps. Texts that are null or have no letters produce no spans. Rows with null or
    duplicate ids are labelled as usual.
    """

    def predict_spans(batches: Batches) -> Iterator[tuple]:
        lang_codes = pa.array(model.languages)
        for batch in split_batches(batches):
            texts = TextBuffer.of(batch["text"])
            labels = model.labels(texts)
            spans, bounds = texts.cut(run_bounds(labels))
            text_indices = segment_ids(bounds)
            starts = spans.bounds[:-1]
            ends = spans.bounds[1:]
            doc_ids = batch["doc_id"].take(text_indices)
            text_starts = texts.bounds[text_indices]
            yield doc_ids, starts - text_starts, ends - text_starts, lang_codes.take(
                labels[starts]
            )

    texts = docs.filter(_has_letter()).select(doc_id(), text_bytes())
    return map_batches(
        texts, predict_spans, "doc_id long, start int, end int, lang_pred string"
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_excerpts(labelled_df: DataFrame, config: TrainingConfig) -> DataFrame:
    """Return `lang`, `rank` and a `text` excerpt for the texts with the lowest hashes per language.

    Hashes are uniformly distributed, so a text's rank can be estimated from its hash and its
    language's row count. This avoids shuffling and sorting all the rows of each language.
    """
    labelled_df = labelled_df.select(F.col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL"
    )
    lang_counts = materialize(labelled_df.groupBy("lang").count())
    text_hash = F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "text"), 1)
    max_offset = F.greatest(F.length("text") - config.excerpt_chars, F.lit(0))
    excerpt = F.substring(
        "text", (text_hash % (max_offset + 1)).cast("int") + 1, config.excerpt_chars
    )
    return (
        lookup_join(labelled_df, lang_counts, "lang")
        .withColumn("rank", text_hash / 2.0**63 * F.col("count"))
        .filter((F.col("rank") <= config.per_language) & _has_letter())
        .select("lang", "rank", excerpt.cast("binary").alias("text"))
        .distinct()
        .orderBy("rank", "lang")
        .limit(config.max_examples)
    )


def _extract_windows(
    texts: TextBuffer, text_indices: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return the padded windows at offsets `starts` in the given texts, one window per column."""
    positions = starts + np.arange(length)[:, None]
    symbols = texts.data.take(positions, mode="clip").astype(np.intp)
    symbols[positions >= texts.bounds[text_indices + 1]] = gru.PAD
    return symbols
