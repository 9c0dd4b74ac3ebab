from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import index_by_doc_id, documents, random_text
from tripweave.llm import gru, jobs
from tripweave.llm.arrays import TextBuffer
from tripweave.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
    language_spans,
)

FAST_TRAINING_CONFIG = TrainingConfig(max_examples=20, hidden=8, window=24, steps=60)


def make_synthetic_text(seed: int, n_words: int, forward: bool) -> str:
    """Generate text in one of two synthetic languages that differ only in letter order."""
    text = random_text(seed, n_words, "123").translate(
        {49: "abc", 50: "def", 51: "ghi"}
    )
    return text if forward else text[::-1]


def make_labelled_rows() -> list[tuple]:
    return [
        (n, make_synthetic_text(n, 30, n % 2), "fw" if n % 2 else "bw")
        for n in range(60)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, make_labelled_rows()), FAST_TRAINING_CONFIG
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(*(w.astype(float) for w in gru.Network.initial(3, 4, rng)))
    windows = rng.integers(5, size=(7, 3))
    labels = np.array([0, 3, 1])
    windows[4:, 1] = gru.PAD

    def compute_loss(weights):
        probabilities = gru.predict_probabilities(weights, windows)[
            :, labels, np.arange(3)
        ]
        return -np.log(probabilities[windows != gru.PAD]).mean()

    for name, gradient in (
        gru.compute_gradients(network, windows, labels)._asdict().items()
    ):
        step = 1e-6 * rng.standard_normal(gradient.shape)
        if name == "symbols":
            step[:, :, gru.PAD] = 0
        network_plus, network_minus = (
            network._replace(**{name: getattr(network, name) + s})
            for s in (step, -step)
        )
        assert (
            compute_loss(network_plus) - compute_loss(network_minus)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-5)


def test_held_out_accuracy_on_sample_corpus(spark, medium, sample_docs):
    result = index_by_doc_id(jobs.languages(spark, medium))
    is_correct = []
    for doc in sample_docs:
        row = result[doc["doc_id"]]
        assert row["held_out"] == (zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1
        if row["held_out"]:
            is_correct.append(row["lang_pred"] == doc["lang"])
    assert np.mean(is_correct) >= 0.98


def test_prediction_uses_byte_order_and_full_text(spark, model):
    mostly_backward = (
        f"{make_synthetic_text(0, 2000, True)} {make_synthetic_text(1, 20_000, False)}"
    )
    rows = [
        (0, make_synthetic_text(100, 5, True)),
        (1, make_synthetic_text(100, 5, False)),
        (2, mostly_backward),
    ]
    result = index_by_doc_id(identify_languages(documents(spark, rows), model))
    assert [result[n]["lang_pred"] for n in range(3)] == ["fw", "bw", "bw"]
    assert 0.8 < result[2]["score"] < 0.92


def test_spans_cover_text_and_detect_language_changes(spark, model):
    forward = make_synthetic_text(0, 6000, True)
    backward = make_synthetic_text(1, 100, False)
    rows = [(1, forward + backward), (None, "é"), (2, None), (3, ""), (4, "12")]
    spans = language_spans(documents(spark, rows), model).orderBy("start").collect()
    assert {span.doc_id for span in spans} == {1, None}
    for doc_id, text in rows[:2]:
        doc_spans = [span for span in spans if span.doc_id == doc_id]
        assert [0, *(span.end for span in doc_spans)] == [
            *(s.start for s in doc_spans),
            len(text.encode()),
        ]
    labels = np.array(
        [s.lang_pred for s in spans if s.doc_id == 1 for _ in range(s.start, s.end)]
    )
    assert np.mean(labels[: len(forward)] == "fw") > 0.95
    assert np.mean(labels[len(forward) :] == "bw") > 0.95


def test_predictions_are_independent_of_batching(model):
    texts = [make_synthetic_text(n, n, True).encode() for n in range(9)]
    unbatched = [model.pooled(TextBuffer.of(pa.array([text])))[0] for text in texts]
    assert model.pooled(TextBuffer.of(pa.array(texts))) == pytest.approx(
        np.array(unbatched), abs=1e-5
    )


def test_training_ignores_ids_order_duplicates_and_invalid_rows(spark, model):
    rows = [(None, text, lang) for _, text, lang in reversed(make_labelled_rows())] * 2
    rows += [(1, "unlabelled", None), (2, None, "xx"), (3, "123", "yy")]
    retrained = fit_language_model(documents(spark, rows), FAST_TRAINING_CONFIG)
    assert retrained.languages == ["bw", "fw"]
    assert all(map(np.array_equal, retrained.network, model.network))


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, None), (2, ""), (3, " 12, 3 ½ 😀\n"), (None, "?"), (3, "!"), (4, "中")]
    result = identify_languages(documents(spark, rows), model).collect()
    assert len(result) == len(rows)
    assert all((tuple(row)[1:] == ("und", 0)) == (row.doc_id != 4) for row in result)


def test_handles_empty_input(spark, model):
    assert fit_language_model(documents(spark, [])) is None
    assert identify_languages(documents(spark, []), model).count() == 0
    assert language_spans(documents(spark, []), model).count() == 0
    assert identify_languages(documents(spark, [(1, "text")]), None).collect() == [
        (1, "und", 0)
    ]
