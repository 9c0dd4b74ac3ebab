from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    random_text,
    tokenizer_path,
    words,
)
from tripweave.llm import jobs
from tripweave.llm.fertility import evaluate_quality, compute_text_metrics
from tripweave.llm.vocabulary import Vocabulary


@pytest.fixture(scope="module")
def vocabularies():
    return [Vocabulary(name) for name in jobs.QUALITY_VOCABULARIES]


def expected_base_columns(doc_id, text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [
        tuple(doc_words[start : start + 8]) for start in range(len(doc_words) - 7)
    ]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        doc_id,
        len(doc_words),
        sum(map(len, doc_words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(doc_words) < 20 or 100 * len(repeated_positions) > 30 * len(doc_words),
    )


def kept_ids(spark, rows, vocabularies):
    result = index_by_doc_id(evaluate_quality(documents(spark, rows), vocabularies))
    return {doc_id for doc_id, row in result.items() if row["kept"]}


def test_base_columns_for_edge_case_long_and_duplicate_rows(spark, vocabularies):
    eight_words = random_text(1, 8)
    texts = [
        eight_words,
        eight_words,
        f"{eight_words}\n{eight_words}\n \n \n{eight_words}\r",
        "a " * 9,
        "<b>#1</b> & 5% | $*",
    ]
    texts += [
        f"{random_text(2, 15)} {random_text(3, n)} {random_text(2, 15)}"
        for n in (69, 70)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *texts, random_text(4, 50_000)]),
        (None, eight_words),
        (4, "a"),
    ]
    result = evaluate_quality(documents(spark, rows), vocabularies).collect()
    assert Counter(tuple(row)[:7] for row in result) == Counter(
        expected_base_columns(*row) for row in rows
    )
    assert all(row.kept != row.base_failed for row in result)


def test_quality_filter_matches_sample_corpus_labels(spark, medium, sample_docs):
    result = index_by_doc_id(jobs.quality_verdicts(spark, medium))
    for doc in sample_docs:
        assert tuple(result[doc["doc_id"]].values())[:7] == expected_base_columns(
            doc["doc_id"], doc["text"]
        )
    labels = pq.read_table(f"{medium}/labels.parquet").to_pylist()
    labelled_rows = [(label["quality"], result[label["doc_id"]]) for label in labels]
    confusion_matrix = Counter(
        (quality, row["kept"])
        for quality, row in labelled_rows
        if not row["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= 4 * confusion_matrix[0, True]


def test_metrics_match_tokenizer_output(spark):
    text = "one two two ᚠᚢᚦ\nthree"
    model = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    pieces = model.encode(text, out_type=str)
    fallback_pieces = [
        piece for piece in pieces if piece.startswith("<0x") and piece != "<0x0A>"
    ]
    rows = [
        (0, text),
        (1, "one two three four"),
        (2, "one one one one"),
        (3, "one one two two"),
    ]
    result = index_by_doc_id(
        compute_text_metrics(
            documents(spark, rows), [Vocabulary("piece_bpe_32k.model")]
        )
    )
    assert result[0]["chars_per_token"] == pytest.approx(len(text) / len(pieces))
    assert result[0]["fallback_share"] == pytest.approx(
        len(fallback_pieces) / len(pieces)
    )
    assert fallback_pieces
    assert [result[n]["token_entropy"] for n in (1, 2, 3)] == pytest.approx([1, 0, 0.5])


def test_thresholds_are_per_language_or_script(
    cramped_spark, sample_docs, vocabularies
):
    english = [doc["text"] for doc in sample_docs if doc["lang"] == "en"][:60]
    # Synthetic Ethiopic words with poor vocabulary coverage, and deliberately garbled text.
    ethiopic = [
        random_text(n, 80, "".join(map(chr, range(0x1200, 0x1240)))) for n in range(31)
    ]
    garbled = (
        random.Random(0).randbytes(900).decode("latin-1").replace("a", " a a a a ")
    )
    rows = [(n, text, "en") for n, text in enumerate(english)]
    rows += [(100 + n, text, "am" if n else None) for n, text in enumerate(ethiopic)]
    rows += [
        (200, garbled, "en"),
        (201, garbled, None),
        (202, random_text(0, 80, "กขคงจฉช"), "th"),
    ]
    result = index_by_doc_id(
        evaluate_quality(documents(cramped_spark, rows), vocabularies)
    )
    assert all(result[100 + n]["kept"] for n in range(31))
    assert result[100]["script"] == "Ethiopic"
    assert result[100]["chars_per_token"] < result[200]["chars_per_token"]
    assert [result[n]["reason"] for n in (200, 201, 202)] == ["chars_per_token"] * 2 + [
        None
    ]


@pytest.mark.parametrize(("copies", "ending"), [(30, ""), (30, " {}"), (300, " {}")])
def test_duplicate_junk_does_not_loosen_thresholds(
    spark, sample_docs, vocabularies, copies, ending
):
    english = [doc["text"] for doc in sample_docs if doc["lang"] == "en"][:60]
    # Synthetic symbol-heavy text.
    junk, other_junk = (random_text(seed, 80, "ab#*$%&|<>") for seed in (0, 1))
    rows = [(n, text, "en") for n, text in enumerate([*english, other_junk])]
    duplicate_rows = [(100 + n, junk + ending.format(n), "en") for n in range(copies)]
    expected = kept_ids(spark, rows, vocabularies)
    assert len(expected) > 40 and 60 not in expected
    assert kept_ids(spark, rows + duplicate_rows, vocabularies) == expected


def test_rejects_distinct_junk_making_up_a_third_of_the_corpus(
    spark, sample_docs, vocabularies
):
    english = [doc["text"] for doc in sample_docs if doc["lang"] == "en"][:60]
    # Synthetic symbol-heavy text.
    junk = [random_text(seed, 80, "ab#*$%&|<>") for seed in range(30)]
    retained_ids = kept_ids(
        spark, [(n, text, "en") for n, text in enumerate(english + junk)], vocabularies
    )
    assert len(retained_ids) > 40 and max(retained_ids) < 60


@pytest.mark.parametrize("count", [1, 70])
def test_texts_without_letters_use_corpus_thresholds(
    spark, sample_docs, vocabularies, count
):
    english = [doc["text"] for doc in sample_docs if doc["lang"] == "en"][:60]
    # Synthetic digit-only text.
    digits = [random_text(seed, 80, "0123456789") for seed in range(count)]
    rows = [(n, text, "en") for n, text in enumerate(english + digits)]
    retained_ids = kept_ids(spark, rows, vocabularies)
    assert len(retained_ids) > 40 and max(retained_ids) < 60


def test_drops_only_low_entropy_text_in_rare_scripts(spark, vocabularies):
    # Synthetic Greek and Ethiopic words, and filler made of one repeated letter.
    alphabets = ["αβγδεζηθικλμνξοπ", "".join(map(chr, range(0x1200, 0x1240))), "α", "ሀ"]
    rows = [(n, random_text(n, 80, alphabet)) for n, alphabet in enumerate(alphabets)]
    result = index_by_doc_id(evaluate_quality(documents(spark, rows), vocabularies))
    assert [result[n]["reason"] for n in range(4)] == [None] * 2 + ["token_entropy"] * 2


def test_empty_input_returns_no_rows(spark, vocabularies):
    assert evaluate_quality(documents(spark, []), vocabularies).count() == 0
