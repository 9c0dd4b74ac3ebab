from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    random_text,
    words,
)
from tripweave.llm import jobs, minhash
from tripweave.llm.minhash import drop_near_duplicates, near_duplicate_groups
from tripweave.llm.signatures import CirculantMinHash


def brute_force_groups(rows) -> dict[int, dict]:
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in sorted(rows):
        doc_words = words((text or "").encode().lower().decode())
        shingle_sets[doc_id] = {
            tuple(doc_words[n : n + 5])
            for n in range(max(len(doc_words) - 4, bool(doc_words)))
        }
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, b), n_shared in overlaps.items():
        if (
            100 * n_shared
            >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared)
            and a not in groups[b]
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {
        n: {
            "doc_id": n,
            "n_shingles": len(shingle_sets[n]),
            "component_id": min_id,
            "kept": n == min_id,
        }
        for n, min_id in zip(groups, map(min, groups.values()))
    }


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, doc_words = random.Random(seed), text.split()
    for _ in range(n_edits):
        doc_words[rng.randrange(len(doc_words))] = f"edit{rng.random()}"
    return " ".join(doc_words)


def make_near_duplicate_docs() -> list[tuple[int, str]]:
    """Build trees of edited copies near the similarity threshold, plus texts sharing a passage."""
    rng = random.Random(0)
    texts = [random_text(seed, 120) for seed in range(4)]
    for seed in range(160):
        texts.append(apply_random_edits(rng.choice(texts), seed, rng.randint(0, 5)))
    texts += [
        f"{random_text(9, 100)} {random_text(100 + n, 10 + n % 30)}" for n in range(120)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_sample_corpus_matches_brute_force(spark, medium, sample_docs):
    expected = brute_force_groups((doc["doc_id"], doc["text"]) for doc in sample_docs)
    assert sum(not row["kept"] for row in expected.values()) > 50
    assert index_by_doc_id(jobs.near_duplicates(spark, medium)) == expected


def test_transitive_duplicates_and_skewed_buckets_match_brute_force(cramped_spark):
    rows = make_near_duplicate_docs()
    assert index_by_doc_id(
        near_duplicate_groups(documents(cramped_spark, rows))
    ) == brute_force_groups(rows)


def test_rarest_shingles_recover_pairs_missed_by_hubs(spark, monkeypatch):
    def assign_single_bucket(signatures_df):
        return signatures_df.selectExpr("doc_id", "0L AS bucket", "999L AS count")

    monkeypatch.setattr(minhash, "_shared_buckets", assign_single_bucket)
    rows = make_near_duplicate_docs()
    assert index_by_doc_id(
        near_duplicate_groups(documents(spark, rows))
    ) == brute_force_groups(rows)


def test_handles_edge_case_long_and_duplicate_rows_and_exact_threshold(spark):
    base_words = random_text(1, 104).split()
    long_text = random_text(2, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  b\nC",
        "a b c",
        "a b c d",
        "É",
        "é",
    ]
    texts += [
        long_text,
        apply_random_edits(long_text, 0, 500),
        " ".join(base_words),
        " ".join(base_words[:79]),
        " ".join(base_words[26:]),
    ]
    rows = list(enumerate(texts, start=-3))
    docs = documents(spark, [*rows, *rows[:9], (None, long_text)])
    expected = brute_force_groups(rows)
    assert [expected[n]["kept"] for n, _ in rows[-5:]] == [
        True,
        False,
        True,
        False,
        True,
    ]
    assert index_by_doc_id(near_duplicate_groups(docs)) == expected


def test_empty_input_preserves_columns(spark):
    docs = documents(spark, [])
    deduplicated_df = drop_near_duplicates(docs)
    assert (deduplicated_df.columns, deduplicated_df.count()) == (docs.columns, 0)


@pytest.mark.parametrize("shared", [20, 100, 150])
def test_signature_match_rate_approximates_jaccard_similarity(shared):
    hasher = CirculantMinHash(50, 5, seed=0)
    rng = np.random.default_rng(shared)
    signature_match_rates, band_match_rates = [], []
    for _ in range(300):
        union = rng.integers(1 << 62, size=200)
        pair = [union[: 100 + shared // 2], union[100 - shared // 2 :]]
        signature_match_rates.append(np.equal(*map(hasher.signature, pair)).mean())
        band_match_rates.append(np.equal(*hasher.band_keys(pair)).mean())
    assert np.mean(signature_match_rates) == pytest.approx(shared / 200, abs=0.01)
    assert np.mean(band_match_rates) == pytest.approx((shared / 200) ** 5, abs=0.015)
