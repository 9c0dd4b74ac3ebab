from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import index_by_doc_id, documents, random_text, words
from tripweave.llm import jobs
from tripweave.llm.mixing import mix_sources, allocate_shard_blocks
from tripweave.llm.targets import cyclic_weights, with_targets


def expected_targets(sizes, weights, volume, max_epochs):
    """Compute targets by iteratively capping sources and redistributing the excess."""
    capped = {}
    while uncapped := [source for source in range(len(sizes)) if source not in capped]:
        size_per_weight = (volume * sum(sizes) - sum(capped.values())) / sum(
            weights[s] for s in uncapped
        )
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if weights[s] * size_per_weight > max_epochs * sizes[s]
        }
        if not newly_capped:
            break
        capped |= newly_capped
    return [
        capped.get(source, weight * size_per_weight)
        for source, weight in enumerate(weights)
    ]


def source_targets(spark, sizes, weights, volume, max_epochs):
    table = pa.table({"source_size": sizes, "weight": pa.array(weights, pa.float64())})
    targets = with_targets(spark.createDataFrame(table).coalesce(1), volume, max_epochs)
    return [row.target for row in targets.collect()]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 500), st.integers(1, 5)), min_size=1),
    st.floats(0, 3),
)
def test_targets_match_iterative_redistribution(spark, sources, volume):
    sizes, weights = zip(*sources)
    expected = expected_targets(sizes, weights, volume, 2)
    assert source_targets(spark, sizes, weights, volume, 2) == pytest.approx(expected)


def test_shards_get_equal_numbers_of_disjoint_blocks_that_fill_every_quota():
    quotas = np.array([500, 0, 37, 163, 1])
    allocations = list(allocate_shard_blocks(quotas, range(11), 64, seed=3))
    assert [len(blocks) for _, _, blocks in allocations] == [64] * 10 + [61]
    for source, quota in enumerate(quotas):
        assigned_blocks = [
            block
            for _, sources, blocks in allocations
            for block in blocks[sources == source]
        ]
        assert assigned_blocks == list(range(quota))


@given(st.lists(st.integers(0, 40), min_size=1, max_size=9), st.integers(0, 60))
def test_block_allocation_is_independent_of_task_split(quotas, split_index):
    def get_assignments(shards):
        allocations = allocate_shard_blocks(np.array(quotas), shards, 7, seed=1)
        return [
            (shard, *block) for shard, *blocks in allocations for block in zip(*blocks)
        ]

    assert get_assignments(range(split_index)) + get_assignments(
        range(split_index, 60)
    ) == get_assignments(range(60))
    assert len(get_assignments(range(60))) == sum(quotas)


def test_shard_source_distribution_matches_global_shuffle():
    allocations = (
        allocate_shard_blocks(np.array([300, 700]), range(6, 7), 100, seed)
        for seed in range(2000)
    )
    block_counts = [np.count_nonzero(sources == 0) for [(_, sources, _)] in allocations]
    assert np.mean(block_counts) == pytest.approx(30, rel=0.02)
    assert np.var(block_counts) == pytest.approx(100 * 0.3 * 0.7 * 900 / 999, rel=0.1)


def test_sample_corpus_sources_are_within_tolerance_of_targets(
    spark, medium, sample_docs
):
    result = index_by_doc_id(jobs.source_mix(spark, medium))
    rows_by_source = defaultdict(list)
    for doc in sample_docs:
        row = result[doc["doc_id"]]
        assert row["size"] == len(words(doc["text"]))
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        rows_by_source[doc["source"]].append(row)
    source_groups = [rows_by_source[name] for name in sorted(rows_by_source)]
    sizes = [sum(row["size"] for row in rows) for rows in source_groups]
    targets = expected_targets(
        sizes, [(5, 2, 1)[n % 3] for n in range(len(sizes))], 1.5, 2
    )
    for rows, size, target in zip(source_groups, sizes, targets):
        assert (rows[0]["source_size"], rows[0]["target"]) == (
            size,
            pytest.approx(target),
        )
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(r["size"] for r in rows) / 2
        )


def test_skewed_source_mix_is_independent_of_partitioning(cramped_spark):
    rows = [
        (n, random_text(n, 5 + n % 9), None, ("hot", "hot", "b", None)[n % 4])
        for n in range(2400)
    ]
    docs = documents(cramped_spark, rows)
    weights = {"hot": 1, "b": 2, None: 1}
    mixes = [
        mix_sources(df, weights, block_words=40, shard_blocks=50)
        for df in (docs, docs.repartition(5, "text"))
    ]
    draws, repartitioned_draws = (sorted(mix.draws.collect()) for mix in mixes)
    assert draws == repartitioned_draws
    assert len({(draw.doc_id, draw.epoch) for draw in draws}) == len(draws)
    first_shard = [draw for draw in draws if draw.shard == 0]
    assert [draw.position for draw in first_shard] == list(range(len(first_shard)))
    assert {rows[draw.doc_id][3] for draw in first_shard} == set(weights)
    hot_word_count = sum(draw["size"] for draw in draws if draw.doc_id % 4 < 2)
    assert hot_word_count == pytest.approx(
        sum(len(words(row[1])) for row in rows) / 4, abs=7
    )
    mixed_df = mixes[0].documents(docs)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        d.doc_id for d in draws
    )


def test_narrow_tree_preserves_draws_and_spreads_sources_across_shards(cramped_spark):
    rows = [
        (n, random_text(n, 5 + n % 7), None, f"s{n % 12}" if n % 12 else None)
        for n in range(1200)
    ]
    docs = documents(cramped_spark, rows)
    layout = {"block_words": 20, "shard_blocks": 120}
    wide_draws, narrow_draws = (
        mix_sources(
            docs, cyclic_weights(2, 1), tree_width=width, **layout
        ).draws.collect()
        for width in (12, 2)
    )
    assert sorted(draw[2:] for draw in wide_draws) == sorted(
        draw[2:] for draw in narrow_draws
    )
    assert {draw.doc_id % 12 for draw in narrow_draws if draw.shard == 0} == set(
        range(12)
    )


def test_supports_unique_source_per_document(shuffling_spark):
    source_expr = "format_string('s%06d', id) AS source"
    docs = shuffling_spark.range(120_000).selectExpr(
        "id AS doc_id", "'a b c d e f' text", source_expr
    )
    usage = (
        jobs.production_mix(docs)
        .usage()
        .selectExpr("doc_id % 3", "round(target, 6)", "taken")
    )
    assert Counter(usage.collect()) == dict.fromkeys(
        [(0, 12, 12), (1, 10, 12), (2, 5, 6)], 40_000
    )


def test_edge_case_rows_have_defined_sizes_and_null_source_sorts_last(spark):
    rows = [(1, None, None, "b"), (2, " ", None, "é"), (3, "x " * 100_000, None, None)]
    rows += [(4, "one two", None, "B")] * 2 + [
        (4, "zzz", None, "B"),
        (None, "no id", None, "a"),
    ]
    result = index_by_doc_id(jobs.production_mix(documents(spark, rows)).usage())
    assert {
        n: (row["size"], row["target"], row["taken"]) for n, row in result.items()
    } == {
        1: (0, 0, 0),
        2: (0, 0, 0),
        3: (100_000, 149_999, 100_000),
        4: (2, 4, 4),
    }


def test_empty_input_returns_empty_mix(spark):
    assert jobs.production_mix(documents(spark, [])).usage().count() == 0


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        source_targets(spark, [1], [-1], 1, 1)
