from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tripweave.storage.scratch import materialize


def run_stages(spark, docs_df) -> dict[str, list]:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        expected_dtypes = docs_df.select(*corpus_pipeline.COLUMNS).dtypes
        docs_df = materialize(stage(spark, docs_df, ""))
        assert docs_df.dtypes == expected_dtypes or name == "pack_sequences"
        results[name] = docs_df.collect()
    return results


def test_each_stage_processes_previous_stage_output(spark):
    footer = "\n".join(random_text(500 + n, 6) for n in range(20))
    rows = [(n, random_text(n, 200), "en", "abc"[n % 3]) for n in range(12)]
    rows += [(n, f"{random_text(n, 99)}\n{footer}", None, None) for n in (20, 21)]
    rows += [
        (22, rows[-2][1]),
        (30, rows[0][1] + " and more"),
        (31, random_text(31, 30_000)),
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, start=100),
        (40, "again " * 50),
        rows[1],
        (None, random_text(41, 99)),
    ]
    results = run_stages(spark, documents(spark, rows))
    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in results.items()
    }

    assert id_counts["quality_rules"] == Counter([*range(12), 20, 21, 22, 30, 31])
    assert id_counts["quality_rules"] - id_counts["line_dedup"] == {22: 1}
    texts = {row.doc_id: row.text for row in results["line_dedup"]}
    assert footer in texts[20]
    assert texts[21].count("\n") < 6
    assert all(row.n_chars == len(row.text) for row in results["line_dedup"])
    assert id_counts["line_dedup"] - id_counts["near_dedup"] == {30: 1}
    assert set(results["mix_sources"]) <= set(results["near_dedup"])
    assert max(id_counts["mix_sources"].values()) == 2
    packed_doc_ids = [row.doc_id for row in results["pack_sequences"] if row.piece == 0]
    assert Counter(packed_doc_ids) == id_counts["mix_sources"]


def test_each_stage_handles_edge_case_rows_in_isolation(spark):
    docs_df = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (4, "a"), (None, None)])
    counts = [stage(spark, docs_df, "").count() for _, stage in corpus_pipeline.STAGES]
    assert counts[:3] == [0, len(EDGE_CASE_TEXTS), len(EDGE_CASE_TEXTS)]
    assert counts[3] >= len(EDGE_CASE_TEXTS) - 4
    assert counts[4] == len(EDGE_CASE_TEXTS) + 2


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
