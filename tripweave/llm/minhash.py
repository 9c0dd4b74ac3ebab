"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard similarity.

A single bucket may hold a third of the corpus, so no step enumerates all pairs in a bucket:

1. Collapse documents with identical shingle sets into one representative, the smallest id.
2. Bucket the representatives by signature band. Compare each with its bucket's hub, the member
   whose buckets have the largest total size. This links almost all duplicates.
3. Buckets that still span several components may contain more links. Pair their members by prefix
   filtering on the rarest shingles, which has no false negatives. Documents that only share a
   common passage have different rarest shingles, and pairs within a component are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripweave.llm.arrays import Batches, TextBuffer, split_batches, map_batches
from tripweave.llm.documents import doc_id, deduplicate_by_key, text_bytes
from tripweave.llm.signatures import CirculantMinHash, shingle_sets
from tripweave.operators.components import connected_components, with_component
from tripweave.operators.joins import lookup_join
from tripweave.storage.scratch import materialize, materialize_step_result


@dataclass(frozen=True)
class SimilarityConfig:
    """Link documents whose `width`-word shingles have a Jaccard similarity of at least `percent`.

    A pair with similarity s shares no bucket with probability (1 - s ** rows) ** bands. With the
    defaults that is about one in a million at 75% and one in 400 million at 80%. A lower `percent`
    needs fewer `rows` or more `bands`.
    """

    percent: int = 75
    width: int = 5
    bands: int = 50
    rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(self.width, self.bands, self.rows) < 1:
            raise ValueError(
                "percent must be 1 to 100, and width, bands and rows positive"
            )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    `component_id` is the smallest id in the connected component, and that document is the one kept.
    Every link is verified on the full shingle sets, stored as 64-bit hashes. A null text, or one
    without words, has no shingles and is never linked. Null and duplicate ids are handled by
    `deduplicate_by_key`.
    """
    return materialize_step_result(
        _build_duplicate_groups,
        deduplicate_by_key(docs.select(doc_id(), "text")),
        similarity,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row of `docs` per near-duplicate group, as chosen by `near_duplicate_groups`."""
    docs = deduplicate_by_key(docs)
    duplicate_ids = (
        materialize_step_result(_build_duplicate_groups, docs, similarity)
        .filter("NOT kept")
        .select("doc_id")
    )
    return docs.join(materialize(duplicate_ids), "doc_id", "left_anti")


def _build_duplicate_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.select(doc_id(), text_bytes())
    signatures = materialize(_compute_signatures(texts, similarity))
    digest_groups = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("leader"))
    )
    digest_groups = materialize(digest_groups)
    representatives = signatures.join(
        digest_groups.selectExpr("leader AS doc_id"), "doc_id", "left_semi"
    )
    members = materialize_step_result(_shared_buckets, representatives)
    candidate_texts = texts.join(
        members.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sets = materialize(_compute_shingle_sets(candidate_texts, similarity.width))

    components = connected_components(
        _verify_pairs(_hub_pairs(members), sets, similarity.percent)
    )
    extra_links = materialize_step_result(
        _find_cross_component_links, members, components, sets, similarity.percent
    )
    if not extra_links.isEmpty():
        components = connected_components(components.union(extra_links))

    docs_with_leader = lookup_join(
        signatures.drop("buckets"), digest_groups, "digest", "left"
    )
    docs_with_leader = docs_with_leader.withColumn(
        "leader", F.coalesce("leader", "doc_id")
    )
    return with_component(
        docs_with_leader, "leader", components, "component_id"
    ).selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def minhash_batches(batches: Batches) -> Iterator[tuple]:
        minhash = CirculantMinHash(similarity.bands, similarity.rows, similarity.seed)
        for batch in split_batches(batches):
            sets = shingle_sets(TextBuffer.of(batch["text"]), similarity.width)
            digests = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
            yield batch["doc_id"], list(map(len, sets)), digests, list(
                minhash.band_keys(sets)
            )

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    return map_batches(texts, minhash_batches, schema)


def _compute_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def shingle_batches(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches(batches):
            yield batch["doc_id"], shingle_sets(TextBuffer.of(batch["text"]), width)

    return map_batches(texts, shingle_batches, "doc_id long, shingles array<long>")


def _shared_buckets(signed: DataFrame) -> DataFrame:
    """Return `bucket`, `doc_id` and the bucket's `count` for buckets with more than one member."""
    entries = materialize(signed.select("doc_id", F.explode("buckets").alias("bucket")))
    return lookup_join(
        entries, entries.groupBy("bucket").count().filter("count > 1"), "bucket"
    )


def _hub_pairs(members: DataFrame) -> DataFrame:
    total_bucket_size = F.sum("count").over(Window.partitionBy("doc_id"))
    ranked = members.select(
        "bucket", F.struct(-total_bucket_size, "doc_id").alias("rank")
    )
    hubs = ranked.groupBy("bucket").agg(F.min("rank")["doc_id"].alias("other"))
    return (
        lookup_join(members, hubs, "bucket")
        .filter("doc_id <> other")
        .select("doc_id", "other")
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the distinct (`doc_id`, `other`) pairs that meet the exact Jaccard threshold."""

    def filter_by_jaccard(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            is_similar = []
            for left, right in zip(batch["shingles"], batch["other_shingles"]):
                merged = np.concatenate(
                    [left.values.to_numpy(), right.values.to_numpy()]
                )
                merged.sort(kind="stable")
                n_shared = np.count_nonzero(merged[1:] == merged[:-1])
                is_similar.append(
                    bool(100 * n_shared >= percent * (len(merged) - n_shared))
                )
            yield batch["doc_id"].filter(is_similar), batch["other"].filter(is_similar)

    paired = lookup_join(pairs.distinct(), sets, "doc_id")
    paired = lookup_join(paired, sets.toDF("other", "other_shingles"), "other")
    return map_batches(paired, filter_by_jaccard, "doc_id long, other long")


def _find_cross_component_links(
    members: DataFrame, components: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Find all cross-component links among the members of buckets that span several components."""
    large_buckets = with_component(
        members.filter("count > 2"), "doc_id", components, "component"
    )
    large_buckets = materialize(large_buckets.drop("count"))
    bucket_status = large_buckets.groupBy("bucket").agg(
        F.expr("min(component) < max(component) AS undecided")
    )
    unresolved = lookup_join(
        large_buckets,
        bucket_status.filter("undecided").select("bucket"),
        "bucket",
        "left_semi",
    )
    candidates = sets.join(
        unresolved.select("doc_id", "component").distinct(), "doc_id"
    )
    prefixes = materialize(_prefix_shingles(materialize(candidates), percent))
    return _verify_pairs(materialize(_prefix_pairs(prefixes, percent)), sets, percent)


def _prefix_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest it shares with a similar set.

    `rest` counts the shingles from this one on, rarest first, and is an upper bound on the overlap.
    """
    entries = sets.selectExpr(
        "doc_id",
        "component",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    shared_shingles = entries.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("count"), "shingle")
    return (
        lookup_join(entries, shared_shingles, "shingle")
        .withColumn("rest", F.row_number().over(frequency_window).cast("long"))
        .filter(f"100 * rest >= {percent} * size")
        .drop("count")
    )


def _prefix_pairs(prefixes: DataFrame, percent: int) -> DataFrame:
    """Return candidate pairs from different components that share a prefix shingle.

    Each set is first joined to per-component summaries of the sets that are no larger, which avoids
    generating pairs within a component.
    """
    prefix_index = prefixes.filter(
        f"{100 + percent} * rest >= {2 * percent} * size"
    ).selectExpr(
        "shingle",
        "doc_id other",
        "component other_component",
        "size other_size",
        "rest other_rest",
    )
    summaries = prefix_index.groupBy("shingle", "other_component").agg(
        F.min("other_size").alias("other_size"), F.max("other_rest").alias("other_rest")
    )
    is_candidate = (
        "component <> other_component AND other_size <= size"
        f" AND {100 + percent} * least(rest, other_rest) >= {percent} * (size + other_size)"
    )
    probes = lookup_join(prefixes, summaries, "shingle").filter(is_candidate)
    pairs = lookup_join(
        probes.drop("other_size", "other_rest"),
        prefix_index,
        ["shingle", "other_component"],
    )
    return pairs.filter(is_candidate).select("doc_id", "other").distinct()
