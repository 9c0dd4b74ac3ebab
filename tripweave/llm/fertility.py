"""Document quality filtering based on the fertility of public tokenizers.

The vocabularies were trained on ordinary prose. All-caps, symbol-heavy and misencoded text splits
into short tokens or raw bytes, while filler text has low token diversity. Typical values vary by
language, so each document is compared with others in the same language or script.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.llm import text_statistics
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
from tripweave.llm.documents import doc_id, deduplicate_by_key, text_bytes
from tripweave.llm.vocabulary import Vocabulary
from tripweave.operators.joins import lookup_join, union_by_name
from tripweave.storage.scratch import materialize

METRICS = ("chars_per_token", "fallback_share", "token_entropy")

# Entropy grows with text length, so it is computed over windows of at most this many tokens.
_ENTROPY_WINDOW_TOKENS = 96


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    A document fails the base rules if it has fewer than `min_words` words, or more than
    `max_repeat_percent` of its words are in repeated windows. Otherwise, its metrics must fall
    within its group's acceptance bands, which extend `fence` interquartile ranges beyond the
    quartiles.

    To tolerate small deviations in low-variance groups, the bands extend at least to
    `fertility_ratios` times the median characters per token, down to `entropy_ratio` times the
    median entropy, and up to `fallback_margin` above the median fallback share. Many similar
    low-quality documents can skew a quartile, so the `outer_` ratios and margin cap the bands.

    A group needs `min_group` distinct texts to get its own bands. If no group bands apply,
    `fixed_min_entropy` and `fixed_max_chars_per_token` are used instead. These are loose enough
    for scripts that the vocabularies can only encode as raw bytes.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    fence: float = 3.0
    fertility_ratios: tuple[float, float] = (0.7, 2.5)
    entropy_ratio: float = 0.9
    fallback_margin: float = 0.1
    min_group: int = 20
    outer_fertility_ratios: tuple[float, float] = (0.6, 3.0)
    outer_entropy_ratio: float = 0.85
    outer_fallback_margin: float = 0.2
    fixed_min_entropy: float = 0.35
    fixed_max_chars_per_token: float = 10.0


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return each row's metrics, `base_failed` and `kept` flags, and rejection `reason`.

    See `compute_text_metrics` for the metrics. Acceptance bands are computed from all documents
    that contain letters and pass the base rules. A document is compared with those of the same
    `lang` and script, falling back to script alone if `lang` is null or the group is too small.
    A document without letters is compared with those of all scripts. If the fallback group is
    also too small, fixed bands apply.

    Null or empty text fails the base rules. Rows with null or duplicate ids are evaluated
    individually.
    """
    too_short = F.col("n_words") < rules.min_words
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    metrics_df = compute_text_metrics(docs, vocabularies).withColumn(
        "base_failed", too_short | too_repetitive
    )
    metrics_df = materialize(metrics_df)
    valid_df = metrics_df.filter("NOT base_failed AND script <> 'None'")
    language_bands = compute_acceptance_bands(
        valid_df.filter("lang IS NOT NULL"), ["lang", "script"], rules
    )
    baseline_df = union_by_name(
        [valid_df, valid_df.withColumn("script", F.lit("None"))]
    )
    script_bands = compute_acceptance_bands(
        baseline_df, ["script"], rules
    ).withColumnRenamed("bands", "wider")
    joined_df = lookup_join(
        metrics_df, materialize(language_bands), ["lang", "script"], "left"
    )
    joined_df = lookup_join(joined_df, materialize(script_bands), "script", "left")
    bands = F.coalesce("bands", "wider", _fixed_bands(rules))
    reason = F.when(too_short, "n_words").when(too_repetitive, "n_repeat_words")
    for name in METRICS:
        reason = reason.when(
            ~F.col(name).between(bands[name]["low"], bands[name]["high"]), name
        )
    return joined_df.select(
        "doc_id",
        *text_statistics.COUNT_COLUMNS,
        "base_failed",
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        "script",
        *METRICS,
    )


def drop_low_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`.

    Null and duplicate ids are handled by `deduplicate_by_key`.
    """
    docs = deduplicate_by_key(docs)
    rejected_ids = (
        evaluate_quality(docs, vocabularies, rules).filter("NOT kept").select("doc_id")
    )
    return docs.join(materialize(rejected_ids), "doc_id", "left_anti")


def compute_text_metrics(
    docs: DataFrame, vocabularies: Sequence[Vocabulary]
) -> DataFrame:
    """Return `doc_id`, `lang`, a text `digest`, the `text_statistics` columns and `METRICS`.

    Each metric is averaged over the vocabularies:

    - `chars_per_token`: code points per token.
    - `fallback_share`: the fraction of tokens that are raw bytes of a non-ASCII character.
    - `token_entropy`: token entropy, normalized by the maximum for that number of tokens and
      averaged over equal-sized windows so that it is independent of text length.

    All three are 0 for a text without tokens.
    """
    if not vocabularies:
        raise ValueError("at least one vocabulary is needed")
    char_classes = text_statistics.character_classes()

    def compute_batch_metrics(batches: Batches) -> Iterator[tuple]:
        encoders = [vocabulary.encoder() for vocabulary in vocabularies]
        fallback_masks = [encoder.byte_fallbacks() for encoder in encoders]
        for batch in split_batches(batches):
            texts = TextBuffer.of(batch["text"])
            n_chars, scripts, counts, digests = text_statistics.compute_text_statistics(
                texts, char_classes
            )
            metrics = [
                _fertility_metrics(*enc.ids(texts), mask, n_chars)
                for enc, mask in zip(encoders, fallback_masks)
            ]
            yield batch["doc_id"], batch["lang"], digests, scripts, *counts, *np.mean(
                metrics, axis=0
            )

    columns = [f"{name} long" for name in text_statistics.COUNT_COLUMNS]
    columns += [f"{name} double" for name in METRICS]
    texts = docs.select(doc_id(), F.col("lang").cast("string"), text_bytes())
    schema = (
        f"doc_id long, lang string, digest long, script string, {', '.join(columns)}"
    )
    return map_batches(texts, compute_batch_metrics, schema)


def compute_acceptance_bands(
    metrics_df: DataFrame, keys: Sequence[str], rules: QualityRules
) -> DataFrame:
    """Return `bands`, the `low` and `high` limit of each metric, for each large enough group.

    Duplicates and near-duplicates that share a `digest` count once, using the minimum of each
    metric. Quartiles are exact for metrics rounded to three decimal places. They are computed
    from a count per rounded value, so a group of any size needs only a few thousand counts.
    """

    def build_band(name: str) -> Column:
        q1, median, q3 = (F.col(name)[i] for i in range(3))
        fence_width = rules.fence * (q3 - q1)

        def limits_from_median(
            ratios: Sequence[float], entropy_ratio: float, margin: float
        ) -> list[Column]:
            return {
                "chars_per_token": [ratio * median for ratio in ratios],
                "fallback_share": [F.lit(0.0), median + margin],
                "token_entropy": [entropy_ratio * median, F.lit(float("inf"))],
            }[name]

        inner_low, inner_high = limits_from_median(
            rules.fertility_ratios, rules.entropy_ratio, rules.fallback_margin
        )
        outer_low, outer_high = limits_from_median(
            rules.outer_fertility_ratios,
            rules.outer_entropy_ratio,
            rules.outer_fallback_margin,
        )
        low = F.least(F.greatest(q1 - fence_width, outer_low), inner_low)
        high = F.greatest(F.least(q3 + fence_width, outer_high), inner_high)
        return _band(name, low, high)

    rounded_metrics = [F.round(F.min(name), 3).alias(name) for name in METRICS]
    deduplicated_df = metrics_df.groupBy(*keys, "digest").agg(*rounded_metrics)
    quartiles = [F.percentile(name, [0.25, 0.5, 0.75]).alias(name) for name in METRICS]
    group_stats = deduplicated_df.groupBy(*keys).agg(
        F.count("*").alias("members"), *quartiles
    )
    eligible_groups = group_stats.filter(F.col("members") >= rules.min_group)
    return eligible_groups.select(
        *keys, F.struct(*map(build_band, METRICS)).alias("bands")
    )


def _fixed_bands(rules: QualityRules) -> Column:
    return F.struct(
        _band("chars_per_token", 0.0, rules.fixed_max_chars_per_token),
        _band("fallback_share", 0.0, 1.0),
        _band("token_entropy", rules.fixed_min_entropy, float("inf")),
    )


def _band(name: str, low: Column | float, high: Column | float) -> Column:
    return F.struct(F.lit(low).alias("low"), F.lit(high).alias("high")).alias(name)


def _fertility_metrics(
    token_ids: np.ndarray,
    bounds: np.ndarray,
    is_fallback: np.ndarray,
    n_chars: np.ndarray,
) -> np.ndarray:
    """Compute the three metrics for each text using a single vocabulary."""
    n_tokens = np.diff(bounds)
    divisor = np.maximum(n_tokens, 1)
    n_fallbacks = np.diff(
        np.searchsorted(np.flatnonzero(is_fallback[token_ids]), bounds)
    )
    chars_per_token = n_chars * (n_tokens > 0) / divisor
    return np.array(
        [chars_per_token, n_fallbacks / divisor, _relative_entropy(token_ids, n_tokens)]
    )


def _relative_entropy(token_ids: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    n_windows = -(-n_tokens // _ENTROPY_WINDOW_TOKENS)
    text_indices = segment_ids(sizes_to_bounds(n_windows))
    window_sizes = (n_tokens[text_indices] + concat_ranges(0, n_windows)) // n_windows[
        text_indices
    ]
    packed_keys = np.sort(segment_ids(sizes_to_bounds(window_sizes)) << 32 | token_ids)
    runs = run_bounds(packed_keys)
    repeated_runs = np.flatnonzero(np.diff(runs) > 1)
    counts = runs[repeated_runs + 1] - runs[repeated_runs]
    redundant_bits = np.bincount(
        packed_keys[runs[repeated_runs]] >> 32,
        counts * np.log2(counts),
        len(window_sizes),
    )
    window_entropy = 1 - redundant_bits / (
        window_sizes * np.log2(np.maximum(window_sizes, 2))
    )
    return np.bincount(text_indices, window_entropy, len(n_tokens)) / np.maximum(
        n_windows, 1
    )
