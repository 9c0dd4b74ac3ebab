"""The corpus operators with their production settings, over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.llm.fertility import evaluate_quality
from tripweave.llm.language_id import fit_language_model, identify_languages
from tripweave.llm.line_chunks import remove_repeated_chunks
from tripweave.llm.minhash import near_duplicate_groups
from tripweave.llm.mixing import SourceMix, mix_sources
from tripweave.llm.neighbours import nearest_neighbours
from tripweave.llm.packing import pack_documents
from tripweave.llm.repeats import remove_repeats
from tripweave.llm.targets import cyclic_weights
from tripweave.llm.token_counts import count_tokens
from tripweave.llm.vocabulary import Vocabulary

# Tokenizer file names, relative to TOKENIZER_DIR.
COUNTING_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"
QUALITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read the table `<name>.parquet` from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def production_mix(docs: DataFrame) -> SourceMix:
    """Mix sources with cyclic weights 5, 2, 1, a budget of 150% of all words and up to 2 epochs."""
    return mix_sources(docs, cyclic_weights(5, 2, 1), volume=1.5, max_epochs=2)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return near_duplicate_groups(read_table(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the production mix uses per document, with its source's target."""
    return production_mix(read_table(spark, folder)).usage()


def token_counts(
    spark: SparkSession,
    folder: str,
    vocabulary: str = COUNTING_VOCABULARY,
    max_tokens: int = 512,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed `max_tokens`."""
    counts = count_tokens(read_table(spark, folder), Vocabulary(vocabulary))
    return counts.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A third are `held_out` from training for evaluation."""
    docs = read_table(spark, folder)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate 100-byte passages and return per-document removal stats and a checksum."""
    return remove_repeats(read_table(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def similar_vectors(
    spark: SparkSession, folder: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Search all embeddings for the `k` nearest neighbours of each id divisible by `every`."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % every == 0), k)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word statistics, tokenizer fertility and quality filter result."""
    return evaluate_quality(
        read_table(spark, folder), [*map(Vocabulary, QUALITY_VOCABULARIES)]
    )


def packed_sequences(
    spark: SparkSession, folder: str, vocabulary: str = PACKING_VOCABULARY
) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each document segment."""
    return pack_documents(read_table(spark, folder), Vocabulary(vocabulary))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate line blocks, keeping the first occurrence, and return text and removal stats."""
    return remove_repeated_chunks(read_table(spark, folder).select("doc_id", "text"))
