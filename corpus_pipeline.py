"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input directory. All stages but
the last return the `documents` columns and ignore any others. Empty input produces empty output.
The first four drop rows with a null id and deduplicate by id, keeping the row with the minimum
text. `lang`, `source` and `n_chars` are nullable in every stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.llm.fertility import drop_low_quality
from tripweave.llm.jobs import (
    PACKING_VOCABULARY,
    QUALITY_VOCABULARIES,
    production_mix,
    read_table,
)
from tripweave.llm.line_chunks import remove_repeated_chunks
from tripweave.llm.minhash import drop_near_duplicates
from tripweave.llm.packing import pack_documents
from tripweave.llm.vocabulary import Vocabulary
from tripweave.session import build_session
from tripweave.storage.scratch import materialize_step_result

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short or repetitive documents, and per-language tokenization outliers."""
    return drop_low_quality(
        docs.select(*COLUMNS), [*map(Vocabulary, QUALITY_VOCABULARIES)]
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen blocks of lines and drop documents that become blank as a result.

    Other documents, including null and empty ones, pass through unchanged.
    """
    has_removed_chunks = F.col("n_removed_chunks") > 0
    return (
        remove_repeated_chunks(docs.select(*COLUMNS))
        .filter(~has_removed_chunks | F.col("text").rlike(r"\S"))
        .withColumn(
            "n_chars",
            F.when(has_removed_chunks, F.length("text")).otherwise(F.col("n_chars")),
        )
        .select(*COLUMNS)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate group. Documents with no words are always kept."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, dropping documents with no words.

    A document that is sampled twice produces two rows with the same id.
    """
    docs = docs.select(*COLUMNS)
    return production_mix(docs).documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including duplicates, into sequences. Treat null text as empty."""
    return pack_documents(docs, Vocabulary(PACKING_VOCABULARY))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_step_result(
            lambda df, stage_fn: stage_fn(spark, df, sf_dir), docs, stage
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.source).write.parquet(arguments.output)
