"""Helpers for building small DataFrames of synthetic documents."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count",
    "hash",
    "kept",
    "length",
    "place",
    "row",
    "shard",
    "size",
    "spans",
    "start",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "a",
    "trailing space ",
    "  two  spaces\t\ttabs \n\n new\r\nlines\x0b\x0c ",
    "It's 12,345.6% — don't 'll",
    "no\u00a0break \u00a0 thin\u2009 \u3000 wide\u0085 next \x1c sep ▁ mark▁ x",
    "e\u0301 \u0301combining İstanbul ΟΔΟΣ ΟΔΟΣ.",
    "中文没有空格。日本語のテキスト 😀😀 👩\u200d👩\u200d👧",
    "before<|endoftext|>after  <|endoftext|> <|startoftext|> </s>",
    "nul\x00 byte \x00",
)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from `(doc_id, text[, lang[, source]])` rows, adding extra columns."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    docs = spark.createDataFrame(table).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return docs.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    ).repartition(3)


def random_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate random words with no long repeated n-grams."""
    rng = random.Random(seed)
    word_chars = (rng.choices(alphabet, k=rng.randint(2, 7)) for _ in range(n_words))
    return " ".join(map("".join, word_chars))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def index_by_doc_id(df: DataFrame) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))
