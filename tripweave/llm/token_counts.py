"""Count tokens per document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from tripweave.llm.arrays import (
    BATCH_BYTES,
    Batches,
    TextBuffer,
    split_batches,
    map_batches,
)
from tripweave.llm.documents import doc_id, text_bytes
from tripweave.llm.vocabulary import Vocabulary


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, batch_bytes: int = 2 * BATCH_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row, in one pass without a shuffle.

    Arrow batches are resized to about `batch_bytes` of text. Texts are split at safe boundaries and
    the pieces are batch-encoded, keeping only the token counts. For texts of any length, the counts
    match the tokenizer library's output on the full text, including its special token handling.

    Null or empty text has zero tokens. Rows with null or duplicate ids are counted like any other.
    """

    def count_partition_tokens(batches: Batches) -> Iterator[tuple]:
        encoder = vocabulary.encoder()
        for batch in split_batches(batches, batch_bytes):
            texts = TextBuffer.of(batch["text"])
            yield batch["doc_id"], np.diff(texts.bounds), encoder.lengths(texts)

    texts = docs.select(doc_id(), text_bytes())
    return map_batches(
        texts, count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
