"""Column normalization and key deduplication for document tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def doc_id() -> Column:
    """Return `doc_id` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null `key` and keep the row with the smallest `order_by` value per key.

    Operators that compare rows identify them by id, so they apply this first. Only the ids are
    shuffled unless there are duplicates.
    """
    df = df.filter(F.col(key).isNotNull())
    if not df.groupBy(key).count().filter("count > 1").count():
        return df
    tiebreakers = [
        df[name]
        for name, dtype in df.dtypes
        if dtype == "string" and name.isidentifier()
    ]
    row_num = F.row_number().over(
        Window.partitionBy(key).orderBy(F.asc_nulls_last(order_by), *tiebreakers)
    )
    ranked = df.select(F.struct("*").alias("row"), row_num.alias("place"))
    return ranked.filter("place = 1").select("row.*")
