"""Order-independent hashing to compare groups of rows without collecting them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(*values: str) -> Column:
    """Return an aggregate hash of a group's `values` that is independent of row order.

    It combines the row count with 128 bits of summed hashes, split into parts to avoid overflow.
    Hashing skips nulls, so nullable values must be coalesced to a sentinel.
    """
    hashes = [f"xxhash64({seed}, {', '.join(values)})" for seed in (1, 2)]
    sums = [
        f"sum({expr} {shift})" for expr in hashes for shift in (">> 32", "<< 32 >> 32")
    ]
    return F.expr(f"concat_ws(' ', count(*), {', '.join(sums)})").alias("fingerprint")
