from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_docs(medium) -> list[dict]:
    """The rows of the sample corpus."""
    return pq.read_table(f"{medium}/documents.parquet").to_pylist()
