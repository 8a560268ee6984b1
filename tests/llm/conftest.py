"""Document fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def larger_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(small_dir):
    """The smallest documents table as (doc_id, text) tuples, followed by the edge-case rows."""
    documents = pq.read_table(f"{small_dir}/documents.parquet")
    return [
        *zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()),
        *EDGE_CASE_ROWS,
    ]
