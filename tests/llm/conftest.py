"""Shared corpus fixtures for the LLM operator tests."""

import pyarrow.parquet as pq
import pytest

from tests.helpers import write_parquet
from tests.llm.texts import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def corpus(sample_dir) -> dict[int, str | None]:
    """Return the sample documents and edge-case texts, keyed by document ID."""
    sample = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    edge_cases = {-1 - i: text for i, text in enumerate(EDGE_CASE_TEXTS)}
    return dict(zip(sample["doc_id"], sample["text"])) | edge_cases


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory, sample_dir, corpus) -> str:
    """Create a data directory with the test corpus and symlinks to the other sample tables."""
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in corpus.items()
    ]
    write_parquet(data_dir / "documents.parquet", rows, DOCUMENTS_SCHEMA)
    for table in ("labels", "benchmark", "pages"):
        (data_dir / f"{table}.parquet").symlink_to(f"{sample_dir}/{table}.parquet")
    return str(data_dir)
