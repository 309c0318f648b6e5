import pyarrow.parquet as pq
import pytest

from quarterhouse.llm import joins


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> dict[int, str]:
    table = pq.read_table(f"{corpus_dir}/documents.parquet").to_pydict()
    return {
        doc_id: text or ""
        for doc_id, text in sorted(zip(table["doc_id"], table["text"]))
    }


@pytest.fixture
def as_if_large(cluster_like, monkeypatch):
    """Return a session that never broadcasts data whose size scales with the corpus."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    return cluster_like
