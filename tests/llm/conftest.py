import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def given_documents(data_dir) -> dict[int, dict]:
    """Return the documents in `data_dir` keyed by id, merged with their labels if present."""
    docs_by_id = {}
    for table in ("documents", "labels"):
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist():
            docs_by_id.setdefault(row["doc_id"], {}).update(row)
    return docs_by_id
