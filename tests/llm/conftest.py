import pyarrow.parquet as pq
import pytest

from tests.building import make_arrow_table
from tests.llm.texts import DOCUMENTS_SCHEMA, assign_ids

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


@pytest.fixture(scope="session")
def documents(frame):
    """Return a DataFrame factory that takes texts (assigned sequential ids) or `(doc_id, text[, source])` rows."""
    return lambda rows: frame(DOCUMENTS_SCHEMA, assign_ids(rows)).repartition(3)


@pytest.fixture
def folder_of(tmp_path):
    """Return a function that writes texts or rows as the `documents` table and returns the input directory."""

    def write_documents(rows):
        pq.write_table(
            make_arrow_table(DOCUMENTS_SCHEMA, assign_ids(rows)),
            tmp_path / "documents.parquet",
        )
        return str(tmp_path)

    return write_documents


@pytest.fixture(scope="session")
def embeddings(frame):
    """Return a DataFrame factory that takes vectors (assigned sequential ids) or `(vec_id, embedding)` rows."""
    return lambda rows: frame(EMBEDDINGS_SCHEMA, assign_ids(rows)).repartition(3)


@pytest.fixture
def embeddings_folder(tmp_path):
    def write_embeddings(rows):
        pq.write_table(
            make_arrow_table(EMBEDDINGS_SCHEMA, assign_ids(rows)),
            tmp_path / "embeddings.parquet",
        )
        return str(tmp_path)

    return write_embeddings
