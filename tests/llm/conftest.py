import pyarrow.parquet as pq
import pytest

from gaugefold.sources.tables import table_path
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df


@pytest.fixture(scope="session")
def corpus(plant_dir) -> list[dict]:
    """Load the realistic documents table as a list of rows."""
    return pq.read_table(table_path(plant_dir, "documents")).to_pylist()


@pytest.fixture(scope="session")
def odd_docs(spark):
    return create_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_documents_df(spark, [])
