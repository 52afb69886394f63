import pandas as pd
import pytest


@pytest.fixture
def documents(spark):
    """Return a factory that builds a documents DataFrame from texts, with IDs starting at 0."""
    return lambda *texts: spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    )


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{sample_dir}/documents.parquet").sort_values("doc_id")
