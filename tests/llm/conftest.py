import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(larger_sample):
    return str(larger_sample.folder)


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the sample documents as (id, text) pairs."""
    columns = pq.read_table(f"{corpus_dir}/documents.parquet").to_pydict()
    return list(zip(columns["doc_id"], columns["text"]))


@pytest.fixture(scope="session")
def quality_labels(corpus_dir):
    columns = pq.read_table(f"{corpus_dir}/labels.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["quality"]))
