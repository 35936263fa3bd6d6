import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tickloom.llm.tokenizing import DEFAULT_TOKENIZER


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    """Force tasks to split their batches into many slices, as they do on large inputs."""
    monkeypatch.setattr("tickloom.llm.arrays.SLICE_BYTES", 50_000)


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


@pytest.fixture(scope="session")
def sample_dir(market):
    return market


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
