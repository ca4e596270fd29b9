import os
from pathlib import Path

import pytest

from tests.helpers import read_input_rows
from tests.llm import made_up


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def odd_texts() -> dict:
    return made_up.build_corpus()


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict:
    return {
        row["doc_id"]: row["text"] for row in read_input_rows(sample_dir, "documents")
    }


@pytest.fixture(scope="session")
def texts(odd_texts, sample_texts) -> dict:
    """Return the sample and edge-case documents combined."""
    return sample_texts | odd_texts


@pytest.fixture(scope="session")
def corpus_dir(spark, tmp_path_factory, texts) -> str:
    base_dir = tmp_path_factory.mktemp("corpus")
    made_up.create_documents_df(spark, texts).write.parquet(
        f"{base_dir}/documents.parquet"
    )
    return str(base_dir)
