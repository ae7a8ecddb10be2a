import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus(network) -> str:
    """Path to a dataset of 1,000 documents, their labels, web pages and embeddings."""
    return network


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder that holds the rank files.", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])
