import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to run the tests that need a vocabulary.")
    return os.environ["TOKENIZER_DIR"]
