import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    """Folder of the public tokenizer files."""
    return os.environ["TOKENIZER_DIR"]
