import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError("set TOKENIZER_DIR to the folder of the tokenizer files")
    return os.path.join(folder, "word_bpe_49k.json")
