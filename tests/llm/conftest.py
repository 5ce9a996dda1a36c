import pytest

from tenura.llm.queries import TOKENIZER_FILE
from tenura.llm.tokenizer import Tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(TOKENIZER_FILE)
