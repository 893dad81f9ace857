import pytest

from tests.conftest import get_dir_from_env
from tillbook.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER


@pytest.fixture(scope="session")
def byte_tokenizer_file():
    return str(
        get_dir_from_env("TOKENIZER_DIR", "the tokenizer files") / BYTE_TOKENIZER
    )


@pytest.fixture(scope="session")
def word_tokenizer_file():
    return str(
        get_dir_from_env("TOKENIZER_DIR", "the tokenizer files") / WORD_TOKENIZER
    )
