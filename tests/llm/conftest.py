from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wardlake.llm.tokens import END_ID, Vocabulary, default_vocabulary_path


@pytest.fixture(scope="session")
def vocabulary(spark: SparkSession) -> Vocabulary:
    return Vocabulary(spark)


@pytest.fixture(scope="session")
def ids_of() -> Callable[[str | None], list[int]]:
    """Return a function that encodes a text directly with the tokenizer and appends ``END_ID``."""
    tokenizer = Tokenizer.from_file(default_vocabulary_path())
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]
