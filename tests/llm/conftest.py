import os

import pytest
from tokenizers import Tokenizer

from quayside.llm.queries import TOKENIZER
from quayside.llm.tokens import Encoder


@pytest.fixture(scope="session")
def encoder(spark):
    return Encoder(spark, TOKENIZER)


@pytest.fixture(scope="session")
def encode():
    """Return a reference function that encodes a whole text directly with the tokenizer library."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def tiny_batches(configure):
    """Use a small Arrow batch size so that groups of rows span batch boundaries."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
