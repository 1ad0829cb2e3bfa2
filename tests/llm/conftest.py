import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from panelcast.llm.tokens import DEFAULT_TOKENIZER
from tests.llm.samples import make_documents, make_edge_case_documents


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_edge_case_documents(spark)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
