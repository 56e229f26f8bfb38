from __future__ import annotations

import os

import pytest

from tests.llm.samples import make_edge_case_rows, write_corpus


@pytest.fixture(scope="session")
def generated_corpus(generated_tables) -> str:
    return generated_tables


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), {})


@pytest.fixture(params=["generated", "odd", "empty"])
def corpus(request) -> str:
    return request.getfixturevalue(f"{request.param}_corpus")


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
