"""Synthetic table and tokenizer fixtures for the corpus operator tests."""

import os

import pytest
import tiktoken

from quarterbook.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from quarterbook.llm.queries import RANK_FILE
from tests.llm.made_corpus import make_edge_case_documents, write_tables


@pytest.fixture(scope="session")
def odd_rows() -> list[dict]:
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def odd_dir(odd_rows: list[dict], tmp_path_factory: pytest.TempPathFactory) -> str:
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(48)] + [
        (None, 1),
        (3, None),
        (4, 0),
        (6, 1),
        (999, 1),
    ]
    return write_tables(tmp_path_factory.mktemp("odd"), odd_rows, labels)


@pytest.fixture(scope="session")
def no_documents_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("none"), [], [])


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


@pytest.fixture(scope="session")
def tokenizer(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
