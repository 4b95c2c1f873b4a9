"""Edge-case corpus and model fixtures shared by the operator tests."""

import pytest

from holdfast.llm.lattice import PieceModel
from holdfast.llm.queries import PIECE_MODEL, tokenizer_file
from tests.llm.corpora import create_edge_case_documents


@pytest.fixture(scope="session")
def odd(spark):
    return create_edge_case_documents(spark)


@pytest.fixture(scope="session")
def nothing(odd):
    return odd.limit(0)


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    return PieceModel.load(tokenizer_file(PIECE_MODEL))
