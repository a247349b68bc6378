from __future__ import annotations

import os

import pytest

from tests.llm.corpora import (
    make_edge_case_pages,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)


@pytest.fixture(scope="session")
def sample_corpus() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample data")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        make_edge_case_documents(),
        make_edge_case_pages(),
        [generate_text("item", 40), None, "", "?!"],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"), [], [], [])


@pytest.fixture(params=["sample_corpus", "odd_corpus", "empty_corpus"])
def corpus(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
